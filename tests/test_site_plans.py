"""Effects of changed and of added sites, against searches of everything."""

import numpy as np
import pytest

from nearfield.operators import change_impact, expansion, nearest
from nearfield.operators.kernel import haversine

SITES = "ident string, site_id string, site_lat double, site_lng double"


def _random_sites(rng, n):
    return [(f"i{i}", f"s{i % 90}", round(float(rng.uniform(-60, 60)), 1), round(float(rng.uniform(-180, 180)), 1))
            for i in range(n)]


def _by_two_matches(pings, old, new):
    found = []
    for sites in (old, new):
        rows = nearest.nearest_site_per_user(pings, sites).collect()
        found.append({u: tuple(sorted(r["site_id"] for r in rows if r["user_id"] == u)) for u in {r["user_id"] for r in rows}})
    users = {r["user_id"] for r in pings.select("user_id").distinct().collect()}
    return {u: (found[0].get(u, ()), found[1].get(u, ())) for u in users if found[0].get(u, ()) != found[1].get(u, ())}


def _impact(pings, old, new):
    return {r["user_id"]: (tuple(r["old_site_ids"]), tuple(r["new_site_ids"]))
            for r in change_impact.site_change_impact(pings, old, new).collect()}


def test_impact_equals_two_full_matches(spark):
    rng = np.random.default_rng(5)
    sites = _random_sites(rng, 120)
    changed = sites[4:] + [("n1", "s1", 10.0, 10.0), ("n2", "new", 12.0, 11.0), ("n3", "s7", *sites[7][2:])]
    pings = spark.createDataFrame([(f"u{i % 300}", float(rng.uniform(-80, 80)), float(rng.uniform(-180, 180)))
                                   for i in range(900)], "user_id string, lat double, lng double")
    old, new, none = (spark.createDataFrame(s, SITES) for s in (sites, changed, []))
    want = _by_two_matches(pings, old, new)
    assert want and _impact(pings, old, new) == want
    assert _impact(pings, new, old) == {u: (b, a) for u, (a, b) in want.items()}
    assert _impact(pings, old, old) == {}
    assert len(_impact(pings, old, none)) == len(_impact(pings, none, old)) == 300


def test_only_pings_near_a_change_are_searched_again(spark):
    sites = [(f"i{k}", f"s{k}", 0.0, float(k)) for k in range(0, 180, 2)]
    moved = [("i4", "s4", 0.0, 4.5), *[s for s in sites if s[0] != "i4"]]
    old, new = (change_impact._places(spark.createDataFrame(s, SITES)) for s in (sites, moved))
    reach = {r["site_id"]: r["reach_km"] for r in change_impact.reopened(old, new).collect()}
    # A ping near the equator is at most 112 km from its site, so only the old place and the nearer neighbour are in reach.
    assert {s for s, km in reach.items() if km <= 112} == {"s4", "s6"}


@pytest.mark.parametrize("n_sites", [0, 8])
def test_plan_equals_plain_greedy_choice(spark, n_sites):
    rng = np.random.default_rng(n_sites)
    spots = rng.uniform(-50, 50, (150, 2)).round(2)
    places = np.concatenate([rng.uniform(-50, 50, (20, 2)), spots[:3], spots[:1]]).round(2)
    sites = _random_sites(rng, n_sites)
    now = np.full(len(spots), expansion.NO_SITE_KM)
    for *_, lat, lng in sites:
        now = np.minimum(now, haversine(spots[:, 0], spots[:, 1], lat, lng))
    want = []
    for _ in range(6):
        km = np.stack([haversine(spots[:, 0], spots[:, 1], a, b) for a, b in places])
        saved = np.maximum(now - km, 0).sum(axis=1)
        best = min((f"c{i:02}", i) for i in np.flatnonzero(saved >= saved.max() * (1 - 1e-9)))[1]
        want.append((len(want) + 1, f"c{best:02}", int((now - km[best] > 0.001).sum()), pytest.approx(saved[best])))
        now = np.minimum(now, km[best])
    got = expansion.site_expansion_plan(
        spark.createDataFrame([(f"u{i}", *map(float, s)) for i, s in enumerate(spots)], "user_id string, lat double, lng double"),
        spark.createDataFrame(sites, SITES),
        spark.createDataFrame([(f"c{i:02}", *map(float, p)) for i, p in enumerate(places)],
                              "ident string, site_lat double, site_lng double"), rounds=6)
    assert [tuple(r) for r in got.collect()] == want


def test_plan_ends_when_nothing_helps(spark):
    user = spark.createDataFrame([("u", 1.0, 1.0)], "user_id string, lat double, lng double")
    site = spark.createDataFrame([("a", "A", 1.0, 2.0)], SITES)
    places = spark.createDataFrame([("x", 1.0, 1.0), ("y", 1.0, 1.5), ("z", 1.0, 3.0)],
                                   "ident string, site_lat double, site_lng double")
    assert [r["ident"] for r in expansion.site_expansion_plan(user, site, places).collect()] == ["x"]
    assert expansion.site_expansion_plan(user, site, places.limit(0)).collect() == []
