"""The nearest site with another id, in both search strategies."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearfield.functions.coords import parse_accuracy
from nearfield.operators import certainty
from nearfield.operators.kernel import haversine

PINGS = "partition int, offset long, user_id string, lat double, lng double, accuracy_m double"
SITES = "ident string, site_id string, site_lat double, site_lng double"


def _plain(pings, sites):
    out = {}
    for _, offset, _, lat, lng, _ in pings:
        far = sorted((float(haversine(lat, lng, a, b)), site_id) for _, site_id, a, b in sites)
        out[offset] = (far[0][1], far[0][0], next((d for d, site_id in far if site_id != far[0][1]), None))
    return out


@pytest.mark.parametrize("n_sites,strategy", [(0, "broadcast"), (1, "broadcast"), (40, "broadcast"), (40, "grid"),
                                              (3_000, "broadcast")])
def test_equals_brute_force(spark, n_sites, strategy):
    rng = np.random.default_rng(n_sites)
    places = np.stack([rng.uniform(-90, 90, n_sites), rng.uniform(-180, 180, n_sites)], axis=1).round(3).tolist()
    # Every third site shares its id with others, every seventh its position.
    sites = [(f"i{i}", f"s{i % (3 if i % 3 == 0 else 1000)}", *places[i - i % 7 // 6]) for i in range(n_sites)]
    spots = [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 200), rng.uniform(-180, 180, 200))]
    pings = [(0, i, "u", *spot, None) for i, spot in enumerate([*spots, *map(tuple, places[:20])])]
    got = certainty.match_certainty(spark.createDataFrame(pings, PINGS), spark.createDataFrame(sites, SITES),
                                    strategy=strategy).collect()
    want = _plain(pings, sites) if sites else {}
    assert {r["offset"] for r in got} == set(want)
    for r in got:
        site_id, km, next_km = want[r["offset"]]
        assert r["site_id"] == site_id and r["distance_km"] == pytest.approx(km, abs=1e-6)
        assert r["next_km"] == (next_km if next_km is None else pytest.approx(next_km, abs=1e-6))


def test_certain_needs_room_for_the_accuracy(spark):
    sites = spark.createDataFrame([("a", "A", 0.0, 0.0), ("b", "B", 0.0, 1.0), ("c", "A", 0.0, 0.0)], SITES)
    rows = [(0.0, 0.0), (0.0, 55_000.0), (0.0, 56_000.0), (0.5, 0.0), (0.0, None)]
    pings = spark.createDataFrame([(0, i, "u", 0.0, lng, m) for i, (lng, m) in enumerate(rows)], PINGS)
    got = certainty.match_certainty(pings, sites).orderBy("offset").collect()
    assert [r["certain"] for r in got] == [True, True, False, False, None]
    alone = certainty.match_certainty(pings, sites.where("site_id = 'A'")).orderBy("offset").collect()
    assert [r["certain"] for r in alone] == [True, True, True, True, None]
    assert {r["next_km"] for r in alone} == {None}


def test_accuracy_text(spark):
    cases = {"acc=5": 5.0, " acc=.5e1\r": 5.0, "acc= 5": None, "ACC=5": None, "acc=-1": None, "acc=1e999": None,
             "acc=": None, "5": None, "acc=5m": None, None: None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_accuracy(F.col("t")).alias("m"))
    assert {r["t"]: r["m"] for r in rows.collect()} == cases
