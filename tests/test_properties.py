"""Laws of the distance and of the nearest search on generated inputs."""

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nearfield.functions import haversine_km
from nearfield.operators import kernel, nearest

lat = st.floats(-90, 90, allow_nan=False)
lng = st.floats(-180, 180, allow_nan=False)
points = st.lists(st.tuples(lat, lng, lat, lng), min_size=1, max_size=40)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(points)
def test_haversine_laws(spark, pts):
    df = spark.createDataFrame(pd.DataFrame(pts, columns=["a", "b", "c", "d"]).astype(float))
    got = df.select(
        haversine_km("a", "b", "c", "d").alias("ab"),
        haversine_km("c", "d", "a", "b").alias("ba"),
        haversine_km("a", "b", "a", "b").alias("aa"),
        haversine_km("a", F.col("b") + 360, "c", "d").alias("shifted"),
        "a", "b", "c", "d",
    ).toPandas()
    for r in got.itertuples():
        assert math.isclose(r.ab, r.ba, rel_tol=1e-12, abs_tol=1e-9)
        assert r.aa == 0.0
        assert 0.0 <= r.ab <= 20015.0868
        assert math.isclose(r.ab, r.shifted, rel_tol=1e-9, abs_tol=1e-6)
        numpy_km = kernel.haversine(np.array(r.a), np.array(r.b), np.array(r.c), np.array(r.d))
        assert math.isclose(float(numpy_km), r.ab, rel_tol=1e-12, abs_tol=1e-9)


def _brute(pings, sites):
    """Each user's nearest site ids by trying every site."""
    out = {}
    for u, plat, plng in pings:
        d = kernel.haversine(np.full(len(sites), plat), np.full(len(sites), plng),
                             np.array([s[1] for s in sites]), np.array([s[2] for s in sites]))
        m = d.min()
        best, ids = out.get(u, (np.inf, set()))
        here = {sites[i][0] for i in np.nonzero(d == m)[0]}
        if m < best:
            out[u] = (m, here)
        elif m == best:
            out[u] = (m, ids | here)
    return {u: ids for u, (_, ids) in out.items()}


coords = st.tuples(st.integers(-89, 89).map(float), st.integers(-179, 179).map(float))
users = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), *[c for c in [lat, lng]]),
                 min_size=1, max_size=12)
site_lists = st.lists(coords, min_size=1, max_size=12)


@SLOW
@given(users, site_lists)
def test_strategies_match_brute_force(spark, ping_rows, site_rows):
    sites = [(f"S{i:02d}", a, b) for i, (a, b) in enumerate(site_rows)]
    # Some pings sit exactly on a site, so exact ties and zero distances occur.
    ping_rows = ping_rows + [("e", sites[0][1], sites[0][2])]
    pdf = pd.DataFrame([(0, i, u, float(a), float(b)) for i, (u, a, b) in enumerate(ping_rows)],
                       columns=["partition", "offset", "user_id", "lat", "lng"])
    pings = spark.createDataFrame(pdf, "partition int, offset long, user_id string, lat double, lng double")
    site_df = spark.createDataFrame(
        pd.DataFrame([(s, s, a, b) for s, a, b in sites], columns=["ident", "site_id", "site_lat", "site_lng"]),
        "ident string, site_id string, site_lat double, site_lng double")
    want = _brute([(u, float(a), float(b)) for u, a, b in ping_rows], sites)
    for strategy in ("broadcast", "grid"):
        got = {}
        for r in nearest.nearest_site_per_user(pings, site_df, strategy=strategy).collect():
            got.setdefault(r.user_id, set()).add(r.site_id)
        assert got == want, strategy
    # Adding a user changes no other user's result.
    extra = pings.unionByName(spark.createDataFrame([(0, 999, "z", 10.0, 10.0)], pings.schema))
    more = {}
    for r in nearest.nearest_site_per_user(extra, site_df).collect():
        more.setdefault(r.user_id, set()).add(r.site_id)
    assert {u: v for u, v in more.items() if u != "z"} == want


NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _python_degrees(text, limit):
    """The coordinate rule written out in plain Python."""
    import re
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    if not re.fullmatch(NUMBER_RE, t):
        return None
    v = float(t)
    return v if math.isfinite(v) and abs(v) <= limit else None


pieces = st.sampled_from(["0", "1", "9", "45", "180", "90.5", ".", "-", "+", "e", "E", "5",
                          " ", "\t", "x", "NaN", "Infinity", "１", ",", "d", "e400", "00"])
texts = st.lists(st.lists(pieces, max_size=6).map("".join), min_size=1, max_size=60)


@SLOW
@given(texts)
def test_coordinate_rule_matches_plain_python(spark, values):
    from nearfield.functions import parse_lat, parse_lng
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", parse_lat("t").alias("lat"), parse_lng("t").alias("lng")).collect()
    for r in got:
        assert r.lat == _python_degrees(r.t, 90.0), r.t
        assert r.lng == _python_degrees(r.t, 180.0), r.t


events = st.lists(st.tuples(st.integers(0, 1), st.integers(-30, 30), st.booleans()), min_size=1, max_size=60)


@SLOW
@given(events)
def test_lateness_scan_across_blocks_matches_brute_force(spark, steps):
    """Small offset blocks force the cross-block summary to carry the
    running maximum; the result must equal a plain per-partition scan."""
    import datetime as dt
    from nearfield.operators.history import late_records
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows, next_offset, clock = [], {0: 0, 1: 0}, {0: 0, 1: 0}
    for part, jump, copy in steps:
        clock[part] += jump
        off = next_offset[part]
        next_offset[part] += 1
        row = ("t", part, off, base + dt.timedelta(seconds=clock[part]))
        rows.append(row)
        if copy:
            rows.append(row)  # a replayed copy of the same record
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = {(r.partition, r.offset): r.lag_seconds for r in late_records(df, 10.0, block=4).collect()}
    want = {}
    for part in (0, 1):
        seen = None
        for _, p, off, ts in sorted({r for r in rows if r[1] == part}, key=lambda r: r[2]):
            if seen is not None and (seen - ts).total_seconds() > 10:
                want[(p, off)] = (seen - ts).total_seconds()
            seen = ts if seen is None else max(seen, ts)
    assert got == want


edge_lat = st.one_of(lat, st.floats(85, 90), st.floats(-90, -85))
edge_lng = st.one_of(lng, st.floats(175, 180), st.floats(-180, -175))
edge_points = st.lists(st.tuples(edge_lat, edge_lng), min_size=1, max_size=25)


@SLOW
@given(edge_points, edge_points, st.sampled_from([1.0, 50.0, 500.0, 3000.0, 15000.0]))
def test_range_join_matches_brute_force(spark, ping_pts, site_pts, radius):
    """The cube join finds exactly the pairs within the radius, poles and
    the antimeridian included."""
    from nearfield.operators import grid
    pdf = pd.DataFrame([(i, a, b) for i, (a, b) in enumerate(ping_pts)], columns=["pid", "lat", "lng"])
    sdf = pd.DataFrame([(f"S{i}", f"S{i}", a, b) for i, (a, b) in enumerate(site_pts)],
                       columns=["ident", "site_id", "site_lat", "site_lng"])
    pings = spark.createDataFrame(pdf, "pid long, lat double, lng double")
    sites = spark.createDataFrame(sdf, "ident string, site_id string, site_lat double, site_lng double")
    got = {(r.pid, r.ident) for r in grid.pairs_within(pings, sites, radius).collect()}
    want, unsure = set(), set()
    for p in pdf.itertuples():
        d = kernel.haversine(np.full(len(sdf), p.lat), np.full(len(sdf), p.lng),
                             sdf["site_lat"].to_numpy(), sdf["site_lng"].to_numpy())
        for ident, dist in zip(sdf["ident"], d):
            if abs(dist - radius) <= 1e-9 * radius:
                unsure.add((p.pid, ident))
            elif dist <= radius:
                want.add((p.pid, ident))
    assert got - unsure == want
