"""Hand-built cases: known distances, ties, per-user minima, payload rules."""

import math

import pytest
from pyspark.sql import Row

from nearfield.functions import haversine_km
from nearfield.operators import nearest
from nearfield.sources.messages import decode_pings

KNOWN = [
    ((-37.83330154418945, 145.0500030517578), (-37.975833, 145.102222), 16.497695008157372),
    ((0, 0), (0, 0), 0.0),
    ((0, 0), (0, 1), 111.194926644559),
    ((0, 179.5), (0, -179.5), 111.194926644559),
    ((89.5, 0), (89.5, 180), 111.194926644559),
    ((0, 0), (90, 0), 10007.543398010286),
    ((0, 0), (0, 180), 20015.086796020572),
    ((0.08, 0), (-0.08, 180), 20015.086796020572),
]


def test_known_distances(spark):
    rows = [Row(a=float(a[0]), b=float(a[1]), c=float(b[0]), d=float(b[1]), km=km) for a, b, km in KNOWN]
    got = spark.createDataFrame(rows).select(haversine_km("a", "b", "c", "d").alias("x"), "km").collect()
    for r in got:
        assert r.x is not None and math.isclose(r.x, r.km, rel_tol=1e-12, abs_tol=1e-9)


def _sites(spark, rows):
    return spark.createDataFrame(
        [Row(ident=i, site_id=i, site_lat=float(a), site_lng=float(b)) for i, a, b in rows],
        "ident string, site_id string, site_lat double, site_lng double")


def _pings(spark, rows):
    return spark.createDataFrame(
        [Row(partition=0, offset=o, user_id=u, lat=float(a), lng=float(b)) for o, u, a, b in rows],
        "partition int, offset long, user_id string, lat double, lng double")


TIE_SITES = [("A", 0, -1), ("B", 0, 1), ("C", 0, 179.5), ("D", 89.5, 0)]
TIE_PINGS = [(1, "tie", 0, 0), (2, "twin1", 0, 2), (3, "twin2", 0, 2), (4, "dateline", 0, -179.5),
             (5, "pole", 89.5, 180), (6, "mover", 0, -3), (7, "mover", 0, 1.5), (8, "exact", 0, 1)]


@pytest.mark.parametrize("strategy", ["broadcast", "grid"])
def test_ties_and_users(spark, strategy):
    got = nearest.nearest_site_per_user(_pings(spark, TIE_PINGS), _sites(spark, TIE_SITES),
                                        ties="all", strategy=strategy).collect()
    pairs = sorted((r.user_id, r.site_id) for r in got)
    assert pairs == [("dateline", "C"), ("exact", "B"), ("mover", "B"), ("pole", "D"),
                     ("tie", "A"), ("tie", "B"), ("twin1", "B"), ("twin2", "B")]
    first = nearest.nearest_site_per_user(_pings(spark, TIE_PINGS), _sites(spark, TIE_SITES),
                                          ties="first", strategy=strategy).collect()
    assert sorted((r.user_id, r.site_id) for r in first) == [
        ("dateline", "C"), ("exact", "B"), ("mover", "B"), ("pole", "D"),
        ("tie", "A"), ("twin1", "B"), ("twin2", "B")]
    mover = [r.distance_km for r in got if r.user_id == "mover"][0]
    assert math.isclose(mover, 55.597463, rel_tol=1e-6)


@pytest.mark.parametrize("strategy", ["broadcast", "grid"])
def test_minimum_stays_within_user(spark, strategy):
    sites = _sites(spark, [("A", 0, 0), ("B", 0, 3)])
    pings = _pings(spark, [(1, "u1", 0, 1), (2, "u2", 0, -2)])
    got = nearest.nearest_site_per_user(pings, sites, strategy=strategy).collect()
    assert sorted((r.user_id, r.site_id) for r in got) == [("u1", "A"), ("u2", "A")]


def test_empty_and_invalid_sites(spark):
    pings = _pings(spark, TIE_PINGS)
    empty = _sites(spark, [])
    assert nearest.nearest_site_per_user(pings, empty).count() == 0
    assert nearest.nearest_site_per_ping(pings, empty).count() == 0


def test_per_ping_smallest_id_on_tie(spark):
    got = nearest.nearest_site_per_ping(_pings(spark, TIE_PINGS), _sites(spark, TIE_SITES)).collect()
    by = {r.offset: r.site_id for r in got}
    assert by[1] == "A" and by[6] == "A" and by[7] == "B" and len(by) == 8


def test_strategies_agree_on_real_tables(spark, sf001):
    from nearfield.plans.tables import pings, sites
    p, s = pings(spark, sf001), sites(spark, sf001)
    a = nearest.nearest_site_per_ping(p, s, strategy="broadcast")
    b = nearest.nearest_site_per_ping(p, s, strategy="grid")
    diff = a.select("partition", "offset", "site_id").exceptAll(b.select("partition", "offset", "site_id"))
    assert diff.count() == 0 and a.count() == b.count()


PAYLOADS = [
    (b"u1,1.5,2.5", True), (b"u2, 1.5 , 2.5", True), (b"u3,1.5,2.5,extra", True),
    (b"u4,1.5", False), (b"u5,north,2.5", False), (b"u6,200,2.5", False), (b"u7,NaN,2.5", False),
    (b"id,lat,lng", False), (b"", False), (None, False), (b"u8,1e999,2", False),
    (b"u9,\xef\xbc\x91,2", False), (b"u10,1.5d,2", False), (b"u11,Infinity,2", False),
    (b"\xff\xfe,1,2", False), (b",1,2", False), (b"u12,.5,-3.", True), (b"u13,+1E1,0", True),
]


def test_payload_rules(spark):
    rows = [Row(key=None, value=bytearray(v) if v is not None else None, topic="t", partition=0,
                offset=i, timestamp=None, timestampType=0) for i, (v, _) in enumerate(PAYLOADS)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")
    kept = {r.offset for r in decode_pings(records).collect()}
    assert kept == {i for i, (_, ok) in enumerate(PAYLOADS) if ok}
    # A replayed copy counts once.
    assert decode_pings(records.unionByName(records)).count() == len(kept)


def test_allow_list(spark):
    from nearfield.operators.audit import allow_users
    pings = _pings(spark, TIE_PINGS)
    assert allow_users(pings, []).count() == 8
    assert allow_users(pings, ["mover", "nobody"]).count() == 2
    ids = spark.createDataFrame([Row(user_id="tie")])
    assert allow_users(pings, ids).count() == 1
    assert allow_users(pings, spark.createDataFrame([], "user_id string")).count() == 8


def test_canonical_columns_rejects_absent(spark):
    from nearfield.sources.airports import canonical_columns
    df = spark.createDataFrame([Row(ident="x", latitude="1", longitude="2")])
    with pytest.raises(ValueError, match="iata_code"):
        canonical_columns(df)


def test_load_splits_every_record_once(spark, sf001, tmp_path):
    from nearfield.plans.records import ping_message_load
    from nearfield.plans.tables import table as read_table
    kept = ping_message_load(spark, sf001, out_dir=str(tmp_path / "load"))
    quarantine = spark.read.parquet(str(tmp_path / "load" / "quarantine"))
    distinct = read_table(spark, sf001, "ping_records").select("topic", "partition", "offset").distinct()
    first = sorted(kept.collect())
    assert len(first) + quarantine.count() == distinct.count()
    # Rerunning leaves both tables as they were.
    again = ping_message_load(spark, sf001, out_dir=str(tmp_path / "load"))
    assert sorted(again.collect()) == first


def test_grid_exact_from_any_first_radius(spark, sf001):
    from nearfield.operators import grid
    from nearfield.plans.tables import pings, sites
    p, s = pings(spark, sf001), sites(spark, sf001)
    keys = ["partition", "offset"]
    small = grid.nearest_in_rounds(p, s, keys, grid.radius_schedule(first_km=1.0))
    want = nearest.nearest_site_per_ping(p, s, strategy="broadcast")
    got = small.where("tie_rank = 1")
    assert got.count() == want.count()
    assert got.select(*keys, "site_id").exceptAll(want.select(*keys, "site_id")).count() == 0
    assert grid.first_radius_for(10**8) < 3 and grid.first_radius_for(1000) == 50.0


def test_crowded_sites_are_searched_from_a_smaller_radius(spark):
    from pyspark.sql import functions as F

    from nearfield.operators import grid
    place = lambda n, step: spark.range(n).select(
        F.format_string("%04d", "id").alias("ident"), F.format_string("%04d", "id").alias("site_id"),
        (F.col("id") % 20 * step).alias("site_lat"), (F.floor(F.col("id") / 20) * step).alias("site_lng"))
    crowd = place(400, 0.02)
    assert grid.closer_radii(place(100, 2.0), 50.0) == [] == grid.closer_radii(crowd.limit(0), 50.0)
    closer = grid.closer_radii(crowd, 50.0)
    assert closer and closer == sorted(closer) and closer[-1] < 50.0
    pings = spark.range(200).select("id", (F.col("id") % 17 * 0.025).alias("lat"), (F.col("id") * 0.01).alias("lng"))
    assert grid.pairs_within(pings, crowd, closer[0]).count() < 200 * 2 * grid.CROWD
    found = grid.nearest_in_rounds(pings, crowd, ["id"], ties="first")
    want = nearest.nearest_sites(pings, crowd, ties="first", strategy="broadcast")
    assert sorted(found.select("id", "site_id").collect()) == sorted(want.select("id", "site_id").collect())
    assert found.where("round <> CASE WHEN distance_km <= 50 THEN 0 ELSE 1 END").isEmpty()


def test_only_the_nearest_pairs_of_a_dense_place_are_shuffled(spark):
    from pyspark.sql import functions as F

    from nearfield.operators import grid
    pings = spark.range(3000).select("id", (F.col("id") % 7 / 100 + 50).alias("lat"), F.lit(1.0).alias("lng"))
    sites = spark.range(200).select(F.format_string("%03d", "id").alias("ident"), F.format_string("%03d", "id").alias("site_id"),
                                    (F.floor(F.col("id") / 2) / 1000 + 50).alias("site_lat"), F.lit(1.0).alias("site_lng"))
    pairs = grid.pairs_within(pings.repartition(4, "lat"), sites, 50.0)
    found = grid.ranked_ties(pairs, ["id"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    after, before = plan.index("Final"), plan.index("Partial")
    assert "Exchange hashpartitioning(id" in plan[after:before]
    assert pairs.count() == 600_000
    # Two sites share each position, so every ping has two nearest ones.
    assert found.groupBy("tie_rank").count().orderBy("tie_rank").collect() == [(1, 3000), (2, 3000)]


def test_audit_of_no_users_has_no_rows(spark):
    from nearfield.operators.audit import audit_matches

    pings = spark.createDataFrame([(0, 0, "u", 0.0, 1.0)],
                                  "partition int, offset long, user_id string, lat double, lng double")
    sites = spark.createDataFrame([("A", "A", 0.0, 0.0)], "ident string, site_id string, site_lat double, site_lng double")
    claims = spark.createDataFrame([("u", "B")], "user_id string, site_id string")
    assert audit_matches(claims, pings, sites, claims.select("user_id").limit(0)).count() == 0
