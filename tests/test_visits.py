import datetime as dt

from nearfield.operators.history import impossible_travel
from nearfield.operators.visits import airport_visits

START = dt.datetime(2026, 3, 2)
SCHEMA = "user_id string, site_id string, ts timestamp, distance_km double"


def _visits(spark, rows, **opts):
    df = spark.createDataFrame([(u, s, START + dt.timedelta(minutes=m), d) for u, s, m, d in rows], SCHEMA)
    return sorted((r["user_id"], r["site_id"], (r["arrived_at"] - START).total_seconds() / 60,
                   (r["left_at"] - START).total_seconds() / 60, r["pings"], r["closest_km"])
                  for r in airport_visits(df.repartition(4), **opts).collect())


def test_a_long_visit_stays_one(spark):
    """Five hours with a ping every 25 minutes, a visit elsewhere in between, and a pause of 31 minutes."""
    rows = [("u", "A", 25 * i, 1.0 + i / 10) for i in range(13)] + [("u", "B", 60, 2.0), ("u", "A", 331, 0.5), ("v", "A", 5, 9.0)]
    assert _visits(spark, rows + rows[:1]) == [("u", "A", 0, 300, 14, 1.0), ("u", "A", 331, 331, 1, 0.5),
                                               ("u", "B", 60, 60, 1, 2.0)]


def test_pause_itself_belongs_to_the_visit(spark):
    rows = [("u", "A", m, 0.0) for m in (1, 31, 62)]
    assert _visits(spark, rows) == [("u", "A", 1, 31, 2, 0.0), ("u", "A", 62, 62, 1, 0.0)]
    assert [v[2:5] for v in _visits(spark, rows + rows, pause_seconds=0)] == [(1, 1, 2), (31, 31, 2), (62, 62, 2)]


def test_travel_across_time_buckets(spark):
    """A degree of latitude is about 111 km."""
    pings = [("u", 0, 0, 0, 0.0), ("u", 600, 0, 1, 1.0), ("u", 600, 0, 2, 2.0), ("u", 600, 0, 3, 2.0), ("v", 601, 0, 4, 9.0),
             ("u", 4_200, 0, 5, 10.0)]
    df = spark.createDataFrame([(u, START + dt.timedelta(seconds=s), p, o, lat, 0.0) for u, s, p, o, lat in pings],
                               "user_id string, ts timestamp, partition int, offset long, lat double, lng double")
    got = impossible_travel(df, max_kmh=700).orderBy("offset").collect()
    assert [(r["offset"], r["previous_offset"], r["seconds"], r["speed_kmh"] and round(r["speed_kmh"])) for r in got] == [
        (2, 1, 0.0, None), (5, 3, 3600.0, 890)]
