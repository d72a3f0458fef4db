"""Order-dependent views of pings: lateness, latest position, airport switches.

Each of these needs rows in an order (offset within a bus partition, or
event time within a user).  A plain window over the whole partition or user
would put a hot partition or a heavy user into a single task, so the scans
here are two-level: rows are cut into bounded blocks, each block is scanned
on its own, and a small per-block summary carries what the block needs from
the blocks before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfield.functions import haversine_km

# Offsets per block in the lateness scan.
OFFSET_BLOCK = 1 << 16
# Event-time bucket for per-user ordered scans, in microseconds (one minute).
# A window group holds one user's pings of one bucket, so its size is the
# user's ping rate times the bucket width, whatever the data volume; the
# per-user summary holds at most (time span / bucket width) rows.
TIME_BUCKET_MICROS = 60_000_000
# Pings closer together than this don't count as a move.
LEAST_MOVE_KM = 0.001


def _micros(c) -> F.Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def _join_back(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows to a summary of the same rows.  Null-safe keys put no null filter below
    one side only, so both sides can read the same exchange of the input."""
    renamed = summary.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return rows.join(renamed, same).drop(*[f"_of_{k}" for k in keys])


def late_records(records: DataFrame, delay_seconds: float = 10.0,
                 block: int = OFFSET_BLOCK) -> DataFrame:
    """Records more than ``delay_seconds`` behind the latest earlier event
    time of their bus partition: ``partition, offset, timestamp, lag_seconds``.

    "Earlier" means a lower offset in the same topic and partition.  Each
    record identity counts once.  Work is split into blocks of ``block``
    offsets: a running maximum inside each block, plus the maximum of all
    earlier blocks from a small per-block summary.
    """
    keys = ["topic", "partition", "_blk"]
    r = (
        records.select("topic", "partition", "offset", "timestamp")
        .withColumn("_blk", F.floor(F.col("offset") / F.lit(block)))
        .repartition(*keys)
        .groupBy(*keys, "offset")
        .agg(F.max("timestamp").alias("timestamp"))
    )
    inside = Window.partitionBy(*keys).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_within", F.max("timestamp").over(inside))
    summary = r.groupBy(*keys).agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.max("_bmax").over(earlier)).drop("_bmax")
    prev = F.greatest(F.col("_within"), F.col("_before"))
    lag = (_micros(prev) - _micros("timestamp")) / F.lit(1e6)
    return (
        _join_back(r, summary, keys)
        .withColumn("lag_seconds", lag)
        .where(F.col("lag_seconds") > F.lit(float(delay_seconds)))
        .select("partition", "offset", "timestamp", "lag_seconds")
    )


def latest_ping_per_user(pings: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each user's latest ping by ``(ts, partition, offset)``.

    A max over a struct is a partial aggregate, so a heavy user is reduced
    map-side before any shuffle.
    """
    cols = ["ts", "partition", "offset", "lat", "lng"] + (extra or [])
    return pings.groupBy("user_id").agg(F.max(F.struct(*cols)).alias("_l")).select(
        "user_id", *[F.col("_l")[c].alias(c) for c in cols]
    )


def with_previous(rows: DataFrame, values: list[str], bucket_micros: int = TIME_BUCKET_MICROS) -> DataFrame:
    """Add ``previous``: the ``values`` of the user's ping before, or null for the first.

    ``rows`` has ``user_id, ts, partition, offset``; pings are ordered per user by
    ``(ts, partition, offset)``.  Each user's pings are cut into event-time
    buckets; inside a bucket the ping before comes from a window, and the first
    ping of a bucket takes the last one of the user's latest earlier bucket from a
    per-bucket summary.
    """
    order_cols = ["ts", "partition", "offset"]
    # Buckets bound the group sizes, so no key can grow with the data.  The
    # window and the bucket summary share the scan of the pings, but Spark
    # doesn't share Python steps: those are computed for each of them.
    r = rows.withColumn("_bkt", F.floor(_micros("ts") / F.lit(bucket_micros))).repartition("user_id", "_bkt")
    inside = Window.partitionBy("user_id", "_bkt").orderBy(*order_cols)
    r = r.withColumn("_prev", F.lag(F.struct(*values)).over(inside))
    # The summary reads the same columns as the window, so that the branches
    # stay alike up to the matches.
    others = [c for c in rows.columns if c not in ("user_id", *order_cols)]
    last = r.groupBy("user_id", "_bkt").agg(F.max(F.struct(*order_cols, *others)).alias("_l"))
    per_user = Window.partitionBy("user_id").orderBy("_bkt")
    last = last.withColumn("_prev_bkt", F.lag(F.struct(*[F.col("_l")[c].alias(c) for c in values])).over(per_user))
    return (_join_back(r, last.drop("_l"), ["user_id", "_bkt"])
            .withColumn("previous", F.coalesce("_prev", "_prev_bkt")).drop("_bkt", "_prev", "_prev_bkt"))


def site_switches(matches: DataFrame) -> DataFrame:
    """Pings whose site differs from the user's previous ping in event time.

    ``matches`` has ``user_id, ts, partition, offset, site_id, distance_km``.
    """
    before = F.col("previous.site_id")
    return with_previous(matches, ["site_id"]).where(before != F.col("site_id")).select(
        "user_id", "ts", "partition", "offset", before.alias("previous_site_id"), "site_id", "distance_km")


def impossible_travel(pings: DataFrame, max_kmh: float = 1000.0) -> DataFrame:
    """Pings too far from the same user's ping before for the time between them.

    ``pings`` has ``user_id, ts, partition, offset, lat, lng``.  A ping is listed if it is a metre away
    or more, and farther than ``max_kmh`` allows; ``speed_kmh`` is null where no time has passed.
    """
    p = F.col("previous")
    moved = with_previous(pings, ["ts", "partition", "offset", "lat", "lng"]).where(p.isNotNull()).select(
        "user_id", "ts", "partition", "offset", p["partition"].alias("previous_partition"),
        p["offset"].alias("previous_offset"), haversine_km(p["lat"], p["lng"], "lat", "lng").alias("distance_km"),
        ((_micros("ts") - _micros(p["ts"])) / F.lit(1e6)).alias("seconds"))
    far = (F.col("distance_km") >= LEAST_MOVE_KM) & (F.col("distance_km") > F.col("seconds") * (max_kmh / 3600))
    return moved.where(far).withColumn(
        "speed_kmh", F.when(F.col("seconds") > 0, F.col("distance_km") * 3600 / F.col("seconds")))


def user_activity(pings: DataFrame) -> DataFrame:
    """Per-user ping count, first and last event time, and share of all pings."""
    per_user = pings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    # The grand total is one row; attach it by a broadcast join on a constant.
    total = pings.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(0))
    return per_user.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k").select(
        "user_id", "pings", "first_ts", "last_ts",
        (F.col("pings") / F.col("_total")).alias("share"),
    )
