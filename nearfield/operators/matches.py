"""The current-match table: each user's latest ping and its nearest site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.operators import history, nearest

CURRENT_COLUMNS = ["user_id", "ts", "partition", "offset", "lat", "lng", "site_id", "distance_km"]
_ORDER = ["ts", "partition", "offset"]


def current_matches(pings: DataFrame, sites: DataFrame, **opts) -> DataFrame:
    """Each user's latest ping by ``(ts, partition, offset)`` with its nearest
    site (smallest site id on a tie).

    The latest ping is chosen first, so the nearest search runs once per
    user rather than once per ping.
    """
    latest = history.latest_ping_per_user(pings)
    matched = nearest.nearest_site_per_ping(latest, sites, keys=["user_id"], **opts)
    return matched.select(*CURRENT_COLUMNS)


def merge_current_matches(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge a batch of current matches into the stored table.

    A row replaces the stored one only when its ``(ts, partition, offset)``
    is greater, so the result is the same for any split of the input into
    batches, any batch order and any redelivery; late pings never replace a
    newer one.
    """
    both = incoming.select(*CURRENT_COLUMNS)
    if stored is not None:
        both = stored.select(*CURRENT_COLUMNS).unionByName(both)
    rest = [c for c in CURRENT_COLUMNS if c not in ("user_id", *_ORDER)]
    return both.groupBy("user_id").agg(F.max(F.struct(*_ORDER, *rest)).alias("_r")).select(
        "user_id", *[F.col("_r")[c].alias(c) for c in CURRENT_COLUMNS[1:]])
