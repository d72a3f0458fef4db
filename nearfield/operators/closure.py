"""What the closure of each site would mean for the users it is nearest to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.operators.certainty import nearest_and_next


def site_closure_impact(users: DataFrame, sites: DataFrame, **opts) -> DataFrame:
    """``site_id, users, extra_km, next_site_id, next_users``: how many users a site has, how much farther
    they must go in all without it, and which other site most of them go to (the smallest id on a tie).

    ``users`` has ``user_id, lat, lng``.  Users are searched once, for their nearest site and
    the nearest with another id, and then only counted by these two.  Without another id,
    ``extra_km`` and ``next_site_id`` are null and ``next_users`` is 0.
    """
    found = nearest_and_next(users.select("user_id", "lat", "lng"), sites, ["user_id"], **opts)
    moves = found.groupBy("site_id", "next_site_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("next_km") - F.col("distance_km")).alias("km"))
    most = F.min(F.when(F.col("next_site_id").isNotNull(), F.struct((-F.col("n")).alias("less"), "next_site_id")))
    return moves.groupBy("site_id").agg(
        F.sum("n").alias("users"), F.sum("km").alias("extra_km"), most.alias("_most")).select(
        "site_id", "users", "extra_km", F.col("_most.next_site_id").alias("next_site_id"),
        F.coalesce(-F.col("_most.less"), F.lit(0)).alias("next_users"))
