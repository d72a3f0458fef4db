"""Whether a reported accuracy leaves room for another nearest site.

A ping's match is certain if it would be the same from every place within the reported
accuracy.  Moving by ``a`` changes any distance by ``a`` at most, so the match holds as
long as the nearest site with another id is more than ``2 * a`` farther off.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfield.operators import grid
from nearfield.operators.kernel import two_nearest
from nearfield.operators.nearest import BROADCAST_SITE_LIMIT, BroadcastSites, choose_strategy


def nearest_and_next(pings: DataFrame, sites: DataFrame, keys: list[str], strategy: str = "auto",
                     broadcast_limit: int = BROADCAST_SITE_LIMIT) -> DataFrame:
    """Add ``site_id`` and ``distance_km`` of each ping's nearest site (the smallest id on a tie),
    and ``next_site_id`` and ``next_km`` of the nearest site with any other id, or null.

    Pings get no row when there is no site.  ``keys`` identify a ping.  Both strategies of
    the nearest search apply; the one for large site tables searches twice, the second
    time without the id that each ping has found.
    """
    if choose_strategy(sites, strategy, broadcast_limit) == "broadcast":
        shared = BroadcastSites(sites, broadcast_limit).value
        schema = T.StructType(pings.schema.fields + [
            T.StructField("site_id", T.StringType()), T.StructField("distance_km", T.DoubleType()),
            T.StructField("next_site_id", T.StringType()), T.StructField("next_km", T.DoubleType())])
        return pings.mapInArrow(partial(two_nearest, broadcast_sites=shared), schema).where("site_id is not null")
    radii = grid.radius_schedule(first_km=grid.first_radius_for(sites.count()))
    first = grid.nearest_in_rounds(pings, sites, keys, radii).where("tie_rank = 1").select(
        *pings.columns, F.col("site_id").alias("_site_id"), F.col("distance_km").alias("_km"))
    other = grid.nearest_in_rounds(first, sites, keys, radii, other_than="_site_id").where("tie_rank = 1").select(
        *keys, F.col("site_id").alias("next_site_id"), F.col("distance_km").alias("next_km"))
    return first.join(other, keys, "left").select(
        *pings.columns, F.col("_site_id").alias("site_id"), F.col("_km").alias("distance_km"),
        "next_site_id", "next_km")


def match_certainty(pings: DataFrame, sites: DataFrame, **opts) -> DataFrame:
    """Each ping's nearest site, and whether its accuracy leaves no room for another.

    ``pings`` has ``partition, offset, user_id, lat, lng, accuracy_m``.  ``certain`` is null without
    an accuracy, true if no other site id exists, and never true for two sites equally far.
    """
    found = nearest_and_next(pings.select("partition", "offset", "user_id", "lat", "lng", "accuracy_m"), sites,
                             ["partition", "offset"], **opts)
    room_km = F.col("next_km") - F.col("distance_km")
    certain = F.col("next_km").isNull() | (room_km > 2 * F.col("accuracy_m") / 1000)
    return found.select("partition", "offset", "user_id", "accuracy_m", "site_id", "distance_km", "next_km",
                        F.when(F.col("accuracy_m").isNotNull(), certain).alias("certain"))
