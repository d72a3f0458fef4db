"""Visits: a user's pings near one site, without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def airport_visits(matches: DataFrame, radius_km: float = 5.0, pause_seconds: float = 1800.0) -> DataFrame:
    """Visits of users to sites: ``user_id, site_id, arrived_at, left_at, pings, closest_km``.

    ``matches`` has ``user_id, site_id, ts, distance_km``, a row for each ping and its nearest site.
    Pings at most ``radius_km`` away count.  A ping at most ``pause_seconds`` after the user's
    one before at the same site belongs to the same visit; pings elsewhere don't end it.

    Time is cut into pieces no longer than the pause, so all pings of a piece
    belong to one visit and are reduced to a row before they are shuffled.  What is
    ordered per user and site is a row a piece, however many pings a user sends.
    """
    pause = max(0, round(pause_seconds * 1e6))
    at = F.unix_micros("ts")
    pieces = (matches.where(F.col("distance_km") <= radius_km)
              .groupBy("user_id", "site_id", F.floor(at / F.lit(max(1, pause))).alias("piece"))
              .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("pings"),
                   F.min("distance_km").alias("km")))
    in_time = Window.partitionBy("user_id", "site_id").orderBy("piece")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    return (pieces.withColumn("new", F.when(gap <= pause, 0).otherwise(1))
            .withColumn("visit", F.sum("new").over(in_time))
            .groupBy("user_id", "site_id", "visit")
            .agg(F.min("first").alias("arrived_at"), F.max("last").alias("left_at"), F.sum("pings").alias("pings"),
                 F.min("km").alias("closest_km"))
            .drop("visit"))
