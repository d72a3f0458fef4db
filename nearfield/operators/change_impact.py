"""Which users a change of the site table concerns.

The users are matched once, against the old sites.  A site that goes or comes can only concern pings near it:
those it was nearest to, and those to which it is closer than their old site.  The
second kind is found from the sites alone.  A ping ``d`` from its old site can only be won by a new position that
lies within ``2 * d`` of that site.  So only these pings are searched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfield.operators.nearest import nearest_sites
from nearfield.session import checkpoint_root, held

#: Added to the distance within which a new position may win, so that rounding loses none.
MARGIN_KM = 1e-6
_PLACE = ["site_id", "site_lat", "site_lng"]


def _places(sites: DataFrame) -> DataFrame:
    """Each position of each site id once."""
    return sites.select(*_PLACE).distinct().select(F.col("site_id").alias("ident"), *_PLACE)


def reopened(old: DataFrame, new: DataFrame) -> DataFrame:
    """For each place of ``old`` in reach of a change: ``reach_km``, the distance from which on its pings
    must be searched again (0 for a place that is gone)."""
    added = new.join(old, _PLACE, "left_anti")
    gone = old.join(new, _PLACE, "left_anti").select(*_PLACE, F.lit(0.0).alias("reach_km"))
    from_added = nearest_sites(
        old.select(F.struct(*_PLACE).alias("place"), F.col("site_lat").alias("lat"), F.col("site_lng").alias("lng")),
        added, keys=["place"], ties="first").select("place.*", (F.col("distance_km") / 2 - MARGIN_KM).alias("reach_km"))
    return gone.unionByName(from_added).groupBy(*_PLACE).agg(F.min("reach_km").alias("reach_km"))


def _nearest_ids(rows: DataFrame, ids: str, km: str) -> DataFrame:
    """Each user's smallest distance and the sorted site ids at it."""
    per_site = rows.groupBy("user_id", "site_id").agg(F.min("distance_km").alias("distance_km"))
    least = F.min("distance_km").over(Window.partitionBy("user_id"))
    return (per_site.withColumn(km, least).where(F.col("distance_km") == F.col(km)).groupBy("user_id", km)
            .agg(F.sort_array(F.collect_set("site_id")).alias(ids)))


def site_change_impact(pings: DataFrame, old_sites: DataFrame, new_sites: DataFrame) -> DataFrame:
    """Users whose nearest site ids differ between two site tables: ``user_id, old_site_ids, new_site_ids,
    old_km, new_km``.

    All ids at a user's smallest distance count, in ascending order.  A site that
    moves and stays nearest gives no row.  Without sites the list is empty and the distance null.
    ``pings`` has ``user_id, lat, lng``; repeated pings change nothing.
    """
    checkpoint_root(pings.sparkSession)
    position = ["user_id", "lat", "lng"]
    pings = pings.select(*position)
    old, new = _places(old_sites), _places(new_sites)
    matched = nearest_sites(pings, old, keys=position, ties="all").select(*position, *_PLACE, "distance_km")
    with held(matched, "old-matches") as before:
        if old.isEmpty():
            again = pings.distinct()
        else:
            again = (before.join(reopened(old, new), _PLACE).where("distance_km >= reach_km")
                     .select(*position).distinct())
        searched = nearest_sites(again, new, keys=position, ties="all").select("user_id", "site_id", "distance_km")
        kept = before.join(new, _PLACE, "left_semi").select("user_id", "site_id", "distance_km")
        both = _nearest_ids(before, "old_site_ids", "old_km").join(
            _nearest_ids(kept.unionByName(searched), "new_site_ids", "new_km"), "user_id", "full")
        ids = {c: F.coalesce(c, F.array().cast("array<string>")) for c in ("old_site_ids", "new_site_ids")}
        return (both.withColumns(ids).where("old_site_ids != new_site_ids")
                .select("user_id", "old_site_ids", "new_site_ids", "old_km", "new_km").checkpoint())
