"""The users nearest to each site.

The site table, of a checked size, is copied to every task.  A task keeps the first few users of each site
while it goes through its share of them, so what is shuffled grows with the number of sites and tasks, not of users.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfield.operators.kernel import CHUNK_CELLS, DOT_SLACK, haversine, unit_vectors
from nearfield.operators.nearest import BroadcastSites

_FOUND = pa.schema([("site", pa.int64()), ("km", pa.float64()), ("user_id", pa.string()), ("dot", pa.float64())])


def _first_of_each(rows: pa.Table, group: list[str], order: list[str], k: int) -> pa.Table:
    """The first ``k`` rows of each group."""
    rows = rows.take(pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in [*group, *order]]))
    if not rows.num_rows:
        return rows
    keys = np.stack([rows[c].to_numpy() for c in group])
    new = np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
    at = np.arange(rows.num_rows)
    return rows.filter(pa.array(at - np.maximum.accumulate(np.where(new, at, 0)) < k))


def first_users(sites: dict, batches: Iterator[pa.RecordBatch], k: int) -> pa.Table:
    """The ``k`` users first in distance and id for every row of ``sites``: ``site`` (its place), ``km``, ``user_id``."""
    found, xyz = _FOUND.empty_table(), sites["xyz"]
    least = np.full(len(xyz), -np.inf)  # the cosine of each site's last user, once it has k
    for batch in batches:
        # Of users at one position only the first k can be among any site's first k.
        users = _first_of_each(pa.Table.from_batches([batch]), ["lat", "lng"], ["user_id"], k)
        lat, lng = (users[c].to_numpy() for c in ("lat", "lng"))
        step = max(k, CHUNK_CELLS // max(1, len(xyz)))
        for start in range(0, len(lat) if len(xyz) else 0, step):
            part = slice(start, start + step)
            dots = unit_vectors(lat[part], lng[part]) @ xyz.T
            if len(dots) >= k:
                least = np.maximum(least, np.partition(dots, len(dots) - k, axis=0)[len(dots) - k])
            user, site = np.nonzero(dots >= least - DOT_SLACK)
            km = haversine(lat[part][user], lng[part][user], sites["lat"][site], sites["lng"][site])
            near = pa.table([pa.array(site), pa.array(km), users["user_id"].take(pa.array(user + start)),
                             pa.array(dots[user, site])], schema=_FOUND)
            found = _first_of_each(pa.concat_tables([found, near]), ["site"], ["km", "user_id"], k).combine_chunks()
            place, dot = found["site"].to_numpy(), found["dot"].to_numpy()
            full = np.bincount(place, minlength=len(xyz)) == k
            last = np.full(len(xyz), np.inf)
            np.minimum.at(last, place, dot)
            least = np.where(full, np.maximum(least, last), least)
    return found


def nearest_users_per_site(users: DataFrame, sites: DataFrame, k: int = 10) -> DataFrame:
    """For every site id the ``k`` users nearest to it, however far away: ``site_id, rank, user_id, distance_km``.

    ``users`` has one row per ``user_id`` with ``lat, lng``.  Equal distances are ranked by user id.  An id with
    several positions counts from the nearest of them.  ``sites`` may have as many rows as :class:`BroadcastSites` takes.
    """
    shared = BroadcastSites(sites).value

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = first_users(shared.value, batches, k)
        ids = shared.value["site_id"].take(found["site"].combine_chunks())
        yield from pa.table({"site_id": ids, "user_id": found["user_id"], "distance_km": found["km"]}).to_batches()

    found = users.select("user_id", "lat", "lng").mapInArrow(search, "site_id string, user_id string, distance_km double")
    per_id = found.groupBy("site_id", "user_id").agg(F.min("distance_km").alias("distance_km"))
    rank = F.row_number().over(Window.partitionBy("site_id").orderBy("distance_km", "user_id"))
    return per_id.withColumn("rank", rank).where(F.col("rank") <= k).select("site_id", "rank", "user_id", "distance_km")
