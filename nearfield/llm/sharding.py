"""Cutting a corpus into shards of nearly equal size.

Documents are ordered by a hash of their text, so equal texts are neighbours
and the order carries no trend.  The order is divided into many fine bins,
each an unbreakable group, and the shards are contiguous runs of bins: the
smallest capacity for which a greedy pass needs no more than the wanted number
of shards is found by binary search.  Only the bins' total sizes (a fixed
number) reach Spark's driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bins of the hash order.  One bin is the least that a cut can move.
BINS = 1 << 16
#: Groups in which the rows of a shard are numbered.
SLOT_GROUPS = 1 << 12


def shards_needed(ends: np.ndarray, capacity: int) -> int:
    """Shards that a greedy pass fills; ``ends`` are running totals of group sizes."""
    n, at = 0, 0
    while at < len(ends):
        before = int(ends[at - 1]) if at else 0
        at = int(np.searchsorted(ends, before + capacity, side="right"))
        n += 1
    return n


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity for which contiguous runs of the groups fit into ``shards``."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    low, high = max(int(max(sizes, default=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: np.ndarray, shards: int) -> np.ndarray:
    """First group of every shard but the first.

    No shard exceeds the smallest capacity; within what that leaves open, a
    cut lies as near as it can to an equal share, so the last shards aren't
    left short.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    capacity, total = smallest_capacity(np.asarray(sizes), shards), int(ends[-1])
    least = [len(sizes)]  # from the end: where the rest just fits into the shards that remain
    for _ in range(shards - 1):
        least.append(int(np.searchsorted(ends, ends[least[-1]] - capacity, side="left")))
    cuts, at = [], 0
    for k, low in zip(range(1, shards), reversed(least[1:])):
        high = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        share = total * k / shards
        near = int(np.searchsorted(ends, share))
        if near and share - ends[near - 1] < ends[min(near, len(ends) - 1)] - share:
            near -= 1
        at = min(max(near, low, at), high)
        cuts.append(at)
    return np.array(cuts, dtype=np.int64)


def shard_documents(docs: DataFrame, shards: int, bins: int = BINS) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row.

    ``size`` is the text's UTF-8 length plus 8 (a null text has length 0 and
    the checksum of no bytes).  Equal texts share a shard.  ``slot`` counts
    the rows of a shard from 0 without gaps, whatever ``doc_id`` holds:
    repeated and null ids get slots of their own.  An empty table gives an
    empty result.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("text"), F.lit(bins)).cast("int").alias("bin"),
    )
    sizes = np.zeros(bins, dtype=np.int64)
    for row in rows.groupBy("bin").agg(F.sum("size").alias("size")).toLocalIterator():
        sizes[row["bin"]] = row["size"]
    cuts = cut_points(sizes, shards).tolist()
    shard = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("bin"))) if cuts else F.lit(0)
    rows = rows.withColumn("shard", shard.cast("int")).drop("bin").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_GROUPS)).cast("int"))
    # A slot is the rows in earlier parts of the shard plus the place within the part.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("shard", "part").count().select(
        F.col("shard").alias("_shard"), F.col("part").alias("_part"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(within) - 1)
            .join(first, F.col("shard").eqNullSafe(F.col("_shard")) & F.col("part").eqNullSafe(F.col("_part")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")))
