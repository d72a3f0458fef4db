"""Nearest vectors by cosine, with a vantage-point tree in every shard.

On vectors of length 1 the Euclidean distance orders as the cosine does and
obeys the triangle inequality.  A tree node keeps a vantage vector and splits
the others at the median distance from it.  A query leaves out a side whose
least possible distance, times the *slack* factor, exceeds the distance of the
worst result it holds.  Factor 1 is exact; a larger one prunes more and may
miss neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that a leaf holds.
LEAF = 256
#: Most vectors in a shard, and the fewest for which another shard is worth while.
SHARD_ROWS, LEAST_ROWS = 1 << 16, 1 << 12
#: Queries sent to every shard at a time.
QUERY_BLOCK = 20_000
#: Rounding room for distances between vectors of length 1.
ROUNDING = 1e-6


class Node:
    """``low`` to ``high``: distances of all vectors below from the vantage vector."""

    __slots__ = ("rows", "vantage", "children")

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        self.rows, self.children = rows, []
        if len(rows) <= LEAF:
            return
        # Of a few vectors, the one farthest from the first separates best.
        few = rows[:: max(1, len(rows) // 64)]
        self.vantage = vectors[few[np.argmin(vectors[few] @ vectors[few[0]])]]
        far = distances(vectors[rows], self.vantage[None])[:, 0]
        order = np.argsort(far, kind="stable")
        half = len(order) // 2
        for part in (order[:half], order[half:]):
            self.children.append((far[part[0]], far[part[-1]], Node(vectors, rows[part])))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def search(node: Node, vectors: np.ndarray, queries: np.ndarray, k: int, slack: float) -> Iterator[tuple]:
    """Query and vector rows that may be among the ``k`` nearest, in several pieces."""
    worst = np.full(len(queries), 2.0 + ROUNDING)
    held = np.full((len(queries), k), 2.0 + ROUNDING)

    def visit(node: Node, who: np.ndarray):
        if not node.children:
            far = distances(queries[who], vectors[node.rows])
            best = np.sort(np.concatenate([held[who], far], axis=1), axis=1)[:, :k]
            held[who], worst[who] = best, best[:, -1]
            at = np.nonzero(far <= best[:, -1:] + ROUNDING)
            yield who[at[0]], node.rows[at[1]], far[at]
            return
        far = distances(queries[who], node.vantage[None])[:, 0]
        gaps = [np.maximum(np.maximum(low - far, far - high), 0) for low, high, _ in node.children]
        near_first = gaps[0] <= gaps[1]
        for first in (True, False):
            for side in (0, 1):
                turn = near_first == (first == (side == 0))
                go = turn & (gaps[side] * slack <= worst[who] + ROUNDING)
                if go.any():
                    yield from visit(node.children[side][2], who[go])

    pieces = list(visit(node, np.arange(len(queries))))
    for who, rows, far in pieces:
        keep = far <= worst[who] + ROUNDING
        yield who[keep], rows[keep]


def _lists(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, slack: float = 1.0,
                    shards: int | None = None, query_block: int = QUERY_BLOCK) -> DataFrame:
    """Return ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the cosine).

    Both inputs have ``vec_id`` and ``embedding``; a query's own id is no result
    of it.  Equal scores go to the smaller ``vec_id``.  Rows with a null id or
    vector, an empty or zero vector, or null or non-finite components take no
    part, and vectors are compared only with those of their own length.  A
    repeated row is one vector.  Queries go out in blocks of bounded size.
    """
    spark = vectors.sparkSession
    usable = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).distinct()
    # Equal vectors come together, and of those only the first k + 1 ids can be results.
    table = usable(vectors)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    table = table.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).drop("_n")
    if not shards:
        n = vectors.count()
        shards = max(1, n // SHARD_ROWS, min(spark.sparkContext.defaultParallelism, n // LEAST_ROWS))
    table = table.repartition(shards, "vec_id")
    asked = usable(queries)
    blocks = 1 + asked.count() // query_block
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(_by_width(rows))

        def look(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            yield from _search_shard(_by_width(pa.Table.from_batches(batches)) if (batches := list(batches)) else {},
                                     shared.value, k, slack)

        part = table.mapInArrow(look, "query_id long, vec_id long, score double")
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _by_width(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by the vectors' length."""
    rows = rows.combine_chunks()
    ids, column = rows.column(0).to_numpy(), rows.column(1)
    column = column.chunk(0) if column.num_chunks else pa.array([], pa.list_(pa.float64()))
    widths = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, np.int64)
    return {int(w): (ids[widths == w], _lists(column.filter(pa.array(widths == w)), int(w)))
            for w in np.unique(widths)}


def _search_shard(own: dict, asked: dict, k: int, slack: float) -> Iterator[pa.RecordBatch]:
    for width, (ids, vectors) in own.items():
        if width not in asked:
            continue
        query_ids, queries = asked[width]
        lengths, query_lengths = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
        unit, query_unit = vectors / lengths[:, None], queries / query_lengths[:, None]
        tree = Node(unit, np.arange(len(ids)))
        for at in range(0, len(queries), 512):
            # One more than k, as a query may find itself.
            for who, rows in search(tree, unit, query_unit[at : at + 512], k + 1, slack):
                who = who + at
                other = ids[rows] != query_ids[who]
                who, rows = who[other], rows[other]
                # Row by row, so that equal vectors get equal scores.
                dots = (queries[who] * vectors[rows]).sum(axis=1)
                yield pa.record_batch({"query_id": query_ids[who], "vec_id": ids[rows],
                                       "score": dots / (query_lengths[who] * lengths[rows])})
