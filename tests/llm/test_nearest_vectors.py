"""Vector search against brute force."""

import math

import numpy as np
import pytest
from nearfield.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, queries, k):
    rows = {i: np.array(v, dtype=np.float64) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = []
    for q in sorted(set(queries) & set(rows)):
        a = rows[q]
        near = sorted((-(a * b).sum() / (math.sqrt((a * a).sum()) * math.sqrt((b * b).sum())), i)
                      for i, b in rows.items() if i != q and len(a) == len(b))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(near[:k], 1)]
    return out


def same(got, want):
    got = sorted(tuple(r) for r in got)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=0, atol=1e-12)


@pytest.mark.parametrize("shards,query_block", [(1, 20_000), (3, 7)])
def test_odd_vectors_and_ties(spark, shards, query_block):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=4).astype("f4").tolist()) for i in range(1500)]
    rows += [(2000 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(20)]
    rows += [(3000, None), (3001, []), (3002, [0.0] * 4), (3003, [None, 1.0, 1.0, 1.0]), (3004, [float("nan")] * 4),
             (3005, [float("inf"), 1.0, 1.0, 1.0]), (None, [1.0] * 4), (3006, [1.0, 0.0]), (3007, [1.0, 1.0]), rows[0]]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA)
    ids = [*range(0, 3010, 30), 2003, 2019, 3006]
    got = nearest_vectors(df, df.where(df.vec_id.isin(ids)), 5, shards=shards, query_block=query_block).collect()
    same(got, brute(rows, ids, 5))


def test_empty(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(df, df).count() == 0
