"""Shards: whole groups, near-equal sizes, gapless slots, and the least capacity."""

import itertools
import random
import zlib
from collections import defaultdict

from nearfield.llm import sharding
from odd_rows import ODD_TEXTS, documents


def test_smallest_capacity_is_least():
    pick = random.Random(1)
    for _ in range(60):
        sizes = [pick.choice([0, 1, 5, 9, 30]) for _ in range(pick.randint(1, 9))]
        shards = pick.randint(1, 4)
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
                   for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        assert sharding.smallest_capacity(sizes, shards) == best
        cuts = [0, *sharding.cut_points(sizes, shards).tolist(), len(sizes)]
        assert cuts == sorted(cuts) and max(sum(sizes[a:b]) for a, b in itertools.pairwise(cuts)) == best


def check(rows, texts):
    slots, shard_of = defaultdict(list), {}
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        slots[r["shard"]].append(r["slot"])
        assert shard_of.setdefault(texts[r["doc_id"]], r["shard"]) == r["shard"]
    for found in slots.values():
        assert sorted(found) == list(range(len(found)))


def test_odd_rows(spark):
    texts = dict(enumerate(ODD_TEXTS)) | {None: "no id"}
    docs = documents(spark, [*texts.items(), (None, "no id"), (3, "one")], "shard size slot bin")
    rows = sharding.shard_documents(docs, 3).collect()
    assert len(rows) == len(texts) + 2
    check(rows, texts)
    assert sharding.shard_documents(documents(spark, []), 3).count() == 0
