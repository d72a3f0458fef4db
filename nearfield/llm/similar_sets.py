"""Groups of near-duplicate texts by the overlap of their word n-grams.

Two texts are linked when their sets of n-grams overlap by a given share of
their union; a group is everything that links connect.  The search is exact:

1. Texts with the same set count once, under a hash of the set.
2. The range of n-gram numbers is cut into more parts than two linked sets can
   differ in, so linked sets agree in a whole part.  n-grams of lines that many
   unlike texts share are left out of the parts: linked sets differ no more
   without them, and unlike texts agree in fewer parts.
3. Sets that agree in a part are compared by short sketches, which tell for
   certain that two sets differ too much.  Those that may be linked form a cluster, and
   no link leaves a cluster.  Unlike texts with a part in common so don't chain
   clusters together, which would grow faster than the corpus.
4. Within a cluster a prefix tree over the ordered sets finds the links.  A
   large cluster is cut into blocks, and each pair of blocks is a task's work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfield.llm.components import components
from nearfield.llm.marks import mark_set
from nearfield.llm.prefix_tree import links
from nearfield.llm.storage import small_batches, written
from nearfield.llm.words import chain, hash_words, mix, slices, window_hashes, window_starts

#: n-grams in one block of a cluster.
BLOCK_GRAMS = 1 << 20
#: Sets in one block of those that agree in a part.
BLOCK_SETS = 1 << 14
#: Texts, and n-grams in them, among which common n-grams are counted at a time.
COUNTED_TEXTS, COUNTED_GRAMS = 4_000, 1 << 21
#: An n-gram is common if one text in so many has it.
COMMON_SHARE = 2_000
_BITS = np.uint64(48)  # of an n-gram's number; the rest of 64 bits holds the text's row
_MASK = (np.uint64(1) << _BITS) - np.uint64(1)


def gram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' sets of ``size``-word n-grams in ascending order, their ``n + 1`` bounds and
    the sets' hashes.  A text of fewer words is one n-gram; one without words has none."""
    words = hash_words(texts, fold=True)
    n = np.diff(words.bounds)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), n)
    at = window_starts(words.bounds, size)
    keys = [doc[at] << _BITS | window_hashes(words.hashes, size)[at] >> np.uint64(16)]
    for short in range(1, size):
        at = words.bounds[:-1][n == short]
        keys.append(doc[at] << _BITS | window_hashes(words.hashes, short)[at] >> np.uint64(16))
    keys = np.unique(np.concatenate(keys))
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << _BITS)
    grams = keys & _MASK
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    return grams, bounds, chain(sums[bounds[1:]] - sums[bounds[:-1]], np.diff(bounds).astype(np.uint64))


@lru_cache(maxsize=8)
def levels(most: int, num: int, den: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Least set size of each level, its number of parts, how many of these may be sparse,
    and from how many members a part isn't sparse.

    Levels are so wide that linked sets lie in one level or in neighbours.  Two
    linked sets of ``a`` and ``b`` members differ in ``(a + b) * (den - num) / (den + num)``
    members at most.  More parts than that, and some to spare, leave linked sets
    at least one equal part that isn't sparse, unless both have many sparse parts.
    """
    starts = [1, 2]
    while starts[-2] <= most:
        starts.append(max(starts[-1] + 1, (starts[-1] - 1) * den // num + 1))
    smaller = np.array(starts[1:]) - 1
    differ = (smaller + smaller * den // num) * (den - num) // (den + num)
    starts = np.array(starts[:-1])

    def to_spare(enough: int) -> np.ndarray:
        """So many that hardly a set has more sparse parts, if its members fall at random."""
        spare = np.ones(len(starts))
        for _ in range(30):
            each = starts / (differ + 1 + spare)
            sparse = (differ + 1 + spare) * np.exp(-each) * (1 + each * (enough - 1))
            spare = np.minimum(np.ceil(sparse + 3.5 * np.sqrt(sparse)), 1 + differ // 2)
        return spare.astype(np.int64)

    one, two = to_spare(1), to_spare(2)
    enough = np.where(two < 1 + differ // 2, 2, 1)
    spare = np.where(enough == 2, two, one)
    return starts, np.where(differ > 0, differ + 1 + spare, 0), spare, enough


def _shared_grams(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """n-grams that three of the sets share, two of them otherwise unlike, and how many sets have each."""
    grams = np.concatenate([np.zeros(0, np.uint64), *sets])
    order = np.argsort(grams, kind="stable")
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order]
    found, first, inverse, counts = np.unique(grams[order], return_index=True, return_inverse=True, return_counts=True)
    shared = np.flatnonzero((counts[inverse] > 2) & (owner != owner[first[inverse]]))
    pairs, which = np.unique(np.stack([owner[first[inverse[shared]]], owner[shared]], axis=1), axis=0,
                             return_inverse=True)
    unlike = np.array([2 * len(np.intersect1d(sets[a], sets[b], assume_unique=True)) < min(len(sets[a]), len(sets[b]))
                       for a, b in pairs], dtype=bool)
    common = np.unique(inverse[shared[unlike[which.reshape(-1)]]]) if len(pairs) else np.zeros(0, np.int64)
    return found[common], counts[common]


def _shared_rows(size: int):
    """:func:`_shared_grams` of every few thousand texts."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        held = 0

        def counted() -> pa.RecordBatch:
            grams, counts = _shared_grams(list(sets.values()))
            return pa.record_batch({"gram": grams.view(np.int64), "n": counts.astype(np.int64)})

        for batch in batches:
            for start, stop in slices(batch.column(0)):
                grams, bounds, keys = gram_sets(batch.column(0).slice(start, stop - start), size)
                sets |= {key: grams[a:b] for key, a, b in zip(keys.tolist(), bounds.tolist(), bounds[1:].tolist())}
                held += len(grams)
                if len(sets) >= COUNTED_TEXTS or held >= COUNTED_GRAMS:
                    yield counted()
                    sets, held = {}, 0
        yield counted()

    return emit


def common_grams(docs: DataFrame, size: int) -> np.ndarray:
    """n-grams of lines that many unlike texts share, counted over all texts.

    There are at most :data:`COMMON_SHARE` times as many as a text has on average, however many texts there are.
    """
    counts = docs.select("text").mapInArrow(_shared_rows(size), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") * COMMON_SHARE >= docs.count()).select("gram").toArrow()
    return np.sort(found["gram"].to_numpy().view(np.uint64))


def without(common: np.ndarray, grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets without their common n-grams."""
    if not len(common):
        return grams, bounds
    keep = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] != grams
    return grams[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def signatures(grams: np.ndarray, bounds: np.ndarray, size: np.ndarray, num: int, den: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the sets' parts, and the rows of their sets.  A set is cut up for its own
    level, where it may meet larger sets, and for the one below, where it is the larger.
    ``size`` counts all members, also those that ``grams`` leaves out."""
    held = np.diff(bounds)
    starts, parts, spare, enough = levels(1 << int(size.max(initial=1)).bit_length(), num, den)
    own = np.searchsorted(starts, size, side="right") - 1
    hashes, rows = [], []
    for level in (own, own - 1):
        k = np.where((size > 0) & (level >= 0), parts[np.maximum(level, 0)], 0)
        row = np.repeat(np.arange(len(size)), np.where(k > 0, held, 0))
        some = grams[np.repeat(k > 0, held)]
        part = (some.astype(np.float64) * k[row] / float(1 << 48)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (row[1:] != row[:-1])]))
        first = first[: len(some)]
        content = np.add.reduceat(mix(some + np.uint64(1)), first) if len(some) else np.zeros(0, np.uint64)
        count, row, part = np.diff(np.append(first, len(some))), row[first], part[first]
        full = count >= enough[level[row]]
        sparse = k - np.bincount(row[full], minlength=len(k)) > spare[np.maximum(level, 0)]
        keep = full | sparse[row]
        # Sets with many sparse parts also show the empty ones.
        n = np.where(sparse, k, 0)
        base = np.cumsum(n) - n
        empty = np.ones(int(n.sum()), dtype=bool)
        empty[(base[row] + part)[sparse[row]]] = False
        bare = np.repeat(np.arange(len(n)), n)[empty]
        row = np.concatenate([row[keep], bare])
        part = np.concatenate([part[keep], np.flatnonzero(empty) - base[bare]])
        content = np.concatenate([content[keep], np.zeros(len(bare), np.uint64)])
        hashes.append(chain(chain(content, part.astype(np.uint64)), level[row].astype(np.uint64)))
        rows.append(row)
    return np.concatenate(hashes), np.concatenate(rows)


def _smaller(batches: Iterator[pa.RecordBatch], rows: int = 2_500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough for all their parts."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _part_rows(size: int, num: int, den: int, common):
    """One row (``part``, ``node``) for each part of a batch's distinct sets."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _smaller(batches):
            seen = np.zeros(0, np.uint64)
            for start, stop in slices(batch.column(0)):
                grams, bounds, sets = gram_sets(batch.column(0).slice(start, stop - start), size)
                _, once = np.unique(sets, return_index=True)
                new = np.zeros(len(sets), dtype=bool)
                new[once[~np.isin(sets[once], seen)]] = True
                seen = np.concatenate([seen, sets[new]])
                part, row = signatures(*without(common.value, grams, bounds), np.diff(bounds), num, den)
                part, key = part[new[row]].view(np.int64), sets[row[new[row]]].view(np.int64)
                for at in range(0, len(part), 200_000):
                    yield pa.record_batch({"part": part[at : at + 200_000], "node": key[at : at + 200_000]})

    return emit


def sketch(grams: np.ndarray) -> bytes:
    """Whether an odd number of members falls into each of about as many bins as there are members.

    Sets differ in at least as many members as their sketches do in bits.
    """
    bins = 1 << max(6, (len(grams) - 1).bit_length())
    odd = np.bincount((mix(grams) & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def may_link(sizes: list[int], sketches: list[bytes], num: int, den: int) -> list[tuple[int, int]]:
    """Links that connect at least the sets whose overlap may be num/den of their union."""
    width = min(map(len, sketches))
    # A sketch of fewer bins is the wider one's pieces laid over each other.
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, width // 8)) for x in sketches])
    n, rest, out = np.array(sizes), np.arange(len(sizes)), []
    while len(rest) > 1:
        first, rest = int(rest[0]), rest[1:]
        reached = [first]
        while reached and len(rest):
            at = reached.pop()
            differ = np.bitwise_count(bits[rest] ^ bits[at]).sum(axis=1, dtype=np.int64)
            differ = np.maximum(differ, np.abs(n[rest] - n[at]))
            near = (den + num) * differ <= (den - num) * (n[rest] + n[at])
            reached += rest[near].tolist()
            out += [(first, other) for other in rest[near].tolist()]
            rest = rest[~near]
    return out


def _set_rows(size: int, marks):
    """Each document's set size and hash; and the set itself, with its sketch, if it shares a part."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = marks.value
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                grams, bounds, sets = gram_sets(batch.column(0).slice(start, stop - start), size)
                n = np.diff(bounds)
                keys = np.where(n > 0, sets.view(np.int64), 0)
                _, once = np.unique(keys, return_index=True)
                with_set = np.zeros(len(n), dtype=bool)
                with_set[once] = True
                with_set &= wanted.holds(keys) & (n > 0)
                members = [grams[a:b] if w else None for w, a, b in
                           zip(with_set, bounds.tolist(), bounds[1:].tolist())]
                yield pa.record_batch({
                    "doc_id": batch.column(1).slice(start, stop - start), "n": n.astype(np.int64), "key": keys,
                    "sketch": pa.array([None if m is None else sketch(m) for m in members], pa.binary()),
                    "grams": pa.array([None if m is None else m.tobytes() for m in members], pa.binary())})

    return emit


def _links_within(find: Callable[[list[int], list[bytes]], list[tuple[int, int]]]):
    """Links that ``find`` sees, by sizes and contents, within each run of rows with the same first three columns."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, keys, sizes, contents = None, [], [], []

        def found() -> list[tuple[int, int]]:
            return [(keys[a], keys[b]) for a, b in find(sizes, contents)] if len(keys) > 1 else []

        for batch in batches:
            out = []
            names = zip(*(batch.column(i).to_pylist() for i in range(3)))
            for name, key, n, content in zip(names, *(batch.column(i).to_pylist() for i in range(3, 6))):
                if name != now:
                    out += found()
                    now, keys, sizes, contents = name, [], [], []
                keys.append(key)
                sizes.append(n)
                contents.append(content)
            yield _pairs(out)
        yield _pairs(found())

    return emit


def _in_blocks(members: DataFrame, group: str, content: str, find) -> DataFrame:
    """Links within each ``group`` of ``members``, which has ``blocks`` blocks; each pair of blocks is searched at once."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    paired = (members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select(group, F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"), "node", "n", content))
    return (paired.repartition(group, "i", "j").sortWithinPartitions(group, "i", "j")
            .mapInArrow(_links_within(find), "a long, b long"))


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch({k: pa.array([r[i] for r in rows], pa.int64()) for i, k in enumerate("ab")})


def similar_documents(docs: DataFrame, size: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` (the set's size) and ``component_id`` for every row:
    the smallest ``doc_id`` that links reach.

    Texts are linked when their sets of ``size``-word n-grams overlap by ``num/den`` of the
    union or more.  Words are divided by white space, with A-Z in lower case.  A
    text of fewer words is a single n-gram.  Null texts and texts without words
    have size 0 and are alone.  Repeated rows are in one group; a row without
    ``doc_id`` names no group, and a group of such rows only has a null ``component_id``.
    ``doc_id`` may be of any type that has an order.
    """
    small_batches(docs.sparkSession)
    rows = docs.select("text", "doc_id")
    common = docs.sparkSession.sparkContext.broadcast(common_grams(rows, size))
    parts = rows.select("text").mapInArrow(_part_rows(size, num, den, common), "part long, node long")
    same = Window.partitionBy("part")
    # Named by their sets, so that texts which agree in many parts are compared once.
    sharing = written(parts.select(
        "node", F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high"),
        F.bit_xor("node").over(same).alias("sharing"), F.ceil(F.count("*").over(same) / BLOCK_SETS).alias("blocks"))
        .where("low != high").select("sharing", "blocks", "node").distinct(), "sharing")
    marks = docs.sparkSession.sparkContext.broadcast(mark_set(sharing, "node"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sets = written(rows.mapInArrow(
        _set_rows(size, marks), f"doc_id {id_type}, n long, key long, sketch binary, grams binary"), "sets")

    members = sets.where("grams is not null").withColumnRenamed("key", "node")
    sketches = members.select("node", "n", "sketch").dropDuplicates(["node"])
    clusters = components(_in_blocks(sharing.join(sketches, "node"), "sharing", "sketch",
                                     lambda sizes, found: may_link(sizes, found, num, den)))
    blocks = (members.select("node", "n").distinct().join(clusters, "node")
              .groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).alias("blocks")))
    members = members.join(clusters, "node").select("component", "node", "n", "grams").dropDuplicates(["node"])
    linked = _in_blocks(members.join(blocks, "component"), "component", "grams",
                        lambda _, found: links([np.frombuffer(x, np.uint64) for x in found], num, den))
    groups = components(linked)

    texts = sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("least"))
    labelled = texts.join(groups, texts["key"] == groups["node"], "left").select(
        "key", "least", F.coalesce("component", "key").alias("group"))
    least = labelled.groupBy("group").agg(F.min("least").alias("component_id"))
    found = labelled.select("key", "group").join(least, "group").select("key", "component_id")
    alone = sets.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return sets.where("n > 0").join(found, "key").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id").unionAll(alone)
