"""Finding benchmark items inside training texts.

A Wu-Manber search over words instead of characters.  Every item is cut into
windows of consecutive words.  A shift table, indexed by the last two words
under the search window, says how far the search may jump because no item
window can end any earlier; where it says nought, the item windows that end in
these two words are compared with the text directly.  The search runs on many
stretches of text at once, so it needs no loop over words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.llm.storage import small_batches
from nearfield.llm.words import NOT_ALPHANUMERIC, chain, hash_words, slices

#: Words per item window; items with fewer words are one window.
WINDOW = 13
#: Item text that is searched for (and sent to every worker) at a time; more items take more passes.
BLOCK_BYTES = 32 << 20
#: Window starts searched by one lane.
LANE = 256

RESULT = "struct<n_words:bigint,spans:array<struct<first:int,stop:int>>,item_ids:array<string>>"


class Patterns(NamedTuple):
    """Item windows of one length, sorted by the hash of their last block."""

    size: int
    words: np.ndarray
    items: np.ndarray
    suffixes: np.ndarray
    shifts: np.ndarray


def _blocks(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the two words (or the only one) from each position."""
    return chain(hashes[:-1], hashes[1:]) if size > 1 else hashes


def compile_patterns(texts: pa.Array, window: int = WINDOW) -> list[Patterns]:
    """Shift tables and suffix buckets for the windows of ``texts``, by window length.
    ``items`` are row numbers of ``texts``."""
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for start, stop in slices(texts):
        words = hash_words(texts.slice(start, stop - start), NOT_ALPHANUMERIC, fold=True)
        for i in range(stop - start):
            own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            if len(own):
                size = min(window, len(own))
                views = np.lib.stride_tricks.sliding_window_view(own, size)
                by_size.setdefault(size, []).append((start + i, views))
    out = []
    for size, found in sorted(by_size.items()):
        words = np.concatenate([views for _, views in found])
        items = np.repeat([i for i, _ in found], [len(views) for _, views in found])
        width = min(2, size)
        bits = max(16, int(len(words) * size * 8).bit_length())
        shifts = np.full(1 << bits, size - width + 1, dtype=np.int64)
        for at in range(size - width + 1):
            block = _blocks(words[:, at : at + width].T, size).reshape(-1)
            np.minimum.at(shifts, (block & np.uint64(len(shifts) - 1)).astype(np.int64), size - width - at)
        last = _blocks(words[:, size - width :].T, size).reshape(-1)
        order = np.argsort(last, kind="stable")
        out.append(Patterns(size, words[order], items[order], last[order], shifts))
    return out


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``counts[i]`` numbers each."""
    return np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def search(hashes: np.ndarray, bounds: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and items of all occurrences within the texts."""
    size, width = patterns.size, min(2, patterns.size)
    room = np.maximum(np.diff(bounds) - size + 1, 0)
    lanes = -(-room // LANE)
    at = np.repeat(bounds[:-1], lanes) + LANE * _ranges(np.zeros(len(lanes), np.int64), lanes)
    until = np.minimum(at + LANE, np.repeat(bounds[:-1] + room, lanes))
    blocks = _blocks(hashes, size)
    mask = np.uint64(len(patterns.shifts) - 1)
    starts, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(at):
        block = blocks[at + size - width]
        shift = patterns.shifts[(block & mask).astype(np.int64)]
        here = np.flatnonzero(shift == 0)
        if len(here):
            low = np.searchsorted(patterns.suffixes, block[here], side="left")
            counts = np.searchsorted(patterns.suffixes, block[here], side="right") - low
            row, start = _ranges(low, counts), np.repeat(at[here], counts)
            same = np.ones(len(row), dtype=bool)
            for k in range(size):
                same[same] = hashes[start[same] + k] == patterns.words[row[same], k]
            starts.append(start[same])
            rows.append(row[same])
        at = at + np.maximum(shift, 1)
        going = at < until
        at, until = at[going], until[going]
    return np.concatenate(starts), patterns.items[np.concatenate(rows)]


def scan_texts(texts: pa.Array, compiled: list[Patterns], names: np.ndarray) -> pa.Array:
    """For each text its number of words, the hit spans of words, and the items found."""
    parts = []
    for start, stop in slices(texts):
        words = hash_words(texts.slice(start, stop - start), NOT_ALPHANUMERIC, fold=True)
        n = len(words.hashes)
        edges = np.zeros(n + 1, dtype=np.int64)
        pairs = [np.zeros((0, 2), np.int64)]
        for patterns in compiled:
            at, item = search(words.hashes, words.bounds, patterns)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + patterns.size, -1)
            doc = np.searchsorted(words.bounds, at, side="right") - 1
            pairs.append(np.unique(np.stack([doc, item], axis=1), axis=0))
        hit = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
        begins = hit[1:-1] & ~hit[:-2]
        begins[words.bounds[:-1][np.diff(words.bounds) > 0]] |= hit[1:-1][words.bounds[:-1][np.diff(words.bounds) > 0]]
        first = np.flatnonzero(begins)
        ends = np.zeros(n + 1, dtype=bool)
        ends[1:] = hit[1:-1]
        ends[1:n] &= ~hit[2:-1] | begins[1:]
        last = np.flatnonzero(ends)
        owner = np.searchsorted(words.bounds, first, side="right") - 1
        base = words.bounds[owner]
        spans = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(first, words.bounds), pa.int32()),
            pa.StructArray.from_arrays([pa.array(first - base, pa.int32()), pa.array(last - base, pa.int32())],
                                       ["first", "stop"]))
        found = np.unique(np.concatenate(pairs), axis=0)
        items = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(found[:, 0], np.arange(stop - start + 1)), pa.int32()),
            pa.array(names[found[:, 1]].tolist(), pa.string()))
        parts.append(pa.StructArray.from_arrays(
            [pa.array(np.diff(words.bounds), pa.int64()), spans, items], ["n_words", "spans", "item_ids"]))
    return pa.concat_arrays(parts)


def _finder(docs: DataFrame, items: DataFrame, window: int):
    """The search for one block of items, as a function of a text column."""
    rows = items.toPandas()
    of_row, names = rows["item_id"].factorize()
    compiled = [p._replace(items=of_row[p.items])
                for p in compile_patterns(pa.array(rows["text"], pa.string()), window)]
    shared = docs.sparkSession.sparkContext.broadcast((compiled, names.to_numpy(dtype=object)))

    @F.arrow_udf(RESULT)
    def find(texts: pa.Array) -> pa.Array:
        return scan_texts(texts, *shared.value)

    return find


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text",
               to: str = "found", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add struct column ``to``: ``n_words``, ``spans`` (hit words as ``first`` and ``stop``
    positions from 0) and ``item_ids`` (as text, each once) of the items that occur.

    ``items`` has ``item_id`` and ``text``.  Words are runs of a-z, digits and
    non-ASCII characters after lower-casing A-Z.  Null or empty texts have no
    words; items without an id or words are never found; repeated items count
    once.  Items beyond ``block_bytes`` of text are searched for in further
    passes over the same row, with one block of items on a worker per pass.
    """
    small_batches(docs.sparkSession)
    known = items.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    out = docs.withColumn(to, _finder(docs, known if blocks == 1 else _block(known, blocks, 0), window)(F.col(text)))
    for k in range(1, blocks):
        more = _finder(docs, _block(known, blocks, k), window)(F.col(text))
        out = out.withColumn("_more", more).withColumn(to, _merged(F.col(to), F.col("_more"))).drop("_more")
    return out


def _block(items: DataFrame, blocks: int, k: int) -> DataFrame:
    return items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)


def _merged(a: Column, b: Column) -> Column:
    """Two results for the same text as one: spans united, items of both."""
    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    joined = F.aggregate(
        spans, F.array().cast("array<struct<first:int,stop:int>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= s["first"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.try_element_at(done, F.lit(-1))["first"].alias("first"),
                F.greatest(F.try_element_at(done, F.lit(-1))["stop"], s["stop"]).alias("stop")))))
        .otherwise(F.concat(done, F.array(s))))
    return F.struct(a["n_words"].alias("n_words"), joined.alias("spans"),
                    F.array_union(a["item_ids"], b["item_ids"]).alias("item_ids"))


def hit_words(found: Column) -> Column:
    """Number of words inside the spans of a result of :func:`find_items`."""
    return F.aggregate(found["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["first"])


def contaminated(found: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies inside an item's occurrence."""
    n = hit_words(found)
    return (n > 0) & (n * share >= found["n_words"])
