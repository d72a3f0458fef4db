"""Removing passages that repeat an earlier place of the corpus.

Texts are compared by their windows of consecutive words.  Neighbouring windows
of a text that share their *anchor* (the run of ten words with the least hash
inside them) are called a path and travel as one row.  Equal windows have equal
anchors, and anchors that occur once belong to no repeat, so only the paths of
repeated anchors are brought together.  There, each window is compared with the
earliest one of the same words, and the places of those that come later are
joined back to their texts as spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.llm.marks import mark_set
from nearfield.llm.storage import held, small_batches
from nearfield.llm.words import chain, find_words, hash_words, slices, text_bytes, window_hashes, window_starts

#: Words in a window; shorter repeats stay.
WINDOW = 20
#: Paths with the same anchor that one task compares; windows of more frequent anchors are spread.
FREQUENT = 1_000
PATHS = "anchor long, doc_id long, version int, first int, n int, windows binary"
SPANS = "doc_id long, version int, first int, stop int"


def anchor_places(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window start, where the least run of half a window's words begins."""
    runs = window_hashes(hashes, window // 2)
    bits = np.uint64(max(20, len(runs).bit_length()))
    least = (runs >> bits << bits) | np.arange(len(runs), dtype=np.uint64)  # of equal runs the first counts
    reach, width = window - window // 2 + 1, 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[: width - reach], least[reach - width :])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def paths(texts: pa.Array, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice of texts: anchor, text row, first window's word position and number of
    windows of each path, and the hashes of all windows in the same order."""
    for start, stop in slices(texts):
        words = hash_words(texts.slice(start, stop - start))
        at = window_starts(words.bounds, window)
        if not len(at):
            continue
        anchors = anchor_places(words.hashes, window)[at]
        doc = np.repeat(np.arange(stop - start), np.diff(words.bounds))[at]
        new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])]))
        yield (window_hashes(words.hashes, window // 2)[anchors[new]].view(np.int64), start + doc[new],
               at[new] - words.bounds[doc[new]], np.diff(np.append(new, len(at))),
               window_hashes(words.hashes, window)[at])


def _repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    """Anchors that occur at two places at least, and their numbers of paths."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [p[0] for p in paths(batch.column(0), window)]
            if found:
                anchor, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch({"anchor": anchor, "n": n})

    return (docs.select("text").mapInArrow(anchors, "anchor long, n long")
            .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"))


def _ragged(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))


def _earlier_too(content: np.ndarray, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether equal content has an earlier place, by document and then by word."""
    order = np.lexsort((first, ids, content))
    same = np.concatenate([[False], content[order][1:] == content[order][:-1]])
    earliest = np.empty(len(order), dtype=np.int64)
    earliest[order] = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    return (ids != ids[earliest]) | (first != first[earliest])


def _repeated_paths(docs: DataFrame, marks, frequent, window: int) -> DataFrame:
    """Paths with a repeated anchor.  Of equal paths in a batch only the earliest keeps
    its windows; the others are known to repeat it, so a passage that many texts share
    is one row a batch for the task that compares it.

    A short phrase may be the anchor of very many unlike paths.  The windows of a
    frequent anchor are therefore rows of their own, with their own hash as anchor:
    equal windows still meet, and the others go to different tasks."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = marks.value, frequent.value
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            parts = []
            for anchor, doc, first, n, hashes in paths(batch.column(0), window):
                here = known.holds(anchor)
                parts.append((anchor[here], doc[here], first[here], n[here], hashes[np.repeat(here, n)]))
            if not parts:
                continue
            anchor, doc, first, n, hashes = (np.concatenate(x) for x in zip(*parts))
            if not len(anchor):
                continue
            ends = np.cumsum(n)
            # The first and the last window and their distance fix all words of a path.
            content = chain(chain(hashes[ends - n], hashes[ends - 1]), n.astype(np.uint64))
            repeat = _earlier_too(content, ids[doc], first)
            split = often.holds(anchor) & ~repeat
            if split.any():
                own, path = hashes[np.repeat(split, n)], np.repeat(np.flatnonzero(split), n[split])
                place = _ragged(first[split], n[split])
                again = _earlier_too(own, ids[doc[path]], place)
                # Neighbours that are known to repeat stay together.
                at = np.flatnonzero(np.concatenate([[True], ~again[1:] | ~again[:-1] | (path[1:] != path[:-1])]))
                hashes = np.concatenate([hashes[np.repeat(~split, n)], own])
                anchor, doc, first, n, content, repeat = (np.concatenate([old[~split], new]) for old, new in (
                    (anchor, own[at].view(np.int64)), (doc, doc[path[at]]), (first, place[at]),
                    (n, np.diff(np.append(at, len(own)))), (content, own[at]), (repeat, again[at])))
            spread = chain(content, np.arange(len(content), dtype=np.uint64)).view(np.int64)
            sizes = np.where(repeat, 0, n)
            windows = hashes[np.repeat(~repeat, n)]
            for a in range(0, len(anchor), 100_000):
                some = slice(a, a + 100_000)
                offsets = np.concatenate([[0], np.cumsum(sizes[some])]) * 8
                skip = int(sizes[:a].sum())
                data = windows[skip : skip + int(offsets[-1]) // 8].tobytes()
                yield pa.record_batch([
                    pa.array(np.where(repeat, spread, anchor)[some]), pa.array(ids[doc[some]]),
                    pa.array(versions[doc[some]]), pa.array(first[some].astype(np.int32)),
                    pa.array(n[some].astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
                        None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data)])],
                    names=["anchor", "doc_id", "version", "first", "n", "windows"])

    return docs.select("text", "doc_id", "version").mapInArrow(emit, PATHS)


def _later_windows(window: int):
    """Spans of the windows that an earlier row has too; rows come by anchor, document and place."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, None  # windows around the anchor that the batch before ended with
        for batch in batches:
            anchor, doc, version, first, n = (batch.column(i).to_numpy() for i in range(5))
            sizes = pc.binary_length(batch.column(5)).to_numpy() // 8
            known = (sizes == 0) & (n > 0)
            yield _spans(doc[known], version[known], first[known], first[known] + n[known] - 1 + window)
            hashes = np.frombuffer(b"".join(batch.column(5).to_pylist()), dtype=np.uint64)
            row = np.repeat(np.arange(len(n)), sizes)
            place = _ragged(first.astype(np.int64), sizes)
            where = np.stack([doc[row], place], axis=1)
            if last is not None and anchor[0] == last:
                hashes, where = np.concatenate([seen[0], hashes]), np.concatenate([seen[1], where])
                row = np.concatenate([np.full(len(seen[0]), -1), row])
            _, index, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            later = (where != where[index[inverse]]).any(axis=1) & (row >= 0)
            # What the next batch may have to be compared with.
            if len(anchor):
                keep = np.sort(index[(anchor[np.maximum(row[index], 0)] == anchor[-1])])
                last, seen = anchor[-1], (hashes[keep], where[keep])
            joined = np.concatenate([[False], later[1:] & later[:-1] & (row[1:] == row[:-1])])
            begin = np.flatnonzero(later & ~joined)
            end = np.flatnonzero(later & ~np.append(joined[1:], False))
            yield _spans(doc[row[begin]], version[row[begin]], where[begin, 1], where[end, 1] + window)

    return compare


def _spans(doc, version, first, stop) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": doc, "version": version, "first": first.astype(np.int32),
                            "stop": stop.astype(np.int32)})


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans of words (``first`` to ``stop``, from 0) covered by windows that start earlier
    too, as ``doc_id``, ``version``, ``first``, ``stop``; ``docs`` has ``doc_id``, ``version``, ``text``."""
    with held(_repeated_anchors(docs, window), "repeated-anchors") as anchors:
        marks, frequent = (docs.sparkSession.sparkContext.broadcast(mark_set(some, "anchor"))
                           for some in (anchors, anchors.where(F.col("n") > FREQUENT)))
    return (_repeated_paths(docs, marks, frequent, window).repartition("anchor")
            .sortWithinPartitions("anchor", "doc_id", "first").mapInArrow(_later_windows(window), SPANS))


def cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words in their spans, and the numbers of words before and removed."""
    parts = []
    for start, stop in slices(texts):
        some, own = texts.slice(start, stop - start), spans.slice(start, stop - start)
        words = find_words(some)
        n = np.diff(words.bounds)
        doc = np.repeat(np.arange(stop - start), own.value_lengths().fill_null(0).to_numpy())
        flat = own.flatten()
        edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
        for name, step in (("first", 1), ("stop", -1)):
            places = flat.field(name).to_numpy(zero_copy_only=False).astype(np.int64)
            np.add.at(edges, words.bounds[doc] + np.minimum(places, n[doc]), step)
        removed = np.cumsum(edges[:-1]) > 0
        counts = np.concatenate([[0], np.cumsum(removed)])
        # Cut up to the next word, so that the white space before the passage remains.
        _, offsets = text_bytes(some)
        text_end = np.repeat(offsets[1:], n)
        after = np.minimum(np.append(words.starts[1:], len(words.data)), text_end)
        cut = np.zeros(len(words.data) + 1, dtype=np.int64)
        np.add.at(cut, words.starts[removed], 1)
        np.add.at(cut, after[removed], -1)
        keep = np.cumsum(cut[:-1]) == 0
        ends = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int32)
        text = pa.Array.from_buffers(pa.string(), stop - start, [
            None, pa.py_buffer(ends.tobytes()), pa.py_buffer(words.data[keep].tobytes())])
        parts.append(pa.StructArray.from_arrays(
            [text, pa.array(n, pa.int64()), pa.array(counts[words.bounds[1:]] - counts[words.bounds[:-1]], pa.int64())],
            ["text", "n_words", "n_removed"]))
    return pa.concat_arrays(parts)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from ``text`` every word inside a window of ``window`` words that also starts
    earlier: in a smaller ``doc_id``, or before in the same text.

    All windows are judged on the texts as they come.  The columns stay, and
    ``n_words`` and ``n_removed`` are added (or replaced).  White space before a
    removed passage remains.  Null texts stay null and have no words; a row
    without ``doc_id`` is left as it is and makes no other text shorter.  A row
    that occurs twice is one document; texts that share an id are told apart,
    and neither is earlier than the other at the same place.
    """
    small_batches(docs.sparkSession)
    version = F.hash("text")
    known = docs.where("doc_id is not null and text is not null")
    found = repeated_spans(known.select("doc_id", version.alias("version"), "text"), window)
    spans = found.groupBy(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version")).agg(
        F.collect_set(F.struct("first", "stop")).alias("_spans"))

    @F.arrow_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def cut(texts: pa.Array, own: pa.Array) -> pa.Array:
        return cut_words(texts, own)

    joined = docs.join(spans, (docs["doc_id"] == F.col("_doc_id")) & (version == F.col("_version")), "left")
    # Said to vary, so that Spark doesn't run it again for a filter on its result.
    out = joined.withColumn("_cut", cut.asNondeterministic()(F.col("text"), F.col("_spans")))
    return out.withColumns({
        "text": F.when(F.col("text").isNotNull(), F.col("_cut.text")),
        "n_words": F.col("_cut.n_words"), "n_removed": F.col("_cut.n_removed"),
    }).drop("_cut", "_spans", "_doc_id", "_version")
