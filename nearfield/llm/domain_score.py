"""Scoring texts by the difference of two language models' losses.

A target model learns from chosen texts and a background model from the whole
corpus.  Both are word-pair models of the same form over one vocabulary, that
of the corpus.  A text whose loss under the target model is lower than under
the background model resembles the chosen texts.

The models are counts of every word and word pair of the corpus, so they grow
with it and never fit one machine.  Texts are dealt to blocks of bounded size.
Each block counts its own words and pairs, Spark adds the counts up by word and
pair, and each block gets back the totals of those that other blocks hold too.

A text is scored by what the models learned from all other texts: its own words
and pairs are taken off the counts first.  Otherwise the background model, which
learns from every text, would know each text that the target model doesn't.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.llm.words import chain, hash_words, slices

#: Text of one block, in bytes; a longer text is a block of its own size.
BLOCK_BYTES = 1 << 23
#: Weight of the single-word estimate in a pair's probability, in pairs.
PAIR_SMOOTHING = 8.0
#: Weight of the corpus's word frequencies in the target model's, in words.
WORD_SMOOTHING = 1000.0
#: Words and pairs are hashed to this many bits more than number them all, so that one
#: in 4,096 at most shares its count with another, at any size of the corpus.
SPARE_BITS = 12
#: Each block's sorted counts are cut into ranges, at least this many for each block of
#: the corpus.  Spark adds up one range of all blocks at a time, so a range's size is bounded.
RANGES = 4
#: Stands for any word; its count is the number of words.
ANY_WORD = 0
SCORES = "struct<n_words:bigint,target_loss:double,background_loss:double,difference:double>"


def _grams(texts: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By slices of the texts: words, pairs of a word and the one before it (as hashes
    above 0), whether a word has one before it, and the texts' bounds in words."""
    short = lambda hashes: (hashes >> np.uint64(64 - bits)).astype(np.int64) + 1
    for start, stop in slices(texts):
        words = hash_words(texts.slice(start, stop - start), fold=True)
        follows = np.ones(len(words.hashes), dtype=bool)
        follows[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
        pairs = chain(np.roll(words.hashes, 1), words.hashes)
        yield short(words.hashes), short(pairs), follows, words.bounds


def _one_array(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _chosen(texts: pa.Table, keys: pa.ChunkedArray) -> np.ndarray:
    return pc.is_in(texts["id"], value_set=_one_array(keys), skip_nulls=True).to_numpy()


def _repeats(grams: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often the text of each word or pair holds it."""
    order = np.lexsort((grams, text))
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (np.diff(grams[order]) != 0) | (np.diff(text[order]) != 0)
    sizes = np.diff(np.append(np.flatnonzero(new), len(grams)))
    out = np.empty(len(grams), dtype=np.int64)
    out[order] = np.repeat(sizes, sizes)
    return out


def _numbered(texts: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """A block's distinct words and pairs, sorted; the number of each that it holds in
    order, by slices first words, then pairs; and each slice's ``follows`` and ``bounds``."""
    grams, parts = [np.zeros(0, np.int64)], []
    for words, pairs, follows, bounds in _grams(_one_array(texts["text"]), bits):
        grams += [words, pairs[follows]]
        parts.append((follows, bounds))
    found, places = np.unique(np.concatenate(grams), return_inverse=True)
    return found, places, parts


def _sums(found: np.ndarray, places: np.ndarray, parts: list, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts in the chosen texts and in all, of any word first, then of each word and pair."""
    marks, at, n_words, n_chosen = [np.zeros(0, bool)], 0, 0, 0
    for follows, bounds in parts:
        mark = np.repeat(chosen[at : at + len(bounds) - 1], np.diff(bounds))
        marks += [mark, mark[follows]]
        at, n_words, n_chosen = at + len(bounds) - 1, n_words + len(mark), n_chosen + int(mark.sum())
    target = np.bincount(places[np.concatenate(marks)], minlength=len(found))
    return np.insert(target, 0, n_chosen), np.insert(np.bincount(places, minlength=len(found)), 0, n_words)


def _pack(counts: tuple[np.ndarray, np.ndarray, np.ndarray], cuts: np.ndarray) -> dict[str, pa.Array]:
    """Sorted words and pairs with their two counts, one row for each range between ``cuts``.

    Steps between neighbours stand for the words, and the first bytes of all
    numbers come first, then all second bytes: what is left compresses well.
    """
    def column(values: np.ndarray, steps: bool) -> pa.Array:
        parts = (np.diff(values[a:b], prepend=0) if steps else values[a:b] for a, b in pairwise(cuts))
        return pa.array([p.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for p in parts], pa.binary())

    return {name: column(values, name == "grams") for name, values in zip(("grams", "target", "corpus"), counts)}


def _unpack(rows: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """The three arrays that :func:`_pack` was given, and the cuts."""
    out = []
    for name in ("grams", "target", "corpus"):
        parts = [np.frombuffer(p.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
                 for p in rows[name]]
        parts = [np.cumsum(p) for p in parts] if name == "grams" else parts
        out.append(np.concatenate([np.zeros(0, np.int64), *parts]))
    return out, np.cumsum([0, *map(len, parts)])


def _add_up(rows: pa.Table) -> pa.Table:
    """One range of all blocks: for each block, the totals of what other blocks hold too."""
    (grams, *counts), cuts = _unpack(rows)
    _, places, blocks = np.unique(grams, return_inverse=True, return_counts=True)
    shared = blocks[places] > 1
    totals = [np.bincount(places, weights=c)[places[shared]] for c in counts]
    return pa.table({"block": rows["block"], **_pack((grams[shared], *totals), np.append(0, np.cumsum(shared))[cuts])})


def _count(texts: pa.Table, targets: pa.Table, bits: int, range_bits: int) -> pa.Table:
    """How often each word and pair occurs in a block, and in its target texts, by ranges."""
    found, places, parts = _numbered(texts, bits)
    target, corpus = _sums(found, places, parts, _chosen(texts, targets["id"]))
    block = (texts if len(texts) else targets)["block"][0].as_py()
    grams = np.insert(found, 0, ANY_WORD)
    at = grams >> max(bits - range_bits, 0)
    cuts = np.flatnonzero(np.r_[True, np.diff(at) != 0, True])
    return pa.table({"range": at[cuts[:-1]], "block": np.full(len(cuts) - 1, block, np.int64),
                     **_pack((grams, target, corpus), cuts)})


def _score(texts: pa.Table, known: pa.Table, bits: int) -> pa.Table:
    """Scores of a block's texts.  ``known`` holds the corpus's counts of words and
    pairs that other blocks hold too, and in rows without these the block's target keys."""
    is_key = known["grams"].is_null()
    chosen = _chosen(texts, known.filter(is_key)["id"])
    found, places, slices_of = _numbered(texts, bits)
    target, corpus = _sums(found, places, slices_of, chosen)
    if len(texts):
        (grams, *totals), _ = _unpack(known.filter(pc.invert(is_key)))
        order = np.argsort(grams)
        shared = np.searchsorted(np.insert(found, 0, ANY_WORD), grams[order])
        target[shared], corpus[shared] = totals[0][order], totals[1][order]
    parts, at, done = [pa.array([], _SCORES_TYPE)], 0, 0
    for follows, bounds in slices_of:
        n = np.diff(bounds)
        text = np.repeat(np.arange(len(n)), n)
        word, pair = np.split(places[done : done + len(text) + follows.sum()] + 1, [len(text)])
        done += len(word) + len(pair)
        own_words, own_pairs = _repeats(word, text), _repeats(pair, text[follows])
        common = corpus[word] / max(corpus[0], 1)
        means = []
        for counts, learned in ((target, chosen[at : at + len(n)]), (corpus, np.ones(len(n), dtype=bool))):
            own = learned[text]
            seen = counts[word] - own * own_words
            chance = (seen + WORD_SMOOTHING * common) / (counts[0] - own * n[text] + WORD_SMOOTHING)
            together, before = counts[pair] - own[follows] * own_pairs, np.roll(seen, 1)[follows]
            chance[follows] = (together + PAIR_SMOOTHING * chance[follows]) / (before + PAIR_SMOOTHING)
            sums = np.concatenate([[0], np.cumsum(-np.log(chance))])
            means.append((sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(n, 1))
        losses = [pa.array(x, pa.float64(), mask=n == 0) for x in (*means, means[0] - means[1])]
        parts.append(pa.StructArray.from_arrays([pa.array(n, pa.int64()), *losses], fields=list(_SCORES_TYPE)))
        at += len(n)
    return pa.table({"id": texts["id"], "scores": pa.concat_arrays(parts)})


_SCORES_TYPE = pa.struct([("n_words", pa.int64()), ("target_loss", pa.float64()),
                          ("background_loss", pa.float64()), ("difference", pa.float64())])


def score_texts(docs: DataFrame, targets: DataFrame, key: str = "doc_id", text: str = "text",
                to: str = "scores") -> DataFrame:
    """Score every text of ``docs``; ``targets`` holds the keys of the chosen texts.

    Returns ``key`` and struct column ``to`` for each row: ``n_words``,
    ``target_loss``, ``background_loss`` (natural logs, per word) and
    ``difference``, the first less the second.  The lower the difference, the
    more a text resembles the target texts.

    A text without words, or null, has no losses (null).  Keys are meant to be
    unique: rows that repeat one are each scored, and all chosen if the key is.
    Null keys are never chosen; keys in ``targets`` that are unknown, null or
    repeated change nothing.  Without any chosen text the target model knows the
    corpus's word frequencies alone.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = min(size.bit_length() + SPARE_BITS, 63)
    n_blocks = size // BLOCK_BYTES + 1
    range_bits = (RANGES * n_blocks - 1).bit_length()
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).select(block, "*").groupBy("block")
    chosen = targets.select(F.col(key).alias("id")).select(block, "id")
    packed = "block long, grams binary, target binary, corpus binary"
    counts = texts.cogroup(chosen.groupBy("block")).applyInArrow(
        lambda docs, keys: _count(docs, keys, bits, range_bits), f"range long, {packed}")
    # A block sends each word or pair once, however often it occurs there.
    totals = counts.groupBy("range").applyInArrow(_add_up, packed)
    known = totals.unionByName(chosen, allowMissingColumns=True)
    id_type = docs.schema[key].dataType.simpleString()
    scored = texts.cogroup(known.groupBy("block")).applyInArrow(
        lambda docs, counts: _score(docs, counts, bits), f"id {id_type}, scores {SCORES}")
    return scored.select(F.col("id").alias(key), F.col("scores").alias(to))
