"""How far the sources of each language differ in their use of words.

Words are counted without a table of words: every word start of a few megabytes of text is a
pointer into the Arrow buffer, and a multikey quicksort brings equal words
together.  It compares eight bytes at a time: the first eight split the pointers
into runs, and each run whose words go on is a slice to be sorted by the next
eight.  A run of equal words then gives its count and its number of documents
in each source.  Spark adds up the runs of all slices.

A word's share in a source is smoothed, so that a word the source lacks has a
small share too, and kept as a whole number of billionths, so all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearfield.llm.storage import small_batches, written
from nearfield.llm.words import find_words, slices

#: Every ASCII byte but letters.
NOT_LETTERS = bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Text bytes whose words are sorted together.
SORTED_BYTES = 1 << 21
#: Input splits whose counts of a word meet in one group, before those groups meet.
SPLITS_ADDED = 256
#: Shares held at once while sources are compared.
CELLS = 1 << 20
#: Added to each word's count.
SMOOTHING = 5
#: What a share of one is as a whole number.
UNIT = 1_000_000_000

_COUNTS = "lang string, source string, term string, docs long, uses long"


def _eight_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The next eight bytes of each word as one number that sorts like them; zeros follow its end."""
    out = np.zeros(len(starts), dtype=np.uint64)
    for i in range(8):
        at = starts + i
        byte = data[np.minimum(at, len(data) - 1)].astype(np.uint64)
        out |= np.where(at < ends, byte, np.uint64(0)) << np.uint64(56 - 8 * i)
    return out


def equal_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, the number of its run: equal words share one, and runs ascend like their words.

    No word may hold a zero byte.
    """
    n = len(starts)
    if not n:
        return np.zeros(0, dtype=np.int64)
    keys = _eight_bytes(data, starts, ends)
    order = np.argsort(keys)
    new = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])
    place, depth = np.arange(n), 8
    while True:
        # Runs with a word that goes on are slices to be sorted by their next bytes.
        first = np.flatnonzero(new[place])
        size = np.diff(np.append(first, len(place)))
        longest = np.maximum.reduceat((ends - starts)[order[place]], first)
        place = place[np.repeat((size > 1) & (longest > depth), size)]
        if not len(place):
            break
        words, run = order[place], np.cumsum(new[place])
        keys = _eight_bytes(data, starts[words] + depth, ends[words])
        within = np.lexsort((keys, run))
        order[place], keys = words[within], keys[within]
        new[place[1:]] |= (keys[1:] != keys[:-1]) & (run[1:] == run[:-1])
        depth += 8
    out = np.empty(n, dtype=np.int64)
    out[order] = np.cumsum(new) - 1
    return out


def count_terms(texts: pa.Array, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Words of letters in these texts: each with a group, its texts there and its uses there.

    ``group`` is the number of each text's group, in ascending order.
    """
    words = find_words(texts, NOT_LETTERS, fold=True)
    run = equal_words(words.data, words.starts, words.ends)
    # The words of a run in the order of the texts, so that groups and texts are runs in it.
    both = np.sort(run << 32 | np.arange(len(run)))
    run, at = both >> 32, both & 0xFFFFFFFF
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))[at]
    of = group[text]
    first = np.ones(len(run), dtype=bool)
    first[1:] = (run[1:] != run[:-1]) | (of[1:] != of[:-1])
    new_text = first.copy()
    new_text[1:] |= text[1:] != text[:-1]
    begin = np.flatnonzero(first)
    uses = np.diff(np.append(begin, len(run)))
    docs = np.add.reduceat(new_text.astype(np.int64), begin) if len(begin) else uses
    starts, lengths = words.starts[at[begin]], (words.ends - words.starts)[at[begin]]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    letters = words.data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    terms = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
    return terms.cast(pa.string()), of[begin], docs, uses


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns lang, source and text in; counts of each slice out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")])
        lang, source, text = (c.combine_chunks() for c in table.columns)
        names = list(zip(lang.to_pylist(), source.to_pylist()))
        group = np.cumsum([i > 0 and name != names[i - 1] for i, name in enumerate(names)])
        first = np.searchsorted(group, np.arange(group[-1] + 1))
        for start, stop in slices(text, SORTED_BYTES):
            terms, of, docs, uses = count_terms(text.slice(start, stop - start), group[start:stop])
            of = pa.array(first[of])
            yield pa.record_batch({"lang": lang.take(of), "source": source.take(of), "term": terms,
                                   "docs": docs, "uses": uses})


def term_uses(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang``, ``source``, ``term``, ``uses`` in that source and ``lang_uses`` in the language, for
    the words that occur in ``least_docs`` or more of their language's documents."""
    each = docs.select("lang", "source", "text").mapInArrow(_counts, _COUNTS)
    # A very common word comes from every split.  Its counts meet in two steps, so no task has all.
    some = F.floor(F.spark_partition_id() / SPLITS_ADDED)
    added = (each.withColumn("_splits", some).groupBy("lang", "source", "term", "_splits")
             .agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses")))
    everywhere = Window.partitionBy("lang", "term")
    return (added.withColumn("_docs", F.sum("docs").over(everywhere))
            .withColumn("lang_uses", F.sum("uses").over(everywhere)).where(F.col("_docs") >= least_docs)
            .groupBy("lang", "term", "source", "lang_uses").agg(F.sum("uses").alias("uses")))


def _share(uses: Column, all_uses: Column, terms: Column) -> Column:
    """One more than the billionths that a word's smoothed share has in full."""
    whole = (uses + SMOOTHING).cast("decimal(28,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", whole, (all_uses + SMOOTHING * terms).cast("decimal(28,0)")) + 1


def _differences(absent: dict[str, np.ndarray]):
    """Summed differences of all pairs of a language's sources, a row a pair and batch.

    Rows hold ``lang``, the sources ``at`` which a word occurs and its ``shares`` there;
    ``absent`` has each source's share of a word it lacks.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                rows = batch.take(pa.array(np.flatnonzero(langs == lang)))
                base = absent.value[lang]
                total = np.zeros((len(base), len(base)), dtype=np.int64)
                step = max(1, CELLS // len(base))
                for start in range(0, rows.num_rows, step):
                    at, shares = (rows.column(c).slice(start, step) for c in ("at", "shares"))
                    held = np.tile(base, (len(at), 1))
                    row = np.repeat(np.arange(len(at)), at.value_lengths().to_numpy())
                    held[row, at.flatten().to_numpy()] = shares.flatten().to_numpy()
                    for i in range(len(base)):
                        total[i] += np.abs(held - held[:, i:i + 1]).sum(axis=0)
                a, b = np.nonzero(~np.eye(len(base), dtype=bool))
                yield pa.record_batch({"lang": pa.array([lang] * len(a), pa.string()), "a": a, "b": b,
                                       "value": total[a, b]})

    return emit


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language by their shares of its words.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls in them count as empty strings,
    and an empty string is a language or a source like any other.  Words are runs
    of letters and non-ASCII characters, with A-Z in lower case.  A language keeps the
    words of ``least_docs`` or more of its documents.  Returns, for each language and source:

    * ``part`` ``pair``: every other source of the language as ``item``, with the sum of the
      differences of all shares as ``value`` (in billionths; 0 if the language keeps no word);
    * ``part`` ``term``: the ``top`` words that the source uses more than its language as a
      whole does, with the difference of the shares.

    ``rank`` counts from 1 by falling ``value``, then by ``item``.  Repeated rows count each time.
    An empty table gives no rows.  The number of sources is taken to be moderate: the result
    has a row for each pair, and each worker holds one number for each pair of a language.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    uses = written(term_uses(docs, least_docs), "term-uses")
    sources = docs.select("lang", "source").distinct()
    terms = uses.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("uses").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = written(
        sources.join(terms, "lang", "left").join(totals, ["lang", "source"], "left")
        .na.fill(0, ["terms", "lang_total", "total"]).withColumn("number", number), "sources")

    shares = uses.join(F.broadcast(groups), ["lang", "source"]).select(
        "lang", "source", "term", "number", _share(F.col("uses"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_uses"), F.col("lang_total"), F.col("terms")).alias("lang_share"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = (shares.where("share > lang_share")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       (F.col("share") - F.col("lang_share")).alias("value"))
               .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))

    absent: dict[str, list[int]] = {}
    for row in groups.where("terms > 0").orderBy("lang", "number").select(
            "lang", _share(F.lit(0), F.col("total"), F.col("terms")).alias("share")).collect():
        absent.setdefault(row["lang"], []).append(row["share"])
    known = spark.sparkContext.broadcast({lang: np.array(x, dtype=np.int64) for lang, x in absent.items()})
    sums = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "share")).alias("s"))
            .select("lang", F.col("s.number").alias("at"), F.col("s.share").alias("shares"))
            .mapInArrow(_differences(known), "lang string, a long, b long, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    one = groups.select("lang", "source", F.col("number").alias("a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    pairs = (one.join(other, "lang").where("a != b").join(sums, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
             .withColumn("rank", F.row_number().over(by_value)))
    return pairs.unionByName(telling)
