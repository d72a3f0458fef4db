"""Benchmark search against a plain comparison of word lists."""

import re

import pytest
from pyspark.sql import functions as F

from nearfield.llm import contamination
from odd_rows import ODD_TEXTS, documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans({c: c + 32 for c in range(65, 91)})


def words(text):
    return WORDS.findall((text or "").translate(UPPER))


def expected(texts, items):
    windows = {}
    for item_id, text in items:
        own = words(text)
        if item_id is not None and own:
            size = min(13, len(own))
            for i in range(len(own) - size + 1):
                windows.setdefault(tuple(own[i : i + size]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    for text in texts:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if items_here := windows.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= items_here
        yield len(own), len(hit), sorted(found)


def results(docs, items, **options):
    found = contamination.find_items(docs, items, **options)
    rows = found.select("doc_id", "found.n_words", contamination.hit_words(F.col("found")).alias("n_hit"),
                        F.array_sort("found.item_ids").alias("items")).orderBy("doc_id").collect()
    return [(r["n_words"], r["n_hit"], r["items"]) for r in rows]


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 150])
def test_small_rows(spark, block_bytes):
    alphabet = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    items = [(1, alphabet), (2, "One"), (3, None), (None, "b c"), (4, "..."), (5, "b-C"), (5, "b-C"),
             (6, "word " * 13), (7, alphabet[10:40]), (8, "é f")]
    texts = [*ODD_TEXTS, f"{alphabet} {alphabet[4:]}", f"x {alphabet[:24]} x {alphabet[10:40]}", "b c b c", "É f é F",
             "a b c d e f g h i j k l M. n", "a b c d e f g h i j k l"]
    docs = documents(spark, texts, "found n_words")
    table = spark.createDataFrame(items, "item_id long, text string")
    assert results(docs, table, block_bytes=block_bytes) == list(expected(texts, items))


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert results(documents(spark, ["a b"]), none) == [(2, 0, [])]
    assert results(documents(spark, []), none) == []
