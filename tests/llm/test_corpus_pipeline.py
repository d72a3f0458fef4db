"""The stages one after another, on the corpus and on odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from odd_rows import ODD_TEXTS, documents


def test_each_stage_on_odd_rows(spark, sf001):
    docs = documents(spark, [*ODD_TEXTS, (None, "no id"), (3, "one"), (50, None)], "n_words found node")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        for some in (docs, docs.limit(0)):
            out = stage(spark, some, sf001)
            assert k == len(corpus_pipeline.STAGES) - 1 or out.columns == docs.columns
            assert out.count() <= some.count()


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_without_known_language_stay(spark, sf001, label):
    docs = documents(spark, ODD_TEXTS).withColumn("lang", F.lit(label).cast("string"))
    rows = corpus_pipeline.known_language(spark, docs, sf001).collect()
    assert {r["doc_id"] for r in rows} == {i for i, t in enumerate(ODD_TEXTS) if any(map(str.isalpha, t or ""))}
    assert {r["lang"] for r in rows} == {label}


def test_near_duplicates_are_told_apart_by_id_and_text(spark, sf001):
    one, two, three = (" ".join(f"{w}{k}" for k in range(30)) for w in "abc")
    rows = [(1, one), (2, one), (2, two), (3, two), (4, three), (4, three), (None, one), (None, "own"), (None, "own")]
    out = corpus_pipeline.one_of_each_group(spark, documents(spark, rows), sf001).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in out) == [(0, "own"), (1, one), (2, two), (4, three)]
