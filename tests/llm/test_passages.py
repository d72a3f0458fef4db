"""Repeated passages against a plain comparison of all word windows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from nearfield.llm import passages
from odd_rows import documents

WORDS = re.compile("[^\x20\x09-\x0d]+")


def expected(texts, window=20):
    first, out = {}, {}
    split = {i: WORDS.findall(t or "") for i, t in texts.items()}
    for i in sorted(split):
        own, cut = split[i], set()
        for at in range(len(own) - window + 1):
            if first.setdefault(tuple(own[at : at + window]), (i, at)) != (i, at):
                cut.update(range(at, at + window))
        kept = " ".join(w for k, w in enumerate(own) if k not in cut)
        out[i] = len(own), len(cut), hashlib.sha256(kept.encode()).hexdigest()
    return out


def as_dict(df):
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in df.collect()}


def save(docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = documents(spark, [(None, text), (None, text), (1, text), (1, text), (1, f"x {text}"), (2, text)])
    rows = passages.remove_repeats(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (0, 0), (1, 0), (1, 0), (1, 30), (2, 30)]
    assert passages.remove_repeats(documents(spark, [])).count() == 0


def test_white_space_stays(spark):
    text = " ".join(map(str, range(25)))
    docs = documents(spark, [text, f"My\n\nown words.\n{text}\nAnd  more. "])
    assert [r["text"] for r in passages.remove_repeats(docs).orderBy("doc_id").collect()] == [
        text, "My\n\nown words.\nAnd  more. "]


def test_unlike_texts_around_a_common_phrase_are_spread(spark, monkeypatch):
    phrase = " ".join(f"common{k}" for k in range(15))
    own = lambda side, i: " ".join(f"{side}{i}.{k}" for k in range(12))
    docs = documents(spark, [f"{own('a', i)} {phrase} {own('b', i)}" for i in range(3_000)])
    monkeypatch.setattr(passages, "FREQUENT", 100)
    made, paths = [], passages._repeated_paths
    monkeypatch.setattr(passages, "_repeated_paths", lambda *some: made.append(paths(*some)) or made[-1])
    assert passages.repeated_spans(docs.selectExpr("doc_id", "1 as version", "text")).count() == 0
    windows = made[0].groupBy("anchor").agg(F.sum(F.length("windows") / 8).alias("n"))
    assert 0 < windows.agg(F.max("n")).first()[0] <= 100 * 11  # a path has 11 windows at most
