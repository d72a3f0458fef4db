"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from nearfield.llm import similar_sets
from nearfield.llm.components import components
from nearfield.llm.prefix_tree import PrefixTree
from odd_rows import ODD_TEXTS, documents

WORDS = re.compile("[^\x20\x09-\x0d]+")
UPPER = str.maketrans({c: c + 32 for c in range(65, 91)})


def shingles(text, size):
    words = WORDS.findall((text or "").translate(UPPER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts, size, num, den):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    ids = sorted(sets)
    root = {i: i for i in ids}
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and root[a] != root[b] and den * small >= num * large:
                both = len(sets[a] & sets[b])
                if den * both >= num * (small + large - both):
                    old, new = max(root[a], root[b]), min(root[a], root[b])
                    root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in ids}


def as_dict(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize("size,num,den,block", [(4, 17, 20, 1 << 20), (5, 4, 5, 300), (1, 1, 2, 1 << 20)])
def test_chains_of_edited_texts(spark, monkeypatch, size, num, den, block):
    monkeypatch.setattr(similar_sets, "BLOCK_GRAMS", block)
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 3 if block == 300 else 1 << 14)
    pick = random.Random(11)
    word = lambda: pick.choice("abcdefghijklmnopqrstuvwxyz") + pick.choice("xyz")
    texts = list(ODD_TEXTS)
    for _ in range(40):
        words = [word() for _ in range(pick.choice([1, 3, 5, 8, 12, 20, 40, 90, 250]))]
        for _ in range(pick.randint(1, 8)):
            texts.append(" ".join(words))
            for _ in range(pick.choice([0, 1, 1, 2, 6])):
                at = pick.randrange(len(words))
                words[at : at + pick.randint(0, 1)] = [word()] * pick.randint(0, 2)
            words = words or ["x"]
    pick.shuffle(texts)
    docs = documents(spark, texts, "n key component").repartition(4)
    assert as_dict(similar_sets.similar_documents(docs, size, num, den)) == expected(dict(enumerate(texts)), size, num, den)


def test_unlike_texts_with_shared_passages_form_no_cluster(spark, monkeypatch):
    """Each text shares a passage with the next one, so a chain of shared parts runs through all of them."""
    found = []
    monkeypatch.setattr(similar_sets, "components", lambda links: found.append(components(links)) or found[-1])
    passage = lambda i: " ".join(f"p{i}w{k}" for k in range(100))
    texts = [f"{passage(i)} {passage(i + 1)}" for i in range(40)] + [passage(90), passage(90) + " end"]
    rows = as_dict(similar_sets.similar_documents(documents(spark, texts), 4, 17, 20))
    assert [rows[i][1] for i in range(42)] == [*range(41), 40]
    assert found[0].count() == 2


def test_common_ngrams_are_counted_over_all_texts(spark):
    """Each of 200 lines is in four of 8,000 otherwise unlike texts."""
    words = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
    texts = [words(f"t{i}", 12) + (" " + words(f"line{i // 4}", 5) if i < 800 else "") for i in range(8_000)]
    assert len(similar_sets.common_grams(documents(spark, texts).coalesce(1), 5)) == 200


def test_sketches_never_part_sets_that_may_be_linked():
    draw = np.random.default_rng(5)
    for n in (1, 3, 20, 63, 64, 65, 130, 700):
        base = draw.integers(0, 1 << 48, n, dtype=np.uint64)
        sets = [np.unique(np.concatenate([base[draw.random(n) > 0.1], draw.integers(0, 1 << 48, n // 12, dtype=np.uint64)]))
                for _ in range(30)]
        sets = [s for s in sets if len(s)]
        group = np.arange(len(sets))
        for a, b in similar_sets.may_link([len(s) for s in sets], [similar_sets.sketch(s) for s in sets], 17, 20):
            group[group == group[b]] = group[a]
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 20 * len(np.intersect1d(a, b)) >= 17 * len(np.union1d(a, b)):
                    assert group[i] == group[j]


def test_rows_without_id_and_empty_table(spark):
    docs = documents(spark, [(None, "a b"), (None, None), (4, "a B"), (4, "a b"), (5, "c")])
    rows = similar_sets.similar_documents(docs).collect()
    assert sorted(((r["doc_id"] or 0), r["component_id"]) for r in rows if r["n_shingles"]) == [
        (0, 4), (4, 4), (4, 4), (5, 5)]
    assert similar_sets.similar_documents(documents(spark, [])).count() == 0


def test_prefix_tree_finds_all_similar_sets():
    draw = np.random.default_rng(2)
    sets = {tuple(sorted(draw.choice(60, draw.integers(1, 40), replace=False))) for _ in range(200)}
    sets = [np.array(s, dtype=np.uint64) for s in sets]
    tree = PrefixTree(sets)
    for a in sets:
        want = [i for i, b in enumerate(sets)
                if 2 * len(np.intersect1d(a, b)) >= len(np.union1d(a, b))]
        assert sorted(tree.similar(a, 1, 2).tolist()) == want


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7), (200, 200), (None, 5)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(61)} | {100: 100, 101: 100}
    assert len(found) == 63


def test_many_short_texts_in_one_batch(spark):
    """More texts than a row number of 16 bits can tell apart."""
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100000")
    try:
        docs = spark.range(70_000).selectExpr("id AS doc_id", "concat('word', id % 35000) AS text").coalesce(1)
        found = similar_sets.similar_documents(docs).toPandas()
    finally:
        spark.conf.set(limit, before)
    assert (found["n_shingles"] == 1).all()
    assert (found["component_id"] == found["doc_id"] % 35_000).all()
