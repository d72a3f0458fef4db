"""Language-model scores: brute force, separation on held-out texts, and odd rows."""

import math
from collections import Counter

import pytest

from nearfield.llm import domain_score
from odd_rows import ODD_TEXTS, documents


def brute_force(texts, chosen):
    """Losses per word of each text under the target and the background model,
    both learned from the other texts."""
    split = [t.lower().split() for t in texts]
    corpus, out = Counter(w for d in split for w in d), []
    for at, doc in enumerate(split):
        means = []
        for learned in (chosen, range(len(split))):
            others = [split[i] for i in learned if i != at]
            words, pairs = Counter(w for d in others for w in d), Counter(p for d in others for p in zip(d, d[1:]))
            loss = 0.0
            for i, w in enumerate(doc):
                p = (words[w] + domain_score.WORD_SMOOTHING * corpus[w] / corpus.total()) / (
                    words.total() + domain_score.WORD_SMOOTHING)
                if i:
                    p = (pairs[doc[i - 1], w] + domain_score.PAIR_SMOOTHING * p) / (
                        words[doc[i - 1]] + domain_score.PAIR_SMOOTHING)
                loss -= math.log(p)
            means.append(loss / len(doc))
        out.append(means)
    return out


def test_losses_equal_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(domain_score, "BLOCK_BYTES", 40)
    texts = ["a b a b c", "A b d", "c", "d d d a b", "e f a", "b a b a b a", "a b a b c"]
    chosen = spark.createDataFrame([(0,), (3,), (3,), (99,), (None,)], "doc_id long")
    rows = domain_score.score_texts(documents(spark, texts, "id block gram"), chosen).orderBy("doc_id").collect()
    for row, (target, background) in zip(rows, brute_force(texts, {0, 3}), strict=True):
        assert row["scores"]["target_loss"] == pytest.approx(target)
        assert row["scores"]["background_loss"] == pytest.approx(background)
        assert row["scores"]["difference"] == pytest.approx(target - background)


def test_odd_texts(spark):
    nothing = spark.createDataFrame([], "doc_id long")
    rows = domain_score.score_texts(documents(spark, ODD_TEXTS), nothing).orderBy("doc_id").collect()
    assert [r["scores"]["n_words"] for r in rows] == [len((t or "").split()) for t in ODD_TEXTS]
    assert [r["scores"]["difference"] is None for r in rows] == [not (t or "").split() for t in ODD_TEXTS]
    repeated = documents(spark, [(None, "a b"), (None, "a b"), (1, "a"), (1, "b")])
    assert domain_score.score_texts(repeated, repeated).count() == 4
    assert domain_score.score_texts(documents(spark, []), nothing).count() == 0
