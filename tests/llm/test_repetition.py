import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from nearfield.llm import repetition

PIECES = st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=5), st.integers(1, 7))
TEXTS = st.lists(st.lists(PIECES, max_size=5).map(lambda parts: [w for p, times in parts for w in p * times]), max_size=4)


def plain_runs(words):
    """Every run, by trying every period at every place."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 2):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            size = j + period - i
            shorter = any(all(words[x] == words[x + d] for x in range(i, i + size - d)) for d in range(1, period))
            if j > i and size >= max(6, 4 * period) and not shorter:
                found.append((i, size, period))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=30))
def test_longest_lyndon_words(symbols):
    def longest(i):
        return next((j - i for j in range(i + 1, len(symbols)) if symbols[j:] < symbols[i:]), len(symbols) - i)

    got = repetition.lyndon_lengths([0, *symbols, 0])[1:-1]
    assert got == [longest(i) for i in range(len(symbols))]


@settings(max_examples=600, deadline=None)
@given(TEXTS)
def test_finds_every_run(texts):
    words = np.array([w for t in texts for w in t], dtype=np.uint64)
    bounds = np.cumsum([0] + [len(t) for t in texts])
    assert repetition.find_runs(words, bounds) == [plain_runs(t) for t in texts]


def test_column_on_odd_rows(spark):
    texts = [None, "", " \n ", "a a a a a", "a a a a a a", "x y  x\ny x y x y z", "ha " * 50_000, "b c d " * 4 + "b",
             "one two three four five six"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts * 2)], "doc_id long, text string, repetition int")
    got = repetition.mark_runs(docs).orderBy("doc_id").collect()
    for text, row in zip(texts * 2, got):
        words = (text or "").split()
        runs = [tuple(r) for r in row["repetition"]["runs"]]
        assert runs == ([(0, 50_000, 1)] if len(words) == 50_000 else plain_runs(words))
        dropped = {i for start, size, period in runs for i in range(start + period, start + size)}
        assert row["repetition"]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repetition.mark_runs(docs.limit(0)).collect() == []
