from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from nearfield.llm import source_terms

COLUMNS = "doc_id long, text string, lang string, source string, term string"


def plain_divergence(rows, least, top):
    """The same result by dictionaries."""
    docs, uses = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = "".join(c if not c.isascii() or c.isalpha() else " " for c in low).split(" ")
        words = [w for w in words if w]
        docs[lang or ""].update(set(words))
        uses[lang or "", source or ""].update(words)
    out = set()
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= least]
        sources = sorted(s for name, s in uses if name == lang)

        def shares(count):
            total = sum(count[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 5) // total for w in kept}

        each = {s: shares(uses[lang, s]) for s in sources}
        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(each[s][w] - each[o][w]) for w in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[w] - each[s][w], w.encode()) for w in kept if uses[lang, s][w] and each[s][w] > whole[w]]
            for part, some in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(some, 1)}
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("abcé"), min_size=1, max_size=30), max_size=40), st.randoms())
def test_runs_are_equal_words_in_order(words, random):
    words += random.choices(words, k=20) if words else []
    coded = [w.encode() for w in words]
    ends = np.cumsum([len(c) for c in coded], dtype=np.int64)
    data = np.frombuffer(b"".join(coded), dtype=np.uint8)
    run = source_terms.equal_words(data, ends - np.array([len(c) for c in coded], dtype=np.int64), ends)
    names = sorted(set(coded))
    assert run.tolist() == [names.index(c) for c in coded]


def test_equals_plain_counting_on_odd_rows(spark):
    texts = ["the cat, the CAT", "the dog\0the été ÉTÉ", "", None, "123 ...", "cat " * 500, "x" * 5000 + " dog cat",
             "averylongword averylongwords averylongwords the"]
    rows = [(lang, source, texts[(i + j) % len(texts)]) for i, lang in enumerate(["en", "fr", None, ""])
            for j, source in enumerate(["a", "b", None, "é", "a", "b", "c"] * 3)]
    docs = spark.createDataFrame([(i, t, lang, s, "clash") for i, (lang, s, t) in enumerate(rows)], COLUMNS)
    for least in (1, 4, 1000):
        found = source_terms.source_divergence(docs.repartition(3), least_docs=least, top=3).collect()
        assert len(found) == len(set(map(tuple, found)))
        assert set(map(tuple, found)) == plain_divergence(rows, least, 3)


def test_empty_table(spark):
    assert source_terms.source_divergence(spark.createDataFrame([], COLUMNS)).collect() == []


def test_counts_by_group():
    texts = pa.array(["b a b", "a", "b", None])
    terms, group, docs, uses = source_terms.count_terms(texts, np.array([0, 0, 1, 1]))
    assert list(zip(terms.to_pylist(), group.tolist(), docs.tolist(), uses.tolist())) == [
        ("a", 0, 2, 2), ("b", 0, 1, 2), ("b", 1, 1, 1)]
