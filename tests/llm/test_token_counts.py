import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from nearfield.llm import token_counts
from sentencepiece import SentencePieceProcessor

MODEL = token_counts.read_model()
LIBRARY = SentencePieceProcessor(model_proto=MODEL)
COUNTER = token_counts.TokenCounter(MODEL)
ODD = [None, "", " ", "\n", "  two  spaces ", "tab\there\n\n", "<s> </s> <unk> <0x41>", "a▁b ▁▁", "\0 龘𠀀龘", "x" * 30_000,
       "ab" * 9_000, "naïve ﬁ Ⅳ é", "1234567890", "  　 ", "the the the"]


def expected(text):
    return len(LIBRARY.encode(text)) if text else 0


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\tetaonisr▁.,<>"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_counts_like_the_library(text):
    assert COUNTER.count(text) == expected(text)


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    counter = token_counts.TokenCounter(MODEL)
    text = "one two three four five one two three four five six seven one"
    assert counter.count(text) == expected(text)
    assert len(counter) <= 3


def test_column_on_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(ODD + ODD)], "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(docs, MODEL)
    assert got.columns == docs.columns
    assert [r["n_tokens"] for r in got.orderBy("doc_id").collect()] == [expected(t) for t in ODD + ODD]
    assert token_counts.count_tokens(docs.limit(0), MODEL).collect() == []


def test_other_kinds_of_model_are_refused():
    with pytest.raises(Exception):
        token_counts.TokenCounter(b"not a model")
