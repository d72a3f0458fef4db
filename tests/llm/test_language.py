"""Language identification: held-out accuracy and odd rows."""

from nearfield.llm import language
from odd_rows import ODD_TEXTS, documents


def test_odd_texts(spark):
    model = language.learn_languages(documents(spark, ODD_TEXTS, "vector"))
    assert list(model) == ["en"]
    rows = language.predict_languages(documents(spark, ODD_TEXTS, "language"), model).orderBy("doc_id").collect()
    for row in rows:
        has_letter = any(c.isalpha() for c in row["text"] or "")
        assert row["language"]["lang"] == ("en" if has_letter else "und")


def test_nothing_learnt(spark):
    model = language.learn_languages(documents(spark, []))
    assert model == {}
    assert language.predict_languages(documents(spark, ["some text"]), model).first()["language"]["lang"] == "und"
