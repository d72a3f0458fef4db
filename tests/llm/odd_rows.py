"""Small document tables with odd rows; all texts are made up for the tests."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra=""):
    """A documents table of the given texts, or (id, text) pairs; ``extra`` adds clashing columns."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], DOCUMENTS)
    return df.selectExpr("*", *[f"'own' as {c}" for c in extra.split()])


ODD_TEXTS = [None, "", " \n\t ", "one", "One", "one two", "naïve café 中文 𝒳 words", "!!! ??? ...",
             "a b c d e f g h i j k l m n o p q r s t u v w x y z", "word " * 30_000]
