"""Cleaning a corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
:func:`run` writes as Parquet and reads again as the next stage's ``docs``.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.llm import byte_pairs, contamination, language, passages, similar_sets
from nearfield.llm.storage import written
from nearfield.plans.tables import table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text has no language: no text, or no letter in it.

    ``lang`` is filled with the language found where it is null.  It stays null
    if no document names a language that could be learnt.
    """
    languages = language.learn_languages(docs.where(F.col("lang") != language.UNDETERMINED))
    if not languages:
        return docs.where(language.has_letter(F.col("text")))
    found = language.predict_languages(docs, languages, to="_found")
    return found.where(F.col("_found.lang") != language.UNDETERMINED).withColumn(
        "lang", F.coalesce("lang", "_found.lang")).drop("_found")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row, that of the smallest id, of each group of near duplicates.

    Rows are told apart by id and text together.  So texts that share an id are
    judged each on its own, and of rows with the same id and text one stays.
    A row without id stays only if no row of its group has an id.
    """
    row = {"_absent": F.col("doc_id").isNull(), "_id": F.coalesce("doc_id", F.lit(0)), "_text": F.xxhash64("text")}
    named = docs.select("text", F.struct(*[c.alias(name) for name, c in row.items()]).alias("doc_id"))
    kept = similar_sets.similar_documents(named).where("doc_id = component_id").select("doc_id.*")
    return docs.withColumns(row).join(kept, list(row), "left_semi").dropDuplicates(list(row)).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that occur earlier, and documents of which nothing is left.

    Null and empty texts have no passages and stay as they are.
    """
    cut = passages.remove_repeats(docs).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return _with_length(cut.select(docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which one word in twenty or more lies in benchmark text.

    Null and empty texts have no words and stay.
    """
    found = contamination.find_items(docs, table(spark, tables_dir, "benchmark"), to="_found")
    return found.where(~contamination.contaminated(F.col("_found"))).drop("_found")


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, which decode to its exact text; a null or empty text has none."""
    ranks = byte_pairs.read_ranks()
    coded = byte_pairs.encode_and_decode(docs, ranks)
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        "token_ids", whole.alias("decodes"))


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark contamination", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to the shared folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
