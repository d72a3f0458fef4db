"""Erasing people on request from the captured position topic and the user files.

Ids are compared byte for byte.  What remains is found by anti joins, which copy the ids to every task as
long as Spark knows them to be few, and split the records of a busy user otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.sources.messages import RECORD_KEY
from nearfield.sources.user_files import first_field


def _named_by_record() -> list[Column]:
    """The ids that a record's key and payload give, whether or not the rest of it can be read."""
    return [F.col("key").cast("string"), F.substring_index(F.col("value").cast("string"), ",", 1)]


def asked_users(users: DataFrame) -> DataFrame:
    """Each ``user_id`` to erase once; a null or empty one names nobody."""
    return users.where("user_id != ''").select("user_id").distinct()


def remaining_records(records: DataFrame, users: DataFrame) -> DataFrame:
    """Records that name none of ``users`` by their key or payload, unchanged."""
    gone = users.select(F.col("user_id").alias("_gone"))
    for named in _named_by_record():
        records = records.join(gone, named == F.col("_gone"), "left_anti")
    return records


def blanked_lines(lines: DataFrame, users: DataFrame) -> DataFrame:
    """All lines in their places; those that name one of ``users`` are empty, so that no other
    line of a file becomes its header."""
    gone = users.select(F.col("user_id").alias("_gone"))
    line = F.when(F.col("_gone").isNull(), F.col("line")).otherwise("")
    return lines.join(gone, first_field("line") == F.col("_gone"), "left").withColumn("line", line).drop("_gone")


def erasure_report(records: DataFrame, lines: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, records, lines`` that name each of ``users``; copies of a record count once,
    and one that names two users counts for both."""
    named = records.select(*RECORD_KEY, F.explode(F.array_distinct(F.array(*_named_by_record()))).alias("user_id"))
    per_record = named.join(users, "user_id", "left_semi").distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("records"))
    per_line = lines.select(first_field("line").alias("user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"))
    return users.join(per_record, "user_id", "left").join(per_line, "user_id", "left").select(
        "user_id", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("lines", F.lit(0)).alias("lines"))
