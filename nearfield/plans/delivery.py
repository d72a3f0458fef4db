"""Publishing the batch matches as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearfield.operators import reports
from nearfield.plans.matching import nearest_site
from nearfield.plans.reports import ENCODE_MATCHES_SQL
from nearfield.session import work_path
from nearfield.streaming.sinks import MessageSink, read_published


def message_sink(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the encoded matches as batch 0 to an offline message folder
    (twice, to show that rewriting a batch replaces it) and read them back:
    ``batch_id, value``."""
    folder = folder or work_path(spark, "messages")
    sink = MessageSink(folder=folder)
    messages = reports.encode_matches(nearest_site(spark, tables_dir))
    for _ in range(2):
        sink.publish(messages, 0)
    return read_published(spark, folder)


# Reference SQL (DuckDB): the messages of batch 0.
MESSAGE_SINK_SQL = f"SELECT CAST(0 AS BIGINT) AS batch_id, value FROM ({ENCODE_MATCHES_SQL})"
