"""Intermediate tables in the cluster's shared folder, and the size of what goes to Python.

A table that is written out survives lost executors and cuts the lineage of
what follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from nearfield.session import work_path

#: Most bytes of one Arrow batch, as far as whole rows allow.
BATCH_BYTES = 8 << 20
_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes that a task gathers before it writes them out as a Parquet row group.
ROW_GROUP_BYTES = 16 << 20


def small_batches(spark: SparkSession) -> None:
    """Let this session send texts to Python in batches of :data:`BATCH_BYTES` at most.

    Spark's own limits allow batches of long texts that take several times their
    size of an executor's memory, outside the heap.  Plans are made when their results are
    asked for, so the setting stays; a smaller one is left as it is.
    """
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(_BATCH_CONF)) > BATCH_BYTES:
        spark.conf.set(_BATCH_CONF, str(BATCH_BYTES))


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, from a new Parquet table in the shared folder."""
    path = work_path(df.sparkSession, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`written`, but the table goes when the block ends."""
    spark, path = df.sparkSession, work_path(df.sparkSession, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
