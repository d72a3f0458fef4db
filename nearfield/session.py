"""Session settings and shared working folders.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``; it must be shared storage that
every executor and the driver can reach.  Only when that setting is absent
in a local run is a private temporary folder chosen, once per session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "nearfield") -> SparkSession:
    """A local session with the settings the library assumes.

    UTC session time, adaptive execution with skew-join splitting, Arrow
    transfer for the vectorised kernels, ANSI mode left on, and no web UI.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, making sure DataFrame checkpoints use it.

    Reads ``spark.checkpoint.dir`` from the session's configuration.  When
    it is unset in a local run, a fresh temporary folder becomes the
    context's checkpoint folder, and later calls return that folder.  On a
    cluster, where executors can't see such a folder, that is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not sc.getCheckpointDir():
        if not root and not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="nearfield-ckpt-"))
    return (root or sc.getCheckpointDir()).rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/nearfield-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def held(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The same rows from a Parquet table in the shared folder, which goes when the block
    ends.  What is read from it must have been computed by then."""
    spark, path = df.sparkSession, work_path(df.sparkSession, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def spread(df, spark: SparkSession | None = None):
    """Round-robin a DataFrame that arrives in a small fraction of the
    cluster's cores (at most a quarter; for example one large Parquet row
    group), so the CPU-heavy steps after it run in parallel.  Inputs that
    already keep a good share of the cores busy are returned unchanged, so
    large inputs are never reshuffled just to gain parallelism."""
    if df.isStreaming:
        return df
    spark = spark or df.sparkSession
    try:
        want = spark.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) leave the input as is.
        return df
    return df.repartition(want) if have * 4 <= want else df
