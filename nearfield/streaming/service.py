"""The nearest-airport service and its streaming variants.

``start_service`` is the service itself: it holds the validated site table
for the life of the query, and for every micro-batch of position records it
logs the batch id and input size, decodes the pings, matches each user to
the nearest sites over the user's pings in that batch (all ties), and
publishes ``user_id,site_id`` messages.  The batch is committed to the
checkpoint only after the callback returns, so output is complete before a
commit, and a redone batch overwrites its own earlier output.

The other queries are stream forms of the batch jobs:

* ``start_per_ping`` - a stateless match of every ping, appended to a
  Parquet sink (exactly once across restarts through the sink's log).
* ``start_running_nearest`` - keeps each user's best match so far in the
  state store and writes those that a batch changed.
* ``start_retry_dedup`` - drops producer retries, keeping the lowest offset
  (a streaming aggregate, so no per-key Python).
* ``start_csv_service`` - the service over a folder of user CSV drops, one
  file per micro-batch.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from nearfield.operators import nearest, reports
from nearfield.sources import airports as airport_source
from nearfield.sources import user_files
from nearfield.sources.messages import decode_pings
from nearfield.streaming.sinks import MessageSink, read_batch_table, record_progress, write_batch_table
from nearfield.streaming.sources import TopicSettings, csv_file_stream, message_stream

log = logging.getLogger("nearfield.service")

#: Most sites that a stream without micro-batch callback can search: such a stream can't run the rounds
#: that larger batch searches take.  A worker holds about 100 bytes a site.
STREAM_SITE_LIMIT = 2_000_000
#: Groups of users whose running matches are kept together.  A checkpoint is bound to this number.
USER_GROUPS = 1_024
MATCH_COLUMNS = ["user_id", "site_id", "distance_km"]
MATCH = "user_id string, site_id string, distance_km double"


@dataclass
class ServiceSettings:
    """Settings of the service.

    ``site_file`` is the airport CSV (read by its header); ``source`` names
    the position topic and brokers (or a replay folder); ``sink`` the output
    topic and brokers (or a folder).  ``checkpoint`` must be a stable path
    given by the caller so a restart resumes where the last run stopped;
    ``progress`` is where batch counts and offsets are logged (by default
    next to the checkpoint).  ``trigger`` is passed to ``DataStreamWriter.
    trigger`` (for example ``{"processingTime": "1 second"}`` or
    ``{"availableNow": True}``).  With ``refresh_sites`` the site file is
    checked before every micro-batch and re-read when it has changed, so a
    site change shows in the next batch without a restart.
    ``state_partitions`` sets the query's state partitions (see
    :func:`start_stream`).
    """

    site_file: str
    source: TopicSettings
    sink: MessageSink
    checkpoint: str
    progress: str | None = None
    trigger: dict = field(default_factory=lambda: {"processingTime": "1 second"})
    refresh_sites: bool = False
    state_partitions: int | None = None

    @property
    def progress_folder(self) -> str:
        return self.progress or self.checkpoint.rstrip("/") + "-progress"


def prepare_sites(sites: DataFrame) -> nearest.BroadcastSites | DataFrame:
    """Sites for many micro-batches: broadcast once, or cached where there are too many."""
    return nearest.BroadcastSites(sites) if nearest.choose_strategy(sites) == "broadcast" else sites.persist()


def release_sites(sites: nearest.BroadcastSites | DataFrame) -> None:
    if isinstance(sites, nearest.BroadcastSites):
        sites.release()
    else:
        sites.unpersist()


class SiteTable:
    """The site table of a running service: read once, validated, and
    broadcast once for every micro-batch; re-read on demand."""

    def __init__(self, spark: SparkSession, site_file: str):
        self.spark, self.site_file = spark, site_file
        self.stamp = site_file_stamp(spark, site_file)
        self.table = prepare_sites(load_sites(spark, site_file))

    def refresh(self) -> bool:
        """Re-read the site file if it changed since it was read; True if so."""
        stamp = site_file_stamp(self.spark, self.site_file)
        if stamp == self.stamp:
            return False
        # Load first: if the new file can't be read, the old table stays in use.
        table = prepare_sites(load_sites(self.spark, self.site_file))
        self.release()
        self.stamp, self.table = stamp, table
        return True

    def release(self) -> None:
        release_sites(self.table)


class Service:
    """A running service query that releases the site table when it stops."""

    def __init__(self, query: StreamingQuery, sites: SiteTable):
        self.query = query
        self._sites = sites

    def stop(self) -> None:
        self.query.stop()
        self._sites.release()

    def wait(self) -> None:
        """Block until the query ends (an ``availableNow`` run), then release."""
        try:
            self.query.awaitTermination()
        finally:
            self._sites.release()


def start_stream(spark: SparkSession, writer, state_partitions: int | None = None) -> StreamingQuery:
    """Start a stream, optionally with its own number of state partitions.

    Stateful streams keep state in ``spark.sql.shuffle.partitions``
    partitions, fixed by the checkpoint at the first start; adaptive
    execution does not coalesce them.  Size it to the cluster (a few per
    core) rather than inheriting a batch setting.  The session's setting is
    restored once the query has started.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def load_sites(spark: SparkSession, site_file: str) -> DataFrame:
    """The validated site table from the airport CSV."""
    return airport_source.site_snapshot(airport_source.csv_header_scan(spark, site_file))


def site_file_stamp(spark: SparkSession, site_file: str) -> tuple:
    """Number of files and latest modification time under the site path
    (file contents are not read)."""
    row = spark.read.format("binaryFile").load(site_file).agg(
        F.count(F.lit(1)).alias("n"), F.max("modificationTime").alias("t")).first()
    return (row["n"], row["t"])


def match_batch(records: DataFrame, sites) -> DataFrame:
    """The per-batch rule: each user's nearest sites over the user's pings
    in this batch, all ties, as ``user_id, site_id, distance_km``.
    ``sites`` is a site DataFrame or a prepared broadcast of one.  Copies of
    a record cannot change a minimum, so the batch is not de-duplicated
    again (which saves a shuffle per micro-batch)."""
    pings = decode_pings(records, distinct=False)
    return nearest.nearest_site_per_user(pings, sites, ties="all")


def start_service(spark: SparkSession, settings: ServiceSettings) -> Service:
    """Start the service; returns a handle with ``stop`` and ``wait``."""
    sites = SiteTable(spark, settings.site_file)
    progress = settings.progress_folder

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if settings.refresh_sites and sites.refresh():
            log.info("batch_id=%s site table re-read", batch_id)
        batch = batch.persist()
        messages = reports.encode_matches(match_batch(batch, sites.table)).persist()
        try:
            settings.sink.publish(messages, batch_id)
            # Only what has been published counts as done.
            published = messages.count()
            record_progress(batch, progress, batch_id, published)
            log.info("batch_id=%s published %s messages", batch_id, published)
        finally:
            messages.unpersist()
            batch.unpersist()

    writer = (
        message_stream(spark, settings.source, settings.checkpoint).writeStream
        .foreachBatch(per_batch)
        .option("checkpointLocation", settings.checkpoint)
        .trigger(**settings.trigger)
    )
    return Service(start_stream(spark, writer, settings.state_partitions), sites)


def start_per_ping(spark: SparkSession, source: TopicSettings, sites: DataFrame,
                   out_dir: str, checkpoint: str, trigger: dict | None = None,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Append each ping's nearest site (smallest id on a tie) to a Parquet
    folder: ``partition, offset, user_id, site_id, distance_km``.

    Stateless apart from the source's replay de-duplication: results never
    depend on batch boundaries.  The site table is fixed for the run.
    """
    pings = decode_pings(message_stream(spark, source, checkpoint), distinct=False)
    matched = nearest.nearest_sites(pings, sites, ties="first", strategy="broadcast",
                                    broadcast_limit=STREAM_SITE_LIMIT).select(
        "partition", "offset", "user_id", "site_id", "distance_km")
    return start_stream(spark, matched.writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})), state_partitions)


def start_running_nearest(spark: SparkSession, source: TopicSettings, sites: DataFrame,
                          out_dir: str, checkpoint: str, trigger: dict | None = None,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Keep each user's best match over all micro-batches so far.

    The state store holds each user's least distance and the sites at it, for :data:`USER_GROUPS` groups of
    users, as a call for each user would take far longer than its work.  A batch
    writes the rows of the users for whom one of these changed, under ``out_dir``; a ping
    that is farther off than an earlier one writes nothing.  Before they are shuffled, pings are reduced
    to each user's best ones, so a heavy user never sends all of them to one task.
    :func:`running_result` reads the current matches, which are the same for any batching or order.
    """
    pings = decode_pings(message_stream(spark, source, checkpoint), distinct=False)
    tied = nearest.nearest_sites(pings.select("user_id", "lat", "lng"), sites, ties="all",
                                 strategy="broadcast", broadcast_limit=STREAM_SITE_LIMIT)
    best = tied.select(*MATCH_COLUMNS).mapInPandas(_best_of_users, MATCH)
    group = F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS))
    changed = best.withColumn("users", group).groupBy("users").applyInPandasWithState(
        _keep_best, MATCH, "user_id array<string>, site_id array<string>, distance_km array<double>", "update",
        GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_table(batch, out_dir, batch_id)

    return start_stream(spark, changed.writeStream.outputMode("update").foreachBatch(write)
                        .option("checkpointLocation", checkpoint)
                        .trigger(**(trigger or {"availableNow": True})), state_partitions)


def _closest(rows: pd.DataFrame) -> pd.DataFrame:
    """Each user's distinct matches at the least distance; of equal ones the first."""
    least = rows.groupby("user_id")["distance_km"].transform("min")
    return rows[rows["distance_km"] == least].drop_duplicates(MATCH_COLUMNS)


def _best_of_users(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield _closest(rows)


def _keep_best(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    best = pd.DataFrame(dict(zip(MATCH_COLUMNS, state.get))).assign(new=False) if state.exists else None
    for rows in batches:
        rows = rows[MATCH_COLUMNS].assign(new=True)
        best = _closest(rows if best is None else pd.concat([best, rows], ignore_index=True))
    # A user's match can only change by a new row.
    changed = best[best["user_id"].isin(best.loc[best["new"], "user_id"])]
    if len(changed):
        state.update(tuple(best[column].tolist() for column in MATCH_COLUMNS))
        yield changed[MATCH_COLUMNS]


def running_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current best-match table: for each user, the rows of the last change that
    :func:`start_running_nearest` wrote."""
    last = F.max("batch_id").over(Window.partitionBy("user_id"))
    return read_batch_table(spark, out_dir).withColumn("_last", last).where("batch_id = _last").select(*MATCH_COLUMNS)


def start_windowed_nearest(spark: SparkSession, source: TopicSettings, sites: DataFrame,
                           out_dir: str, checkpoint: str, window: str = "10 seconds",
                           delay: str = "10 seconds", trigger: dict | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Nearest sites per user and tumbling event-time window, with late pings
    dropped: ``window_start, user_id, site_id, distance_km, pings``.

    Pings are matched one by one (all ties), then aggregated under a watermark of
    ``delay``; a window is appended once the watermark has passed its end, and pings
    older than the watermark are dropped.  Windows still open when the stream ends are not
    published.  A first aggregate keeps the least distance per window, user and site,
    and a second one compares a user's sites when the window closes, so the state
    grows with the distinct sites seen, not with the pings.
    """
    pings = decode_pings(message_stream(spark, source, checkpoint), distinct=False)
    tied = nearest.nearest_sites(pings.select("ts", "user_id", "lat", "lng"), sites, ties="all",
                                 strategy="broadcast", broadcast_limit=STREAM_SITE_LIMIT)
    per_site = (
        tied.withWatermark("ts", delay)
        .groupBy(F.window("ts", window).alias("w"), "user_id", "site_id")
        .agg(F.min("distance_km").alias("distance_km"), F.count(F.when(F.col("tie_rank") == 1, 1)).alias("pings"))
    )
    per_window = per_site.groupBy("w", "user_id").agg(
        F.min("distance_km").alias("d"), F.collect_list(F.struct("distance_km", "site_id")).alias("s"),
        F.sum("pings").alias("pings"))
    rows = per_window.select(
        F.col("w.start").alias("window_start"), "user_id",
        F.explode(F.filter("s", lambda x: x["distance_km"] == F.col("d"))).alias("t"), "pings",
    ).select("window_start", "user_id", F.col("t.site_id").alias("site_id"),
             F.col("t.distance_km").alias("distance_km"), "pings")
    return start_stream(spark, rows.writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})), state_partitions)


def start_retry_dedup(spark: SparkSession, source: TopicSettings, out_dir: str, checkpoint: str,
                      trigger: dict | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Drop producer retries: a record whose partition, key, value and
    timestamp equal those of a record at a lower offset.

    A streaming aggregate keeps, per payload identity, the lowest offset seen
    so far (in the state store, on the JVM); each micro-batch writes the
    identities whose lowest offset it set or lowered as that batch's changes
    under ``out_dir``.  :func:`first_deliveries` reads the result, which is
    the same for any batching and any arrival order.
    """
    records = message_stream(spark, source, checkpoint).select("partition", "offset", "key", "value", "timestamp")
    firsts = records.groupBy("partition", "key", "value", "timestamp").agg(F.min("offset").alias("offset"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_table(batch, out_dir, batch_id)

    return start_stream(spark, firsts.writeStream.outputMode("update").foreachBatch(write)
                        .option("checkpointLocation", checkpoint)
                        .trigger(**(trigger or {"availableNow": True})), state_partitions)


def first_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The first delivery of each payload: ``partition, offset, key, value,
    timestamp`` folded from the changes written by :func:`start_retry_dedup`."""
    changes = spark.read.parquet(out_dir)
    return changes.groupBy("partition", "key", "value", "timestamp").agg(
        F.min("offset").alias("offset")).select("partition", "offset", "key", "value", "timestamp")


def start_csv_source(spark: SparkSession, files_dir: str, out_dir: str, checkpoint: str,
                     trigger: dict | None = None,
                     state_partitions: int | None = None, files_per_trigger: int = 1) -> StreamingQuery:
    """Stream a folder of user CSV files in the order of their arrival, ``files_per_trigger`` per
    micro-batch, written per batch as ``file_name, line_no, id, lat, lng`` text fields.

    A micro-batch takes a second or so however small its files are, so many small files need large ones."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_table(user_files.text_fields(user_files.number_lines(batch)), out_dir, batch_id)

    return start_stream(spark, csv_file_stream(spark, files_dir, files_per_trigger).writeStream.foreachBatch(per_batch)
                        .option("checkpointLocation", checkpoint)
                        .trigger(**(trigger or {"availableNow": True})), state_partitions)


def start_csv_service(spark: SparkSession, files_dir: str, sites: DataFrame, out_dir: str,
                      checkpoint: str, trigger: dict | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """The service over user CSV drops: one file per micro-batch, each
    user's nearest sites within that file, written per batch as
    ``file_name, user_id, site_id, distance_km``.  The site table is
    broadcast once for the whole run.

    Lines are parsed, and broadcast sites searched, by the stream's own plan: it is made once, while
    what a micro-batch's callback asks for is worked out anew for each file."""
    prepared = prepare_sites(sites)
    lines = user_files.place_lines(csv_file_stream(spark, files_dir))
    found = user_files.user_file_pings(lines).where("ok").select(
        "file_name", "line_no", F.struct("file_name", "user_id").alias("user_id"), "lat", "lng")
    in_stream = isinstance(prepared, nearest.BroadcastSites)
    if in_stream:
        found = nearest.nearest_sites(found, prepared, ties="all").select(*MATCH_COLUMNS)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if in_stream:
            matches = nearest.closest_per_user(batch.distinct())
        else:
            matches = nearest.nearest_site_per_user(batch, prepared, ties="all", keys=["file_name", "line_no"])
        write_batch_table(matches.select("user_id.*", "site_id", "distance_km"), out_dir, batch_id)

    return start_stream(spark, found.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})), state_partitions)
