"""Starting the service from a settings file.

The file has lines ``key=value``; blank lines and lines that start with ``#`` are skipped, and white
space around keys and values is removed.  These keys are needed:

* ``file.path.airport``: the airport CSV;
* ``kafka.brokers``: ``host:port`` of the brokers, or a folder (anything with a ``/``) that has a
  sub-folder for each topic: Parquet files of records to read, text to write;
* ``topic.name.user`` and ``topic.name.result``: where positions come from and matches go.

These may be given:

* ``checkpoint.path``: where progress is kept; starting again on the same path goes on from there.
  By default it follows from the topics, under ``spark.checkpoint.dir``;
* ``trigger.interval``: time between micro-batches, ``1 second`` by default, or ``once`` to
  read all that is waiting and end;
* ``state.partitions``: partitions of the stream's state, fixed at the first start.

Other keys are left alone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from nearfield.session import CHECKPOINT_CONF
from nearfield.streaming.service import Service, ServiceSettings, start_service
from nearfield.streaming.sinks import MessageSink
from nearfield.streaming.sources import TopicSettings

REQUIRED = ("file.path.airport", "kafka.brokers", "topic.name.user", "topic.name.result")


def read_settings(path: str) -> dict[str, str]:
    """The file's values by key.  A required one that is missing or blank is an error that names it."""
    with open(path, encoding="utf-8") as lines:
        pairs = [line.partition("=") for line in map(str.strip, lines) if line and not line.startswith("#")]
    values = {key.strip(): value.strip() for key, _, value in pairs}
    missing = [key for key in REQUIRED if not values.get(key)]
    if missing:
        raise ValueError(f"{path} has no value for {', '.join(missing)}")
    return values


def service_settings(spark: SparkSession, values: dict[str, str]) -> ServiceSettings:
    """What :func:`~nearfield.streaming.service.start_service` takes, from the values of a settings file."""
    brokers, user, result = (values[key] for key in REQUIRED[1:])
    checkpoint = values.get("checkpoint.path")
    if not checkpoint:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
        if not root:
            raise ValueError(f"set checkpoint.path, or {CHECKPOINT_CONF} for the session")
        checkpoint = f"{root.rstrip('/')}/services/{user}-{result}"
    interval = values.get("trigger.interval") or "1 second"
    folder = brokers.rstrip("/") if "/" in brokers else None
    return ServiceSettings(
        site_file=values["file.path.airport"],
        source=TopicSettings(topic=user, replay_dir=f"{folder}/{user}") if folder else TopicSettings(user, brokers),
        sink=MessageSink(folder=f"{folder}/{result}") if folder else MessageSink(result, brokers),
        checkpoint=checkpoint,
        trigger={"availableNow": True} if interval == "once" else {"processingTime": interval},
        state_partitions=int(values["state.partitions"]) if values.get("state.partitions") else None,
    )


def launch(spark: SparkSession, path: str) -> Service:
    """Start the service that a settings file describes."""
    return start_service(spark, service_settings(spark, read_settings(path)))
