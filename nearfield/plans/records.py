"""Batch jobs over the captured position topic (no site table involved)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearfield.operators import audit, erasure, history
from nearfield.plans.tables import (
    RECORD_FIELDS_SQL,
    TRIM_SQL,
    VALID_PINGS_SQL,
    degrees_sql,
    haversine_sql,
    number_sql,
    pings,
    records,
    table,
)
from nearfield.session import work_path
from nearfield.sources import messages


def decode_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pings, each record once: ``partition, offset, ts, user_id, lat, lng``."""
    return pings(spark, tables_dir)


def coerce_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable record with its coordinate text and parsed values."""
    return messages.coerce_coordinates(records(spark, tables_dir))


def ping_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records counted by their first problem."""
    return messages.ping_validation_report(records(spark, tables_dir))


def ping_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records whose producer key differs from the payload's user id."""
    return messages.ping_key_mismatch(records(spark, tables_dir))


def late_ping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records more than 10 s behind the latest earlier event time of their
    bus partition."""
    return history.late_records(records(spark, tables_dir), delay_seconds=10.0)


def pings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user volume and active period: ``user_id, pings, first_ts,
    last_ts, share``."""
    return history.user_activity(pings(spark, tables_dir))


def user_last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest valid position by event time."""
    return history.latest_ping_per_user(pings(spark, tables_dir, distinct=False)).select(
        "user_id", "ts", "partition", "offset", "lat", "lng")


def impossible_travel(spark: SparkSession, tables_dir: str, max_kmh: float = 1000.0) -> DataFrame:
    """Pings that their user can't have reached in time from the ping before."""
    return history.impossible_travel(pings(spark, tables_dir), max_kmh)


def user_allow_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pings of the users listed in ``expectations`` (all pings when
    the list is empty)."""
    return audit.allow_users(pings(spark, tables_dir), table(spark, tables_dir, "expectations"))


def ping_message_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the topic capture into a ping table and a quarantine.

    Writes Parquet folders ``pings`` and ``quarantine`` under ``out_dir``
    (by default a new folder under the session's checkpoint folder),
    overwriting them so a rerun leaves both unchanged, and returns the
    written ping table.
    """
    out_dir = out_dir or work_path(spark, "ping_message_load")
    raw = records(spark, tables_dir)
    messages.decode_pings(raw).write.mode("overwrite").parquet(f"{out_dir}/pings")
    messages.quarantined_records(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/pings")


def erase_users(spark: SparkSession, tables_dir: str, users: DataFrame | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Erase ``users`` (those of the ``expectations`` table by default) and report what named them.

    Writes the records that remain and the lines of the user files, with erased ones left empty,
    as ``ping_records.parquet`` and ``ping_csv_lines.parquet`` under ``out_dir``, which must be a new folder.
    """
    out_dir = out_dir or work_path(spark, "erased")
    captured, lines = records(spark, tables_dir), table(spark, tables_dir, "ping_csv_lines")
    asked = erasure.asked_users(table(spark, tables_dir, "expectations") if users is None else users)
    erasure.remaining_records(captured, asked).write.parquet(f"{out_dir}/ping_records.parquet")
    erasure.blanked_lines(lines, asked).write.parquet(f"{out_dir}/ping_csv_lines.parquet")
    return erasure.erasure_report(captured, lines, asked)


# Reference SQL (DuckDB) for the jobs above.
DECODE_PINGS_SQL = VALID_PINGS_SQL

PING_MESSAGE_LOAD_SQL = VALID_PINGS_SQL

COERCE_COORDINATES_SQL = f"""
SELECT "partition", "offset", f[1] AS user_id, f[2] AS lat_text, f[3] AS lng_text,
       {degrees_sql('f[2]', 90.0)} AS lat, {degrees_sql('f[3]', 180.0)} AS lng
FROM ({RECORD_FIELDS_SQL}) r WHERE text IS NOT NULL
"""

_REASON_SQL = f"""
CASE WHEN value IS NULL THEN 'null_value'
     WHEN text IS NULL THEN 'not_utf8'
     WHEN len(f) < 3 THEN 'too_few_fields'
     WHEN lower(trim(f[2], {TRIM_SQL})) IN ('lat', 'latitude', 'geoip_latitude') THEN 'header'
     WHEN f[1] = '' THEN 'empty_id'
     WHEN {number_sql('f[2]')} IS NULL OR {number_sql('f[3]')} IS NULL THEN 'bad_number'
     WHEN NOT (abs({number_sql('f[2]')}) <= 90 AND abs({number_sql('f[3]')}) <= 180) THEN 'out_of_range'
     ELSE 'ok' END
"""

PING_VALIDATION_REPORT_SQL = f"""
SELECT reason, count(*) AS records,
       count(DISTINCT CASE WHEN reason NOT IN ('null_value', 'not_utf8', 'too_few_fields')
                            AND f[1] <> '' THEN f[1] END) AS users
FROM (SELECT *, {_REASON_SQL} AS reason FROM ({RECORD_FIELDS_SQL}) r) GROUP BY reason
"""

PING_KEY_MISMATCH_SQL = f"""
SELECT p."partition", p."offset", CAST(r.key AS VARCHAR) AS key_text, p.user_id
FROM ({VALID_PINGS_SQL}) p
JOIN (SELECT DISTINCT "partition", "offset", key FROM ping_records) r
  ON p."partition" = r."partition" AND p."offset" = r."offset"
WHERE r.key IS NOT NULL AND CAST(r.key AS VARCHAR) <> p.user_id
"""

LATE_PING_REPORT_SQL = """
SELECT "partition", "offset", "timestamp",
       (epoch_us(prev) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM ping_records)
) WHERE (epoch_us(prev) - epoch_us("timestamp")) / 1e6 > 10
"""

PINGS_PER_USER_SQL = f"""
SELECT user_id, count(*) AS pings, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) / sum(count(*)) OVER () AS share
FROM ({VALID_PINGS_SQL}) GROUP BY user_id
"""

USER_LAST_POSITION_SQL = f"""
SELECT user_id, ts, "partition", "offset", lat, lng FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({VALID_PINGS_SQL})) WHERE rn = 1
"""

USER_ALLOW_LIST_SQL = f"""
SELECT * FROM ({VALID_PINGS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM expectations)
   OR p.user_id IN (SELECT user_id FROM expectations)
"""

IMPOSSIBLE_TRAVEL_SQL = f"""
SELECT *, CASE WHEN seconds > 0 THEN distance_km * 3600 / seconds END AS speed_kmh FROM (
  SELECT user_id, ts, "partition", "offset", p."partition" AS previous_partition, p."offset" AS previous_offset,
         {haversine_sql('p.lat', 'p.lng', 'lat', 'lng')} AS distance_km,
         (epoch_us(ts) - epoch_us(p.ts)) / 1e6 AS seconds
  FROM (SELECT *, lag({{'ts': ts, 'partition': "partition", 'offset': "offset", 'lat': lat, 'lng': lng}}) OVER (
          PARTITION BY user_id ORDER BY ts, "partition", "offset") AS p
        FROM ({VALID_PINGS_SQL})) WHERE p IS NOT NULL)
WHERE distance_km >= 0.001 AND distance_km > 1000 * seconds / 3600
"""

# Ids as hexadecimal text, so that payloads which are no UTF-8 can be compared too.
ERASE_USERS_SQL = r"""
WITH asked AS (SELECT DISTINCT user_id, hex(encode(user_id)) AS id FROM expectations WHERE user_id <> ''),
r AS (SELECT DISTINCT topic, "partition", "offset", hex(key) AS k,
             regexp_extract(hex(value), '^(([013-9A-F].|2[0-9ABD-F])*)', 1) AS v FROM ping_records),
l AS (SELECT regexp_replace(string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ',')[1],
                            '^"(.*)"$', '\1') AS user_id FROM ping_csv_lines)
SELECT user_id, (SELECT count(*) FROM r WHERE k = id OR v = id) AS records,
       (SELECT count(*) FROM l WHERE l.user_id = asked.user_id) AS lines FROM asked
"""
