"""Batch matching jobs over the captured position topic and the airport table.

Each job is a function of ``(spark, tables_dir)``, where ``tables_dir``
holds ``ping_records.parquet``, ``airports.parquet`` and the other inputs,
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearfield.operators import certainty, nearest
from nearfield.plans.tables import ALL_PAIRS_SQL, DECIMAL_RE_SQL, RECORD_FIELDS_SQL, TRIM_SQL, pings, records, sites
from nearfield.sources.messages import decode_pings


def nearest_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's nearest airports over all of the user's pings, every tie
    kept: ``user_id, site_id, distance_km``.

    Copies of a record cannot change a minimum, so pings are not
    de-duplicated here, which saves a shuffle of the largest table.
    """
    return nearest.nearest_site_per_user(pings(spark, tables_dir, distinct=False),
                                         sites(spark, tables_dir), ties="all")


def nearest_site_one_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's single nearest airport (smallest site id on a tie)."""
    return nearest.nearest_site_per_user(pings(spark, tables_dir, distinct=False),
                                         sites(spark, tables_dir), ties="first")


def nearest_site_per_ping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest airport of every distinct ping: ``partition, offset, user_id,
    site_id, distance_km``."""
    return nearest.nearest_site_per_ping(pings(spark, tables_dir), sites(spark, tables_dir)).select(
        "partition", "offset", "user_id", "site_id", "distance_km"
    )


def min_distance_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest ping-to-airport distance per user: ``user_id, distance_km``."""
    return nearest.min_distance_per_user(pings(spark, tables_dir, distinct=False),
                                         sites(spark, tables_dir))


def rows_at_minimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping and airport pairs at their user's minimum distance."""
    return nearest.rows_at_minimum(pings(spark, tables_dir), sites(spark, tables_dir))


def match_certainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ping's nearest airport, and whether the ping's reported accuracy leaves room for another."""
    return certainty.match_certainty(decode_pings(records(spark, tables_dir), accuracy=True), sites(spark, tables_dir))


# Reference SQL (DuckDB, brute force over all pairs) for the jobs above.
NEAREST_SITE_SQL = f"""
WITH pairs AS ({ALL_PAIRS_SQL}),
m AS (SELECT user_id, min(distance_km) AS d FROM pairs GROUP BY user_id)
SELECT DISTINCT pairs.user_id, pairs.site_id, m.d AS distance_km
FROM pairs JOIN m ON pairs.user_id = m.user_id AND pairs.distance_km = m.d
"""

NEAREST_SITE_ONE_PER_USER_SQL = f"""
SELECT user_id, min(site_id) AS site_id, min(distance_km) AS distance_km
FROM ({NEAREST_SITE_SQL}) GROUP BY user_id
"""

NEAREST_SITE_PER_PING_SQL = f"""
WITH pairs AS ({ALL_PAIRS_SQL})
SELECT "partition", "offset", user_id, site_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", "offset"
                               ORDER BY distance_km, site_id) AS rn
  FROM pairs) WHERE rn = 1
"""

MIN_DISTANCE_PER_USER_SQL = f"""
SELECT user_id, min(distance_km) AS distance_km FROM ({ALL_PAIRS_SQL}) GROUP BY user_id
"""

ROWS_AT_MINIMUM_SQL = f"""
WITH pairs AS ({ALL_PAIRS_SQL}),
m AS (SELECT user_id, min(distance_km) AS d FROM pairs GROUP BY user_id)
SELECT pairs."partition", pairs."offset", pairs.user_id, pairs.ident, pairs.site_id, pairs.distance_km
FROM pairs JOIN m ON pairs.user_id = m.user_id AND pairs.distance_km = m.d
"""

MATCH_CERTAINTY_SQL = f"""
WITH pairs AS ({ALL_PAIRS_SQL}),
best AS ({NEAREST_SITE_PER_PING_SQL}),
other AS (
  SELECT b."partition", b."offset", min(p.distance_km) AS next_km FROM best b JOIN pairs p
  ON p."partition" = b."partition" AND p."offset" = b."offset" AND p.site_id <> b.site_id GROUP BY ALL),
said AS (
  SELECT "partition", "offset", trim(f[4], {TRIM_SQL}) AS t FROM ({RECORD_FIELDS_SQL}) r),
metres AS (
  SELECT "partition", "offset", TRY_CAST(substr(t, 5) AS DOUBLE) AS m FROM said
  WHERE t LIKE 'acc=%' AND regexp_full_match(substr(t, 5), {DECIMAL_RE_SQL}))
SELECT b."partition", b."offset", b.user_id, m.m AS accuracy_m, b.site_id, b.distance_km, o.next_km,
       CASE WHEN m.m IS NOT NULL THEN o.next_km IS NULL OR o.next_km - b.distance_km > 2 * m.m / 1000 END AS certain
FROM best b LEFT JOIN other o ON o."partition" = b."partition" AND o."offset" = b."offset"
LEFT JOIN metres m ON m."partition" = b."partition" AND m."offset" = b."offset" AND m.m >= 0 AND isfinite(m.m)
"""
