"""Batch jobs built on matches: reports, audits, range searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators import audit, grid, history, nearest, reports, visits
from nearfield.operators.matches import current_matches, merge_current_matches
from nearfield.plans.tables import ALL_PAIRS_SQL, VALID_PINGS_SQL, number_sql, pings, sites, table
from nearfield.session import work_path


def _per_ping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ping matches keeping every ping column (with ``ts``) and the
    airport's ``ident``."""
    return nearest.nearest_site_per_ping(pings(spark, tables_dir), sites(spark, tables_dir))


def _per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest.nearest_site_per_user(pings(spark, tables_dir, distinct=False),
                                         sites(spark, tables_dir), ties="all")


def users_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose nearest airport each site is, and their mean distance."""
    return reports.users_per_site(_per_user(spark, tables_dir))


def approx_users_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per matched site from mergeable sketches."""
    return reports.approx_users_per_site(_per_user(spark, tables_dir))


def encode_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output message text ``user_id,site_id`` for every match."""
    return reports.encode_matches(_per_user(spark, tables_dir))


def hourly_site_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pings and distinct users per clock hour and site."""
    return reports.hourly_site_demand(_per_ping(spark, tables_dir))


def nearest_distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings and users per band of nearest distance."""
    return reports.distance_histogram(_per_ping(spark, tables_dir))


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of nearest distance."""
    return reports.distance_quantiles(_per_ping(spark, tables_dir))


def user_home_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's home airport: the one nearest to most of the user's pings
    (smallest site id on a tie), with that ping count and its share of the
    user's pings."""
    return reports.home_sites(_per_ping(spark, tables_dir))


def site_coverage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far pings are from their nearest airport, per country of that
    airport: ping and user counts with the median and 90th percentile
    distance, to show where airport coverage is thin."""
    return reports.coverage_by_country(_per_ping(spark, tables_dir),
                                       table(spark, tables_dir, "airports"))


def nearest_site_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings whose nearest airport differs from the user's previous ping's."""
    return history.site_switches(_per_ping(spark, tables_dir))


def airport_visits(spark: SparkSession, tables_dir: str, radius_km: float = 5.0,
                   pause_minutes: float = 30.0) -> DataFrame:
    """Who was at which airport, from when to when."""
    return visits.airport_visits(_per_ping(spark, tables_dir), radius_km, pause_minutes * 60)


def pings_beyond_radius(spark: SparkSession, tables_dir: str, radius_km: float = 500.0) -> DataFrame:
    """Pings whose nearest airport is farther than ``radius_km``; every ping
    with a null distance when there is no valid site."""
    ps = pings(spark, tables_dir)
    ss = sites(spark, tables_dir)
    cols = ["partition", "offset", "user_id", "lat", "lng"]
    if ss.isEmpty():
        return ps.select(*cols, F.lit(None).cast("double").alias("distance_km"))
    return nearest.nearest_site_per_ping(ps, ss).where(
        F.col("distance_km") > F.lit(radius_km)).select(*cols, "distance_km")


def sites_within_radius(spark: SparkSession, tables_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Every ping and airport pair at most ``radius_km`` apart."""
    return nearest.sites_within_radius(pings(spark, tables_dir), sites(spark, tables_dir), radius_km).select(
        "partition", "offset", "user_id", "ident", "site_id", "distance_km")


def nearest_site_expanding_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest airport per ping, found in rounds of radius 50 * 4^k km
    without copying the airport table to every worker."""
    ps = pings(spark, tables_dir).select("partition", "offset", "user_id", "lat", "lng")
    found = grid.nearest_in_rounds(ps, sites(spark, tables_dir), keys=["partition", "offset"], ties="first")
    return found.select(
        "partition", "offset", "user_id", "site_id", "distance_km", "round")


def expected_distance_check(spark: SparkSession, tables_dir: str, tolerance_km: float = 1e-9) -> DataFrame:
    """Each listed user's nearest distance against the analysts' value."""
    expectations = table(spark, tables_dir, "expectations")
    listed = audit.allow_users(pings(spark, tables_dir, distinct=False), expectations)
    actual = nearest.min_distance_per_user(listed, sites(spark, tables_dir))
    return audit.expected_distance_check(actual, expectations, tolerance_km)


def nearest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match table audited for the users named in ``expectations``."""
    claims = _per_user(spark, tables_dir)
    return audit.audit_matches(claims, pings(spark, tables_dir, distinct=False),
                               sites(spark, tables_dir), table(spark, tables_dir, "expectations"))


def windowed_nearest(spark: SparkSession, tables_dir: str, window_seconds: int = 10) -> DataFrame:
    """Nearest airports per user and tumbling event-time window, all ties."""
    ps = pings(spark, tables_dir).withColumn(
        "window_start",
        F.timestamp_micros(F.floor(F.unix_micros("ts") / (window_seconds * 1_000_000)) * (window_seconds * 1_000_000)))
    counts = ps.groupBy("window_start", "user_id").agg(F.count(F.lit(1)).alias("pings"))
    per_window = nearest.nearest_site_per_user(
        ps.withColumn("user_id", F.struct("window_start", "user_id")), sites(spark, tables_dir), ties="all")
    per_window = per_window.select(F.col("user_id.window_start").alias("window_start"),
                                   F.col("user_id.user_id").alias("user_id"), "site_id", "distance_km")
    return per_window.join(counts, ["window_start", "user_id"]).select(
        "window_start", "user_id", "site_id", "distance_km", "pings")


def current_match_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's current nearest airport, merged into a stored table.

    The whole capture is merged as one batch and then delivered again; the
    merge keeps the greater ``(ts, partition, offset)``, so the stored table
    is the same for any batching or redelivery.
    """
    out_dir = out_dir or work_path(spark, "current_matches")
    ss = sites(spark, tables_dir)
    incoming = current_matches(pings(spark, tables_dir, distinct=False), ss)
    stored = None
    for version in range(2):
        merged = merge_current_matches(stored, incoming)
        merged.write.mode("overwrite").parquet(f"{out_dir}/v{version}")
        stored = spark.read.parquet(f"{out_dir}/v{version}")
    return stored


# Reference SQL (DuckDB) for the jobs above.
_PER_PING_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", "offset"
                               ORDER BY distance_km, site_id) AS rn
  FROM ({ALL_PAIRS_SQL})) WHERE rn = 1
"""

_PER_USER_SQL = f"""
WITH pairs AS ({ALL_PAIRS_SQL}),
m AS (SELECT user_id, min(distance_km) AS d FROM pairs GROUP BY user_id)
SELECT DISTINCT pairs.user_id, pairs.site_id, m.d AS distance_km
FROM pairs JOIN m ON pairs.user_id = m.user_id AND pairs.distance_km = m.d
"""

USERS_PER_SITE_SQL = f"""
SELECT site_id, count(DISTINCT user_id) AS users, avg(distance_km) AS mean_km
FROM ({_PER_USER_SQL}) GROUP BY site_id
"""

ENCODE_MATCHES_SQL = f"SELECT user_id || ',' || site_id AS value FROM ({_PER_USER_SQL})"

HOURLY_SITE_DEMAND_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, site_id, count(*) AS pings,
       count(DISTINCT user_id) AS users
FROM ({_PER_PING_SQL}) GROUP BY ALL
"""

NEAREST_DISTANCE_HISTOGRAM_SQL = f"""
WITH e AS (SELECT unnest([0.0, 1.0, 5.0, 10.0, 25.0, 50.0, 100.0, 250.0, 500.0, 1000.0,
                          2500.0, 5000.0, 10000.0]) AS edge),
b AS (SELECT p.user_id, (SELECT max(edge) FROM e WHERE edge <= p.distance_km) AS lower_km,
             (SELECT min(edge) FROM e WHERE edge > p.distance_km) AS upper_km
      FROM ({_PER_PING_SQL}) p)
SELECT lower_km, upper_km, count(*) AS pings, count(DISTINCT user_id) AS users
FROM b GROUP BY lower_km, upper_km
"""

NEAREST_SITE_CHANGES_SQL = f"""
SELECT user_id, ts, "partition", "offset", previous_site_id, site_id, distance_km FROM (
  SELECT *, lag(site_id) OVER (PARTITION BY user_id ORDER BY ts, "partition", "offset")
            AS previous_site_id
  FROM ({_PER_PING_SQL}))
WHERE previous_site_id IS NOT NULL AND previous_site_id <> site_id
"""

PINGS_BEYOND_RADIUS_SQL = f"""
SELECT "partition", "offset", user_id, lat, lng, distance_km
FROM ({_PER_PING_SQL}) WHERE distance_km > 500
"""

SITES_WITHIN_RADIUS_SQL = f"""
SELECT "partition", "offset", user_id, ident, site_id, distance_km
FROM ({ALL_PAIRS_SQL}) WHERE distance_km <= 50
"""

NEAREST_SITE_EXPANDING_RADIUS_SQL = f"""
SELECT "partition", "offset", user_id, site_id, distance_km,
       CAST(ceil(greatest(log(4, greatest(distance_km, 1e-300) / 50), 0)) AS INTEGER) AS round
FROM ({_PER_PING_SQL})
"""

EXPECTED_DISTANCE_CHECK_SQL = f"""
WITH act AS (SELECT user_id, min(distance_km) AS actual_km FROM ({ALL_PAIRS_SQL}) GROUP BY user_id),
ex AS (SELECT DISTINCT user_id, expected_km AS expected_text FROM expectations),
ev AS (SELECT user_id, expected_text,
              CASE WHEN isfinite(v) AND v >= 0 THEN v END AS expected_km
       FROM (SELECT *, {number_sql('expected_text')} AS v FROM ex))
SELECT ev.user_id, expected_text, expected_km, actual_km, actual_km - expected_km AS delta_km,
       coalesce(abs(actual_km - expected_km) <= 1e-9, false) AS ok
FROM ev LEFT JOIN act USING (user_id)
"""

USER_HOME_SITE_SQL = f"""
SELECT user_id, site_id, pings, pings / total AS share FROM (
  SELECT user_id, site_id, pings, sum(pings) OVER (PARTITION BY user_id) AS total,
         row_number() OVER (PARTITION BY user_id ORDER BY pings DESC, site_id) AS rn
  FROM (SELECT user_id, site_id, count(*) AS pings FROM ({_PER_PING_SQL}) GROUP BY ALL))
WHERE rn = 1
"""

NEAREST_AUDIT_SQL = f"""
SELECT user_id, site_id AS claimed_site_id, site_id AS expected_site_id, true AS ok
FROM ({_PER_USER_SQL}) WHERE user_id IN (SELECT user_id FROM expectations)
"""

WINDOWED_NEAREST_SQL = f"""
WITH w AS (SELECT *, make_timestamp(CAST(floor(epoch_us(ts) / 10000000) * 10000000 AS BIGINT))
                     AS window_start
           FROM ({ALL_PAIRS_SQL})),
m AS (SELECT window_start, user_id, min(distance_km) AS d FROM w GROUP BY ALL),
c AS (SELECT window_start, user_id, count(DISTINCT ("partition", "offset")) AS pings
      FROM w GROUP BY ALL)
SELECT DISTINCT w.window_start, w.user_id, w.site_id, m.d AS distance_km, c.pings
FROM w JOIN m USING (window_start, user_id) JOIN c USING (window_start, user_id)
WHERE w.distance_km = m.d
"""

CURRENT_MATCH_UPSERT_SQL = f"""
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                           ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
                 FROM ({VALID_PINGS_SQL})) WHERE rn = 1)
SELECT l.user_id, l.ts, l."partition", l."offset", l.lat, l.lng, p.site_id, p.distance_km
FROM last l JOIN ({_PER_PING_SQL}) p ON l."partition" = p."partition" AND l."offset" = p."offset"
"""

AIRPORT_VISITS_SQL = f"""
WITH near AS (
  SELECT m.user_id, m.site_id, m.distance_km, p.ts FROM ({_PER_PING_SQL}) m JOIN ({VALID_PINGS_SQL}) p
  ON p."partition" = m."partition" AND p."offset" = m."offset" WHERE m.distance_km <= 5),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS new FROM near
  WINDOW w AS (PARTITION BY user_id, site_id ORDER BY ts)),
numbered AS (
  SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY user_id, site_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, site_id, min(ts) AS arrived_at, max(ts) AS left_at, count(*) AS pings, min(distance_km) AS closest_km
FROM numbered GROUP BY user_id, site_id, visit
"""
