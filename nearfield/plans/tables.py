"""Reading the service's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearfield.sources.airports import site_snapshot
from nearfield.session import spread
from nearfield.sources.messages import decode_pings


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ping_records``, spread over the cluster's cores when the files give
    fewer input splits than cores (a no-op for large inputs)."""
    return spread(table(spark, tables_dir, "ping_records"))


def pings(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Valid pings decoded from ``ping_records``."""
    return decode_pings(records(spark, tables_dir), distinct=distinct)


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated site table from ``airports``."""
    return site_snapshot(table(spark, tables_dir, "airports"))


# DuckDB SQL over the tables registered as views under their names; used
# as independent reference results in the tests.

# ASCII characters trimmed from number text.
TRIM_SQL = "' ' || chr(9) || chr(13) || chr(10)"
# Number syntax shared by every coordinate.
DECIMAL_RE_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def number_sql(text: str) -> str:
    """SQL for the value of decimal text, or NULL."""
    t = f"trim({text}, {TRIM_SQL})"
    return f"(CASE WHEN regexp_full_match({t}, {DECIMAL_RE_SQL}) THEN TRY_CAST({t} AS DOUBLE) END)"


def degrees_sql(text: str, limit: float) -> str:
    v = number_sql(text)
    return f"(CASE WHEN abs({v}) <= {limit} THEN {v} END)"


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    h = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin(radians({lng2} - {lng1}) / 2), 2))")
    return f"(atan2(sqrt({h}), sqrt(greatest(1 - {h}, 0))) * 2 * 6371.0)"


# Every decodable record with its fields (each record identity once).
RECORD_FIELDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, key, value,
       try(decode(value)) AS text,
       string_split(try(decode(value)), ',') AS f
FROM ping_records
"""

VALID_PINGS_SQL = f"""
SELECT "partition", "offset", ts, user_id, lat, lng FROM (
  SELECT "partition", "offset", ts, f[1] AS user_id,
         {degrees_sql('f[2]', 90.0)} AS lat, {degrees_sql('f[3]', 180.0)} AS lng
  FROM ({RECORD_FIELDS_SQL}) r
  WHERE text IS NOT NULL AND len(f) >= 3
) WHERE user_id <> '' AND lat IS NOT NULL AND lng IS NOT NULL
"""

VALID_SITES_SQL = f"""
SELECT ident, site_id, site_lat, site_lng FROM (
  SELECT ident, iata_code AS site_id,
         {degrees_sql('latitude', 90.0)} AS site_lat,
         {degrees_sql('longitude', 180.0)} AS site_lng
  FROM airports
  WHERE iata_code IS NOT NULL AND NOT regexp_full_match(iata_code, '\\s*')
) WHERE site_lat IS NOT NULL AND site_lng IS NOT NULL
"""

# Every ping paired with every site (reference only: small inputs).
ALL_PAIRS_SQL = f"""
SELECT p.*, s.ident, s.site_id, s.site_lat, s.site_lng,
       {haversine_sql('p.lat', 'p.lng', 's.site_lat', 's.site_lng')} AS distance_km
FROM ({VALID_PINGS_SQL}) p CROSS JOIN ({VALID_SITES_SQL}) s
"""
