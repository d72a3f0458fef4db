"""Batch jobs over user CSV file drops.

``files_dir`` is a folder of CSV files as they are dropped (any depth);
``tables_dir`` holds the other inputs (``airports.parquet``,
``ping_csv_lines.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearfield.operators import audit, nearest
from nearfield.plans.tables import sites, table
from nearfield.session import work_path
from nearfield.sources import user_files


def user_file_load(spark: SparkSession, files_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the file drops into a ping table and a quarantine of failed
    lines (written under ``out_dir``); returns the ping table."""
    out_dir = out_dir or work_path(spark, "user_file_load")
    return user_files.load_user_files(user_files.read_file_lines(spark, files_dir), out_dir)


def csv_typed_scan(spark: SparkSession, files_dir: str) -> DataFrame:
    """The files read with the positional schema, headers skipped."""
    return user_files.typed_scan(user_files.read_file_lines(spark, files_dir))


def csv_permissive_scan(spark: SparkSession, files_dir: str) -> DataFrame:
    """The files read with the positional schema and no header skipping:
    header and malformed lines survive with null numbers."""
    return user_files.typed_scan(user_files.read_file_lines(spark, files_dir), skip_header=False)


def user_file_nearest_site(spark: SparkSession, files_dir: str, tables_dir: str,
                           allow: list[str] | DataFrame | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Nearest airports of each user in the file drops, all ties, optionally
    for an allow-list of users only; the match table is written under
    ``out_dir`` and returned."""
    out_dir = out_dir or work_path(spark, "user_file_matches")
    parsed = user_files.user_file_pings(user_files.read_file_lines(spark, files_dir)).where("ok")
    pings = audit.allow_users(parsed.select("file_name", "line_no", "user_id", "lat", "lng"), allow)
    matches = nearest.nearest_site_per_user(pings, sites(spark, tables_dir), ties="all",
                                            keys=["file_name", "line_no"])
    matches.write.mode("overwrite").parquet(f"{out_dir}/matches")
    return spark.read.parquet(f"{out_dir}/matches")


def duplicate_file_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once with identical content."""
    return user_files.duplicate_files(table(spark, tables_dir, "ping_csv_lines"))


# Reference SQL (DuckDB) over the lines table.
DUPLICATE_FILE_DROPS_SQL = """
WITH f AS (SELECT file_name, min(modified_at) AS m, count(*) AS lines,
                  string_agg(line, chr(10) ORDER BY line_no) AS content
           FROM ping_csv_lines GROUP BY file_name),
r AS (SELECT *, first_value(file_name) OVER (PARTITION BY lines, content
                                             ORDER BY m, file_name) AS original_file_name FROM f)
SELECT file_name, original_file_name, lines FROM r WHERE file_name <> original_file_name
"""
