"""Row counts of the inputs and main results, for load checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators import nearest
from nearfield.plans.matching import NEAREST_SITE_SQL
from nearfield.plans.tables import VALID_PINGS_SQL, VALID_SITES_SQL, pings, sites, table
from nearfield.sources.messages import RECORD_KEY

INPUT_TABLES = ["ping_records", "ping_csv_lines", "airports", "airport_records", "expectations"]


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``name, rows`` for the five inputs as stored, the distinct position
    records, the valid pings and sites, and the matches."""
    parts = [(t, table(spark, tables_dir, t)) for t in INPUT_TABLES]
    parts.append(("distinct_ping_records",
                  table(spark, tables_dir, "ping_records").select(*RECORD_KEY).distinct()))
    parts.append(("valid_pings", pings(spark, tables_dir)))
    parts.append(("valid_sites", sites(spark, tables_dir)))
    parts.append(("matches", nearest.nearest_site_per_user(
        pings(spark, tables_dir, distinct=False), sites(spark, tables_dir))))
    counted = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
               for name, df in parts]
    return reduce(DataFrame.unionByName, counted)


ROW_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS name, count(*) AS rows FROM {t}" for t in INPUT_TABLES]
    + ["SELECT 'distinct_ping_records', count(*) FROM "
       "(SELECT DISTINCT topic, \"partition\", \"offset\" FROM ping_records)",
       f"SELECT 'valid_pings', count(*) FROM ({VALID_PINGS_SQL})",
       f"SELECT 'valid_sites', count(*) FROM ({VALID_SITES_SQL})",
       f"SELECT 'matches', count(*) FROM ({NEAREST_SITE_SQL})"]
)
