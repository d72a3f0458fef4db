"""The airport (site) table: CSV scan, canonical names, validation and loading.

The airport file is read by its header with every field as text; the
service renames ``iata_code``, ``latitude`` and ``longitude`` to
``site_id``, ``site_lat`` and ``site_lng`` and keeps rows with a usable id
and position.  Rows sharing a site id stay separate sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.functions import is_blank, is_decimal, parse_lat, parse_lng
from nearfield.functions.coords import LAT_LIMIT, LNG_LIMIT, parse_number

# Source column -> service column for the airport file.
SITE_COLUMNS = {"iata_code": "site_id", "latitude": "site_lat", "longitude": "site_lng"}
SITE_KEY = ["ident", "site_id", "site_lat", "site_lng"]
AIRPORT_PASSTHROUGH = ["type", "name", "elevation_ft", "iso_country", "municipality", "keywords"]


def csv_header_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder by its header, every column as text.

    No type inference; values keep their white space; an empty field reads
    as null; quoted fields may contain commas, quotes and line breaks.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def canonical_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename source columns to the service's names, keeping column order.

    Unlike a plain rename, a mapped column that is absent is an error.
    """
    mapping = SITE_COLUMNS if mapping is None else mapping
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"source column(s) not found: {', '.join(missing)}; "
                         f"available: {', '.join(df.columns)}")
    return df.withColumnsRenamed(mapping)


def site_problem() -> F.Column:
    """First reason an airport row is unusable (after renaming), or ``ok``."""
    lat_t, lng_t = F.col("site_lat"), F.col("site_lng")
    lat_v, lng_v = parse_number(lat_t), parse_number(lng_t)
    return (
        F.when(is_blank("site_id"), "no_id")
        .when(lat_t.isNull() | lng_t.isNull(), "missing_position")
        .when(~(is_decimal(lat_t) & is_decimal(lng_t)), "bad_number")
        .when(~((F.abs(lat_v) <= LAT_LIMIT) & (F.abs(lng_v) <= LNG_LIMIT)), "out_of_range")
        .otherwise("ok")
    )


def typed_sites(airports: DataFrame) -> DataFrame:
    """All airport rows renamed, with parsed coordinates (null when unusable)."""
    canon = canonical_columns(airports)
    return canon.withColumn("site_lat_text", F.col("site_lat")).withColumn(
        "site_lng_text", F.col("site_lng")
    ).withColumn("site_lat", parse_lat("site_lat_text")).withColumn(
        "site_lng", parse_lng("site_lng_text")
    )


def site_snapshot(airports: DataFrame) -> DataFrame:
    """The validated site table: ``ident, site_id, site_lat, site_lng``.

    ``site_id`` is the iata code exactly as stored; rows with a blank id or
    an unusable position are dropped.  The placeholder position 0, 0 is
    valid.
    """
    return (
        typed_sites(airports)
        .where(~is_blank("site_id") & F.col("site_lat").isNotNull() & F.col("site_lng").isNotNull())
        .select(*SITE_KEY)
    )


def airfields_without_id(airports: DataFrame) -> DataFrame:
    """Open airfields with a usable position but no site id, which could become
    sites: ``ident, site_lat, site_lng``."""
    return (
        typed_sites(airports)
        .where(is_blank("site_id") & (F.col("type") != "closed")
               & F.col("site_lat").isNotNull() & F.col("site_lng").isNotNull())
        .select("ident", "site_lat", "site_lng")
    )


def site_validation_report(airports: DataFrame) -> DataFrame:
    """Airport rows counted by the first reason they are kept out: ``reason, rows``."""
    return (
        canonical_columns(airports)
        .select(site_problem().alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_site_codes(sites: DataFrame) -> DataFrame:
    """Site ids held by two or more valid rows: ``site_id, site_rows,
    positions, idents`` (idents sorted)."""
    return (
        sites.groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("site_rows"),
            F.count_distinct("site_lat", "site_lng").alias("positions"),
            F.sort_array(F.collect_list("ident")).alias("idents"),
        )
        .where(F.col("site_rows") > 1)
    )


def airport_table(airports: DataFrame) -> DataFrame:
    """Kept airport rows with parsed positions and the descriptive columns."""
    return (
        typed_sites(airports)
        .where(~is_blank("site_id") & F.col("site_lat").isNotNull() & F.col("site_lng").isNotNull())
        .select(*SITE_KEY, *AIRPORT_PASSTHROUGH)
    )


def airport_quarantine(airports: DataFrame) -> DataFrame:
    """Dropped airport rows with their original text and a reason
    (``no_id`` or ``bad_position``)."""
    canon = canonical_columns(airports)
    reason = F.when(is_blank("site_id"), "no_id").when(
        parse_lat("site_lat").isNull() | parse_lng("site_lng").isNull(), "bad_position"
    )
    return canon.withColumn("reason", reason).where(F.col("reason").isNotNull()).withColumnsRenamed(
        {v: k for k, v in SITE_COLUMNS.items()}
    )


def load_airport_table(airports: DataFrame, out_dir: str) -> DataFrame:
    """Write the site table, its quarantine and the shared-id report.

    Writes Parquet folders ``sites``, ``quarantine`` and ``duplicate_ids``
    under ``out_dir`` (overwriting, so a rerun gives the same tables) and
    returns the written site table.
    """
    spark = airports.sparkSession
    airport_table(airports).write.mode("overwrite").parquet(f"{out_dir}/sites")
    airport_quarantine(airports).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    written = spark.read.parquet(f"{out_dir}/sites")
    duplicate_site_codes(written).write.mode("overwrite").parquet(f"{out_dir}/duplicate_ids")
    return written
