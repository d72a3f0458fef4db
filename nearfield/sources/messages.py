"""The position topic: records as a message bus returns them, and their decoding.

A record is ``key, value, topic, partition, offset, timestamp,
timestampType``; ``(topic, partition, offset)`` identifies it.  A capture of
the topic may hold a record more than once (full copies), so jobs that count
or list records take each identity once.  The payload is
``user_id,latitude,longitude`` in UTF-8.

Decoding works on narrow columns first and de-duplicates afterwards:
copies are identical, so decoding them gives identical rows, and the
de-duplicating shuffle then moves only valid, already-parsed pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.functions import (
    field,
    parse_lat,
    parse_lng,
    split_fields,
    trimmed,
    utf8_text,
)
from nearfield.functions.coords import DECIMAL_PATTERN, LAT_LIMIT, LNG_LIMIT, parse_accuracy, parse_number

RECORD_KEY = ["topic", "partition", "offset"]
PING_COLUMNS = ["partition", "offset", "ts", "user_id", "lat", "lng"]
# Field-2 values (trimmed, any case) that mark a header line in a payload.
HEADER_NAMES = ["lat", "latitude", "geoip_latitude"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record identity once (a capture may repeat a record in full)."""
    return records.dropDuplicates(RECORD_KEY)


def with_payload(records: DataFrame) -> DataFrame:
    """Add ``text`` (UTF-8 payload or null) and ``fields`` (its comma fields)."""
    return records.withColumn("text", utf8_text("value")).withColumn(
        "fields", split_fields("text")
    )


def coerce_coordinates(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Every decodable payload as a row, with null for unusable coordinates.

    Null and non-UTF-8 values are skipped; nothing else is dropped.  Columns:
    ``partition, offset, user_id, lat_text, lng_text, lat, lng``.
    """
    df = (
        with_payload(records.select(*RECORD_KEY, "value"))
        .where(F.col("text").isNotNull())
        .select(
            "topic", "partition", "offset",
            field("fields", 0).alias("user_id"),
            field("fields", 1).alias("lat_text"),
            field("fields", 2).alias("lng_text"),
        )
        .withColumn("lat", parse_lat("lat_text"))
        .withColumn("lng", parse_lng("lng_text"))
    )
    if distinct:
        df = df.dropDuplicates(RECORD_KEY)
    return df.drop("topic")


def decode_pings(records: DataFrame, distinct: bool = True, accuracy: bool = False) -> DataFrame:
    """Valid pings: ``partition, offset, ts, user_id, lat, lng``; with ``accuracy`` also
    ``accuracy_m``, the metres that a fourth field reports, or null.

    The payload must be UTF-8 with at least three fields, a non-empty first
    field (the user id, kept exactly) and valid coordinates in fields two
    and three; the key column is not used.
    With ``distinct`` each record identity is kept once; pass ``False`` when
    the caller's result does not depend on copies (a per-user minimum).
    """
    text = utf8_text("value")
    fields = split_fields(text)
    parsed = F.struct(
        field(fields, 0).alias("user_id"),
        parse_lat(field(fields, 1)).alias("lat"),
        parse_lng(field(fields, 2)).alias("lng"),
        *([parse_accuracy(field(fields, 3)).alias("accuracy_m")] if accuracy else []),
    )
    # Parsed through a one-row generator: each payload is parsed once, where
    # the rows already are, instead of again inside a filter that the
    # optimizer would push below projections and repartitions.  Columns that
    # pass through stay outside the generator so unused ones are pruned.
    df = records.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                        F.inline(F.array(parsed))).where(
        (F.col("user_id") != "") & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    )
    if distinct:
        df = df.dropDuplicates(RECORD_KEY)
    return df.select(*PING_COLUMNS, *(["accuracy_m"] if accuracy else []))


def ping_problem(text_col: str = "text", fields_col: str = "fields"):
    """The first reason a payload is unusable, or ``ok``.

    Order: null_value, not_utf8, too_few_fields, header, empty_id,
    bad_number, out_of_range.  Expects the raw ``value`` column too.
    """
    f = F.col(fields_col)
    lat_t, lng_t = field(f, 1), field(f, 2)
    lat_v, lng_v = parse_number(lat_t), parse_number(lng_t)
    in_range = (F.abs(lat_v) <= LAT_LIMIT) & (F.abs(lng_v) <= LNG_LIMIT)
    return (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.col(text_col).isNull(), "not_utf8")
        .when(F.size(f) < 3, "too_few_fields")
        .when(F.lower(trimmed(lat_t)).isin(*HEADER_NAMES), "header")
        .when(field(f, 0) == "", "empty_id")
        .when(~(trimmed(lat_t).rlike(DECIMAL_PATTERN) & trimmed(lng_t).rlike(DECIMAL_PATTERN)),
              "bad_number")
        .when(~in_range, "out_of_range")
        .otherwise("ok")
    )


def ping_validation_report(records: DataFrame) -> DataFrame:
    """Distinct records counted by their first problem: ``reason, records,
    users`` (distinct non-empty ids; 0 for undecodable reasons)."""
    df = with_payload(
        records.select(*RECORD_KEY, "value")
    ).withColumn("reason", ping_problem()).select(
        *RECORD_KEY, "reason",
        F.when(
            ~F.col("reason").isin("null_value", "not_utf8", "too_few_fields")
            & (field("fields", 0) != ""),
            field("fields", 0),
        ).alias("uid"),
    ).dropDuplicates(RECORD_KEY)
    return df.groupBy("reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("uid").alias("users"),
    )


def quarantined_records(records: DataFrame) -> DataFrame:
    """Distinct records that fail decoding: ``partition, offset, value, reason``."""
    return (
        with_payload(records.select(*RECORD_KEY, "value"))
        .withColumn("reason", ping_problem())
        .where(F.col("reason") != "ok")
        .dropDuplicates(RECORD_KEY)
        .select("partition", "offset", "value", "reason")
    )


def ping_key_mismatch(records: DataFrame) -> DataFrame:
    """Kept pings whose producer key (as UTF-8) differs from the payload id."""
    key_text = F.col("key").cast("string")
    text = utf8_text("value")
    fields = split_fields(text)
    df = (
        records.where(F.col("key").isNotNull())
        .select(
            "topic", "partition", "offset", key_text.alias("key_text"),
            field(fields, 0).alias("user_id"),
            parse_lat(field(fields, 1)).alias("lat"),
            parse_lng(field(fields, 2)).alias("lng"),
        )
        .where(
            (F.col("user_id") != "") & F.col("lat").isNotNull() & F.col("lng").isNotNull()
            & (F.col("key_text") != F.col("user_id"))
        )
        .dropDuplicates(RECORD_KEY)
    )
    return df.select("partition", "offset", "key_text", "user_id")
