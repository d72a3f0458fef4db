"""Checks of match results: an independent recomputation and expected distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.functions import parse_finite
from nearfield.operators import nearest


def allow_users(pings: DataFrame, users: DataFrame | list[str] | None) -> DataFrame:
    """Keep pings of the listed users (exact id match); an empty or absent
    list keeps every ping.

    A list given as a DataFrame (column ``user_id``) is applied as a
    semi-join, which Spark broadcasts when the list is small and shuffles
    otherwise; a Python list becomes an ``IN`` filter.
    """
    if users is None:
        return pings
    if isinstance(users, DataFrame):
        ids = users.select("user_id").where(F.col("user_id").isNotNull())
        if ids.isEmpty():
            return pings
        return pings.join(ids.distinct(), "user_id", "left_semi").select(*pings.columns)
    if not users:
        return pings
    return pings.where(F.col("user_id").isin(list(users)))


def audit_matches(claims: DataFrame, pings: DataFrame, sites: DataFrame,
                  users: DataFrame) -> DataFrame:
    """Compare claimed matches with a recomputation for the chosen users.

    The expected matches come from the grid strategy, which shares no code
    path with the default broadcast search.  One row per (user, site) in the
    claims or the expected set of a chosen user: ``user_id,
    claimed_site_id, expected_site_id, ok``.  With no chosen user there is no row.
    """
    chosen = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    mine = pings.join(chosen, "user_id", "left_semi").select(*pings.columns)
    expected = nearest.nearest_site_per_user(mine, sites, ties="all", strategy="grid").select(
        "user_id", F.col("site_id").alias("expected_site_id")).distinct()
    claimed = claims.join(chosen, "user_id", "left_semi").select(
        "user_id", F.col("site_id").alias("claimed_site_id")).distinct()
    joined = claimed.join(
        expected,
        (claimed["user_id"] == expected["user_id"])
        & (claimed["claimed_site_id"] == expected["expected_site_id"]),
        "full",
    )
    return joined.select(
        F.coalesce(claimed["user_id"], expected["user_id"]).alias("user_id"),
        "claimed_site_id", "expected_site_id",
        (F.col("claimed_site_id").isNotNull() & F.col("expected_site_id").isNotNull()).alias("ok"),
    )


def expected_distance_check(actual: DataFrame, expectations: DataFrame,
                            tolerance_km: float = 1e-9) -> DataFrame:
    """Compare per-user distances with analysts' expectations.

    ``actual``: ``user_id, distance_km``.  ``expectations``: ``user_id,
    expected_km`` as text; exact repeats count once, unparsable or negative
    text gives a null expectation.  One row per distinct (user, text):
    ``user_id, expected_text, expected_km, actual_km, delta_km, ok``.
    """
    exp = expectations.select("user_id", F.col("expected_km").alias("expected_text")).distinct()
    value = parse_finite("expected_text")
    exp = exp.withColumn("expected_km", F.when(value >= 0, value))
    act = actual.select("user_id", F.col("distance_km").alias("actual_km"))
    delta = F.col("actual_km") - F.col("expected_km")
    return exp.join(act, "user_id", "left").select(
        "user_id", "expected_text", "expected_km", "actual_km", delta.alias("delta_km"),
        (delta.isNotNull() & (F.abs(delta) <= F.lit(tolerance_km))).alias("ok"),
    )
