"""Where more sites would help most: a greedy choice among candidate places.

A candidate only helps users it is closer to than their nearest site.  These
pairs are found once, by the range join of :mod:`nearfield.operators.grid`, with users in
bands of similar distance, and written to a table.  Each round then adds up what every
candidate would save its own users, given the places chosen so far.  Users never
reach the driver, only the name of each round's choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from nearfield.functions import HALF_CIRCUMFERENCE_KM
from nearfield.operators import grid
from nearfield.operators.nearest import nearest_sites
from nearfield.session import held

#: Savings that differ by less than this share are equal.
EQUAL_SHARE = 1e-9
#: A smaller saving counts for nothing.
LEAST_KM = 0.001
#: The distance of a user without any site.
NO_SITE_KM = 20015.0868
PLAN = "round int, ident string, users long, saved_km double"


def helped_users(users: DataFrame, candidates: DataFrame) -> DataFrame:
    """``user_id, ident, km, now_km`` for every candidate closer to a user than ``now_km``.

    ``users`` has ``user_id, lat, lng, now_km``, ``candidates`` ``ident, site_lat, site_lng``.
    """
    places = candidates.withColumn("site_id", F.col("ident"))
    bands = grid.radius_schedule()
    out = None
    for low, high in zip([-1.0, *bands], bands):
        some = users.where((F.col("now_km") > low) & (F.col("now_km") <= high))
        pairs = grid.pairs_within(some, places, min(high, HALF_CIRCUMFERENCE_KM + 1)).where("distance_km < now_km").select(
            "user_id", "ident", F.col("distance_km").alias("km"), "now_km")
        out = pairs if out is None else out.unionByName(pairs)
    return out


def _best(pairs: DataFrame, chosen: list[str]) -> Row | None:
    """The candidate that saves most beside those chosen, the smallest name among equals."""
    if chosen:
        won = pairs.where(F.col("ident").isin(chosen)).groupBy("user_id").agg(F.min("km").alias("won_km"))
        pairs = pairs.join(won, "user_id", "left").withColumn("now_km", F.least("now_km", "won_km"))
    saved = F.col("now_km") - F.col("km")
    gains = pairs.where(saved > 0).groupBy("ident").agg(
        F.count(F.when(saved > LEAST_KM, 1)).alias("users"), F.sum(saved).alias("saved_km")).persist()
    try:
        most = gains.agg(F.max("saved_km")).first()[0]
        if most is None or most < LEAST_KM:
            return None
        return gains.where(F.col("saved_km") >= most * (1 - EQUAL_SHARE)).orderBy("ident").first()
    finally:
        gains.unpersist()


def site_expansion_plan(users: DataFrame, sites: DataFrame, candidates: DataFrame, rounds: int = 10) -> DataFrame:
    """The candidates to add one after another, so that the sum of all users' distances to their
    nearest site falls most each time: ``round, ident, users, saved_km``.

    ``users`` has ``user_id, lat, lng``.  ``users`` in the result counts those who get closer by more than a
    metre.  The plan ends early when no candidate saves a metre in all.
    """
    here = users.select("user_id", "lat", "lng")
    near = nearest_sites(here, sites, keys=["user_id"], ties="first").select(
        "user_id", "lat", "lng", F.col("distance_km").alias("now_km"))
    if sites.isEmpty():
        near = here.withColumn("now_km", F.lit(NO_SITE_KM))
    plan: list[Row] = []
    with held(helped_users(near, candidates), "helped-users") as pairs:
        while len(plan) < rounds and (best := _best(pairs, [p["ident"] for p in plan])):
            plan.append(best)
    return users.sparkSession.createDataFrame(
        [(i, p["ident"], p["users"], p["saved_km"]) for i, p in enumerate(plan, 1)], PLAN)
