"""Exact nearest-site search in rounds of growing radius, with no broadcast.

For a search radius R, unit-vector space is cut into cubes whose side is
just over the chord of R.  Every site is copied to its own cube and the 26
around it, and pings are equi-joined to the copies on their cube, so every
site within R of a ping becomes a candidate (poles and the antimeridian need
no special case).  A ping whose best candidate lies within R is settled and
exact; the others go to the next round with a four times larger radius.
Where sites lie close together, rounds of smaller radius come first, so that a
ping meets few sites however many there are.
Each round's pings are written to the shared folder, so the next one starts
from a short lineage.  Dense clusters of pings in one cube are split by adaptive
execution's skew-join handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearfield.functions import (
    EARTH_RADIUS_KM,
    HALF_CIRCUMFERENCE_KM,
    chord_for_km,
    haversine_km,
    unit_vector,
)
from nearfield.session import work_path

# Round k searches FIRST_RADIUS_KM * RADIUS_GROWTH**k kilometres.
FIRST_RADIUS_KM = 50.0
RADIUS_GROWTH = 4.0
# Sites that share a cube with a site, on average, at the radius of the first search,
# and how many times that radius may be cut by RADIUS_GROWTH to get there.
CROWD = 4
MOST_CUTS = 5
# Cube sides are widened by this factor so rounding never loses a site.
CELL_MARGIN = 1e-6
# Optional site-version interval, microseconds since the epoch (null: open).
VALIDITY = ("valid_from", "valid_to")
_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def radius_schedule(first_km: float = FIRST_RADIUS_KM, growth: float = RADIUS_GROWTH) -> list[float]:
    """Radii up to the first one that covers the whole sphere."""
    radii = [first_km]
    while radii[-1] < HALF_CIRCUMFERENCE_KM:
        radii.append(radii[-1] * growth)
    return radii


def first_radius_for(site_count: int, cap_km: float = FIRST_RADIUS_KM) -> float:
    """A first search radius near the typical spacing of ``site_count``
    sites spread over the sphere (at most ``cap_km``, at least 1 km), so
    that most pings settle in the first round with a handful of candidates
    even when the site table is very large."""
    if site_count <= 0:
        return cap_km
    spacing = EARTH_RADIUS_KM * math.sqrt(4 * math.pi / site_count)
    return max(1.0, min(cap_km, spacing))


def closer_radii(sites: DataFrame, radius_km: float) -> list[float]:
    """Radii to search before ``radius_km``, ascending; none unless sites crowd in its cubes.

    Pings gather where sites do, so the mean is taken over sites, not over cubes.
    """
    cuts = [radius_km / RADIUS_GROWTH ** k for k in range(MOST_CUTS + 1)]
    sides = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(_side(r)).alias("side")) for k, r in enumerate(cuts)])
    cubes = _cells(sites.withColumn("_cut", F.explode(sides)), "site_lat", "site_lng", F.col("_cut.side"))
    n = cubes.groupBy(F.col("_cut.k").alias("k"), "_cx", "_cy", "_cz").count()
    crowds = n.groupBy("k").agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("crowd"))
    found = crowds.collect()  # one row a radius
    fit = [row["k"] for row in found if row["crowd"] <= CROWD]
    return cuts[min(fit, default=MOST_CUTS if found else 0):0:-1]


def _side(radius_km: float) -> float:
    """Side of the cubes for a search radius."""
    return chord_for_km(radius_km) * (1 + CELL_MARGIN)


def _cells(df: DataFrame, lat: str, lng: str, side: float | Column) -> DataFrame:
    x, y, z = unit_vector(lat, lng)
    return (
        df.withColumn("_cx", F.floor(x / side))
        .withColumn("_cy", F.floor(y / side))
        .withColumn("_cz", F.floor(z / side))
    )


def site_copies(sites: DataFrame, radius_km: float) -> DataFrame:
    """Each site in its own cube and the 26 neighbours for radius ``radius_km``."""
    side = _side(radius_km)
    base = _cells(sites, "site_lat", "site_lng", side)
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                        for a, b, c in _OFFSETS])
    extra = [c for c in VALIDITY if c in sites.columns]
    return (
        base.withColumn("_o", F.explode(offsets))
        .select(
            "ident", "site_id", "site_lat", "site_lng", *extra,
            (F.col("_cx") + F.col("_o.a")).alias("_cx"),
            (F.col("_cy") + F.col("_o.b")).alias("_cy"),
            (F.col("_cz") + F.col("_o.c")).alias("_cz"),
        )
    )


def pairs_within(pings: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """Every (ping, site) pair at most ``radius_km`` apart, with distance_km.

    Pairs farther apart may be dropped or kept only if within R; the result
    holds exactly the pairs with distance <= radius_km.
    """
    side = _side(radius_km)
    p = _cells(pings, "lat", "lng", side)
    s = site_copies(sites, radius_km)
    return (
        p.join(s, ["_cx", "_cy", "_cz"])
        .drop("_cx", "_cy", "_cz")
        .withColumn("distance_km", haversine_km("lat", "lng", "site_lat", "site_lng"))
        .where(F.col("distance_km") <= radius_km)
    )


def ranked_ties(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Each ping's pairs at its smallest distance, numbered by site id in ``tie_rank``.

    All pairs of a ping come out of one task of the join.  A filter on ``rank`` lets Spark
    drop the farther ones there, so that only the best are shuffled by ping.
    """
    ping = Window.partitionBy(*keys)
    return (pairs.withColumn("_rank", F.rank().over(ping.orderBy("distance_km"))).where("_rank = 1").drop("_rank")
            .withColumn("tie_rank", F.row_number().over(ping.orderBy("site_id", "ident"))))


def nearest_in_rounds(pings: DataFrame, sites: DataFrame, keys: list[str],
                      radii: list[float] | None = None, other_than: str | None = None,
                      ties: str = "all") -> DataFrame:
    """Tie rows for every ping, found round by round.

    Returns the ping columns plus ``ident, site_id, site_lat, site_lng,
    distance_km, tie_rank, round``; ``tie_rank`` 1 is the smallest site id
    among the sites at the ping's minimum distance.  ``keys`` must identify
    a ping (rows sharing a key are treated as one ping).  When ``sites``
    carries ``valid_from`` and ``valid_to``, each row is a site version and
    is a candidate only for pings whose ``ts`` lies in that interval.
    ``other_than`` names a column of ``pings`` with a site id that is no candidate.

    Each round is one left outer join of the unsettled pings to the site
    copies, with the radius as part of the join condition, ranked per ping
    and written once: settled pings keep their tie rows, and pings
    without a site in range come out with nulls and form the next round.  Searches of
    :func:`closer_radii` belong to round 0.  With ``ties="first"`` only ``tie_rank`` 1 is kept.
    """
    spark = pings.sparkSession
    radii = radii or radius_schedule()
    ping_cols = pings.columns
    versions = all(c in sites.columns for c in VALIDITY)
    sites = sites.select("ident", "site_id", "site_lat", "site_lng", *(VALIDITY if versions else ()))
    closer = closer_radii(sites, radii[0])
    radii = closer + radii
    todo = pings
    found = []
    for k, radius in enumerate(radii):
        p = _cells(todo, "lat", "lng", _side(radius)).alias("p")
        s = site_copies(sites, radius).alias("s")
        distance = haversine_km("p.lat", "p.lng", "s.site_lat", "s.site_lng")
        cond = ((F.col("p._cx") == F.col("s._cx")) & (F.col("p._cy") == F.col("s._cy"))
                & (F.col("p._cz") == F.col("s._cz")) & (distance <= radius))
        if other_than:
            cond = cond & (F.col("s.site_id") != F.col(f"p.{other_than}"))
        if versions:
            t = F.unix_micros(F.col("p.ts"))
            cond = (cond & (F.col("s.valid_from").isNull() | (F.col("s.valid_from") <= t))
                    & (F.col("s.valid_to").isNull() | (t < F.col("s.valid_to"))))
        joined = p.join(s, cond, "left").select(
            *[F.col(f"p.{c}") for c in ping_cols],
            *[F.col(f"s.{c}") for c in ("ident", "site_id", "site_lat", "site_lng")],
        )
        joined = joined.withColumn(
            "distance_km", haversine_km("lat", "lng", "site_lat", "site_lng"))
        result = ranked_ties(joined, keys).withColumn("round", F.lit(max(0, k - len(closer))))
        if ties == "first":
            result = result.where("tie_rank = 1")
        path = work_path(spark, "round")
        result.write.parquet(path)
        result = spark.read.schema(result.schema).parquet(path)
        found.append(result.where(F.col("site_id").isNotNull()))
        todo = result.where(F.col("site_id").isNull()).select(*ping_cols)
        if k == len(radii) - 1 or todo.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
