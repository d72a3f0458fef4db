"""The nearest-site search and the matches built on it.

``nearest_sites`` is the one search every job uses.  It returns *tie rows*:
for each ping, every site at the ping's minimum haversine distance, ranked
so that ``tie_rank == 1`` is the smallest site id (UTF-8 byte order).  Two
exact strategies produce them:

* ``broadcast`` - the site table, after a size check, is sent to every task
  as unit vectors; a vectorised Arrow kernel picks candidate sites per ping
  by dot product and settles them by haversine distance
  (:mod:`nearfield.operators.kernel`).  Pings are never shuffled.
* ``grid`` - for site tables too large to copy to every worker: an
  equi-join on unit-vector cubes in rounds of growing radius
  (:mod:`nearfield.operators.grid`).

Both evaluate the same haversine formula (the kernel with NumPy, the grid
with the Spark expression :func:`nearfield.functions.haversine_km`), and
within a strategy equal positions give equal doubles, so ties are exact.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfield.functions import haversine_km
from nearfield.operators import grid
from nearfield.operators.kernel import TIE_STRUCT, make_kernel, pack_sites

# Largest site table the broadcast strategy copies to every task.  Memory is
# small (about 64 bytes per site), but each ping costs one dot product per
# site, so beyond this size the cube join of the grid strategy does less work.
BROADCAST_SITE_LIMIT = 100_000
SITE_COLUMNS = ["ident", "site_id", "site_lat", "site_lng"]
_TIE_TYPE = T.StructType([
    T.StructField("ident", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("site_lat", T.DoubleType()),
    T.StructField("site_lng", T.DoubleType()),
    T.StructField("distance_km", T.DoubleType()),
])


class BroadcastSites:
    """A site table prepared once for the broadcast strategy.

    Holds the size-checked, packed site vectors as a Spark broadcast, so a
    long-running job (the streaming service) searches every micro-batch
    against the same copy instead of collecting the table again.  Call
    :meth:`release` when the table is no longer used.
    """

    def __init__(self, sites: DataFrame, broadcast_limit: int = BROADCAST_SITE_LIMIT):
        cols = SITE_COLUMNS + [c for c in ("valid_from", "valid_to") if c in sites.columns]
        table = sites.select(*cols).limit(broadcast_limit + 1).toArrow()
        if table.num_rows > broadcast_limit:
            raise ValueError(f"site table exceeds the broadcast limit of {broadcast_limit} rows")
        self.rows = table.num_rows
        self.value = sites.sparkSession.sparkContext.broadcast(pack_sites(table))

    def release(self) -> None:
        self.value.destroy()


def choose_strategy(sites, strategy: str = "auto",
                    broadcast_limit: int = BROADCAST_SITE_LIMIT) -> str:
    """``broadcast`` when the site table is proven small enough, else ``grid``."""
    if strategy not in ("auto", "broadcast", "grid"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if isinstance(sites, BroadcastSites):
        if strategy == "grid":
            raise ValueError("a broadcast site table can only be searched by the broadcast strategy")
        return "broadcast"
    if strategy != "auto":
        return strategy
    return "broadcast" if sites.limit(broadcast_limit + 1).count() <= broadcast_limit else "grid"


def _with_ties(pings: DataFrame, sites, broadcast_limit: int, ties: str) -> DataFrame:
    """Append the ``_ties`` list (nearest sites with distances) to every ping
    by the broadcast kernel."""
    prepared = sites if isinstance(sites, BroadcastSites) else BroadcastSites(sites, broadcast_limit)
    out_type = T.StructType(pings.schema.fields + [T.StructField("_ties", T.ArrayType(_TIE_TYPE))])

    def arrow_schema(rb_schema: pa.Schema) -> pa.Schema:
        return rb_schema.append(pa.field("_ties", pa.list_(TIE_STRUCT)))

    return pings.mapInArrow(make_kernel(prepared.value, arrow_schema, ties), out_type)


def nearest_sites(pings: DataFrame, sites: DataFrame, keys: list[str] | None = None,
                  ties: str = "all", strategy: str = "auto",
                  broadcast_limit: int = BROADCAST_SITE_LIMIT) -> DataFrame:
    """Nearest sites of every ping.

    ``pings`` needs ``lat`` and ``lng`` (valid, non-null); its other columns
    pass through.  ``sites`` needs ``ident, site_id, site_lat, site_lng``,
    or is a :class:`BroadcastSites` prepared earlier.
    With ``ties="all"`` each ping gives one row per site at its minimum
    distance, with ``tie_rank`` counting from 1 in site id order; with
    ``ties="first"`` only the smallest site id is kept.  Pings get no row
    when there is no site.  ``keys`` identify a ping and are needed by the
    grid strategy only.
    """
    if ties not in ("all", "first"):
        raise ValueError(f"ties must be 'all' or 'first', not {ties!r}")
    how = choose_strategy(sites, strategy, broadcast_limit)
    ping_cols = pings.columns
    if how == "grid":
        if not keys:
            raise ValueError("the grid strategy needs key columns that identify a ping")
        radii = grid.radius_schedule(first_km=grid.first_radius_for(sites.count()))
        out = grid.nearest_in_rounds(pings, sites, keys, radii, ties=ties).drop("round")
        return out.select(*ping_cols, *SITE_COLUMNS, "distance_km", "tie_rank")

    tied = _with_ties(pings, sites, broadcast_limit, ties)
    if ties == "first":
        best = F.get(F.col("_ties"), 0)
        return tied.where(F.size("_ties") > 0).select(
            *ping_cols,
            *[best[c].alias(c) for c in SITE_COLUMNS],
            best["distance_km"].alias("distance_km"),
            F.lit(1).alias("tie_rank"),
        )
    return tied.select(*ping_cols, F.posexplode("_ties").alias("_pos", "_t")).select(
        *ping_cols,
        *[F.col("_t")[c].alias(c) for c in SITE_COLUMNS],
        F.col("_t")["distance_km"].alias("distance_km"),
        (F.col("_pos") + 1).alias("tie_rank"),
    )


def nearest_site_per_ping(pings: DataFrame, sites: DataFrame, **opts) -> DataFrame:
    """One match per ping: the smallest site id among its nearest sites."""
    return nearest_sites(pings, sites, keys=opts.pop("keys", ["partition", "offset"]),
                         ties="first", **opts).drop("tie_rank")


def user_site_minima(pings: DataFrame, sites: DataFrame, **opts) -> DataFrame:
    """Per (user_id, site_id), the least distance at which that site is
    nearest to one of the user's pings.

    The map-side partial aggregate collapses a heavy user's many pings
    before the shuffle, so one user holding a large share of the pings does
    not make one large task.
    """
    keys = opts.pop("keys", None) or [c for c in ("partition", "offset") if c in pings.columns]
    tied = nearest_sites(pings.select(*keys, "user_id", "lat", "lng"), sites, keys=keys,
                         ties="all", **opts)
    return tied.groupBy("user_id", "site_id").agg(F.min("distance_km").alias("distance_km"))


def closest_per_user(matches: DataFrame) -> DataFrame:
    """The rows at each user's least ``distance_km``."""
    return matches.withColumn("_m", F.min("distance_km").over(Window.partitionBy("user_id"))).where(
        F.col("distance_km") == F.col("_m")
    ).drop("_m")


def nearest_site_per_user(pings: DataFrame, sites: DataFrame, ties: str = "all", **opts) -> DataFrame:
    """Each user's nearest sites over all of the user's pings.

    ``ties="all"``: one row per user and distinct site id at the user's
    minimum distance.  ``ties="first"``: only the smallest such site id.
    The minimum is taken within each user, never across users.
    """
    best = closest_per_user(user_site_minima(pings, sites, **opts))
    if ties == "first":
        return best.groupBy("user_id").agg(
            F.min(F.struct("site_id", "distance_km")).alias("_b")
        ).select("user_id", "_b.site_id", "_b.distance_km")
    return best.select("user_id", "site_id", "distance_km")


def min_distance_per_user(pings: DataFrame, sites: DataFrame, **opts) -> DataFrame:
    """Smallest distance from any of a user's pings to any site."""
    return user_site_minima(pings, sites, **opts).groupBy("user_id").agg(
        F.min("distance_km").alias("distance_km")
    )


def rows_at_minimum(pings: DataFrame, sites: DataFrame, **opts) -> DataFrame:
    """Every (ping, site) pair whose distance equals its own user's minimum.

    A pair at the user's minimum is necessarily at its ping's own minimum,
    so only each ping's tied nearest sites are examined - never all pairs.
    A user's pairs are reduced twice: first those of each input split to the
    ones at their own minimum, then what is left of all splits.  So the search runs
    once, and a heavy user's pings are never in one task.
    """
    keys = opts.pop("keys", ["partition", "offset"])
    tied = nearest_sites(pings, sites, keys=keys, ties="all", **opts).select(
        *keys, "user_id", "ident", "site_id", "distance_km", F.spark_partition_id().alias("_split"))
    for group in (["user_id", "_split"], ["user_id"]):
        least = F.min("distance_km").over(Window.partitionBy(*group))
        tied = tied.withColumn("_least", least).where("distance_km = _least").drop("_least")
    return tied.drop("_split")


def with_distance(pairs: DataFrame, lat="lat", lng="lng", site_lat="site_lat",
                  site_lng="site_lng") -> DataFrame:
    """Add ``distance_km`` to a table of coordinate pairs."""
    return pairs.withColumn("distance_km", haversine_km(lat, lng, site_lat, site_lng))


def sites_within_radius(pings: DataFrame, sites: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Every (ping, site) pair at most ``radius_km`` apart (a range join on
    unit-vector cubes; no pair farther than the radius is ever formed in
    bulk)."""
    return grid.pairs_within(pings, sites.select(*SITE_COLUMNS), radius_km)
