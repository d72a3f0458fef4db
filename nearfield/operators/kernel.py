"""Vectorised nearest-site selection for the broadcast strategy.

On the unit sphere the nearest site to a ping is the one with the largest
dot product between their unit vectors.  For each Arrow batch of pings the
kernel multiplies the pings' vectors with every site vector (of a large site
table, with those in nearby cubes of space) in single precision (in chunks that bound memory), keeps the sites near each ping's
best, and recomputes those in double precision, keeping every site whose dot
product lies within ``DOT_SLACK`` of the best one.  The slacks are many
orders of magnitude above rounding error, so the true nearest sites are
always among these candidates, and only sites a few metres from the best are
admitted.  The haversine distance
of each candidate then decides: every candidate at the minimum distance is a
tie.  Sites are held sorted by ``(site_id, ident)`` in UTF-8 byte order, so
each ping's ties come out in that order and the first is the smallest id.

The distance is the formula of :func:`nearfield.functions.haversine_km`,
evaluated with NumPy; equal inputs give equal doubles, so exact ties (such
as sites at identical coordinates) are always detected.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Functions of this module run inside Python workers; ship them by value so
# workers need numpy and pyarrow only, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Mean Earth radius in km (the same as nearfield.functions.geo).
EARTH_RADIUS_KM = 6371.0
# Dot-product tolerance for candidates (rounding error is below 1e-15).
DOT_SLACK = 1e-10
# Tolerance of the first, single-precision pass (its rounding error is
# below 1e-6), which only narrows the sites the exact pass looks at.
COARSE_SLACK = 1e-5
# Upper bound on pings x sites products held in memory at once.
CHUNK_CELLS = 1 << 22

SITE_FIELDS = [
    ("ident", pa.string()),
    ("site_id", pa.string()),
    ("site_lat", pa.float64()),
    ("site_lng", pa.float64()),
]
# Sites per cube of the index, on average, and the fewest sites that get one:
# below that, one product with every site costs less than the look-ups.
CUBE_SITES = 128
INDEXED_SITES = 2_000

TIE_STRUCT = pa.struct(SITE_FIELDS + [("distance_km", pa.float64())])


def unit_vectors(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    phi, lam = np.radians(lat), np.radians(lng)
    cphi = np.cos(phi)
    return np.stack([cphi * np.cos(lam), cphi * np.sin(lam), np.sin(phi)], axis=1)


def haversine(lat1, lng1, lat2, lng2):
    """Haversine km, differences in degrees converted to radians, with the
    ``1 - h`` clamp for antipodal pairs."""
    h = np.sin(np.radians(lat2 - lat1) / 2) ** 2 + (
        np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * np.sin(np.radians(lng2 - lng1) / 2) ** 2
    )
    return np.arctan2(np.sqrt(h), np.sqrt(np.maximum(1 - h, 0.0))) * (2 * EARTH_RADIUS_KM)


def pack_sites(table: pa.Table) -> dict:
    """Site vectors and attributes in the form the kernel broadcasts.

    When the table has ``valid_from`` and ``valid_to`` (microseconds since
    the epoch, null meaning unbounded) each row is a site version, used only
    by pings whose time falls in ``[valid_from, valid_to)``.
    """
    table = table.sort_by([("site_id", "ascending"), ("ident", "ascending")])
    cols = {n: table.column(n).combine_chunks().cast(t) for n, t in SITE_FIELDS}
    xyz = unit_vectors(cols["site_lat"].to_numpy(), cols["site_lng"].to_numpy())
    ids = cols["site_id"].to_numpy(zero_copy_only=False)
    code = np.cumsum(np.r_[False, ids[1:] != ids[:-1]][:len(ids)])
    packed = {
        "code": code,
        "xyz": xyz,
        "xyz32": xyz.astype(np.float32),
        "lat": cols["site_lat"].to_numpy(),
        "lng": cols["site_lng"].to_numpy(),
        "ident": cols["ident"],
        "site_id": cols["site_id"],
    }
    if "valid_from" in table.column_names:
        lo = table.column("valid_from").combine_chunks().cast(pa.int64())
        hi = table.column("valid_to").combine_chunks().cast(pa.int64())
        packed["from"] = np.asarray(lo.fill_null(np.iinfo(np.int64).min))
        packed["to"] = np.asarray(hi.fill_null(np.iinfo(np.int64).max))
    if len(xyz) >= INDEXED_SITES:
        # A cube's face cuts about its side squared out of the sphere's area of 4 pi.
        packed["side"] = np.sqrt(4 * np.pi * CUBE_SITES / len(xyz))
        packed["cubes"] = order, bounds, _, _ = _cubes(xyz, packed["side"])
        packed["mixed"] = (np.maximum.reduceat(code[order], bounds[:-1])
                           > np.minimum.reduceat(code[order], bounds[:-1]))
        if "from" in packed:
            always = (packed["from"] == np.iinfo(np.int64).min) & (packed["to"] == np.iinfo(np.int64).max)
            packed["lasting"] = np.logical_or.reduceat(always[order], bounds[:-1])
    return packed


def _cubes(xyz: np.ndarray, side: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Points grouped by the cube of space they lie in: their order, each cube's
    bounds in it, and a ball (centre and radius) around each cube's points."""
    at = np.floor((xyz + 1) / side).astype(np.int64)
    cube = (at[:, 0] << 42) | (at[:, 1] << 21) | at[:, 2]
    order = np.argsort(cube, kind="stable")
    bounds = np.flatnonzero(np.r_[True, np.diff(cube[order]) != 0, True])
    sizes = np.diff(bounds)
    centres = np.add.reduceat(xyz[order], bounds[:-1]) / sizes[:, None]
    away = np.linalg.norm(xyz[order] - np.repeat(centres, sizes, axis=0), axis=1)
    return order, bounds, centres, np.maximum.reduceat(away, bounds[:-1])


def _indexed_candidates(pv: np.ndarray, sites: dict, ts: np.ndarray | None, skip: np.ndarray | None = None
                        ) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of :func:`_candidates`, comparing pings with nearby sites only.

    Pings of one cube share their search.  Each has a site at most as far off as
    the farthest point of the nearest ball of sites, so balls that begin beyond
    that distance hold none of its nearest sites.  Where a site id is left out, only a
    ball of several ids is sure to have such a site; of site versions, only a ball
    with one that is always valid.
    """
    versions = "from" in sites
    fields = ("xyz", "xyz32", "code", *(("from", "to") if versions else ()))
    certain = np.ones(len(sites["mixed"]), dtype=bool)
    if versions:
        certain = sites["lasting"] & (skip is None)
    elif skip is not None:
        certain = sites["mixed"]
    site_order, site_bounds, site_centres, site_radii = sites["cubes"]
    order, bounds, centres, radii = _cubes(pv, sites["side"])
    rows, cols = [], []
    step = max(1, CHUNK_CELLS // len(site_centres) // 8)
    for start in range(0, len(centres), step):
        some = slice(start, start + step)
        squares = (centres[some] ** 2).sum(axis=1)[:, None] + (site_centres ** 2).sum(axis=1)
        apart = np.sqrt(np.maximum(squares - 2 * centres[some] @ site_centres.T, 0))
        sure = np.where(certain, apart + site_radii, np.inf)
        reach = sure.min(axis=1) + 2 * radii[some] + COARSE_SLACK
        for group, near in enumerate(apart - site_radii <= reach[:, None], start):
            pings = order[bounds[group]:bounds[group + 1]]
            found = np.sort(np.concatenate([site_order[site_bounds[i]:site_bounds[i + 1]]
                                            for i in np.flatnonzero(near)]))
            r, c = _candidates(pv[pings], {k: sites[k][found] for k in fields}, ts[pings] if versions else None,
                               None if skip is None else skip[pings])
            rows.append(pings[r])
            cols.append(found[c])
    r, c = np.concatenate(rows), np.concatenate(cols)
    by_ping = np.argsort(r, kind="stable")
    return r[by_ping], c[by_ping]


def _of_code(code: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, site) for every site with the code wanted in that row; ``code`` is sorted."""
    first, stop = np.searchsorted(code, wanted), np.searchsorted(code, wanted, side="right")
    n = stop - first
    return np.repeat(np.arange(len(wanted)), n), np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _candidates(pv: np.ndarray, sites: dict, ts: np.ndarray | None, skip: np.ndarray | None = None):
    """(ping index, site index) of every candidate, grouped by ping and in
    site order within a ping.

    A single-precision product of all pings and sites keeps the sites within
    ``COARSE_SLACK`` of each ping's best; their dot products are then
    recomputed in double precision and only those within ``DOT_SLACK`` of
    the best remain.  The coarse slack is far above single-precision error,
    so no site the exact test would keep is lost.  ``skip`` has, for each ping, the code of
    the site id that is left out.
    """
    xyz, xyz32 = sites["xyz"], sites["xyz32"]
    pv32 = pv.astype(np.float32)
    step = max(1, CHUNK_CELLS // len(xyz))
    rows, cols = [], []
    versions = "from" in sites
    for start in range(0, len(pv), step):
        dots = pv32[start:start + step] @ xyz32.T
        if versions:
            t = ts[start:start + step, None]
            dots[(t < sites["from"]) | (t >= sites["to"])] = -np.inf
        if skip is not None:
            dots[_of_code(sites["code"], skip[start:start + step])] = -np.inf
        best = dots.max(axis=1, keepdims=True)
        near = dots >= best - COARSE_SLACK
        if versions or skip is not None:
            near &= np.isfinite(dots)
        r, c = np.nonzero(near)
        rows.append(r + start)
        cols.append(c)
    r, c = np.concatenate(rows), np.concatenate(cols)
    if len(r) == 0:
        return r, c
    exact = np.einsum("ij,ij->i", pv[r], xyz[c])
    starts = np.flatnonzero(np.r_[True, r[1:] != r[:-1]])
    group_best = np.maximum.reduceat(exact, starts)
    keep = exact >= np.repeat(group_best, np.diff(np.r_[starts, len(r)])) - DOT_SLACK
    return r[keep], c[keep]


def nearest_pairs(lat: np.ndarray, lng: np.ndarray, sites: dict, ties: str = "all", ts: np.ndarray | None = None,
                  skip: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ping, site and distance of every nearest site, by ping and in site order; of
    each ping's first one only with ``ties="first"``.  See :func:`_candidates` for ``skip``."""
    pv = unit_vectors(lat, lng)
    r, c = (_indexed_candidates(pv, sites, ts, skip) if "cubes" in sites else _candidates(pv, sites, ts, skip))
    d = haversine(lat[r], lng[r], sites["lat"][c], sites["lng"][c])
    if len(r):
        # Candidates come grouped by ping: take each group's minimum.
        starts = np.flatnonzero(np.r_[True, r[1:] != r[:-1]])
        best = np.minimum.reduceat(d, starts)
        keep = d == np.repeat(best, np.diff(np.r_[starts, len(r)]))
        r, c, d = r[keep], c[keep], d[keep]
    if ties == "first":
        _, first = np.unique(r, return_index=True)
        r, c, d = r[first], c[first], d[first]
    return r, c, d


def tie_lists(lat: np.ndarray, lng: np.ndarray, sites: dict, ties: str = "all",
              ts: np.ndarray | None = None) -> pa.ListArray:
    """For each ping, its nearest sites with their distance: all of them
    (``ties="all"``) or only the first in site order (``ties="first"``);
    an empty list when no site is available."""
    n = len(lat)
    if n == 0 or len(sites["xyz"]) == 0:
        empty = pa.StructArray.from_arrays([pa.array([], f.type) for f in TIE_STRUCT],
                                           fields=list(TIE_STRUCT))
        return pa.ListArray.from_arrays(pa.array(np.zeros(n + 1, dtype=np.int32)), empty)
    r, c, d = nearest_pairs(lat, lng, sites, ties, ts)
    counts = np.bincount(r, minlength=n)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    take = pa.array(c, type=pa.int64())
    values = pa.StructArray.from_arrays(
        [sites["ident"].take(take), sites["site_id"].take(take),
         pa.array(sites["lat"][c]), pa.array(sites["lng"][c]), pa.array(d)],
        fields=list(TIE_STRUCT),
    )
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def make_kernel(broadcast_sites, out_schema, ties: str = "all"):
    """The function given to ``mapInArrow``: appends the ``ties`` list.

    ``out_schema`` maps an input batch schema to the output batch schema.
    """

    def run(batches):
        sites = broadcast_sites.value
        for rb in batches:
            lat = rb.column(rb.schema.get_field_index("lat")).to_numpy(zero_copy_only=False)
            lng = rb.column(rb.schema.get_field_index("lng")).to_numpy(zero_copy_only=False)
            ts = None
            if "from" in sites:
                col = rb.column(rb.schema.get_field_index("ts"))
                ts = np.asarray(col.cast(pa.timestamp("us", tz=col.type.tz)).cast(pa.int64()))
            found = tie_lists(lat.astype(np.float64), lng.astype(np.float64), sites, ties, ts)
            yield pa.RecordBatch.from_arrays(list(rb.columns) + [found], schema=out_schema(rb.schema))

    return run


def two_nearest(batches, broadcast_sites):
    """Add to each ping its nearest site's id and distance, and those of the nearest
    site with another id; null where there is none."""
    sites = broadcast_sites.value
    for rb in batches:
        lat, lng = (rb.column(c).to_numpy(zero_copy_only=False) for c in ("lat", "lng"))
        site, other = np.full(len(lat), -1), np.full(len(lat), -1)
        km, next_km = np.full(len(lat), np.nan), np.full(len(lat), np.nan)
        if len(lat) and len(sites["xyz"]):
            r, c, d = nearest_pairs(lat, lng, sites, "first")
            site[r], km[r] = c, d
            r, c, d = nearest_pairs(lat, lng, sites, "first", skip=sites["code"][site])
            other[r], next_km[r] = c, d
        ids, next_ids = (sites["site_id"].take(pa.array(at, mask=at < 0)) for at in (site, other))
        yield pa.RecordBatch.from_arrays(
            [*rb.columns, ids, pa.array(km, from_pandas=True), next_ids, pa.array(next_km, from_pandas=True)],
            names=[*rb.schema.names, "site_id", "distance_km", "next_site_id", "next_km"])
