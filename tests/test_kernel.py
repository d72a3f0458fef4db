"""The indexed site search against the search over every site."""

import numpy as np
import pyarrow as pa
import pytest

from nearfield.operators import kernel


def _table(lat, lng):
    ids = [f"S{i:06d}" for i in range(len(lat))]
    return pa.table({"ident": ids, "site_id": ids, "site_lat": lat, "site_lng": lng})


@pytest.mark.parametrize("spread", [90.0, 1.0, 0.0])
def test_index_finds_the_same_ties(spread):
    rng = np.random.default_rng(7)
    n = kernel.INDEXED_SITES
    # Whole degrees put many sites on one spot; the rest lie anywhere, poles and antimeridian included.
    lat = np.concatenate([rng.integers(-90, 91, n), rng.uniform(-spread, spread, n), [90, -90, 0, 0]]).astype(float)
    lng = np.concatenate([rng.integers(-180, 181, n), rng.uniform(-2 * spread, 2 * spread, n), [0, 0, 180, -180]])
    sites = kernel.pack_sites(_table(lat, lng.astype(float)))
    plain = {name: value for name, value in sites.items() if name != "cubes"}
    assert len(plain) < len(sites)
    ping_lat = np.concatenate([rng.uniform(-90, 90, 500), lat[::40], [90, -90, 0, 0]])
    ping_lng = np.concatenate([rng.uniform(-180, 180, 500), lng[::40], [10, 10, 180, -180]]).astype(float)
    assert kernel.tie_lists(ping_lat, ping_lng, sites).equals(kernel.tie_lists(ping_lat, ping_lng, plain))


def test_index_finds_the_same_site_versions():
    rng = np.random.default_rng(8)
    n = 2 * kernel.INDEXED_SITES
    lat, lng = rng.uniform(-90, 90, n), rng.uniform(-180, 180, n)
    # North of 60 degrees no site is always valid.
    changed = (rng.random(n) < 0.1) | (lat > 60)
    first, last = rng.integers(0, 50, n), rng.integers(50, 100, n)
    versions = _table(lat, lng).append_column("valid_from", pa.array(first, mask=~changed)).append_column(
        "valid_to", pa.array(last, mask=~changed | (first % 2 == 0)))
    sites = kernel.pack_sites(versions)
    plain = {name: value for name, value in sites.items() if name != "cubes"}
    assert len(plain) < len(sites)
    at, ts = (rng.uniform(-90, 90, 800), rng.uniform(-180, 180, 800)), rng.integers(0, 100, 800)
    assert kernel.tie_lists(*at, sites, ts=ts).equals(kernel.tie_lists(*at, plain, ts=ts))
