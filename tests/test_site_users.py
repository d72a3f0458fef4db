"""The nearest users of each site against sorting all of them."""

import numpy as np
import pytest

from nearfield.operators.kernel import haversine
from nearfield.operators.site_users import nearest_users_per_site

USERS = "user_id string, lat double, lng double"
SITES = "ident string, site_id string, site_lat double, site_lng double"


@pytest.mark.parametrize("n_users,n_sites,k", [(0, 5, 3), (4, 5, 10), (3000, 0, 3), (3000, 60, 7)])
def test_equals_sorting_all_users(spark, monkeypatch, n_users, n_sites, k):
    rng = np.random.default_rng(n_users + n_sites)
    spots = np.stack([rng.uniform(-90, 90, n_users), rng.uniform(-180, 180, n_users)], axis=1).round(2)
    spots[: n_users // 3] = (10.0, 20.0)  # a third of all users at one place
    users = [(f"ü{i * 7919 % 10007}", *map(float, spot)) for i, spot in enumerate(spots)]
    sites = [(f"i{i}", f"s{i % 50}", float(rng.uniform(-90, 90)), float(rng.uniform(-180, 180))) for i in range(n_sites)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        got = nearest_users_per_site(spark.createDataFrame(users, USERS).repartition(3),
                                     spark.createDataFrame(sites, SITES), k).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = set()
    for site_id in {s[1] for s in sites}:
        places = [s[2:] for s in sites if s[1] == site_id]
        far = sorted((min(float(haversine(lat, lng, *p)) for p in places), user_id) for user_id, lat, lng in users)
        want |= {(site_id, rank, user_id) for rank, (_, user_id) in enumerate(far[:k], 1)}
    assert {tuple(r)[:3] for r in got} == want and len(got) == len(want)
