"""Approximate reports within their error bounds, audits with planted
errors, and order-independent merges."""

import bisect
from pyspark.sql import functions as F

from nearfield.operators import audit, matches, nearest
from nearfield.plans import reports as report_jobs
from nearfield.plans.tables import pings, sites, table


def test_distance_quantiles_within_rank_error(spark, sf001):
    values = sorted(r.distance_km for r in report_jobs._per_ping(spark, sf001).collect())
    got = report_jobs.approx_distance_quantiles(spark, sf001).collect()
    n = len(values)
    assert sorted(r.quantile for r in got) == [0.5, 0.9, 0.99]
    for r in got:
        i = bisect.bisect_left(values, r.distance_km)
        assert i < n and abs(values[i] - r.distance_km) <= 1e-9 * max(1.0, r.distance_km)
        assert (r.quantile - 0.01) * n - 1 <= i <= (r.quantile + 0.01) * n + 1


def test_audit_flags_planted_changes(spark, sf001):
    ps, ss = pings(spark, sf001, distinct=False), sites(spark, sf001)
    users = table(spark, sf001, "expectations")
    claims = nearest.nearest_site_per_user(ps, ss)
    clean = audit.audit_matches(claims, ps, ss, users)
    assert clean.count() > 0 and clean.where(~F.col("ok")).count() == 0
    chosen = [r.user_id for r in users.select("user_id").distinct().collect()]
    listed = claims.where(F.col("user_id").isin(chosen)).orderBy("user_id", "site_id").collect()
    removed, altered = listed[0], listed[1]
    planted = (
        claims.where(~((F.col("user_id") == removed.user_id) & (F.col("site_id") == removed.site_id)))
        .withColumn("site_id", F.when((F.col("user_id") == altered.user_id)
                                      & (F.col("site_id") == altered.site_id), F.lit("ZZZ"))
                    .otherwise(F.col("site_id")))
    )
    bad = {(r.user_id, r.claimed_site_id, r.expected_site_id)
           for r in audit.audit_matches(planted, ps, ss, users).where(~F.col("ok")).collect()}
    assert (removed.user_id, None, removed.site_id) in bad
    assert (altered.user_id, "ZZZ", None) in bad
    assert (altered.user_id, None, altered.site_id) in bad


def test_current_matches_independent_of_batching(spark, sf001):
    ps, ss = pings(spark, sf001), sites(spark, sf001)
    whole = matches.current_matches(ps, ss)
    a = matches.current_matches(ps.where(F.col("partition") % 2 == 0), ss)
    b = matches.current_matches(ps.where(F.col("partition") % 2 == 1), ss)
    for first, second in ((a, b), (b, a)):
        merged = matches.merge_current_matches(matches.merge_current_matches(None, first), second)
        again = matches.merge_current_matches(merged, second)
        for got in (merged, again):
            assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_coverage_by_country_within_rank_error(spark, sf001):
    matched = report_jobs._per_ping(spark, sf001)
    countries = table(spark, sf001, "airports").select("ident", "iso_country")
    exact = {}
    for r in matched.join(countries, "ident").select("iso_country", "distance_km", "user_id").collect():
        exact.setdefault(r.iso_country, []).append((r.distance_km, r.user_id))
    got = report_jobs.site_coverage_by_country(spark, sf001).collect()
    assert {r.iso_country for r in got} == set(exact)
    for r in got:
        values = sorted(d for d, _ in exact[r.iso_country])
        n = len(values)
        assert r.pings == n and r.users == len({u for _, u in exact[r.iso_country]})
        for q, v in ((0.5, r.median_km), (0.9, r.p90_km)):
            below, at_or_below = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert below < n and values[below] == v
            # With repeated values, v is right when the ranks it covers meet
            # the allowed band around q * n.
            assert below <= (q + 0.01) * n + 1 and at_or_below >= (q - 0.01) * n - 1
