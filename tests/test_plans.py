"""Physical plans: no row-at-a-time Python, no Cartesian products, pruned scans."""

from nearfield.operators import grid, nearest
from nearfield.plans import matching, records, reports
from nearfield.plans.tables import pings, sites


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf001):
    plan = _plan(matching.nearest_site(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInArrow" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan


def test_history_jobs_scan_the_pings_once(spark, sf001):
    for job in (records.late_ping_report, reports.nearest_site_changes):
        out = job(spark, sf001)
        out.collect()
        final = _plan(out).split("== Initial Plan ==")[0]
        assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_rows_at_minimum_search_once(spark, sf001):
    out = matching.rows_at_minimum(spark, sf001)
    out.collect()
    assert _plan(out).split("== Initial Plan ==")[0].count("MapInArrow") == 1


def test_grid_round_is_an_equi_join(spark, sf001):
    pairs = grid.pairs_within(pings(spark, sf001), sites(spark, sf001), 200.0)
    plan = _plan(pairs)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_site_snapshot_reads_four_columns(spark, sf001):
    plan = _plan(sites(spark, sf001))
    assert "ReadSchema: struct<ident:string,latitude:string,longitude:string,iata_code:string>" in plan


def test_broadcast_is_size_checked(spark, sf001):
    assert nearest.choose_strategy(sites(spark, sf001), broadcast_limit=10) == "grid"
    assert nearest.choose_strategy(sites(spark, sf001)) == "broadcast"
