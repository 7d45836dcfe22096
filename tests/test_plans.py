"""Physical plans: lookups broadcast, no Python in the KPI, no pair explosion."""

from __future__ import annotations

from tests.conftest import tables
from wavelake.plans import table_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_plan_shape(spark):
    plan = _plan(table_jobs.kpi_daily_subscriber(spark, tables("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortAggregate" not in plan


def test_staging_scan_reads_only_used_columns(spark):
    df = table_jobs.subscribers_5g(spark, tables("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<servedimsi:string,timeoffirstusage:string>" in plan


def test_reports_have_no_cross_products(spark):
    for name in ("regional_5g_volume", "top_wilayas", "usage_volume_reconciliation", "home_wilaya_mismatch",
                 "cell_region_imputation"):
        plan = _plan(getattr(table_jobs, name)(spark, tables("sf0.001")))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_lookups_beyond_the_bound_are_not_broadcast(spark):
    from wavelake.operators.lookups import bounded_broadcast

    big = spark.range(0, 100).withColumnRenamed("id", "k")
    small = spark.range(0, 5).withColumnRenamed("id", "k")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        hinted = big.join(bounded_broadcast(small, max_rows=10), "k")
        refused = big.join(bounded_broadcast(small, max_rows=3), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(refused)
        assert refused.count() == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
