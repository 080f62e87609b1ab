"""Physical plans: date bounds reach the scans, columns are pruned, and no plan
uses a Python UDF, a cartesian product or a nested-loop join."""

import glob
import re

import pytest

from tillsight import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

PLANNED = ["daily_kpi_report", "upsell_rate_report", "delivery_report", "product_mix_report", "daypart_report",
           "register_table_report", "register_matrix_report", "principal_day_kpis", "secure_rows",
           "store_directory", "reconcile_sales_facts", "restated_days", "delivery_penetration_daily"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_slow_operators(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_anchor_bounds_reach_the_scan(spark, small):
    plan = _plan(jobs.daily_kpi_report(spark, small))
    assert "PushedFilters: [IsNotNull(date_id), GreaterThanOrEqual(date_id," in plan


def test_product_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.product_mix_report(spark, small))
    scan = [line for line in plan.splitlines() if "product_mix_daily" in line][0]
    assert "ReadSchema: struct<date_id:int,unified_team_sk:string,product_sk_n:string,cantidad" in scan


@pytest.mark.parametrize("name, fact", [("daily_kpi_report", "daily_metrics"), ("product_mix_report", "product_mix_daily"),
                                        ("hourly_curve_report", "sales_by_hour"), ("daypart_report", "sales_by_hour"),
                                        ("principal_day_kpis", "daily_metrics")])
def test_facts_are_scanned_once(spark, small, name, fact):
    df = getattr(jobs, name)(spark, small)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert len([line for line in final.splitlines() if "FileScan" in line and f"/{fact}.parquet" in line]) == 1
