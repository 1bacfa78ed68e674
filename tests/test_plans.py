"""Physical plans: no cartesian products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import pytest

from menuflow import jobs
from tests.conftest import data_dir

PLAIN_JOBS = [
    "warehouse_load",
    "load_order_details",
    "orphan_lines",
    "resent_key_conflicts",
    "order_arrival_lag",
    "check_unique_key",
    "check_not_null",
    "check_foreign_key",
    "check_types",
    "enrich_order_lines",
    "line_sales",
    "details_for_month",
    "sales_by_category",
    "sales_drill_down",
    "total_sales",
    "busy_hours",
    "top_products",
    "cross_filter_top_products",
    "sales_period_change",
    "category_share_by_period",
    "approx_orders_per_day",
    "daily_sales_by_product",
    "ingredient_dictionary",
    "ingredient_bridge",
    "ingredient_usage",
    "ingredient_usage_by_day",
    "top_ingredients",
    "ingredient_spelling_variants",
    "scaler_transform",
    "lookback_windows",
    "scaler_inverse",
]
MODEL_JOBS = ["forecast_train", "loss_history", "early_stopping", "forecast_predict", "category_revenue_forecast"]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_cartesian_and_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in (*FORBIDDEN, "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert op not in plan, (name, op)


def test_checks_read_only_the_columns_they_use(spark):
    plan = _plan(jobs.check_not_null(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<quantity:int,delivery_id:bigint>" in plan
    assert "ReadSchema: struct<order_date:date,order_time:string,delivery_id:bigint>" in plan
