"""Every job with a SQL statement of the same question, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from menuflow import jobs
from menuflow.operators import ingredients_sql, load_sql, quality_sql
from menuflow.plans import forecast_sql, reports_sql
from menuflow.sources import warehouse_sql

TABLES = ("deliveries", "product_types", "products", "sales_orders", "order_details", "inbox_files")

PAIRS = {
    "warehouse_load": (jobs.warehouse_load, load_sql.WAREHOUSE_LOAD_SQL),
    "load_product_types": (jobs.load_product_types, load_sql.LOADED_PRODUCT_TYPES_SQL),
    "load_products": (jobs.load_products, load_sql.LOADED_PRODUCTS_SQL),
    "load_orders": (jobs.load_orders, load_sql.LOADED_ORDERS_SQL),
    "load_order_details": (jobs.load_order_details, load_sql.LOADED_ORDER_DETAILS_SQL),
    "orphan_lines": (jobs.orphan_lines, load_sql.ORPHAN_LINES_SQL),
    "order_arrival_lag": (jobs.order_arrival_lag, load_sql.ORDER_ARRIVAL_LAG_SQL),
    "resent_key_conflicts": (jobs.resent_key_conflicts, load_sql.RESENT_KEY_CONFLICTS_SQL),
    "check_unique_key": (jobs.check_unique_key, quality_sql.UNIQUE_KEY_VIOLATIONS_SQL),
    "check_not_null": (jobs.check_not_null, quality_sql.NOT_NULL_VIOLATIONS_SQL),
    "check_foreign_key": (jobs.check_foreign_key, quality_sql.FOREIGN_KEY_ORPHANS_SQL),
    "enrich_order_lines": (jobs.enrich_order_lines, reports_sql.ENRICHED_LINES_SQL),
    "line_sales": (jobs.line_sales, reports_sql.LINE_SALES_SQL),
    "sales_by_category": (jobs.sales_by_category, reports_sql.SALES_BY_CATEGORY_SQL),
    "sales_over_time": (jobs.sales_over_time, reports_sql.SALES_OVER_TIME_SQL),
    "sales_drill_down": (jobs.sales_drill_down, reports_sql.SALES_DRILL_DOWN_SQL),
    "cross_filter_sales_over_time": (jobs.cross_filter_sales_over_time, reports_sql.CROSS_FILTER_SALES_OVER_TIME_SQL),
    "busy_days": (jobs.busy_days, reports_sql.BUSY_DAYS_SQL),
    "busy_hours": (jobs.busy_hours, reports_sql.BUSY_HOURS_SQL),
    "top_products": (jobs.top_products, reports_sql.TOP_PRODUCTS_SQL),
    "cross_filter_top_products": (jobs.cross_filter_top_products, reports_sql.CROSS_FILTER_TOP_PRODUCTS_SQL),
    "sales_period_change": (jobs.sales_period_change, reports_sql.SALES_PERIOD_CHANGE_SQL),
    "category_share_by_period": (jobs.category_share_by_period, reports_sql.CATEGORY_SHARE_BY_PERIOD_SQL),
    "sales_restatement": (jobs.sales_restatement, reports_sql.SALES_RESTATEMENT_SQL),
    "products_bought_together": (jobs.products_bought_together, reports_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "product_price_history": (jobs.product_price_history, reports_sql.PRODUCT_PRICE_HISTORY_SQL),
    "total_sales": (jobs.total_sales, reports_sql.TOTAL_SALES_SQL),
    "daily_sales": (jobs.daily_sales, reports_sql.DAILY_SALES_SQL),
    "daily_sales_by_category": (jobs.daily_sales_by_category, reports_sql.DAILY_SALES_BY_CATEGORY_SQL),
    "daily_sales_by_product": (jobs.daily_sales_by_product, reports_sql.DAILY_SALES_BY_PRODUCT_SQL),
    "approx_orders_per_day": (jobs.approx_orders_per_day, reports_sql.APPROX_ORDERS_PER_DAY_SQL),
    "details_for_month": (jobs.details_for_month, reports_sql.DETAILS_FOR_MONTH_SQL),
    "monthly_csv_export": (jobs.monthly_csv_export, reports_sql.MONTHLY_CSV_EXPORT_SQL),
    "month_replay": (jobs.month_replay, reports_sql.MONTH_REPLAY_SQL),
    "daily_features": (jobs.daily_features, reports_sql.DAILY_FEATURES_SQL),
    "chronological_split": (jobs.chronological_split, reports_sql.CHRONOLOGICAL_SPLIT_SQL),
    "split_ingredients": (jobs.split_ingredients, ingredients_sql.SPLIT_INGREDIENTS_SQL),
    "ingredient_dictionary": (jobs.ingredient_dictionary, ingredients_sql.INGREDIENT_DICTIONARY_SQL),
    "ingredient_bridge": (jobs.ingredient_bridge, ingredients_sql.INGREDIENT_BRIDGE_SQL),
    "ingredient_usage": (jobs.ingredient_usage, ingredients_sql.INGREDIENT_USAGE_SQL),
    "ingredient_usage_by_day": (jobs.ingredient_usage_by_day, ingredients_sql.INGREDIENT_USAGE_BY_DAY_SQL),
    "top_ingredients": (jobs.top_ingredients, ingredients_sql.TOP_INGREDIENTS_SQL),
    "ingredient_spelling_variants": (jobs.ingredient_spelling_variants, ingredients_sql.SPELLING_VARIANTS_SQL),
    "warehouse_init": (jobs.warehouse_init, warehouse_sql.WAREHOUSE_TABLE_COUNTS_SQL),
    "mart_refresh": (jobs.mart_refresh, warehouse_sql.MART_COUNTS_SQL),
    "scaler_fit": (jobs.scaler_fit, forecast_sql.SCALER_FIT_SQL),
    "scaler_transform": (jobs.scaler_transform, forecast_sql.SCALER_TRANSFORM_SQL),
    "scaler_inverse": (jobs.scaler_inverse, forecast_sql.SCALER_INVERSE_SQL),
    "actual_vs_predicted": (jobs.actual_vs_predicted, forecast_sql.ACTUAL_VS_PREDICTED_SQL),
}

# Estimates are compared within this relative error instead of exactly.
APPROXIMATE = {"approx_orders_per_day": ("orders", 0.05)}


def _norm(v):
    if isinstance(v, Decimal):
        return ("dec", str(v.quantize(Decimal("0.01"))))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v + 0.0, 6) + 0.0)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return (type(v).__name__, v)


def _rows(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, small_root, name):
    job, sql = PAIRS[name]
    got_df = job(spark, small_root)
    got = [r.asDict() for r in got_df.collect()]
    expected, cols = duck(small_root, sql)
    assert list(got_df.columns) == cols, name
    if name in APPROXIMATE:
        col, tol = APPROXIMATE[name]
        keys = [c for c in cols if c != col]
        exp = {tuple(r[k] for k in keys): r[col] for r in expected}
        assert {tuple(r[k] for k in keys) for r in got} == set(exp)
        for r in got:
            truth = exp[tuple(r[k] for k in keys)]
            assert abs(r[col] - truth) <= tol * truth
        return
    assert _rows(got, cols) == _rows(expected, cols), name
