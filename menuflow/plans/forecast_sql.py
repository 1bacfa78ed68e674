"""Forecast preparation written as SQL over the loaded-warehouse CTEs (DuckDB dialect).

Covers the statistics, the scaled series and the stand-in (previous test day)
predictions; fitted models have no exact statement.
"""

from __future__ import annotations

from menuflow.operators.load_sql import with_warehouse

FEATURE_NAMES = ("daily_sales", "weekday_sin", "weekday_cos", "year_sin", "year_cos")

SERIES_CTES = """
daily AS (SELECT order_date, CAST(sum(total_price) AS DOUBLE) AS daily_sales FROM line_sales GROUP BY 1),
feat AS (
    SELECT order_date, daily_sales,
           sin(2 * pi() * isodow(order_date) / 7) AS weekday_sin,
           cos(2 * pi() * isodow(order_date) / 7) AS weekday_cos,
           sin(2 * pi() * dayofyear(order_date) / 365) AS year_sin,
           cos(2 * pi() * dayofyear(order_date) / 365) AS year_cos,
           CASE WHEN order_date < DATE '2015-09-01' THEN 'train'
                WHEN order_date < DATE '2015-11-01' THEN 'valid' ELSE 'test' END AS split
    FROM daily WHERE order_date >= DATE '2015-01-01'
),
stats AS (
    SELECT avg(daily_sales) AS m_daily_sales, CASE WHEN stddev_pop(daily_sales) = 0 THEN 1.0 ELSE stddev_pop(daily_sales) END AS s_daily_sales,
           avg(weekday_sin) AS m_weekday_sin, CASE WHEN stddev_pop(weekday_sin) = 0 THEN 1.0 ELSE stddev_pop(weekday_sin) END AS s_weekday_sin,
           avg(weekday_cos) AS m_weekday_cos, CASE WHEN stddev_pop(weekday_cos) = 0 THEN 1.0 ELSE stddev_pop(weekday_cos) END AS s_weekday_cos,
           avg(year_sin) AS m_year_sin, CASE WHEN stddev_pop(year_sin) = 0 THEN 1.0 ELSE stddev_pop(year_sin) END AS s_year_sin,
           avg(year_cos) AS m_year_cos, CASE WHEN stddev_pop(year_cos) = 0 THEN 1.0 ELSE stddev_pop(year_cos) END AS s_year_cos
    FROM feat WHERE split = 'train'
),
test_rows AS (
    SELECT f.order_date, f.daily_sales,
           row_number() OVER (ORDER BY f.order_date) AS i,
           lag(f.daily_sales) OVER (ORDER BY f.order_date) AS previous_sales
    FROM feat f WHERE f.split = 'test'
),
stand_in AS (
    SELECT t.order_date,
           CAST(CAST((t.previous_sales - s.m_daily_sales) / s.s_daily_sales AS FLOAT) AS DOUBLE) * s.s_daily_sales
             + s.m_daily_sales AS value
    FROM test_rows t, stats s WHERE t.i > 10
)
"""

SCALER_FIT_SQL = with_warehouse(
    " UNION ALL ".join(
        f"SELECT '{f}' AS feature, m_{f} AS mean, s_{f} AS scale FROM stats" for f in FEATURE_NAMES
    ),
    SERIES_CTES,
)
SCALER_TRANSFORM_SQL = with_warehouse(
    "SELECT f.order_date, f.split, "
    + ", ".join(f"(f.{n} - s.m_{n}) / s.s_{n} AS {n}" for n in FEATURE_NAMES)
    + " FROM feat f, stats s",
    SERIES_CTES,
)
SCALER_INVERSE_SQL = with_warehouse("SELECT order_date, value FROM stand_in", SERIES_CTES)
ACTUAL_VS_PREDICTED_SQL = with_warehouse(
    """
    SELECT t.order_date, t.daily_sales AS actual, p.value AS predicted
    FROM test_rows t LEFT JOIN stand_in p USING (order_date)
    """,
    SERIES_CTES,
)
