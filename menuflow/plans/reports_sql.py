"""Dashboard reports written as SQL over the loaded-warehouse CTEs, to check the Spark reports against.

Each constant is a full statement (DuckDB dialect) over the staged tables.
"""

from __future__ import annotations

from menuflow.operators.load_sql import with_warehouse

ENRICHED_LINES_SQL = with_warehouse(
    """
    SELECT d.order_details_id, d.order_id, o.order_date, o.order_time, d.product_id, t.name, t.category,
           p.size, d.quantity, p.price, CAST(d.quantity * p.price AS DECIMAL(16, 2)) AS amount
    FROM d_win d JOIN o_win o USING (order_id) JOIN p_win p USING (product_id)
         JOIN t_win t ON t.product_type_id = p.product_type_id
    """
)
LINE_SALES_SQL = with_warehouse("SELECT * FROM line_sales")
SALES_BY_CATEGORY_SQL = with_warehouse(
    """
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start, category,
           CAST(sum(total_price) AS DECIMAL(26, 2)) AS sales, count(*) AS lines
    FROM line_sales GROUP BY 1, 2
    """
)
SALES_OVER_TIME_SQL = with_warehouse(
    """
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start,
           CAST(sum(total_price) AS DECIMAL(26, 2)) AS sales, count(*) AS lines
    FROM line_sales GROUP BY 1
    """
)
SALES_DRILL_DOWN_SQL = with_warehouse(
    """
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start, name,
           CAST(sum(total_price) AS DECIMAL(26, 2)) AS sales, count(*) AS lines
    FROM line_sales WHERE category = 'Classic' GROUP BY 1, 2
    """
)
CROSS_FILTER_SALES_OVER_TIME_SQL = with_warehouse(
    """
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start,
           CAST(sum(total_price) AS DECIMAL(26, 2)) AS sales, count(*) AS lines
    FROM line_sales WHERE category IN ('Classic') GROUP BY 1
    """
)
BUSY_DAYS_SQL = with_warehouse(
    """
    SELECT order_date, CAST(sum(total_price) AS DECIMAL(26, 2)) AS sales, count(*) AS lines
    FROM line_sales GROUP BY 1
    """
)
BUSY_HOURS_SQL = with_warehouse(
    """
    SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, CAST(substr(order_time, 1, 2) AS INTEGER) AS hour,
           CAST(sum(total_price) AS DECIMAL(26, 2)) AS sales, count(*) AS lines
    FROM line_sales GROUP BY 1, 2
    """
)
TOP_PRODUCTS_SQL = with_warehouse(
    """
    SELECT CAST(row_number() OVER (ORDER BY lines DESC, name) AS INTEGER) AS rank, name, lines, sales
    FROM (SELECT name, count(*) AS lines, CAST(sum(total_price) AS DECIMAL(26, 2)) AS sales
          FROM line_sales GROUP BY name)
    ORDER BY rank LIMIT 10
    """
)
CROSS_FILTER_TOP_PRODUCTS_SQL = with_warehouse(
    """
    SELECT CAST(row_number() OVER (ORDER BY lines DESC, name) AS INTEGER) AS rank, name, lines, sales
    FROM (SELECT name, count(*) AS lines, CAST(sum(total_price) AS DECIMAL(26, 2)) AS sales
          FROM line_sales WHERE category IN ('Classic') GROUP BY name)
    ORDER BY rank LIMIT 10
    """
)
SALES_PERIOD_CHANGE_SQL = with_warehouse(
    """
    SELECT m.period_start, m.sales, prev.sales AS previous_sales,
           CASE WHEN prev.sales IS NULL OR prev.sales = 0 THEN NULL
                ELSE CAST(m.sales AS DOUBLE) / CAST(prev.sales AS DOUBLE) - 1 END AS change
    FROM monthly m LEFT JOIN monthly prev ON prev.period_start = CAST(m.period_start - INTERVAL 1 MONTH AS DATE)
    """,
    """
    monthly AS (
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start,
               CAST(sum(total_price) AS DECIMAL(26, 2)) AS sales
        FROM line_sales GROUP BY 1
    )
    """,
)
CATEGORY_SHARE_BY_PERIOD_SQL = with_warehouse(
    """
    SELECT period_start, category, sales,
           CASE WHEN sum(sales) OVER (PARTITION BY period_start) = 0 THEN NULL
                ELSE CAST(sales AS DOUBLE) / CAST(sum(sales) OVER (PARTITION BY period_start) AS DOUBLE) END AS share
    FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start, category,
                 CAST(sum(total_price) AS DECIMAL(26, 2)) AS sales
          FROM line_sales GROUP BY 1, 2)
    """
)
TOTAL_SALES_SQL = with_warehouse(
    """
    SELECT g.grain, g.period_start,
           CAST(coalesce((SELECT sum(total_price) FROM line_sales l
                          WHERE l.order_date >= g.period_start AND l.order_date < g.period_end), 0) AS DECIMAL(26, 2)) AS sales
    FROM (
        SELECT 'day' AS grain, CAST(as_of - INTERVAL 1 DAY AS DATE) AS period_start, as_of AS period_end FROM latest
        UNION ALL
        SELECT 'week', CAST(date_trunc('week', as_of) - INTERVAL 7 DAY AS DATE), CAST(date_trunc('week', as_of) AS DATE) FROM latest
        UNION ALL
        SELECT 'month', CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE), CAST(date_trunc('month', as_of) AS DATE) FROM latest
    ) g
    """,
    "latest AS (SELECT max(order_date) AS as_of FROM line_sales)",
)
DAILY_SALES_SQL = with_warehouse(
    "SELECT order_date, CAST(sum(total_price) AS DECIMAL(26, 2)) AS daily_sales FROM line_sales GROUP BY 1"
)
DAILY_SALES_BY_CATEGORY_SQL = with_warehouse(
    """
    SELECT category, order_date, CAST(sum(total_price) AS DECIMAL(26, 2)) AS daily_sales
    FROM line_sales GROUP BY 1, 2
    """
)
DAILY_SALES_BY_PRODUCT_SQL = with_warehouse(
    """
    SELECT d.product_id, o.order_date, CAST(sum(d.quantity * p.price) AS DECIMAL(26, 2)) AS daily_sales,
           CAST(sum(d.quantity) AS BIGINT) AS quantity
    FROM d_win d JOIN o_win o USING (order_id) JOIN p_win p USING (product_id)
         JOIN t_win t ON t.product_type_id = p.product_type_id
    GROUP BY 1, 2
    """
)
APPROX_ORDERS_PER_DAY_SQL = with_warehouse(
    """
    SELECT o.order_date, count(DISTINCT d.order_id) AS orders
    FROM d_win d JOIN o_win o USING (order_id) JOIN p_win p USING (product_id)
         JOIN t_win t ON t.product_type_id = p.product_type_id
    GROUP BY 1
    """
)
DETAILS_FOR_MONTH_SQL = with_warehouse(
    """
    SELECT d.order_details_id, d.order_id, d.product_id, d.quantity FROM d_win d
    WHERE d.order_id IN (SELECT order_id FROM o_win WHERE strftime(order_date, '%Y_%m') = '2015_06')
    """
)
MONTHLY_CSV_EXPORT_SQL = with_warehouse(
    """
    SELECT strftime(o.order_date, '%Y_%m') AS year_month, count(*) AS orders,
           CAST(coalesce(sum((SELECT count(*) FROM d_win d WHERE d.order_id = o.order_id)), 0) AS BIGINT) AS lines
    FROM o_win o GROUP BY 1
    """
)
MONTH_REPLAY_SQL = with_warehouse(
    """
    SELECT feed, rows FROM (
        SELECT 'orders' AS feed, count(*) AS rows FROM o_win WHERE strftime(order_date, '%Y_%m') = '2015_06'
        UNION ALL
        SELECT 'order_details', count(*) FROM d_win
        WHERE order_id IN (SELECT order_id FROM o_win WHERE strftime(order_date, '%Y_%m') = '2015_06')
    ) WHERE rows > 0
    """
)
DAILY_FEATURES_SQL = with_warehouse(
    """
    SELECT order_date, CAST(daily_sales AS DOUBLE) AS daily_sales,
           sin(2 * pi() * isodow(order_date) / 7) AS weekday_sin,
           cos(2 * pi() * isodow(order_date) / 7) AS weekday_cos,
           sin(2 * pi() * dayofyear(order_date) / 365) AS year_sin,
           cos(2 * pi() * dayofyear(order_date) / 365) AS year_cos
    FROM (SELECT order_date, sum(total_price) AS daily_sales FROM line_sales GROUP BY 1)
    """
)
CHRONOLOGICAL_SPLIT_SQL = with_warehouse(
    """
    SELECT order_date,
           CASE WHEN order_date < DATE '2015-09-01' THEN 'train'
                WHEN order_date < DATE '2015-11-01' THEN 'valid' ELSE 'test' END AS split
    FROM (SELECT DISTINCT order_date FROM line_sales) WHERE order_date >= DATE '2015-01-01'
    """
)
SALES_RESTATEMENT_SQL = with_warehouse(
    """
    SELECT period_start, delivery_id, received_at, lines, added,
           CAST(sum(added) OVER (PARTITION BY period_start ORDER BY seq) AS DECIMAL(26, 2)) AS sales_to_date
    FROM (
        SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS period_start, d.delivery_id, count(*) AS lines,
               CAST(sum(s.total_price) AS DECIMAL(26, 2)) AS added
        FROM line_sales s JOIN d_win d ON d.order_details_id = s.line_id GROUP BY 1, 2
    ) JOIN dl USING (delivery_id)
    """
)
PRODUCTS_BOUGHT_TOGETHER_SQL = with_warehouse(
    """
    SELECT a.name AS product_a, b.name AS product_b, count(*) AS orders, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
           count(*) * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.name < b.name
         JOIN per_name x ON x.name = a.name JOIN per_name y ON y.name = b.name
    GROUP BY 1, 2
    """,
    """
    held AS (
        SELECT DISTINCT d.order_id, t.name
        FROM d_win d JOIN p_win p USING (product_id) JOIN t_win t ON t.product_type_id = p.product_type_id
    ),
    per_name AS (SELECT name, count(*) AS n FROM held GROUP BY 1)
    """,
)
PRODUCT_PRICE_HISTORY_SQL = with_warehouse(
    """
    SELECT s.product_id, s.delivery_id, s.row_no, dl.received_at, s.price, w.price AS kept_price,
           coalesce(w.delivery_id = s.delivery_id, false) AS kept
    FROM products s LEFT JOIN dl USING (delivery_id) LEFT JOIN p_win w ON w.product_id = s.product_id
    WHERE s.product_id IS NOT NULL AND s.price IS NOT NULL
    """
)
