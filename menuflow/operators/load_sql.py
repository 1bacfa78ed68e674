"""The warehouse load written as one SQL statement, to check the Spark load against.

``LOADED_WAREHOUSE_CTES`` is a WITH-list over the staged tables (deliveries,
product_types, products, sales_orders, order_details) in standard SQL with
window functions, as DuckDB runs it. Deliveries are numbered in arrival order,
a row's position is ``4 * delivery number + feed rank``, and each feed's loaded
rows are the earliest kept rows of loaded files. It defines:

* ``t_win``, ``p_win``, ``o_win``, ``d_win``: loaded product types, products,
  order headers and order lines, with ``pos`` and ``delivery_id``;
* ``file_status``: (delivery_id, feed, rows, loaded, status) per file;
* ``d_checked``: staged lines of non-rejected files with their parent flags.

Prefix it to a final SELECT with :func:`with_warehouse`.
"""

from __future__ import annotations

ORDER_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

LOADED_WAREHOUSE_CTES = f"""
dl AS (
    SELECT delivery_id, received_at, row_number() OVER (ORDER BY received_at, delivery_id) AS seq
    FROM deliveries
),
t AS (SELECT s.*, dl.seq * 4 AS pos FROM product_types s JOIN dl USING (delivery_id)),
t_file AS (
    SELECT delivery_id, count(*) AS n,
           bool_or(product_type_id IS NULL) OR count(product_type_id) <> count(DISTINCT product_type_id) AS rejected,
           bool_or(name IS NULL OR category IS NULL OR ingredients IS NULL) AS failed
    FROM t GROUP BY delivery_id
),
t_win AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT t.*, row_number() OVER (PARTITION BY product_type_id ORDER BY pos) AS rn
        FROM t JOIN t_file f USING (delivery_id) WHERE NOT f.rejected AND NOT f.failed
    ) WHERE rn = 1
),
p AS (SELECT s.*, dl.seq * 4 + 1 AS pos FROM products s JOIN dl USING (delivery_id)),
p_file0 AS (
    SELECT delivery_id, count(*) AS n,
           bool_or(product_id IS NULL) OR count(product_id) <> count(DISTINCT product_id) AS rejected
    FROM p GROUP BY delivery_id
),
p_kept AS (
    SELECT p.* FROM p JOIN p_file0 f USING (delivery_id)
    WHERE NOT f.rejected
      AND EXISTS (SELECT 1 FROM t_win w WHERE w.product_type_id = p.product_type_id AND w.pos < p.pos)
),
p_fail AS (SELECT delivery_id, bool_or(size IS NULL OR price IS NULL) AS failed FROM p_kept GROUP BY delivery_id),
p_file AS (
    SELECT f.delivery_id, f.n, f.rejected, coalesce(x.failed, false) AS failed
    FROM p_file0 f LEFT JOIN p_fail x USING (delivery_id)
),
p_win AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT k.*, row_number() OVER (PARTITION BY product_id ORDER BY pos) AS rn
        FROM p_kept k JOIN p_file f USING (delivery_id) WHERE NOT f.failed
    ) WHERE rn = 1
),
o AS (SELECT s.*, dl.seq * 4 + 2 AS pos FROM sales_orders s JOIN dl USING (delivery_id)),
o_file AS (
    SELECT delivery_id, count(*) AS n,
           bool_or(order_id IS NULL) OR count(order_id) <> count(DISTINCT order_id)
             OR bool_or(order_time IS NOT NULL AND NOT regexp_full_match(order_time, '{ORDER_TIME_PATTERN}')) AS rejected,
           bool_or(order_date IS NULL OR order_time IS NULL) AS failed
    FROM o GROUP BY delivery_id
),
o_win AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT o.*, row_number() OVER (PARTITION BY order_id ORDER BY pos) AS rn
        FROM o JOIN o_file f USING (delivery_id) WHERE NOT f.rejected AND NOT f.failed
    ) WHERE rn = 1
),
d AS (SELECT s.*, dl.seq * 4 + 3 AS pos FROM order_details s JOIN dl USING (delivery_id)),
d_file0 AS (
    SELECT delivery_id, count(*) AS n,
           bool_or(order_details_id IS NULL) OR count(order_details_id) <> count(DISTINCT order_details_id) AS rejected
    FROM d GROUP BY delivery_id
),
d_checked AS (
    SELECT d.*,
           EXISTS (SELECT 1 FROM o_win w WHERE w.order_id = d.order_id AND w.pos < d.pos) AS order_ok,
           EXISTS (SELECT 1 FROM p_win w WHERE w.product_id = d.product_id AND w.pos < d.pos) AS product_ok
    FROM d JOIN d_file0 f USING (delivery_id) WHERE NOT f.rejected
),
d_kept AS (SELECT * FROM d_checked WHERE order_ok AND product_ok),
d_fail AS (SELECT delivery_id, bool_or(quantity IS NULL) AS failed FROM d_kept GROUP BY delivery_id),
d_file AS (
    SELECT f.delivery_id, f.n, f.rejected, coalesce(x.failed, false) AS failed
    FROM d_file0 f LEFT JOIN d_fail x USING (delivery_id)
),
d_win AS (
    SELECT * EXCLUDE (rn, order_ok, product_ok) FROM (
        SELECT k.*, row_number() OVER (PARTITION BY order_details_id ORDER BY pos) AS rn
        FROM d_kept k JOIN d_file f USING (delivery_id) WHERE NOT f.failed
    ) WHERE rn = 1
),
file_status AS (
    SELECT delivery_id, 'product_types' AS feed, n AS rows,
           (SELECT count(*) FROM t_win w WHERE w.delivery_id = f.delivery_id) AS loaded,
           CASE WHEN rejected THEN 'rejected' WHEN failed THEN 'failed' ELSE 'loaded' END AS status
    FROM t_file f
    UNION ALL
    SELECT delivery_id, 'products', n, (SELECT count(*) FROM p_win w WHERE w.delivery_id = f.delivery_id),
           CASE WHEN rejected THEN 'rejected' WHEN failed THEN 'failed' ELSE 'loaded' END
    FROM p_file f
    UNION ALL
    SELECT delivery_id, 'sales_orders', n, (SELECT count(*) FROM o_win w WHERE w.delivery_id = f.delivery_id),
           CASE WHEN rejected THEN 'rejected' WHEN failed THEN 'failed' ELSE 'loaded' END
    FROM o_file f
    UNION ALL
    SELECT delivery_id, 'order_details', n, (SELECT count(*) FROM d_win w WHERE w.delivery_id = f.delivery_id),
           CASE WHEN rejected THEN 'rejected' WHEN failed THEN 'failed' ELSE 'loaded' END
    FROM d_file f
),
line_sales AS (
    SELECT d.order_details_id AS line_id, o.order_date, o.order_time, t.name, t.category,
           CAST(d.quantity * p.price AS DECIMAL(16, 2)) AS total_price
    FROM d_win d JOIN o_win o USING (order_id) JOIN p_win p USING (product_id) JOIN t_win t ON t.product_type_id = p.product_type_id
)
"""


def with_warehouse(select: str, extra_ctes: str = "") -> str:
    """A full statement: the loaded-warehouse CTEs, optional further CTEs, then ``select``."""
    more = f",\n{extra_ctes.strip().rstrip(',')}" if extra_ctes.strip() else ""
    return f"WITH {LOADED_WAREHOUSE_CTES.strip()}{more}\n{select.strip()}"


WAREHOUSE_LOAD_SQL = with_warehouse(
    "SELECT delivery_id, feed, CAST(rows AS BIGINT) AS rows, CAST(loaded AS BIGINT) AS loaded, status FROM file_status"
)
LOADED_PRODUCT_TYPES_SQL = with_warehouse(
    "SELECT product_type_id, name, category, ingredients, delivery_id FROM t_win"
)
LOADED_PRODUCTS_SQL = with_warehouse("SELECT product_id, product_type_id, size, price, delivery_id FROM p_win")
LOADED_ORDERS_SQL = with_warehouse("SELECT order_id, order_date, order_time, delivery_id FROM o_win")
LOADED_ORDER_DETAILS_SQL = with_warehouse(
    "SELECT order_details_id, order_id, product_id, quantity, delivery_id FROM d_win"
)
ORPHAN_LINES_SQL = with_warehouse(
    """
    SELECT order_details_id, delivery_id, order_id, product_id,
           CASE WHEN NOT order_ok AND NOT product_ok THEN 'order_and_product'
                WHEN NOT order_ok THEN 'order' ELSE 'product' END AS reason
    FROM d_checked WHERE NOT (order_ok AND product_ok)
    """
)
ORDER_ARRIVAL_LAG_SQL = with_warehouse(
    """
    SELECT CAST(CAST(dl.received_at AS DATE) - o.order_date AS INTEGER) AS lag_days, count(*) AS orders
    FROM o_win o JOIN dl USING (delivery_id) GROUP BY 1
    """
)

RESENT_KEY_CONFLICTS_SQL = with_warehouse(
    """
    SELECT 'product_types' AS feed, t.product_type_id AS key_value, t.delivery_id, w.delivery_id AS loaded_from
    FROM t JOIN file_status f ON f.delivery_id = t.delivery_id AND f.feed = 'product_types' AND f.status = 'loaded'
         JOIN t_win w ON w.product_type_id = t.product_type_id AND w.pos < t.pos
    WHERE t.name IS DISTINCT FROM w.name OR t.category IS DISTINCT FROM w.category
       OR t.ingredients IS DISTINCT FROM w.ingredients
    UNION ALL
    SELECT 'products', p.product_id, p.delivery_id, w.delivery_id
    FROM p_kept p JOIN file_status f ON f.delivery_id = p.delivery_id AND f.feed = 'products' AND f.status = 'loaded'
         JOIN p_win w ON w.product_id = p.product_id AND w.pos < p.pos
    WHERE p.product_type_id IS DISTINCT FROM w.product_type_id OR p.size IS DISTINCT FROM w.size
       OR p.price IS DISTINCT FROM w.price
    UNION ALL
    SELECT 'sales_orders', CAST(o.order_id AS VARCHAR), o.delivery_id, w.delivery_id
    FROM o JOIN file_status f ON f.delivery_id = o.delivery_id AND f.feed = 'sales_orders' AND f.status = 'loaded'
         JOIN o_win w ON w.order_id = o.order_id AND w.pos < o.pos
    WHERE o.order_date IS DISTINCT FROM w.order_date OR o.order_time IS DISTINCT FROM w.order_time
    UNION ALL
    SELECT 'order_details', CAST(d.order_details_id AS VARCHAR), d.delivery_id, w.delivery_id
    FROM d_kept d JOIN file_status f ON f.delivery_id = d.delivery_id AND f.feed = 'order_details' AND f.status = 'loaded'
         JOIN d_win w ON w.order_details_id = d.order_details_id AND w.pos < d.pos
    WHERE d.order_id IS DISTINCT FROM w.order_id OR d.product_id IS DISTINCT FROM w.product_id
       OR d.quantity IS DISTINCT FROM w.quantity
    """
)

# Per feed: staged rows, key, parent-checked rows and the required columns.
_FAULT_SOURCES = (
    ("product_types", "t", "product_type_id", "t", ("name", "category", "ingredients")),
    ("products", "p", "product_id", "p_kept", ("size", "price")),
    ("sales_orders", "o", "order_id", "o", ("order_date", "order_time")),
    ("order_details", "d", "order_details_id", "d_kept", ("quantity",)),
)

STAGED_FAULTS_SQL = with_warehouse(
    "SELECT f.delivery_id, f.feed, f.status, x.fault, CAST(x.faults AS BIGINT) AS faults\n"
    "FROM faults x JOIN file_status f ON f.delivery_id = x.delivery_id AND f.feed = x.feed AND f.status = x.status\n"
    "WHERE x.faults > 0",
    "faults AS (\n"
    + "\nUNION ALL\n".join(
        f"""
    SELECT delivery_id, '{feed}' AS feed, 'rejected' AS status, 'null_key' AS fault, count(*) AS faults
    FROM {rows} WHERE {key} IS NULL GROUP BY delivery_id
    UNION ALL
    SELECT delivery_id, '{feed}', 'rejected', 'repeated_key', sum(n)
    FROM (SELECT delivery_id, count(*) AS n FROM {rows} WHERE {key} IS NOT NULL GROUP BY delivery_id, {key}) WHERE n > 1
    GROUP BY delivery_id
    UNION ALL
    SELECT delivery_id, '{feed}', 'failed', 'null_value', sum({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in required)})
    FROM {kept} GROUP BY delivery_id""".strip("\n")
        for feed, rows, key, kept, required in _FAULT_SOURCES
    )
    + f"""
    UNION ALL
    SELECT delivery_id, 'sales_orders', 'rejected', 'value', count(*)
    FROM o WHERE NOT regexp_full_match(order_time, '{ORDER_TIME_PATTERN}') GROUP BY delivery_id
)""",
)
