"""Constraint checks over staged feeds written as SQL (DuckDB dialect), to check the Spark checks against."""

from __future__ import annotations

UNIQUE_KEY_VIOLATIONS_SQL = """
SELECT feed, delivery_id, key_value, occurrences FROM (
    SELECT 'product_types' AS feed, delivery_id, product_type_id AS key_value, count(*) AS occurrences
    FROM product_types GROUP BY delivery_id, product_type_id
    UNION ALL
    SELECT 'products', delivery_id, product_id, count(*) FROM products GROUP BY delivery_id, product_id
    UNION ALL
    SELECT 'sales_orders', delivery_id, CAST(order_id AS VARCHAR), count(*) FROM sales_orders GROUP BY delivery_id, order_id
    UNION ALL
    SELECT 'order_details', delivery_id, CAST(order_details_id AS VARCHAR), count(*)
    FROM order_details GROUP BY delivery_id, order_details_id
) WHERE key_value IS NULL OR occurrences > 1
"""

NOT_NULL_VIOLATIONS_SQL = """
SELECT feed, delivery_id, column_name, nulls FROM (
    SELECT 'product_types' AS feed, delivery_id, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS nulls
    FROM product_types GROUP BY delivery_id
    UNION ALL SELECT 'product_types', delivery_id, 'category', count(*) FILTER (WHERE category IS NULL) FROM product_types GROUP BY delivery_id
    UNION ALL SELECT 'product_types', delivery_id, 'ingredients', count(*) FILTER (WHERE ingredients IS NULL) FROM product_types GROUP BY delivery_id
    UNION ALL SELECT 'products', delivery_id, 'size', count(*) FILTER (WHERE size IS NULL) FROM products GROUP BY delivery_id
    UNION ALL SELECT 'products', delivery_id, 'price', count(*) FILTER (WHERE price IS NULL) FROM products GROUP BY delivery_id
    UNION ALL SELECT 'sales_orders', delivery_id, 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM sales_orders GROUP BY delivery_id
    UNION ALL SELECT 'sales_orders', delivery_id, 'order_time', count(*) FILTER (WHERE order_time IS NULL) FROM sales_orders GROUP BY delivery_id
    UNION ALL SELECT 'order_details', delivery_id, 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM order_details GROUP BY delivery_id
) WHERE nulls > 0
"""

FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'products.product_type_id' AS relation, product_id AS child_key, product_type_id AS fk_value, delivery_id
FROM products c
WHERE product_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_types p WHERE p.product_type_id = c.product_type_id)
UNION ALL
SELECT 'order_details.order_id', CAST(order_details_id AS VARCHAR), CAST(order_id AS VARCHAR), delivery_id
FROM order_details c
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_details.product_id', CAST(order_details_id AS VARCHAR), product_id, delivery_id
FROM order_details c
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
"""
