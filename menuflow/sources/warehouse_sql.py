"""Warehouse table and mart sizes written as SQL over the loaded-warehouse CTEs (DuckDB dialect)."""

from __future__ import annotations

from menuflow.operators.ingredients_sql import TOKEN_CTES
from menuflow.operators.load_sql import with_warehouse

WAREHOUSE_TABLE_COUNTS_SQL = with_warehouse(
    """
    SELECT 'product_types' AS table_name, count(*) AS row_count FROM t_win
    UNION ALL SELECT 'products', count(*) FROM p_win
    UNION ALL SELECT 'sales_orders', count(*) FROM o_win
    UNION ALL SELECT 'order_details', count(*) FROM d_win
    UNION ALL SELECT 'ingredients', count(*) FROM dictionary
    UNION ALL SELECT 'product_ingredients', count(*) FROM bridge
    """,
    TOKEN_CTES,
)
MART_COUNTS_SQL = with_warehouse(
    """
    SELECT 'line_sales' AS mart, count(*) AS rows FROM line_sales
    UNION ALL SELECT 'ingredient_usage', count(*) FROM usage
    """,
    TOKEN_CTES,
)
