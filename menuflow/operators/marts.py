"""The enriched order-line view and the two reporting marts.

``line_sales`` holds revenue per order line with its date, time, product type
name and category. ``ingredient_usage`` holds one row per sold line and
ingredient of its product's type. Both read the loaded warehouse only.

Lines and order headers grow without end and the menu does not: the one large join is
that of lines with their orders on ``order_id``, a shuffle join whose skewed partitions
adaptive execution splits. The menu is broadcast, so it moves no line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuflow.schemas import ORDER_DETAILS, PRODUCT_TYPES, PRODUCTS, SALES_ORDERS


@dataclass(frozen=True)
class Warehouse:
    """Loaded warehouse tables: feed columns plus the delivery that loaded each row."""

    product_types: DataFrame
    products: DataFrame
    sales_orders: DataFrame
    order_details: DataFrame

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Warehouse":
        return cls(
            product_types=tables[PRODUCT_TYPES],
            products=tables[PRODUCTS],
            sales_orders=tables[SALES_ORDERS],
            order_details=tables[ORDER_DETAILS],
        )


def _product_dimension(wh: Warehouse) -> DataFrame:
    """Products with their type's name and category (both tables are menu-sized)."""
    types = wh.product_types.select("product_type_id", "name", "category")
    return wh.products.select("product_id", "product_type_id", "size", "price").join(types, "product_type_id")


def enrich_order_lines(wh: Warehouse) -> DataFrame:
    """Every loaded line with its order date and time, product, type name, category, price and amount.

    ``amount`` is the exact decimal ``quantity x price``; negative quantities stay.
    """
    lines = wh.order_details.select("order_details_id", "order_id", "product_id", "quantity")
    orders = wh.sales_orders.select("order_id", "order_date", "order_time")
    return (
        lines.join(orders, "order_id")
        .join(F.broadcast(_product_dimension(wh)), "product_id")
        .select(
            "order_details_id",
            "order_id",
            "order_date",
            "order_time",
            "product_id",
            "name",
            "category",
            "size",
            "quantity",
            "price",
            (F.col("quantity") * F.col("price")).alias("amount"),
        )
    )


def sold_lines(wh: Warehouse, *keep: str) -> DataFrame:
    """Every loaded line with its order's date and time, and the columns ``keep`` of the line.

    Lines that come with their order's date and time, as a load leaves them, do not meet their orders again.
    """
    line = [F.col("order_details_id").alias("line_id"), "product_id", "quantity", *keep]
    if "order_date" in wh.order_details.columns:
        return wh.order_details.select(*line, "order_date", "order_time")
    lines = wh.order_details.select("order_id", *line)
    return lines.join(wh.sales_orders.select("order_id", "order_date", "order_time"), "order_id").drop("order_id")


def priced_lines(wh: Warehouse, sold: DataFrame, *keep: str) -> DataFrame:
    """The rows of the sales mart for ``sold`` lines, see :func:`sold_lines`, and their columns ``keep``."""
    products = F.broadcast(_product_dimension(wh).select("product_id", "price", "name", "category"))
    return sold.join(products, "product_id").select(
        "line_id",
        "order_date",
        "order_time",
        "name",
        "category",
        (F.col("quantity") * F.col("price")).alias("total_price"),
        *keep,
    )


def line_sales(wh: Warehouse, *keep: str) -> DataFrame:
    """The sales mart: one row per loaded line, keyed by ``line_id``, with the columns ``keep`` of the line.

    Lines are unique per id once loaded, so this is a projection, not an aggregate.
    """
    return priced_lines(wh, sold_lines(wh, *keep), *keep)


def named_lines(wh: Warehouse) -> DataFrame:
    """(order_id, name) for every loaded line; its order is loaded, so only the menu is joined."""
    lines = wh.order_details.select("order_id", "product_id")
    return lines.join(F.broadcast(_product_dimension(wh).select("product_id", "name")), "product_id").select("order_id", "name")


def dated_lines(wh: Warehouse) -> DataFrame:
    """(order_details_id, order_id, order_date) for every loaded line.

    The load only keeps lines whose product (and so its type) is loaded, so
    joining the menu tables would drop nothing; only the order date is joined.
    """
    lines = wh.order_details.select("order_details_id", "order_id")
    return lines.join(wh.sales_orders.select("order_id", "order_date"), "order_id")


def ingredient_usage(wh: Warehouse, bridge: DataFrame, *keep: str, sold: DataFrame | None = None) -> DataFrame:
    """The ingredient mart: one row per sold line and ingredient of its product's type.

    ``bridge`` is (product_type_id, ingredient); ``keep`` names columns of the line to keep. ``sold`` holds the
    lines with their order_date, if they have met their orders before. Quantity is ignored and rows are
    not aggregated: repeated (order_date, ingredient) rows carry the count.
    """
    product_ingredients = wh.products.select("product_id", "product_type_id").join(
        bridge.select("product_type_id", "ingredient"), "product_type_id"
    )
    lines = sold_lines(wh, *keep) if sold is None else sold
    return lines.join(F.broadcast(product_ingredients), "product_id").select("order_date", "ingredient", *keep)
