"""Feed and warehouse schemas, keys and required columns.

The four feeds are applied in a fixed order inside a delivery: product types,
products, order headers, order lines. That order lets a child row find a parent
that arrived in the same delivery.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT_TYPES = "product_types"
PRODUCTS = "products"
SALES_ORDERS = "sales_orders"
ORDER_DETAILS = "order_details"

# Feeds in the order they take effect within one delivery.
FEEDS = (PRODUCT_TYPES, PRODUCTS, SALES_ORDERS, ORDER_DETAILS)
FEED_RANK = {feed: i for i, feed in enumerate(FEEDS)}

# Natural key of each feed.
KEYS = {
    PRODUCT_TYPES: "product_type_id",
    PRODUCTS: "product_id",
    SALES_ORDERS: "order_id",
    ORDER_DETAILS: "order_details_id",
}

# Columns the warehouse declares NOT NULL (keys are checked separately).
REQUIRED = {
    PRODUCT_TYPES: ("name", "category", "ingredients"),
    PRODUCTS: ("size", "price"),
    SALES_ORDERS: ("order_date", "order_time"),
    ORDER_DETAILS: ("quantity",),
}

# Feed columns besides the key, as staged.
VALUES = {
    PRODUCT_TYPES: ("name", "category", "ingredients"),
    PRODUCTS: ("product_type_id", "size", "price"),
    SALES_ORDERS: ("order_date", "order_time"),
    ORDER_DETAILS: ("order_id", "product_id", "quantity"),
}

# Staged feeds carry the row number of the CSV row for the menu feeds only.
ROW_NO_FEEDS = (PRODUCT_TYPES, PRODUCTS)

FEED_SCHEMAS = {
    PRODUCT_TYPES: T.StructType(
        [
            T.StructField("product_type_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("ingredients", T.StringType()),
        ]
    ),
    PRODUCTS: T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("product_type_id", T.StringType()),
            T.StructField("size", T.StringType()),
            T.StructField("price", T.DecimalType(5, 2)),
        ]
    ),
    SALES_ORDERS: T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("order_time", T.StringType()),
        ]
    ),
    ORDER_DETAILS: T.StructType(
        [
            T.StructField("order_details_id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("quantity", T.IntegerType()),
        ]
    ),
}

# A raw inbox CSV is named after its feed; order headers arrive as orders.csv.
FILE_FEEDS = {
    "product_types": PRODUCT_TYPES,
    "products": PRODUCTS,
    "orders": SALES_ORDERS,
    "order_details": ORDER_DETAILS,
}

# Time of day as carried through the warehouse: HH:MM:SS, 00:00:00 to 23:59:59.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

INGREDIENTS_SCHEMA = T.StructType(
    [T.StructField("ingredient_id", T.LongType()), T.StructField("name", T.StringType())]
)
PRODUCT_INGREDIENTS_SCHEMA = T.StructType(
    [
        T.StructField("product_type_id", T.StringType()),
        T.StructField("ingredient_id", T.LongType()),
    ]
)


def warehouse_schema(feed: str) -> T.StructType:
    """Warehouse table schema: the feed columns plus the delivery that loaded the row."""
    return T.StructType(list(FEED_SCHEMAS[feed].fields) + [T.StructField("delivery_id", T.LongType())])
