"""Readers for the staged feed tables.

Staged feeds are Parquet tables as delivered: typed by the feed schema, but not
validated, deduplicated or joined. Each row carries the delivery that brought it;
``deliveries`` says when each delivery landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menuflow.schemas import FEEDS, ORDER_DETAILS, PRODUCT_TYPES, PRODUCTS, SALES_ORDERS


@dataclass(frozen=True)
class StagedFeeds:
    """The staged feeds and the delivery log; jobs on the menu leave out the sales feeds."""

    deliveries: DataFrame
    product_types: DataFrame
    products: DataFrame | None = None
    sales_orders: DataFrame | None = None
    order_details: DataFrame | None = None

    def feed(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_staged(spark: SparkSession, root: str) -> StagedFeeds:
    """Read the staged feeds and delivery log from a folder of ``<table>.parquet``."""
    return StagedFeeds(
        deliveries=read_table(spark, root, "deliveries"),
        product_types=read_table(spark, root, PRODUCT_TYPES),
        products=read_table(spark, root, PRODUCTS),
        sales_orders=read_table(spark, root, SALES_ORDERS),
        order_details=read_table(spark, root, ORDER_DETAILS),
    )


def feeds_version(spark: SparkSession, root: str) -> str:
    """A digest of the feed files' paths, sizes and times, without reading them; a new delivery changes it."""
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in ("deliveries", *FEEDS)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    digest = F.sum(F.xxhash64("path", F.unix_micros("modificationTime"), "length").cast("decimal(38,0)"))
    return str(files.agg(digest).first()[0]).replace("-", "n")


def number_deliveries(deliveries: DataFrame, order_by: list) -> DataFrame:
    """Adds ``seq``: 1, 2, ... in the order deliveries take effect.

    The window runs over the delivery log, one row per delivery, never over feed rows.
    """
    return deliveries.withColumn("seq", F.row_number().over(Window.orderBy(*order_by)).cast("long"))


def delivery_order(deliveries: DataFrame) -> DataFrame:
    """(delivery_id, received_at, seq): deliveries take effect by received_at, then delivery_id."""
    return number_deliveries(deliveries.select("delivery_id", "received_at"), ["received_at", "delivery_id"])
