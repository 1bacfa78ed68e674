"""Constraint checks over staged feeds.

Parquet enforces no keys, so the warehouse's constraints run as jobs that
return their violations: unique and non-null keys per delivery file, non-null
required columns, and foreign keys that match no staged parent. Each check is
one aggregate or one anti join; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuflow.schemas import FEEDS, KEYS, ORDER_DETAILS, PRODUCT_TYPES, PRODUCTS, REQUIRED, SALES_ORDERS
from menuflow.sources.tables import StagedFeeds

# Foreign keys between the feeds: (relation name, child feed, child column, parent feed).
RELATIONS = (
    ("products.product_type_id", PRODUCTS, "product_type_id", PRODUCT_TYPES),
    ("order_details.order_id", ORDER_DETAILS, "order_id", SALES_ORDERS),
    ("order_details.product_id", ORDER_DETAILS, "product_id", PRODUCTS),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


def unique_key_violations(staged: StagedFeeds) -> DataFrame:
    """(feed, delivery_id, key_value, occurrences) for null or repeated keys within one file."""
    out = []
    for feed in FEEDS:
        key = KEYS[feed]
        counts = staged.feed(feed).groupBy("delivery_id", key).agg(F.count(F.lit(1)).alias("occurrences"))
        out.append(
            counts.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
                F.lit(feed).alias("feed"),
                "delivery_id",
                F.col(key).cast("string").alias("key_value"),
                "occurrences",
            )
        )
    return _union_all(out)


def not_null_violations(staged: StagedFeeds) -> DataFrame:
    """(feed, delivery_id, column_name, nulls) for required columns holding nulls.

    All required columns of a feed are counted in one aggregate, then unpivoted.
    """
    out = []
    for feed in FEEDS:
        cols = REQUIRED[feed]
        counts = staged.feed(feed).groupBy("delivery_id").agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])
        out.append(
            counts.select("delivery_id", F.explode(pairs).alias("p"))
            .where(F.col("p.nulls") > 0)
            .select(F.lit(feed).alias("feed"), "delivery_id", "p.column_name", F.col("p.nulls").cast("long").alias("nulls"))
        )
    return _union_all(out)


def foreign_key_orphans(staged: StagedFeeds) -> DataFrame:
    """(relation, child_key, fk_value, delivery_id) for non-null keys matching no staged parent.

    Parents are all staged parent keys, whatever their delivery or validity.
    Repeated child rows give repeated output rows.
    """
    out = []
    for relation, child, column, parent in RELATIONS:
        parents = staged.feed(parent).select(F.col(KEYS[parent]).alias(column)).where(F.col(column).isNotNull()).distinct()
        orphans = (
            staged.feed(child)
            .where(F.col(column).isNotNull())
            .join(parents, column, "left_anti")
            .select(
                F.lit(relation).alias("relation"),
                F.col(KEYS[child]).cast("string").alias("child_key"),
                F.col(column).cast("string").alias("fk_value"),
                "delivery_id",
            )
        )
        out.append(orphans)
    return _union_all(out)
