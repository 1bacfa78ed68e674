"""The set-based warehouse load against a brute-force sequential load."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from menuflow import jobs
from menuflow.operators import load as ld
from menuflow.operators import marts
from menuflow.schemas import FEEDS, KEYS
from menuflow.sources.tables import StagedFeeds
from tests.sequential_load import sequential_load


def test_file_statuses_match_sequential(spark, small_root):
    expected, _ = sequential_load(small_root)
    got = {
        (r.delivery_id, r.feed): (r.rows, r.loaded, r.status)
        for r in jobs.warehouse_load(spark, small_root).collect()
    }
    assert got == expected


def test_loaded_tables_match_sequential(spark, small_root):
    _, expected = sequential_load(small_root)
    wh = jobs.load_warehouse(spark, small_root).warehouse
    tables = {
        "product_types": wh.product_types,
        "products": wh.products,
        "sales_orders": wh.sales_orders,
        "order_details": wh.order_details,
    }
    for feed in FEEDS:
        key = KEYS[feed]
        got = {r[key]: r.asDict() for r in tables[feed].collect()}
        assert set(got) == set(expected[feed]), feed
        for k, row in got.items():
            staged = expected[feed][k]
            for col, value in row.items():
                assert value == staged[col], (feed, k, col)


def _delivery_rows(spark):
    """A two-delivery toy feed set, invented for the test."""
    t0 = dt.datetime(2015, 1, 31, 23, 0)
    deliveries = spark.createDataFrame(
        [Row(delivery_id=1, received_at=t0, chunk="2015_01"), Row(delivery_id=2, received_at=t0 + dt.timedelta(days=5), chunk="2015_02")]
    )
    types = spark.createDataFrame(
        [
            ("t1", "Garden", "Veggie", "Tomato, Basil , tomato,,", 1, 1),
            ("t2", "Hot, Smoky", "Classic", "Ham, TOMATO", 1, 2),
            ("t3", "Plain", "Classic", "", 1, 3),
        ],
        "product_type_id string, name string, category string, ingredients string, delivery_id long, row_no int",
    )
    products = spark.createDataFrame(
        [
            ("t1_s", "t1", "S", 10.0, 1, 1),
            ("t2_l", "t2", "L", 20.76, 1, 2),
            ("t3_m", "t3", "M", 8.5, 1, 3),
            ("tx_s", "tx", "S", 9.0, 1, 4),
            ("t1_s", "t1", "S", 99.0, 2, 1),
        ],
        "product_id string, product_type_id string, size string, price double, delivery_id long, row_no int",
    ).withColumn("price", F.col("price").cast("decimal(5,2)"))
    orders = spark.createDataFrame(
        [
            (1, dt.date(2015, 1, 31), "11:30:00", 1),
            (2, dt.date(2015, 2, 1), "19:05:10", 1),
            (3, dt.date(2015, 2, 3), "12:00:00", 1),
            (4, dt.date(2015, 2, 4), "13:00:00", 2),
        ],
        "order_id long, order_date date, order_time string, delivery_id long",
    )
    details = spark.createDataFrame(
        [
            (1, 1, "t1_s", 2, 1),
            (2, 1, "t2_l", 1, 1),
            (3, 2, "t2_l", 3, 1),
            (4, 2, "t3_m", 1, 1),
            (5, 4, "t1_s", 1, 1),
            (6, 2, "tx_s", 1, 1),
            (7, None, "t1_s", 1, 1),
            (8, 4, "t1_s", 1, 2),
            (1, 1, "t1_s", 9, 2),
        ],
        "order_details_id long, order_id long, product_id string, quantity int, delivery_id long",
    )
    return StagedFeeds(deliveries, types, products, orders, details)


def test_two_delivery_fixture(spark):
    staged = _delivery_rows(spark)
    result = ld.load_staged(staged)
    wh = marts.Warehouse.from_tables(result.appended)
    assert sorted(r.order_details_id for r in wh.order_details.collect()) == [1, 2, 3, 4, 8]
    assert {r.product_id: str(r.price) for r in wh.products.collect()} == {
        "t1_s": "10.00",
        "t2_l": "20.76",
        "t3_m": "8.50",
    }
    totals = {r.line_id: str(r.total_price) for r in marts.line_sales(wh).collect()}
    assert totals == {1: "20.00", 2: "20.76", 3: "62.28", 4: "8.50", 8: "10.00"}
    orphans = {(r.order_details_id, r.reason) for r in ld.orphan_lines(result).collect()}
    assert orphans == {(5, "order"), (6, "product"), (7, "order")}
    conflicts = {(r.feed, r.key_value, r.delivery_id, r.loaded_from) for r in ld.resent_key_conflicts(result).collect()}
    assert conflicts == {("products", "t1_s", 2, 1), ("order_details", "1", 2, 1)}


def test_existing_keys_are_never_appended_again(spark):
    staged = _delivery_rows(spark)
    first = ld.load_staged(staged)
    tables = {feed: first.appended[feed] for feed in FEEDS}
    again = ld.apply_deliveries(ld.with_delivery_order(staged), existing=tables)
    appended = {feed: [r[KEYS[feed]] for r in again.appended[feed].collect()] for feed in FEEDS}
    # Only line 5 is new: its order, loaded before this run, now exists.
    assert appended == {"product_types": [], "products": [], "sales_orders": [], "order_details": [5]}


def test_two_delivery_ingredients(spark):
    from menuflow.operators import ingredients as ing
    from menuflow.sources.tables import delivery_order

    staged = _delivery_rows(spark)
    wh = marts.Warehouse.from_tables(ld.load_staged(staged).appended)
    order = delivery_order(staged.deliveries).select("delivery_id", "seq")
    tokens = ing.split_ingredients(ing.ordered_types(wh.product_types, order))
    dictionary = ing.ingredient_dictionary(tokens)
    assert [(r.ingredient_id, r.name) for r in dictionary.orderBy("ingredient_id").collect()] == [
        (1, "Tomato"),
        (2, "Basil"),
        (3, "Ham"),
    ]
    bridge = ing.ingredient_bridge(tokens, dictionary)
    assert sorted((r.product_type_id, r.ingredient) for r in bridge.collect()) == [
        ("t1", "Basil"),
        ("t1", "Tomato"),
        ("t2", "Ham"),
        ("t2", "Tomato"),
    ]
    mart = marts.ingredient_usage(wh, bridge)
    uses = ing.usage_by_day(mart)
    totals = {r.ingredient: r.uses for r in uses.groupBy("ingredient").agg(F.sum("uses").alias("uses")).collect()}
    assert totals == {"Tomato": 4, "Ham": 2, "Basil": 2}
    assert mart.count() == 8


def test_hot_keys_match_sequential(spark):
    """Made-up skewed feeds: one order holds a third of all lines and one product most of them."""
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tests.sequential_load import sequential_load

    root = tempfile.mkdtemp(prefix="hot-keys-")
    t0 = dt.datetime(2015, 1, 1, 8, 0)
    pq.write_table(
        pa.table(
            {
                "delivery_id": pa.array([1, 2, 3], pa.int64()),
                "received_at": pa.array([t0, t0 + dt.timedelta(days=30), t0 + dt.timedelta(days=60)], pa.timestamp("us", tz="UTC")),
                "chunk": ["menu", "2015_01", "2015_02"],
            }
        ),
        f"{root}/deliveries.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "product_type_id": ["hot", "cold"],
                "name": ["Hot", "Cold"],
                "category": ["Classic", "Veggie"],
                "ingredients": ["a, b", "c"],
                "delivery_id": pa.array([1, 1], pa.int64()),
                "row_no": pa.array([1, 2], pa.int32()),
            }
        ),
        f"{root}/product_types.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "product_id": ["hot_s", "cold_s"],
                "product_type_id": ["hot", "cold"],
                "size": ["S", "S"],
                "price": pa.array([Decimal("10.00"), Decimal("5.50")], pa.decimal128(5, 2)),
                "delivery_id": pa.array([1, 1], pa.int64()),
                "row_no": pa.array([1, 2], pa.int32()),
            }
        ),
        f"{root}/products.parquet",
    )
    orders = list(range(1, 2001))
    pq.write_table(
        pa.table(
            {
                "order_id": pa.array(orders + [1], pa.int64()),
                "order_date": [dt.date(2015, 1, 1 + i % 28) for i in orders] + [dt.date(2015, 2, 2)],
                "order_time": ["12:00:00"] * len(orders) + ["13:00:00"],
                "delivery_id": pa.array([2] * len(orders) + [3], pa.int64()),
            }
        ),
        f"{root}/sales_orders.parquet",
    )
    n = 6000
    line_ids = list(range(1, n + 1))
    order_of = [1 if i <= n // 3 else 2 + (i % 1999) for i in line_ids]
    product_of = ["hot_s" if i % 10 else "cold_s" for i in line_ids]
    pq.write_table(
        pa.table(
            {
                "order_details_id": pa.array(line_ids + [1, n + 1], pa.int64()),
                "order_id": pa.array(order_of + [1, 1], pa.int64()),
                "product_id": product_of + ["hot_s", "hot_s"],
                "quantity": pa.array([1 + i % 3 for i in line_ids] + [9, 2], pa.int32()),
                "delivery_id": pa.array([2] * n + [3, 3], pa.int64()),
            }
        ),
        f"{root}/order_details.parquet",
    )
    expected, loaded = sequential_load(root)
    got = {(r.delivery_id, r.feed): (r.rows, r.loaded, r.status) for r in jobs.warehouse_load(spark, root).collect()}
    assert got == expected
    sales = {r.line_id: r.total_price for r in jobs.line_sales(spark, root).collect()}
    assert len(sales) == len(loaded["order_details"]) == n + 1
    assert sales[1] == Decimal("20.00")
