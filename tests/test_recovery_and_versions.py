"""Missed lines come back under the load's rules; published marts change only as a whole."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from menuflow.operators import load as ld
from menuflow.plans.reports import sales_changes
from menuflow.sources.mart_versions import MartVersions
from menuflow.sources.tables import read_staged
from menuflow.sources.warehouse import INGREDIENT_USAGE, LINE_SALES, WarehouseStore
from tests.conftest import data_dir
from tests.sequential_load import sequential_load


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_recovery_matches_a_sequential_second_offer(spark):
    root = data_dir("sf0.001")
    staged = ld.with_delivery_order(read_staged(spark, root))
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-recovered-"))
    store.apply(staged, with_marts=True)
    copy = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-copied-"))
    copy.copy_marts(store)
    assert all(_rows(copy.read_mart(mart)) == _rows(store.read_mart(mart)) for mart in (LINE_SALES, INGREDIENT_USAGE))
    # Lines that are stored and complete are not offered again.
    offered = store._unloaded_lines(staged["order_details"]).where("quantity IS NOT NULL AND product_id IS NOT NULL AND order_id IS NOT NULL")
    assert offered.join(store.read("order_details"), "order_details_id", "left_semi").isEmpty()
    got = {r.order_details_id: r for r in store.recover_missed(staged).collect()}

    before = sequential_load(root)[1]["order_details"]
    loaded = sequential_load(root, offered_again=("products", "order_details"))[1]
    want = {key: row for key, row in loaded["order_details"].items() if key not in before}
    assert want and got.keys() == want.keys()
    for key, row in want.items():
        price, order = loaded["products"][row["product_id"]]["price"], loaded["sales_orders"][row["order_id"]]
        assert (got[key].delivery_id, got[key].quantity) == (row["delivery_id"], row["quantity"])
        assert (got[key].amount, got[key].order_date) == (row["quantity"] * price, order["order_date"])

    extended = {mart: _rows(store.read_mart(mart)) for mart in (LINE_SALES, INGREDIENT_USAGE)}
    assert store.recover_missed(staged).isEmpty()
    store.refresh_marts()
    assert extended == {mart: _rows(store.read_mart(mart)) for mart in (LINE_SALES, INGREDIENT_USAGE)}


def _sales_store(spark, root: str, rows: list[tuple], marts=(LINE_SALES, INGREDIENT_USAGE)) -> WarehouseStore:
    """A store whose marts hold made-up sales: (line_id, date, category, price)."""
    store = WarehouseStore(spark, root)
    sales = spark.createDataFrame(rows, "line_id long, day string, category string, price string").select(
        "line_id", F.to_date("day").alias("order_date"), F.lit("10:00:00").alias("order_time"), F.lit("x").alias("name"),
        "category", F.col("price").cast("decimal(16,2)").alias("total_price"), F.lit(1).cast("long").alias("delivery_id"),
    )
    usage = sales.select("order_date", F.lit("salt").alias("ingredient"), "delivery_id")
    for mart, df in ((LINE_SALES, sales), (INGREDIENT_USAGE, usage)):
        if mart in marts:
            store._write_mart(df, mart, "static")
    return store


def test_readers_see_whole_versions(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    versions = MartVersions(spark, f"{root}/versions")
    assert versions.latest() is None
    with pytest.raises(LookupError):
        versions.marts()

    first = [(1, "2015-01-05", "Classic", "2.50"), (2, "2015-01-31", None, "1.00"), (3, "2015-02-01", "Veggie", "4.00")]
    second = [*first[:2], (4, "2015-01-06", "Classic", "-0.50"), (5, "2015-03-01", "classic", "3.00")]
    assert versions.publish(_sales_store(spark, f"{root}/warehouse", first)) == 1
    open_chart = versions.marts()
    store = _sales_store(spark, f"{root}/warehouse", second)
    assert open_chart[LINE_SALES].count() == open_chart[INGREDIENT_USAGE].count() == 3

    # A publication that stops between the marts is never seen.
    with pytest.raises(AnalysisException):
        versions.publish(_sales_store(spark, f"{root}/half", second, marts=(LINE_SALES,)))
    assert versions.latest() == 1

    assert versions.publish(store) == 2
    assert versions.marts()[INGREDIENT_USAGE].count() == 4 and versions.marts(1)[INGREDIENT_USAGE].count() == 3
    changes = sales_changes(versions.marts(1)[LINE_SALES], versions.marts(2)[LINE_SALES])
    found = {(str(r[0]), r[1], r[2], str(r[3]), r[4], str(r[5])) for r in changes.collect()}
    assert found == {
        ("2015-01-01", "Classic", 1, "2.50", 2, "2.00"),
        ("2015-02-01", "Veggie", 1, "4.00", 0, "0.00"),
        ("2015-03-01", "classic", 0, "0.00", 1, "3.00"),
    }
