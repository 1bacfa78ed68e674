"""The stored warehouse: loading in two runs equals one run, marts stay equal to a rebuild, reruns add nothing."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from menuflow.operators import ingredients as ing
from menuflow.operators import load as ld
from menuflow.operators import marts
from menuflow.schemas import FEEDS, KEYS, ORDER_DETAILS
from menuflow.sources.mart_versions import MartVersions
from menuflow.sources.tables import read_staged
from menuflow.sources.warehouse import INGREDIENT_USAGE, INGREDIENTS, LINE_SALES, LOAD_LOG, MART_SCHEMAS, PRODUCT_INGREDIENTS, WarehouseStore
from tests.conftest import data_dir


def _rows(df):
    return Counter(tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in df.collect())


def test_two_runs_equal_one_and_marts_stay_current(spark):
    root = data_dir("sf0.001")
    staged = ld.with_delivery_order(read_staged(spark, root))
    first = {feed: rows.where(F.col("seq") <= 13) for feed, rows in staged.items()}
    second = {feed: rows.where(F.col("seq") > 13) for feed, rows in staged.items()}

    once = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-once-"))
    once.apply(staged)
    once.refresh_marts()

    twice = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-twice-"))
    twice.apply(first)
    twice.refresh_marts()
    applied = twice.apply(second)
    twice.extend_marts(applied.appended[ORDER_DETAILS])

    for feed in FEEDS:
        cols = [KEYS[feed], "delivery_id"]
        assert _rows(once.read(feed).select(*cols)) == _rows(twice.read(feed).select(*cols)), feed
    assert _rows(once.read(INGREDIENTS)) == _rows(twice.read(INGREDIENTS))
    assert _rows(once.read(PRODUCT_INGREDIENTS)) == _rows(twice.read(PRODUCT_INGREDIENTS))
    for mart in (LINE_SALES, INGREDIENT_USAGE):
        extended = spark.read.parquet(twice.path(mart))
        rebuilt = spark.read.parquet(once.path(mart))
        assert _rows(extended) == _rows(rebuilt), mart

    before = {feed: twice.read(feed).count() for feed in FEEDS}
    again = twice.apply(second)
    assert again.files.count() == 0
    assert {feed: twice.read(feed).count() for feed in FEEDS} == before


def test_a_branch_writes_only_what_it_adds(spark):
    staged = ld.with_delivery_order(read_staged(spark, data_dir("sf0.001")))
    first, second = ({feed: rows.where(part) for feed, rows in staged.items()} for part in ("seq <= 13", "seq > 13"))
    whole, base = (WarehouseStore(spark, tempfile.mkdtemp(prefix=f"store-{name}-")) for name in ("whole", "base"))
    whole.apply(staged, with_marts=True)
    base.apply(first, with_marts=True)
    original = {mart: _rows(base.read_mart(mart)) for mart in (LINE_SALES, INGREDIENT_USAGE)}

    branch = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-branch-"), base)
    versions = MartVersions(spark, tempfile.mkdtemp(prefix="store-versions-"))
    assert versions.publish(base) == 1 and versions.publish(branch, base_version=1) == 2
    assert versions.marts(2)[LINE_SALES].count() == versions.marts(1)[LINE_SALES].count() == original[LINE_SALES].total()
    branch.apply(second, with_marts=True)
    for name in (*FEEDS, INGREDIENTS, PRODUCT_INGREDIENTS, LOAD_LOG):
        assert _rows(branch.read(name)) == _rows(whole.read(name)), name
    assert versions.publish(branch, base_version=1) == 3
    for _ in range(2):
        for mart, rows in original.items():
            expected = _rows(whole.read_mart(mart))
            assert _rows(branch.read_mart(mart)) == expected == _rows(versions.marts(3)[mart].select(*whole.read_mart(mart).columns))
            assert _rows(base.read_mart(mart)) == rows == expected - _rows(spark.read.schema(MART_SCHEMAS[mart]).parquet(branch.path(mart)))
        branch.refresh_marts()
    ids = sorted(r.id for r in branch.number_mart(INGREDIENT_USAGE).select("id").collect())
    assert ids == list(range(1, whole.read_mart(INGREDIENT_USAGE).count() + 1))


def test_init_keeps_existing_rows(spark):
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-init-"))
    empty = {r.table_name: r.row_count for r in store.init().collect()}
    assert set(empty.values()) == {0} and len(empty) == 6
    store.apply(ld.with_delivery_order(read_staged(spark, data_dir("sf0.001"))))
    counts = {r.table_name: r.row_count for r in store.init().collect()}
    assert counts == {r.table_name: r.row_count for r in store.init().collect()}
    assert counts["order_details"] > 0 and counts["ingredients"] > 0


def test_date_range_prunes_stored_mart_months(spark):
    from menuflow.plans import reports

    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-prune-"))
    store.apply(ld.with_delivery_order(read_staged(spark, data_dir("sf0.001"))))
    store.refresh_marts()
    mart = store.read_mart(LINE_SALES)
    ranged = reports.busy_days(mart, "2015-03-01", "2015-05-01")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan
    days = [r.order_date for r in ranged.collect()]
    assert days and min(days).isoformat() >= "2015-03-01" and max(days).isoformat() < "2015-05-01"
    ids = sorted(r.id for r in store.number_mart(INGREDIENT_USAGE).select("id").collect())
    assert ids == list(range(1, store.read_mart(INGREDIENT_USAGE).count() + 1))
    whole = reports.busy_days(mart.drop("year_month"), "2015-03-01", "2015-05-01")
    assert _rows(ranged) == _rows(whole)


class StoppingStore(WarehouseStore):
    """Stops a run after a number of writes, as a lost driver would."""

    writes_left = 0

    def _count(self):
        if self.writes_left == 0:
            raise InterruptedError
        self.writes_left -= 1

    def append(self, name, rows):
        self._count()
        super().append(name, rows)

    def _write_mart(self, df, name, mode):
        self._count()
        super()._write_mart(df, name, mode)


@pytest.mark.parametrize("writes", [1, 5, 8])
def test_interrupted_run_is_completed_by_the_next(spark, writes):
    staged = ld.with_delivery_order(read_staged(spark, data_dir("sf0.001")))
    whole = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-whole-"))
    whole.apply(staged, with_marts=True)
    path = tempfile.mkdtemp(prefix="store-stopped-")
    stopped = StoppingStore(spark, path)
    stopped.writes_left = writes
    with pytest.raises(InterruptedError):
        stopped.apply(staged, with_marts=True)
    resumed = WarehouseStore(spark, path)
    resumed.apply(staged, with_marts=True)
    for name in (*FEEDS, INGREDIENTS, PRODUCT_INGREDIENTS, LOAD_LOG):
        assert _rows(resumed.read(name)) == _rows(whole.read(name)), name
    for mart in (LINE_SALES, INGREDIENT_USAGE):
        assert _rows(resumed.read_mart(mart)) == _rows(whole.read_mart(mart)), mart


def test_repair_adds_only_what_is_missing(spark):
    """Two product types made up for the test; only the first one's ingredients were stored."""
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-repair-"))
    store.init()
    types = spark.createDataFrame(
        [("a", "A", "Classic", "Basil, Ham", 1, 1), ("b", "B", "Classic", "HAM, Olive", 2, 1)],
        "product_type_id string, name string, category string, ingredients string, delivery_id long, row_no int",
    )
    store.append("product_types", types)
    order = spark.createDataFrame([(1, 1), (2, 2)], "delivery_id long, seq long")
    store.add_ingredients(ing.split_ingredients(ing.ordered_types(types.where("delivery_id = 1"), order)))
    repaired = {tuple(r) for r in store.repair_ingredients(order).collect()}
    assert repaired == {("a", "Basil", 1, False), ("a", "Ham", 2, False), ("b", "Ham", 2, True), ("b", "Olive", 3, True)}
    assert not any(r.added for r in store.repair_ingredients(order).collect())


def test_a_delivery_reads_only_files_that_may_hold_its_keys(spark):
    """Deliveries made up for the test; each has order and line numbers of its own range."""
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-keys-"))

    def staged(delivery, orders, lines):
        columns = {
            "product_types": ([("t", "T", "Classic", "Ham")], "product_type_id string, name string, category string, ingredients string"),
            "products": ([("p", "t", "S", 1)], "product_id string, product_type_id string, size string, price int"),
            "sales_orders": ([(o, "2015-01-01", "12:00:00") for o in orders], "order_id long, order_date string, order_time string"),
            "order_details": ([(i, o, "p", 1) for i, o in lines], "order_details_id long, order_id long, product_id string, quantity int"),
        }
        rows = {feed: spark.createDataFrame(*c).withColumns({"delivery_id": F.lit(delivery).cast("long"), "seq": F.lit(1)}) for feed, c in columns.items()}
        rows["products"] = rows["products"].withColumn("price", F.col("price").cast("decimal(5,2)"))
        rows["sales_orders"] = rows["sales_orders"].withColumn("order_date", F.col("order_date").cast("date"))
        return rows

    for k in range(6):
        start = k * 1_000_000
        store.apply(staged(k, range(start, start + 50), [(start + i, start + i) for i in range(50)]), with_marts=True)
    wanted = spark.createDataFrame([(3_000_007,), (5_000_001,), (77_000_000,)], "order_id long")
    found = store.holding("sales_orders", wanted)
    assert len(found.inputFiles()) == 2 < len(store.read("sales_orders").inputFiles())
    assert {r.order_id // 1_000_000 for r in found.collect()} == {3, 5}
    assert store.holding("sales_orders", wanted.where("order_id > 70000000")).count() == 0
    # A re-sent order and a late line of an old order are judged against what those files hold.
    late = store.apply(staged(9, [3_000_007], [(9_000_000, 3_000_007), (9_000_001, 8_000_000)]), with_marts=True)
    assert {r.feed: r.loaded for r in late.files.collect()} == {"product_types": 0, "products": 0, "sales_orders": 0, "order_details": 1}
    assert store.read_mart(LINE_SALES).count() == 301


def test_the_ingredient_mart_is_made_without_moving_lines(spark):
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-marts-"))
    store.apply(ld.with_delivery_order(read_staged(spark, data_dir("sf0.001"))), with_marts=True)
    usage = marts.ingredient_usage(store.warehouse(), store.bridge(), sold=store.read_mart(LINE_SALES))
    plan = usage._jdf.queryExecution().executedPlan().toString()
    last_join = plan.split("BroadcastHashJoin")[1].split("BroadcastExchange")[0]
    assert "Exchange" not in last_join and "line_sales" in last_join
    expected = marts.ingredient_usage(store.warehouse(), store.bridge())
    assert _rows(usage) == _rows(expected) == _rows(store.read_mart(INGREDIENT_USAGE).select("order_date", "ingredient"))
