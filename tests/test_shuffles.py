"""Large tables are neither moved for the sake of small ones nor shuffled in too few parts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from menuflow.plans.reports import products_bought_together
from menuflow.session import SHUFFLE_ROWS, TASK_BYTES, checkpoint_root, shuffles_for
from menuflow.sources.warehouse import INGREDIENT_USAGE, WarehouseStore


def test_numbering_a_mart_moves_no_row_when_file_sizes_are_estimated_high(spark, monkeypatch):
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="numbered-"))
    usage = spark.range(50).select(
        F.lit("2015-01-05").cast("date").alias("order_date"), F.lit("salt").alias("ingredient"), (F.col("id") % 3).alias("delivery_id")
    )
    store._write_mart(usage, INGREDIENT_USAGE, "static")
    written = []
    monkeypatch.setattr(store, "write_report", lambda name, rows: written.append(rows) or rows)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were estimated too large
    try:
        ids = [r.id for r in store.number_mart(INGREDIENT_USAGE).select("id").collect()]
        plan = written[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(ids) == list(range(1, 51))
    assert "SortMergeJoin" not in plan


def test_shuffles_grow_with_their_rows(spark):
    name = "spark.sql.shuffle.partitions"
    own = spark.conf.get(name)
    with shuffles_for(spark, 10):
        assert spark.conf.get(name) == own
    with shuffles_for(spark, 1000 * SHUFFLE_ROWS + 1):
        assert spark.conf.get(name) == "1001"
    assert spark.conf.get(name) == own


def test_tasks_read_and_join_no_more_than_they_can_hold(spark, tmp_path):
    for i in range(16):
        spark.range(i * 1_000_000, (i + 1) * 1_000_000, numPartitions=1).write.parquet(f"{tmp_path}/ids/part={i}")
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    own = spark.conf.get(name)
    files = spark.read.parquet(f"{tmp_path}/ids")
    with shuffles_for(spark, 16_000_000):
        assert spark.conf.get(name) == str(TASK_BYTES)
        assert files.rdd.getNumPartitions() == 16
    assert spark.conf.get(name) == own


def test_pairs_are_counted_in_one_pass_over_the_lines(spark):
    checkpoint_root(spark)
    read = spark.sparkContext.accumulator(0)
    lines = [(1, "a"), (1, "b"), (1, "b"), (2, "b"), (2, "a"), (2, "C"), (3, "a"), (4, "d")]

    def counted(line):
        read.add(1)
        return line

    named = spark.createDataFrame(spark.sparkContext.parallelize(lines, 2).map(counted), "order_id long, name string")
    got = {tuple(r) for r in products_bought_together(named).collect()}
    assert got == {("a", "b", 2, 3, 2, 4 / 3), ("C", "a", 1, 1, 3, 4 / 3), ("C", "b", 1, 1, 2, 2.0)}
    assert read.value == len(lines)
