"""A reproducible global shuffle into shards of equal row counts.

Rows are numbered from the data alone, never from their place in files or
partitions, and a Feistel network permutes those numbers. A row's shard and its
slot there follow from the permuted number, so both can be computed for any row
number without looking at the others, and shard sizes differ by one row at most.

The network works on pairs (left, right) of a grid of ``width`` x ``height`` cells that
just covers all rows; a number that lands in one of the few surplus cells is permuted
again until it is a row's number (cycle walking).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
# The surplus is below one grid column, so a walk past this length is less likely than 1 in 10^30,
# and impossible for under a thousand rows. It would stop the job rather than misplace a row.
LONGEST_WALK = 40
# Groups that rows are numbered in, and equal rows numbered at a time.
NUMBERING_GROUPS = 4096
EQUAL_ROWS = 10_000


def permuted(number: Column, rows: Column, seed: int) -> Column:
    """One pass of the Feistel network over 0 .. rows - 1; the result may lie in the surplus."""
    width = F.ceil(F.sqrt(rows.cast("double")))
    height = F.ceil(rows / width)
    left, right = F.floor(number / height), F.pmod(number, height)
    for turn in range(ROUNDS):
        if turn % 2:
            right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(turn)), height), height)
        else:
            left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(turn)), width), width)
    return (left * height + right).cast("long")


def shuffled_number(number: Column, rows: Column, seed: int) -> Column:
    """The place of row ``number`` in a random order of ``rows`` rows: a bijection on 0 .. rows - 1."""

    def walk(place: Column, _: Column) -> Column:
        return F.when(place < rows, place).otherwise(permuted(place, rows, seed))

    place = F.aggregate(F.sequence(F.lit(0), F.lit(LONGEST_WALK)), permuted(number, rows, seed), walk)
    return F.when(place < rows, place).otherwise(F.raise_error(F.lit("a row number left the shuffle's range")).cast("long"))


def numbered_rows(rows: DataFrame) -> DataFrame:
    """Adds ``row_number``, 0 .. n - 1 over the whole table, and ``row_count``.

    Numbers depend only on the rows' values. Equal rows are counted before they are
    shuffled and then numbered in blocks, so a row that repeats very often is spread
    over many tasks. The group sizes joined back are ``NUMBERING_GROUPS`` rows.
    """
    columns = rows.columns
    counted = rows.groupBy(*columns).agg(F.count("*").alias("_equal"))
    blocks = counted.withColumn("_from", F.explode(F.expr(f"sequence(0L, _equal - 1, {EQUAL_ROWS}L)")))
    blocks = blocks.withColumn("_size", F.least(F.lit(EQUAL_ROWS), F.col("_equal") - F.col("_from")))
    blocks = blocks.withColumn("_group", F.pmod(F.xxhash64(*columns, "_from"), F.lit(NUMBERING_GROUPS)))
    in_order = Window.partitionBy("_group").orderBy(*columns, "_from").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_size").over(in_order), F.lit(0)))
    sizes = blocks.groupBy("_group").agg(F.sum("_size").alias("_size"))
    every, earlier = Window.partitionBy(), Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_group",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_size").over(every).alias("row_count"),
    )
    numbered = blocks.join(F.broadcast(starts), "_group")
    step = F.explode(F.expr("sequence(0L, _size - 1)"))
    return numbered.select(*columns, "row_count", (F.col("_start") + F.col("_before")).alias("_first"), step.alias("_step")).select(
        *columns, (F.col("_first") + F.col("_step")).alias("row_number"), "row_count"
    )


def shard_rows(rows: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """Adds ``shard`` (0 .. shards - 1) and ``slot`` (0, 1, ... in each shard) to every row.

    Rows are told apart by their values, nulls included; equal rows get places of their
    own. Pass only the columns that identify a row and what the shards' index needs.
    """
    if shards < 1:
        raise ValueError("there must be a shard")
    placed = numbered_rows(rows).withColumn("_place", shuffled_number(F.col("row_number"), F.col("row_count"), seed))
    return placed.select(
        *rows.columns,
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
    )
