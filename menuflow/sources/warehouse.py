"""The warehouse as append-only Parquet tables under one folder.

Tables: the four feed tables, ``ingredients`` (dictionary) and
``product_ingredients`` (bridge), a ``load_log`` of every applied file, and the
two marts. Feed tables, dictionary and bridge are only ever appended to; the
marts are overwritten in full.

Applying deliveries is idempotent: files already in the load log are skipped,
so re-running the same deliveries adds nothing. New rows are checkpointed
before they are appended to the tables they were compared with, so the append
never re-reads its own output.

Order headers and lines grow without end, so each has a **key index**: which files hold keys
of which block of numbers. Their rows are written sorted by key, so a block lies in few
files. A new delivery looks up the keys that it mentions and reads only the files that may
hold them, whatever the size of the warehouse.

A warehouse can be continued as a **branch**, which leaves the original as it is. Stored rows
never change, so the branch reads them where they lie and writes only what it adds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menuflow.functions.calendar import year_month_label
from menuflow.operators import ingredients as ing
from menuflow.operators import load as ld
from menuflow.operators import marts
from menuflow.session import checkpoint_root, open_folders
from menuflow.sources.shared_files import exists, listing, move
from menuflow.schemas import (
    FEEDS,
    INGREDIENTS_SCHEMA,
    KEYS,
    ORDER_DETAILS,
    PRODUCT_INGREDIENTS_SCHEMA,
    PRODUCT_TYPES,
    PRODUCTS,
    ROW_NO_FEEDS,
    SALES_ORDERS,
    warehouse_schema,
)

INGREDIENTS = "ingredients"
PRODUCT_INGREDIENTS = "product_ingredients"
LOAD_LOG = "load_log"
LINE_SALES = "line_sales"
INGREDIENT_USAGE = "ingredient_usage"
WAREHOUSE_TABLES = (*FEEDS, INGREDIENTS, PRODUCT_INGREDIENTS)

# Feeds with a key index; consecutive keys that share an index entry, as a power of two.
INDEXED = (SALES_ORDERS, ORDER_DETAILS)
BLOCK_BITS = 12
INDEX_SCHEMA = T.StructType([T.StructField("block", T.LongType()), T.StructField("file", T.StringType())])

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("loaded", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("faults", T.MapType(T.StringType(), T.LongType())),
    ]
)


MART_SCHEMAS = {
    LINE_SALES: T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("order_time", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("total_price", T.DecimalType(16, 2)),
            T.StructField("product_id", T.StringType()),
            T.StructField("year_month", T.StringType()),
            T.StructField("delivery_id", T.LongType()),
        ]
    ),
    INGREDIENT_USAGE: T.StructType(
        [
            T.StructField("order_date", T.DateType()),
            T.StructField("ingredient", T.StringType()),
            T.StructField("year_month", T.StringType()),
            T.StructField("delivery_id", T.LongType()),
        ]
    ),
}


def table_schema(name: str) -> T.StructType:
    if name in FEEDS:
        schema = warehouse_schema(name)
        if name in ROW_NO_FEEDS:
            schema = T.StructType(list(schema.fields) + [T.StructField("row_no", T.IntegerType())])
        return schema
    if name == INGREDIENTS:
        return INGREDIENTS_SCHEMA
    if name == PRODUCT_INGREDIENTS:
        return PRODUCT_INGREDIENTS_SCHEMA
    if name == LOAD_LOG:
        return LOAD_LOG_SCHEMA
    raise KeyError(name)


@dataclass
class Applied:
    """What one application of deliveries did: the load-log rows and the rows appended per feed."""

    files: DataFrame
    appended: dict[str, DataFrame]


class WarehouseStore:
    """Warehouse tables under ``root`` (any path Spark can write, shared by all executors).

    With a ``base`` it is a branch: it starts with all that the loaded warehouse ``base`` holds, which
    must gain no rows afterwards.
    """

    def __init__(self, spark: SparkSession, root: str, base: WarehouseStore | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        checkpoint_root(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def paths(self, name: str) -> list[str]:
        """The folders that hold a table: its own, after those of the warehouse it is a branch of."""
        return [*(self.base.paths(name) if self.base else []), self.path(name)]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(table_schema(name)).parquet(*self.paths(name))

    def read_added(self, name: str) -> DataFrame:
        """The rows of a table that a branch has added; all rows if this is no branch."""
        return self.spark.read.schema(table_schema(name)).parquet(self.path(name))

    def init(self) -> DataFrame:
        """Create missing tables empty with their schemas; existing tables are left untouched.

        Returns (table_name, row_count) for the six warehouse tables.
        """
        for name in (*WAREHOUSE_TABLES, LOAD_LOG):
            empty = self.spark.createDataFrame([], table_schema(name))
            empty.write.mode("ignore").parquet(self.path(name))
        for name in INDEXED:
            self.spark.createDataFrame([], INDEX_SCHEMA).write.mode("ignore").parquet(self.index_path(name))
        counts = None
        for name in WAREHOUSE_TABLES:
            one = self.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            counts = one if counts is None else counts.unionByName(one)
        return counts

    def warehouse(self) -> marts.Warehouse:
        return marts.Warehouse.from_tables({feed: self.read(feed) for feed in FEEDS})

    def append(self, name: str, rows: DataFrame) -> None:
        rows = rows.select(*table_schema(name).fieldNames())
        if name not in INDEXED:
            rows.write.mode("append").parquet(self.path(name))
            return
        # Files are indexed before they join the table, so the table never holds a file that the index lacks.
        folder = f"{self.root}/_new/{name}-{uuid.uuid4().hex[:12]}"
        self._by_key(name, rows).write.parquet(folder)
        self._write_index(name, folder, "append")
        for file in listing(self.spark, folder):
            move(self.spark, file.path, f"{self.path(name)}/{file.name}")

    def index_path(self, name: str) -> str:
        return self.path(f"{name}_keys")

    def _by_key(self, name: str, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(KEYS[name]).sortWithinPartitions(KEYS[name])

    def _write_index(self, name: str, folder: str, mode: str) -> None:
        """Index the files of ``folder`` by the blocks of their keys."""
        rows = self.spark.read.schema(table_schema(name)).parquet(folder)
        entries = rows.select(F.shiftright(KEYS[name], BLOCK_BITS).alias("block"), F.col("_metadata.file_name").alias("file")).distinct()
        entries.write.mode(mode).parquet(self.index_path(name))

    def holding(self, name: str, keys: DataFrame) -> DataFrame:
        """The rows of a feed table from the files that may hold any of ``keys``, a column named as the feed's key.

        The names of those files reach the driver: no more than the blocks that the keys lie in
        are spread over. Menu tables are small and read whole.
        """
        if name not in INDEXED:
            return self.read(name)
        blocks = keys.select(F.shiftright(KEYS[name], BLOCK_BITS).alias("block")).distinct()
        index = self.spark.read.schema(INDEX_SCHEMA).parquet(*self.paths(f"{name}_keys"))
        files = index.join(blocks, "block", "left_semi").select("file").distinct().collect()
        # A run that stopped before its files joined the table has left entries without a file.
        paths = [p for f in files for p in (f"{folder}/{f.file}" for folder in self.paths(name)) if exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], table_schema(name))
        return self.spark.read.schema(table_schema(name)).parquet(*paths)

    def apply(self, staged: dict[str, DataFrame], with_marts: bool = False) -> Applied:
        """Apply staged deliveries (rows carrying their delivery ``seq``) and record every file in the load log.

        Files already in the log are skipped. The log is written last, after the marts if
        ``with_marts``, so a run that stops early is repeated by the next one: its deliveries are
        applied as if nothing of them were stored, and only the missing rows are written.
        Returns the new log rows and all rows that the deliveries load.
        """
        self.init()
        log = self.read(LOAD_LOG).select("delivery_id", "feed")
        fresh = {
            feed: rows.join(F.broadcast(log.where(F.col("feed") == feed).select("delivery_id")), "delivery_id", "left_anti")
            for feed, rows in staged.items()
        }
        unlogged = {feed: F.broadcast(rows.select("delivery_id").distinct()) for feed, rows in fresh.items()}
        existing = {
            feed: self.holding(feed, ld.mentioned_keys(fresh, feed)).join(unlogged[feed], "delivery_id", "left_anti")
            for feed in FEEDS
        }
        result = ld.apply_deliveries(fresh, existing, materialize=lambda df: df.checkpoint())

        # The load has stored what it derives from the current tables, so appending to them changes nothing here.
        appended = result.appended
        files = result.files.checkpoint()

        for feed in FEEDS:
            stored = self.holding(feed, appended[feed]).join(unlogged[feed], "delivery_id", "left_semi").select(KEYS[feed])
            self.append(feed, appended[feed].join(stored, KEYS[feed], "left_anti"))
        self.add_ingredients(self._new_tokens(appended[PRODUCT_TYPES], staged[PRODUCT_TYPES]))
        if with_marts:
            self.extend_marts(result.dated_lines)
        self.append(LOAD_LOG, files)
        return Applied(files.select("delivery_id", "feed", "rows", "loaded", "status"), appended)

    def recover_missed(self, staged: dict[str, DataFrame]) -> DataFrame:
        """Offer staged products and order lines again, now that later deliveries have brought their parents.

        ``staged`` is as for :meth:`apply`. First all products are offered, then all lines, each
        feed in delivery order and under the rules of the load. What is loaded stays as it is.
        Returns the recovered lines with their order's date and their amount; both marts hold
        them too. The lines are stored last, so a run that stops early is repeated by the next
        one; after a finished run there is nothing left to recover.
        """
        self.init()
        if not self.has_marts():
            self.refresh_marts()
        staged = {**staged, ORDER_DETAILS: self._unloaded_lines(staged[ORDER_DETAILS]).checkpoint()}
        last = staged[PRODUCTS].agg(F.max("seq")).first()[0] or 0
        offered = {feed: rows.where(F.lit(False)) for feed, rows in staged.items()}
        offered[PRODUCTS] = staged[PRODUCTS]
        offered[ORDER_DETAILS] = staged[ORDER_DETAILS].withColumn("seq", F.col("seq") + last)
        existing = {feed: self.holding(feed, ld.mentioned_keys(offered, feed)) for feed in FEEDS}
        result = ld.apply_deliveries(offered, existing, materialize=lambda df: df.checkpoint())
        products, lines = result.appended[PRODUCTS], result.dated_lines

        self.append(PRODUCTS, products)
        # The marts are replaced by delivery, so they are given all lines of each delivery concerned.
        concerned = self.read_added(ORDER_DETAILS).join(F.broadcast(lines.select("delivery_id").distinct()), "delivery_id", "left_semi")
        self.extend_marts(concerned.unionByName(lines.drop(*ld.ORDER_MOMENT)))
        self.append(ORDER_DETAILS, lines)

        prices = self.read(PRODUCTS).select("product_id", "price")
        return lines.join(prices, "product_id").select(
            *table_schema(ORDER_DETAILS).fieldNames(), "order_date", (F.col("quantity") * F.col("price")).alias("amount")
        )

    def _unloaded_lines(self, staged: DataFrame) -> DataFrame:
        """The lines of ``staged`` that can still load or make their file fail.

        The load log tells which files are rejected. In the others a key is never repeated, so lines
        that are stored already matter only if they lack a required value.
        """
        log = self.read(LOAD_LOG).where((F.col("feed") == ORDER_DETAILS) & (F.col("status") == ld.REJECTED))
        lines = staged.join(F.broadcast(log.select("delivery_id")), "delivery_id", "left_anti")
        incomplete = ld.missing_values(ORDER_DETAILS) > 0
        stored = self.read(ORDER_DETAILS).select(KEYS[ORDER_DETAILS])
        return lines.where(~incomplete).join(stored, KEYS[ORDER_DETAILS], "left_anti").unionByName(lines.where(incomplete))

    def write_first_load(self, result: ld.LoadResult, tokens: DataFrame) -> None:
        """Store the outcome of a first load with its ingredients and marts, the load log last.

        Tables of an attempt that stopped before its log are replaced.
        """
        for feed in FEEDS:
            self._replace(feed, result.appended[feed])  # a load leaves orders and lines in key order
        dictionary = ing.ingredient_dictionary(tokens)
        self._replace(INGREDIENTS, dictionary)
        self._replace(PRODUCT_INGREDIENTS, ing.ingredient_bridge(tokens, dictionary))
        self._write_marts(replace(self.warehouse(), order_details=result.dated_lines), "static")
        self._replace(LOAD_LOG, result.files)

    def is_loaded(self) -> bool:
        """Whether a load has finished here."""
        try:
            return not self.read(LOAD_LOG).isEmpty()
        except AnalysisException:
            return False

    def _replace(self, name: str, rows: DataFrame) -> None:
        """Replace a table; rows of an indexed one come in key order, as a load or another warehouse leaves them."""
        rows.select(*table_schema(name).fieldNames()).write.mode("overwrite").parquet(self.path(name))
        if name in INDEXED:
            self._write_index(name, self.path(name), "overwrite")

    def write_report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a report on the load next to its tables, replacing the last one, and read it back."""
        rows.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def add_ingredients(self, tokens: DataFrame) -> None:
        """Append the ingredients and pairs that the dictionary and the bridge lack; known ids stay."""
        tokens = tokens.checkpoint()
        dictionary = ing.ingredient_dictionary(tokens, existing=self.read(INGREDIENTS)).checkpoint()
        pairs = (
            ing.ingredient_bridge(tokens, dictionary)
            .select("product_type_id", "ingredient_id")
            .join(self.read(PRODUCT_INGREDIENTS), ["product_type_id", "ingredient_id"], "left_anti")
            .checkpoint()
        )
        known = self.read(INGREDIENTS).select("ingredient_id")
        self.append(INGREDIENTS, dictionary.join(known, "ingredient_id", "left_anti").checkpoint())
        self.append(PRODUCT_INGREDIENTS, pairs)

    def repair_ingredients(self, order: DataFrame) -> DataFrame:
        """Go through every loaded product type again and add what an interrupted run left out.

        ``order`` is (delivery_id, seq). Returns the bridge as (product_type_id, ingredient,
        ingredient_id, added); a second run adds nothing.
        """
        known = self.read(PRODUCT_INGREDIENTS).withColumn("known", F.lit(True)).checkpoint()
        self.add_ingredients(ing.split_ingredients(ing.ordered_types(self.read(PRODUCT_TYPES), order)))
        return self.bridge().join(known, ["product_type_id", "ingredient_id"], "left").select(
            "product_type_id", "ingredient", "ingredient_id", F.col("known").isNull().alias("added")
        )

    def _new_tokens(self, new_types: DataFrame, staged_types: DataFrame) -> DataFrame:
        """Tokens of newly appended types, ordered by the delivery and row that loaded them."""
        order = staged_types.select("delivery_id", "seq").dropDuplicates(["delivery_id"])
        return ing.split_ingredients(ing.ordered_types(new_types, order))

    def bridge(self) -> DataFrame:
        """(product_type_id, ingredient_id, ingredient) from the stored bridge and dictionary."""
        names = self.read(INGREDIENTS).select("ingredient_id", F.col("name").alias("ingredient"))
        return self.read(PRODUCT_INGREDIENTS).join(names, "ingredient_id")

    def _write_mart(self, df: DataFrame, name: str, mode: str) -> None:
        """Marts are partitioned by order month, so date-range charts read only their months, then by delivery.

        ``mode`` is static to replace the whole mart, or dynamic to replace the given deliveries' rows.
        """
        with open_folders(self.spark):
            (
                df.withColumn("year_month", year_month_label("order_date"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", mode)
                .partitionBy("year_month", "delivery_id")
                .parquet(self.path(name))
            )

    def _write_marts(self, wh: marts.Warehouse, mode: str, deliveries: list[int] | None = None) -> None:
        """Write the rows of both marts for the lines of ``wh``, which belong to ``deliveries`` unless they are all.

        Lines are brought together by month before prices and names join them. The ingredient mart is
        made from the stored sales, which lie in its folders already, so its many rows are never moved.
        """
        sold = marts.sold_lines(wh, "delivery_id").withColumn("year_month", year_month_label("order_date")).hint("rebalance", "year_month")
        self._write_mart(marts.priced_lines(wh, sold, "product_id", "delivery_id"), LINE_SALES, mode)
        stored = self.added_to_mart(LINE_SALES)
        if deliveries is not None:
            stored = stored.where(F.col("delivery_id").isin(deliveries))
        self._write_mart(marts.ingredient_usage(wh, self.bridge(), "delivery_id", sold=stored), INGREDIENT_USAGE, mode)

    def read_mart(self, name: str) -> DataFrame:
        """A stored mart with its ``year_month`` partition column."""
        return reduce(DataFrame.unionByName, self._mart_parts(name))

    def added_to_mart(self, name: str) -> DataFrame:
        """The mart rows that a branch has added; all rows if this is no branch."""
        if self.base is not None and not exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], MART_SCHEMAS[name])
        return self.spark.read.schema(MART_SCHEMAS[name]).parquet(self.path(name))

    def _mart_parts(self, name: str) -> list[DataFrame]:
        """What each of the warehouses that this one consists of holds of a mart; a new branch has no part yet."""
        if self.base is None:
            return [self.added_to_mart(name)]
        return [*self.base._mart_parts(name), *([self.added_to_mart(name)] if exists(self.spark, self.path(name)) else [])]

    def number_mart(self, name: str) -> DataFrame:
        """Store a copy of a mart whose rows have an ``id`` from 1 to their number, and read it back.

        An id is the row's place in its file plus the rows of all files before it. Only the list of
        files is put in order and broadcast, so numbering moves no mart row to another task.
        """
        place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]
        rows = reduce(DataFrame.unionByName, [part.select("*", *place) for part in self._mart_parts(name)])
        sizes = rows.groupBy("file").agg(F.count(F.lit(1)).alias("size"))
        earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
        numbered = rows.join(F.broadcast(starts), "file").withColumn("id", F.col("start") + F.col("place") + 1)
        return self.write_report(f"{name}_numbered", numbered.drop("file", "start", "place"))

    def copy_menu(self, source: WarehouseStore) -> None:
        """Take over the product types, products and ingredients of another warehouse, replacing one's own."""
        self.copy_tables(source, (PRODUCT_TYPES, PRODUCTS, INGREDIENTS, PRODUCT_INGREDIENTS))

    def copy_tables(self, source: WarehouseStore, names: Iterable[str] = (*WAREHOUSE_TABLES, LOAD_LOG)) -> None:
        """Take over tables of another warehouse, replacing one's own."""
        self.init()
        for name in names:
            self._replace(name, source.read(name))

    def copy_marts(self, source: WarehouseStore) -> None:
        """Take over both marts of another warehouse; rows stay in their folders, so none is moved between tasks."""
        for name in (LINE_SALES, INGREDIENT_USAGE):
            self._write_mart(source.read_mart(name), name, "static")

    def has_marts(self) -> bool:
        try:
            self.read_mart(LINE_SALES)
            self.read_mart(INGREDIENT_USAGE)
        except AnalysisException:
            return False
        return True

    def refresh_marts(self) -> DataFrame:
        """Overwrite both marts from the current warehouse; returns (mart, rows). A branch rewrites what it has added."""
        self._write_marts(replace(self.warehouse(), order_details=self.read_added(ORDER_DETAILS)), "static")
        return self.mart_counts()

    def extend_marts(self, new_lines: DataFrame) -> DataFrame:
        """Write the mart rows of newly loaded deliveries; builds the marts in full when they are absent.

        ``new_lines`` holds all loaded lines of its deliveries, with their order's date and time if
        they are known. Their mart rows replace whatever an interrupted run left of them.

        The warehouse is append-only and the first write of a key wins, so a
        loaded line's order, product, type and ingredient list never change
        afterwards: the marts gain exactly the rows of the new lines, and
        appending them equals a full rebuild at a cost that follows the
        delivery, not the warehouse. Returns (mart, rows).
        """
        if not self.has_marts():
            return self.refresh_marts()
        dated = set(ld.ORDER_MOMENT) <= set(new_lines.columns)
        orders = self.read(SALES_ORDERS) if dated else self.holding(SALES_ORDERS, new_lines.select("order_id"))
        fresh = marts.Warehouse(self.read(PRODUCT_TYPES), self.read(PRODUCTS), orders, new_lines)
        deliveries = [r.delivery_id for r in new_lines.select("delivery_id").distinct().collect()]
        self._write_marts(fresh, "dynamic", deliveries)
        return self.mart_counts()

    def mart_counts(self) -> DataFrame:
        sales = self.read_mart(LINE_SALES).agg(F.count(F.lit(1)).alias("rows"))
        usage = self.read_mart(INGREDIENT_USAGE).agg(F.count(F.lit(1)).alias("rows"))
        return sales.select(F.lit(LINE_SALES).alias("mart"), "rows").unionByName(
            usage.select(F.lit(INGREDIENT_USAGE).alias("mart"), "rows")
        )
