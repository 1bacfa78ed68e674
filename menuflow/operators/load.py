"""Applying deliveries to the append-only warehouse.

Deliveries take effect one after another, and inside a delivery the feeds take
effect in the order product types, products, order headers, order lines. A file
(one feed of one delivery) is

* **rejected** when its key is null or repeats inside it, or an order time is
  not a valid ``HH:MM:SS``;
* otherwise its rows are **kept** when their parents are loaded at that moment
  (products need their type, lines their order and product);
* the file **fails** and loads nothing when a kept row has a null required value;
* else it is **loaded**: kept rows whose key is not yet in the warehouse are
  appended, and the first write of a key wins.

Rejection looks at the file alone; keeping a row looks only at the moment its
parents were first loaded; failing looks only at kept rows. None of these is
recursive, so all deliveries can be applied in one plan instead of a loop:
every key's *winner* is the kept row of a loaded file with the smallest
position, found with one ``min(struct(position, values...))`` aggregate per feed.
A row's position is one number, ``4 x delivery sequence + feed rank``; the
delivery sequence numbers the delivery log (one row per delivery), and rows
already in the warehouse sit before everything at -1. Feed rows carry only
that long through their joins and shuffles.

Tables with a row per file, and the menu, are broadcast by name: their estimated size grows with
the feeds that they come from, and would otherwise send every feed row through a shuffle by delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menuflow.schemas import (
    FEED_RANK,
    FEEDS,
    KEYS,
    ORDER_DETAILS,
    PRODUCT_TYPES,
    PRODUCTS,
    REQUIRED,
    ROW_NO_FEEDS,
    SALES_ORDERS,
    TIME_PATTERN,
    VALUES,
)
from menuflow.sources.tables import StagedFeeds, delivery_order

REJECTED = "rejected"
FAILED = "failed"
LOADED = "loaded"

# What order lines take over from their order, for the marts.
ORDER_MOMENT = ("order_date", "order_time")

# Feeds whose rows need no parent, so every row of an accepted file is kept.
PARENTLESS = (PRODUCT_TYPES, SALES_ORDERS)


@dataclass
class LoadResult:
    """Outcome of applying deliveries.

    ``files``: one row per file (feed, delivery_id, rows, loaded, status, faults), where
    ``faults`` counts what rejected it or made it fail, by kind.
    ``appended[feed]``: rows appended by this run (feed columns and delivery_id).
    ``winners[feed]``: every loaded key with the position it was first loaded at,
    rows already in the warehouse included (at epoch 0).
    ``staged[feed]``: the staged rows with their position, as given.
    ``dated_lines``: the appended order lines with the date and time of their orders.
    """

    files: DataFrame
    appended: dict[str, DataFrame]
    winners: dict[str, DataFrame]
    staged: dict[str, DataFrame]
    file_flags: dict[str, DataFrame] = field(default_factory=dict)
    dated_lines: DataFrame | None = None


# Position of rows already in the warehouse: before every delivery of a run.
PRELOADED = -1


def position(seq: Column, feed: str) -> Column:
    """Where a row of ``feed`` takes effect: its delivery's sequence number, then the feed rank."""
    return (seq.cast("long") * len(FEED_RANK) + FEED_RANK[feed]).cast("long")


def with_delivery_order(staged: StagedFeeds, feeds: Iterable[str] = FEEDS) -> dict[str, DataFrame]:
    """Attach each staged row's delivery position, from the delivery log."""
    order = delivery_order(staged.deliveries).select("delivery_id", "seq")
    return {feed: staged.feed(feed).join(F.broadcast(order), "delivery_id") for feed in feeds}


def missing_values(feed: str) -> Column:
    """How many of a row's required columns are null."""
    missing = F.lit(0)
    for c in REQUIRED[feed]:
        missing = missing + F.col(c).isNull().cast("int")
    return missing


def _file_flags(rows: DataFrame, feed: str) -> DataFrame:
    """Per file: row count, position, the faults that reject it and the number of missing required values.

    ``faults`` maps each kind of fault to its number of rows: ``null_key``, ``repeated_key`` and
    ``value`` (an invalid time). The key check runs as a two-level aggregate: rows per
    (file, key), then per file.
    """
    key = KEYS[feed]
    bad = F.lit(False)
    if feed == SALES_ORDERS:
        bad = F.col("order_time").isNotNull() & ~F.col("order_time").rlike(TIME_PATTERN)
    per_key = rows.groupBy("delivery_id", key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(bad).alias("bad"),
        F.sum(missing_values(feed)).alias("missing"),
        F.min("pos").alias("pos"),
    )
    per_file = per_key.groupBy("delivery_id").agg(
        F.sum("n").alias("rows"),
        F.min("pos").alias("pos"),
        F.sum("missing").alias("missing"),
        F.create_map(
            F.lit("null_key"),
            F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)),
            F.lit("repeated_key"),
            F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)),
            F.lit("value"),
            F.sum("bad"),
        ).alias("counts"),
    )
    return (
        per_file.withColumn("faults", F.map_filter("counts", lambda _, n: n > 0))
        .withColumn("rejected", F.size("faults") > 0)
        .drop("counts")
    )


def _parent_positions(winners: DataFrame, key: str, alias: str) -> DataFrame:
    """(parent key, position it was first loaded at)."""
    return winners.select(key, F.col("pos").alias(alias))


def _kept(rows: DataFrame, feed: str, winners: dict[str, DataFrame], how: str = "inner") -> DataFrame:
    """Rows whose parents were loaded before them; ``how='left'`` keeps the others with flags.

    Adds boolean ``kept`` and, for lines, ``order_ok`` / ``product_ok``.
    """
    if feed == PRODUCTS:
        types = F.broadcast(_parent_positions(winners[PRODUCT_TYPES], "product_type_id", "type_pos"))
        out = rows.join(types, "product_type_id", how)
        ok = F.coalesce(F.col("type_pos") < F.col("pos"), F.lit(False))
        return out.withColumn("kept", ok).drop("type_pos")
    if feed == ORDER_DETAILS:
        orders = _parent_positions(winners[SALES_ORDERS], "order_id", "order_pos")
        products = F.broadcast(_parent_positions(winners[PRODUCTS], "product_id", "product_pos"))
        out = rows.join(orders, "order_id", how).join(products, "product_id", how)
        order_ok = F.coalesce(F.col("order_pos") < F.col("pos"), F.lit(False))
        product_ok = F.coalesce(F.col("product_pos") < F.col("pos"), F.lit(False))
        out = out.withColumn("order_ok", order_ok).withColumn("product_ok", product_ok)
        return out.withColumn("kept", F.col("order_ok") & F.col("product_ok")).drop("order_pos", "product_pos")
    return rows.withColumn("kept", F.lit(True))


def _keep_filter(rows: DataFrame, feed: str, winners: dict[str, DataFrame]) -> DataFrame:
    """Only the kept rows, as inner joins (these joins allow skew splitting on both sides).

    Order lines gain the date and time of their order, which they meet here anyway.
    """
    if feed == PRODUCTS:
        types = F.broadcast(_parent_positions(winners[PRODUCT_TYPES], "product_type_id", "type_pos"))
        return rows.join(types, "product_type_id").where(F.col("type_pos") < F.col("pos")).drop("type_pos")
    if feed == ORDER_DETAILS:
        orders = winners[SALES_ORDERS].select("order_id", F.col("pos").alias("order_pos"), *ORDER_MOMENT)
        products = F.broadcast(_parent_positions(winners[PRODUCTS], "product_id", "product_pos"))
        return (
            rows.join(products, "product_id")
            .where(F.col("product_pos") < F.col("pos"))
            .join(orders, "order_id")
            .where(F.col("order_pos") < F.col("pos"))
            .drop("order_pos", "product_pos")
        )
    return rows


def _existing_rows(existing: DataFrame, feed: str, extra: list[str]) -> DataFrame:
    """Rows already in the warehouse, positioned before every delivery of this run."""
    cols = [KEYS[feed], *VALUES[feed], "delivery_id"]
    carried = [F.col(c) if c in existing.columns else F.lit(None).alias(c) for c in extra]
    return existing.select(*cols, *carried, F.lit(PRELOADED).cast("long").alias("pos"))


# Columns of other feeds that refer to each feed's key.
REFERENCES = {
    PRODUCT_TYPES: ((PRODUCTS, "product_type_id"),),
    PRODUCTS: ((ORDER_DETAILS, "product_id"),),
    SALES_ORDERS: ((ORDER_DETAILS, "order_id"),),
    ORDER_DETAILS: (),
}


def mentioned_keys(staged: dict[str, DataFrame], feed: str) -> DataFrame:
    """The different keys of ``feed`` that staged rows mention, as their own key or as a parent."""
    key = KEYS[feed]
    wanted = staged[feed].select(key)
    for child, column in REFERENCES[feed]:
        wanted = wanted.unionByName(staged[child].select(F.col(column).alias(key)))
    return wanted.where(F.col(key).isNotNull()).distinct()


def _relevant_existing(existing: dict[str, DataFrame], staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Existing warehouse rows whose key the staged rows mention, as their own key or as a parent.

    Only those rows can decide a first write or a parent check, so a run's
    shuffles are sized by its deliveries, not by the warehouse.
    """
    return {feed: table.join(mentioned_keys(staged, feed), KEYS[feed], "left_semi") for feed, table in existing.items()}


def apply_deliveries(
    staged: dict[str, DataFrame],
    existing: dict[str, DataFrame] | None = None,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> LoadResult:
    """Apply staged deliveries (each row carrying its delivery's ``seq``, from 1) to a warehouse.

    ``existing`` holds the warehouse tables as they are before the run; omit it
    for a first load. Only the existing rows the staged rows refer to are read
    into the run's shuffles. ``materialize`` (for example ``DataFrame.checkpoint``) is
    applied to each feed's winners and file statuses; later feeds then plan
    against the stored result instead of repeating the earlier feeds' plans.
    Feeds that nothing staged refers to may be left out of ``staged``.
    Nothing here collects data to the driver.
    """
    if existing is not None:
        existing = _relevant_existing(existing, staged)
    winners: dict[str, DataFrame] = {}
    appended: dict[str, DataFrame] = {}
    positioned: dict[str, DataFrame] = {}
    flags_by_feed: dict[str, DataFrame] = {}
    files = []
    dated_lines = None
    for feed in (f for f in FEEDS if f in staged):
        key = KEYS[feed]
        cols = [key, *VALUES[feed]]
        rows = staged[feed].withColumn("pos", position(F.col("seq"), feed)).drop("seq")
        positioned[feed] = rows
        flags = _file_flags(rows, feed)
        if materialize is not None:
            flags = materialize(flags)
        flags_by_feed[feed] = flags
        accepted_files = F.broadcast(flags.where(~F.col("rejected")).select("delivery_id"))

        # A file fails when one of its kept rows lacks a required value. Feeds
        # without parents keep every row, so the flags already tell; otherwise
        # only rows with a null required value can fail a file, and only those
        # are checked against their parents.
        if feed in PARENTLESS:
            failed_files = flags.where(F.col("missing") > 0).select("delivery_id", F.col("missing").alias("null_values"))
        else:
            suspects = rows.where(missing_values(feed) > 0).join(accepted_files, "delivery_id", "left_semi")
            failed_files = (
                _keep_filter(suspects, feed, winners).groupBy("delivery_id").agg(F.sum(missing_values(feed)).alias("null_values"))
            )

        status = (
            flags.join(failed_files, "delivery_id", "left")
            .withColumn(
                "status",
                F.when(F.col("rejected"), F.lit(REJECTED))
                .when(F.col("null_values").isNotNull(), F.lit(FAILED))
                .otherwise(F.lit(LOADED)),
            )
            .withColumn(
                "faults",
                F.when(F.col("status") == FAILED, F.create_map(F.lit("null_value"), F.col("null_values"))).otherwise(F.col("faults")),
            )
            .select("delivery_id", "rows", "status", "faults")
        )
        if materialize is not None:
            status = materialize(status)
        loaded_files = F.broadcast(status.where(F.col("status") == LOADED).select("delivery_id"))

        # Menu feeds keep the CSV row number of the row that loaded each key.
        extra = ["row_no"] if feed in ROW_NO_FEEDS else [*ORDER_MOMENT] if feed == ORDER_DETAILS else []
        if feed in ROW_NO_FEEDS and "row_no" not in rows.columns:
            rows = rows.withColumn("row_no", F.lit(None).cast("int"))
        candidates = _keep_filter(rows.join(loaded_files, "delivery_id", "left_semi"), feed, winners).select(
            *cols, "delivery_id", *extra, "pos"
        )
        if existing is not None and feed in existing:
            candidates = candidates.unionByName(_existing_rows(existing[feed], feed, extra))

        # Orders and lines are dealt out by key range, which the aggregate keeps: the winners are in key order.
        if feed in (SALES_ORDERS, ORDER_DETAILS):
            candidates = candidates.repartitionByRange(key)
        carried = [*VALUES[feed], *extra]
        best = candidates.groupBy(key).agg(
            F.min(F.struct("pos", "delivery_id", *[F.col(c) for c in carried])).alias("w")
        )
        won = best.select(key, "w.pos", "w.delivery_id", *[f"w.{c}" for c in carried])
        if materialize is not None:
            won = materialize(won)
        winners[feed] = won
        new_rows = won.where(F.col("pos") >= 0)
        appended[feed] = new_rows.select(*cols, "delivery_id", *(["row_no"] if feed in ROW_NO_FEEDS else []))
        if feed == ORDER_DETAILS:
            dated_lines = new_rows.select(*cols, "delivery_id", *ORDER_MOMENT)

        loaded_counts = new_rows.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("loaded"))
        files.append(
            status.join(loaded_counts, "delivery_id", "left").select(
                "delivery_id",
                F.lit(feed).alias("feed"),
                F.col("rows").cast("long").alias("rows"),
                F.coalesce(F.col("loaded"), F.lit(0)).cast("long").alias("loaded"),
                "status",
                "faults",
            )
        )

    all_files = files[0]
    for more in files[1:]:
        all_files = all_files.unionByName(more)
    return LoadResult(all_files, appended, winners, positioned, flags_by_feed, dated_lines)


def stored_result(staged: StagedFeeds, tables: dict[str, DataFrame], log: DataFrame) -> LoadResult:
    """The outcome of a finished load, from the warehouse ``tables`` and the load ``log`` it left.

    A stored row names the delivery that loaded it, which gives its position back.
    """
    order = delivery_order(staged.deliveries).select("delivery_id", "seq")

    def positioned(rows: DataFrame, feed: str) -> DataFrame:
        return rows.join(F.broadcast(order), "delivery_id").withColumn("pos", position(F.col("seq"), feed)).drop("seq")

    flags = {
        feed: log.where(F.col("feed") == feed).select("delivery_id", (F.col("status") == REJECTED).alias("rejected"))
        for feed in FEEDS
    }
    return LoadResult(
        files=log,
        appended=tables,
        winners={feed: positioned(tables[feed], feed) for feed in FEEDS},
        staged={feed: positioned(staged.feed(feed), feed) for feed in FEEDS},
        file_flags=flags,
    )


def load_staged(staged: StagedFeeds) -> LoadResult:
    """Apply every staged delivery, in arrival order, to an empty warehouse."""
    return apply_deliveries(with_delivery_order(staged))


def orphan_lines(result: LoadResult) -> DataFrame:
    """Order lines of non-rejected files dropped because their order or product was not loaded.

    ``reason`` is 'order', 'product' or 'order_and_product'; lines of failed files count too.
    """
    flags = F.broadcast(result.file_flags[ORDER_DETAILS].where(~F.col("rejected")).select("delivery_id"))
    rows = result.staged[ORDER_DETAILS].join(flags, "delivery_id", "left_semi")
    checked = _kept(rows, ORDER_DETAILS, result.winners, how="left").where(~F.col("kept"))
    reason = (
        F.when(~F.col("order_ok") & ~F.col("product_ok"), F.lit("order_and_product"))
        .when(~F.col("order_ok"), F.lit("order"))
        .otherwise(F.lit("product"))
    )
    return checked.select("order_details_id", "delivery_id", "order_id", "product_id", reason.alias("reason"))


def _key_text(feed: str) -> Column:
    return F.col(KEYS[feed]).cast("string")


def resent_key_conflicts(result: LoadResult) -> DataFrame:
    """Rows of loaded files skipped by first-write-wins although their values differ.

    A null value equals only a null. ``loaded_from`` is the delivery that loaded the key.
    """
    out = None
    for feed in FEEDS:
        key = KEYS[feed]
        loaded_files = F.broadcast(result.files.where((F.col("feed") == feed) & (F.col("status") == LOADED)).select("delivery_id"))
        rows = _keep_filter(
            result.staged[feed].join(loaded_files, "delivery_id", "left_semi"), feed, result.winners
        )
        won = result.winners[feed].select(
            key,
            F.col("pos").alias("w_pos"),
            F.col("delivery_id").alias("loaded_from"),
            *[F.col(c).alias(f"w_{c}") for c in VALUES[feed]],
        )
        same = F.lit(True)
        for c in VALUES[feed]:
            same = same & F.col(c).eqNullSafe(F.col(f"w_{c}"))
        conflicts = (
            rows.join(won, key)
            .where((F.col("w_pos") < F.col("pos")) & ~same)
            .select(
                F.lit(feed).alias("feed"),
                _key_text(feed).alias("key_value"),
                "delivery_id",
                "loaded_from",
            )
        )
        out = conflicts if out is None else out.unionByName(conflicts)
    return out
