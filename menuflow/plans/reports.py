"""Dashboard charts over the sales mart.

Each chart is ``where -> groupBy -> agg`` over ``line_sales``: filters come first
so they reach the scan, the aggregate runs map-side before its shuffle, and
only the small aggregated result is ranked or windowed. A hot date, product or
category costs nothing extra: partial aggregation collapses it before the
exchange. Windows run only over aggregated tables whose size is bounded by the
calendar (days, months) or the menu (names, categories), never over lines.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menuflow.functions.calendar import (
    hour_of_day,
    in_range,
    iso_weekday,
    period_start,
    previous_period_start,
    year_month_label,
)
from menuflow.operators.ingredients import top_ingredients

DEFAULT_CATEGORY = "Classic"
TOP_K = 10


def _sales_lines():
    return [F.sum("total_price").alias("sales"), F.count(F.lit(1)).alias("lines")]


def filter_date_range(mart: DataFrame, start=None, end=None, date_col: str = "order_date") -> DataFrame:
    """Limit a mart to the half-open date range [start, end).

    A stored mart is partitioned by ``year_month``; the same range is then also
    stated on that column so only the months in range are read.
    """
    if start is None and end is None:
        return mart
    cond = in_range(date_col, start, end)
    if "year_month" in mart.columns:
        if start is not None:
            cond = cond & (F.col("year_month") >= year_month_label(F.lit(start).cast("date")))
        if end is not None:
            cond = cond & (F.col("year_month") <= year_month_label(F.date_sub(F.lit(end).cast("date"), 1)))
    return mart.where(cond)


def filter_category(line_sales: DataFrame, categories: Iterable[str] | str) -> DataFrame:
    """Limit the sales mart to a set of categories (exact, case-sensitive)."""
    if isinstance(categories, str):
        categories = [categories]
    return line_sales.where(F.col("category").isin(list(categories)))


def sales_over_time(line_sales: DataFrame, grain: str = "month", start=None, end=None) -> DataFrame:
    """Revenue and line count per day, week (from Monday) or month; empty periods are absent."""
    rows = filter_date_range(line_sales, start, end)
    return rows.groupBy(period_start("order_date", grain).alias("period_start")).agg(*_sales_lines())


def sales_by_category(line_sales: DataFrame, grain: str = "month", start=None, end=None) -> DataFrame:
    """Revenue and line count per period and category."""
    rows = filter_date_range(line_sales, start, end)
    return rows.groupBy(period_start("order_date", grain).alias("period_start"), "category").agg(*_sales_lines())


def sales_drill_down(
    line_sales: DataFrame, category: str = DEFAULT_CATEGORY, grain: str = "month", start=None, end=None
) -> DataFrame:
    """One category broken down by product type name per period."""
    rows = filter_date_range(filter_category(line_sales, category), start, end)
    return rows.groupBy(period_start("order_date", grain).alias("period_start"), "name").agg(*_sales_lines())


def busy_days(line_sales: DataFrame, start=None, end=None) -> DataFrame:
    """Turnover and traffic per calendar day; closed days are absent."""
    return filter_date_range(line_sales, start, end).groupBy("order_date").agg(*_sales_lines())


def busy_hours(line_sales: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue and lines per weekday (Monday 1 .. Sunday 7) and hour of day."""
    rows = filter_date_range(line_sales, start, end)
    return rows.groupBy(
        iso_weekday("order_date").alias("weekday"), hour_of_day("order_time").alias("hour")
    ).agg(*_sales_lines())


def daily_sales(line_sales: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """The daily revenue series, optionally one per key; days without sales are absent."""
    keys = list(keys)
    return line_sales.groupBy(*keys, "order_date").agg(F.sum("total_price").alias("daily_sales"))


def daily_sales_by_product(enriched_lines: DataFrame) -> DataFrame:
    """Daily revenue and units per product; negative quantities count as they are."""
    return enriched_lines.groupBy("product_id", "order_date").agg(
        F.sum("amount").alias("daily_sales"), F.sum("quantity").cast("long").alias("quantity")
    )


def top_products(line_sales: DataFrame, start=None, end=None, k: int = TOP_K, by: str = "lines") -> DataFrame:
    """The k most popular product type names by lines sold (or revenue); ties by name."""
    per_name = filter_date_range(line_sales, start, end).groupBy("name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("sales")
    )
    order = [F.col(by).desc(), F.col("name").asc()]
    top = per_name.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "name", "lines", "sales")


def cross_filter_top_products(
    line_sales: DataFrame, categories=(DEFAULT_CATEGORY,), start=None, end=None, k: int = TOP_K
) -> DataFrame:
    """Top products after a category cross-filter, ranked within the filtered rows."""
    return top_products(filter_category(line_sales, categories), start, end, k)


def cross_filter_sales_over_time(
    line_sales: DataFrame, categories=(DEFAULT_CATEGORY,), grain: str = "month", start=None, end=None
) -> DataFrame:
    """Revenue over time after a category cross-filter."""
    return sales_over_time(filter_category(line_sales, categories), grain, start, end)


def total_sales(line_sales: DataFrame, grains=("day", "week", "month")) -> DataFrame:
    """Revenue of the previous day, week and month, relative to the latest sales date.

    The daily pre-aggregate is bounded by the calendar, so the latest date is a
    window over it rather than a second pass over the mart.
    """
    daily = line_sales.groupBy("order_date").agg(F.sum("total_price").alias("sales"))
    daily = daily.withColumn("as_of", F.max("order_date").over(Window.partitionBy()))
    sums = []
    for grain in grains:
        prev = previous_period_start("as_of", grain)
        cur = period_start("as_of", grain)
        inside = (F.col("order_date") >= prev) & (F.col("order_date") < cur)
        sums.append(F.struct(F.lit(grain).alias("grain"), F.min(prev).alias("period_start"),
                             F.coalesce(F.sum(F.when(inside, F.col("sales"))),
                                        F.lit(0)).cast("decimal(26,2)").alias("sales")))
    one = daily.agg(F.array(*sums).alias("rows"))
    return one.select(F.explode("rows").alias("r")).select("r.grain", "r.period_start", "r.sales")


def sales_period_change(line_sales: DataFrame) -> DataFrame:
    """Month-on-month change: each month against the calendar month before it."""
    monthly = sales_over_time(line_sales, "month").select("period_start", "sales")
    w = Window.orderBy("period_start")
    prev_start = F.lag("period_start").over(w)
    prev_sales = F.lag("sales").over(w)
    with_prev = monthly.select(
        "period_start",
        "sales",
        F.when(prev_start == F.add_months(F.col("period_start"), -1), prev_sales).alias("previous_sales"),
    )
    change = F.when(
        F.col("previous_sales").isNotNull() & (F.col("previous_sales") != 0),
        F.col("sales").cast("double") / F.col("previous_sales").cast("double") - 1.0,
    )
    return with_prev.select("period_start", "sales", "previous_sales", change.alias("change"))


def category_share_by_period(line_sales: DataFrame, grain: str = "month") -> DataFrame:
    """Each category's share of the period's revenue."""
    per = sales_by_category(line_sales, grain).select("period_start", "category", "sales")
    total = F.sum("sales").over(Window.partitionBy("period_start"))
    share = F.when(total != 0, F.col("sales").cast("double") / total.cast("double"))
    return per.select("period_start", "category", "sales", share.alias("share"))


def approx_orders_per_day(dated_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per day with a HyperLogLog++ sketch (1% relative error).

    The sketch is merged map-side, so a day's cost does not grow with its orders.
    """
    return dated_lines.groupBy("order_date").agg(
        F.approx_count_distinct("order_id", rsd).cast("long").alias("orders")
    )


def sales_restatement(line_sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per month and delivery: the lines and revenue it added, and the month's revenue up to then.

    ``deliveries`` is (delivery_id, received_at, seq). The running sum is over deliveries, not lines.
    """
    added = line_sales.groupBy(period_start("order_date", "month").alias("period_start"), "delivery_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("added")
    )
    so_far = Window.partitionBy("period_start").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.join(deliveries, "delivery_id").select(
        "period_start",
        "delivery_id",
        "received_at",
        "lines",
        "added",
        F.sum("added").over(so_far).cast("decimal(26,2)").alias("sales_to_date"),
    )


def products_bought_together(named_lines: DataFrame) -> DataFrame:
    """Pairs of product names that at least one order holds, with their lift over chance.

    ``named_lines`` has the order_id and product name of every line. An order counts once per name, so
    its pairs are bounded by the menu, however many lines it has. One pass over the lines counts all that
    the report needs: a name paired with itself counts its orders, and a pair of nulls all orders.
    """
    baskets = named_lines.groupBy("order_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    none = F.lit(None).cast("string")
    held = baskets.select(
        F.explode(
            F.concat(
                F.array(F.struct(none.alias("product_a"), none.alias("product_b"))),
                F.flatten(
                    F.transform(
                        "names",
                        lambda a, place: F.transform(
                            F.slice("names", place + 1, F.size("names")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))
                        ),
                    )
                ),
            )
        ).alias("pair")
    )
    counts = held.groupBy("pair.product_a", "pair.product_b").agg(F.count(F.lit(1)).alias("orders")).checkpoint()
    per_name = counts.where("product_a = product_b").select("product_a", "orders")
    total = counts.where("product_a IS NULL").select(F.col("orders").alias("total"))
    counted = (
        counts.where("product_a < product_b")
        .join(F.broadcast(per_name.toDF("product_a", "orders_a")), "product_a")
        .join(F.broadcast(per_name.toDF("product_b", "orders_b")), "product_b")
        .crossJoin(F.broadcast(total))
    )
    lift = F.col("orders") * F.col("total").cast("double") / (F.col("orders_a") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def price_history(staged_products: DataFrame, products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every price sent for a product next to the one in the warehouse's ``products``.

    ``kept`` marks the row that loaded the product; ``kept_price`` is null for products that never loaded.
    """
    kept = products.select(
        "product_id",
        F.col("price").alias("kept_price"),
        F.col("delivery_id").alias("kept_delivery"),
        F.col("row_no").alias("kept_row"),
    )
    is_kept = (F.col("delivery_id") == F.col("kept_delivery")) & (F.col("row_no") == F.col("kept_row"))
    return (
        staged_products.where("product_id IS NOT NULL AND price IS NOT NULL")
        .join(kept, "product_id", "left")
        .join(deliveries.select("delivery_id", "received_at"), "delivery_id", "left")
        .select(
            "product_id",
            "delivery_id",
            "row_no",
            "received_at",
            "price",
            "kept_price",
            F.coalesce(is_kept, F.lit(False)).alias("kept"),
        )
    )


def dashboard(line_sales: DataFrame, ingredient_usage: DataFrame) -> DataFrame:
    """Every chart in one table: (chart, period_start, item, rank, lines, sales, share).

    ``item`` is what a chart breaks its figures down by; columns that a chart lacks are null. Without
    sales there are no rows.
    """
    charts = {
        "total_sales": (total_sales(line_sales), {"grain": "item"}),
        "sales_over_time": (sales_over_time(line_sales), {}),
        "sales_by_category": (sales_by_category(line_sales), {"category": "item"}),
        "sales_drill_down": (sales_drill_down(line_sales), {"name": "item"}),
        "busy_days": (busy_days(line_sales), {"order_date": "period_start"}),
        "top_products": (top_products(line_sales), {"name": "item"}),
        "top_ingredients": (top_ingredients(ingredient_usage), {"ingredient": "item", "uses": "lines"}),
        "cross_filter_top_products": (cross_filter_top_products(line_sales), {"name": "item"}),
        "cross_filter_sales_over_time": (cross_filter_sales_over_time(line_sales), {}),
    }
    columns = {"period_start": "date", "item": "string", "rank": "int", "lines": "bigint", "sales": "decimal(26,2)", "share": "double"}
    rows = []
    for chart, (frame, names) in charts.items():
        frame = frame.withColumnsRenamed(names)
        values = [(F.col(c) if c in frame.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()]
        rows.append(frame.select(F.lit(chart).alias("chart"), *values))
    whole = reduce(DataFrame.unionByName, rows)
    return whole.limit(0) if line_sales.isEmpty() else whole


def sales_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months and categories whose number of sales differs between two states of the sales mart.

    Both states are summed in one aggregate, so no join compares them.
    """
    columns = (F.trunc("order_date", "month").alias("period_start"), "category", "total_price")
    rows = before.select(*columns, F.lit(False).alias("new")).unionByName(after.select(*columns, F.lit(True).alias("new")))

    def sales(new: Column) -> Column:
        return F.coalesce(F.sum(F.when(new, F.col("total_price"))), F.lit(0)).cast("decimal(26,2)")

    counted = rows.groupBy("period_start", "category").agg(
        F.count_if(~F.col("new")).alias("lines_before"),
        sales(~F.col("new")).alias("sales_before"),
        F.count_if(F.col("new")).alias("lines_after"),
        sales(F.col("new")).alias("sales_after"),
    )
    return counted.where(F.col("lines_before") != F.col("lines_after"))
