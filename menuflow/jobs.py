"""Runnable jobs: each takes a SparkSession and the folder holding the feed tables.

A job reads the staged feeds, applies every delivery to the warehouse in
arrival order and answers one question of the warehouse, the marts or the
forecast. The first question about a state of the feeds loads and stores the warehouse
with its marts; later ones read what is stored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuflow.functions.calendar import year_month_label
from menuflow.operators import ingredients as ing
from menuflow.operators import load as ld
from menuflow.operators import marts
from menuflow.operators import quality
from menuflow.plans import forecast as fc
from menuflow.plans import demand, forecast_runs, reports
from menuflow.schemas import FEEDS, PRODUCT_TYPES, PRODUCTS
from menuflow.session import checkpoint_root, scratch_dir, shuffles_for
from menuflow.sources import csv_inbox, export
from menuflow.sources.tables import StagedFeeds, delivery_order, feeds_version, read_staged, read_table
from menuflow.sources.warehouse import INGREDIENT_USAGE, INGREDIENTS, LINE_SALES, LOAD_LOG, WarehouseStore
from menuflow.streaming import inbox


@dataclass(frozen=True)
class LoadedWarehouse:
    """The staged feeds and the stored warehouse that holds all their deliveries."""

    staged: StagedFeeds
    store: WarehouseStore

    @property
    def warehouse(self) -> marts.Warehouse:
        return self.store.warehouse()

    @property
    def result(self) -> ld.LoadResult:
        tables = {feed: self.store.read(feed) for feed in FEEDS}
        return ld.stored_result(self.staged, tables, self.store.read(LOAD_LOG))

    def line_sales(self) -> DataFrame:
        return self.store.read_mart(LINE_SALES)

    def ingredient_usage(self) -> DataFrame:
        return self.store.read_mart(INGREDIENT_USAGE)

    def enriched(self) -> DataFrame:
        return marts.enrich_order_lines(self.warehouse)


def load_warehouse(spark: SparkSession, root: str) -> LoadedWarehouse:
    """The warehouse of every delivery staged under ``root``, loaded and stored if it is not yet.

    Tables and marts lie under the shared checkpoint folder, in a folder per application and
    state of the feeds. Charts read the stored marts; a new delivery changes the feeds'
    state, so the next question loads it.
    """
    staged = read_staged(spark, root)
    folder = f"{checkpoint_root(spark)}/warehouse-{spark.sparkContext.applicationId}-{feeds_version(spark, root)}"
    loaded = LoadedWarehouse(staged, WarehouseStore(spark, folder))
    if not loaded.store.is_loaded():
        with shuffles_for(spark, staged.order_details.count()):
            result = ld.apply_deliveries(ld.with_delivery_order(staged), materialize=lambda df: df.checkpoint())
            loaded.store.write_first_load(result, _tokens(staged, result.appended[PRODUCT_TYPES]).checkpoint())
    return loaded


def _tokens(staged: StagedFeeds, types: DataFrame) -> DataFrame:
    """Ingredient tokens of loaded product types, with the order in which the types were loaded."""
    order = delivery_order(staged.deliveries).select("delivery_id", "seq")
    return ing.split_ingredients(ing.ordered_types(types, order))


def load_menu(spark: SparkSession, root: str, feeds=(PRODUCT_TYPES,)) -> tuple[StagedFeeds, dict[str, DataFrame]]:
    """The staged menu feeds and the rows that they load; sales feeds are neither read nor needed."""
    staged = StagedFeeds(read_table(spark, root, "deliveries"), **{feed: read_table(spark, root, feed) for feed in feeds})
    return staged, ld.apply_deliveries(ld.with_delivery_order(staged, feeds)).appended


def menu_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Ingredient tokens of every loaded product type."""
    staged, loaded = load_menu(spark, root)
    return _tokens(staged, loaded[PRODUCT_TYPES])


# Warehouse load ------------------------------------------------------------


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery file: rows, rows appended and status (loaded, failed, rejected)."""
    return load_warehouse(spark, root).result.files.select("delivery_id", "feed", "rows", "loaded", "status")


def load_product_types(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse product types: first accepted version of each type, values as staged."""
    t = load_warehouse(spark, root).warehouse.product_types
    return t.select("product_type_id", "name", "category", "ingredients", "delivery_id")


def load_products(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse products: new products whose type was loaded first; first write wins."""
    p = load_warehouse(spark, root).warehouse.products
    return p.select("product_id", "product_type_id", "size", "price", "delivery_id")


def load_orders(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse order headers, late orders included; first write wins."""
    o = load_warehouse(spark, root).warehouse.sales_orders
    return o.select("order_id", "order_date", "order_time", "delivery_id")


def load_order_details(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse order lines whose order and product were loaded first; first write wins."""
    d = load_warehouse(spark, root).warehouse.order_details
    return d.select("order_details_id", "order_id", "product_id", "quantity", "delivery_id")


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines dropped by the load because their order or product was missing."""
    loaded = load_warehouse(spark, root)
    return loaded.store.write_report("orphan_lines", ld.orphan_lines(loaded.result))


def resent_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent rows ignored by first-write-wins although their values differ."""
    return ld.resent_key_conflicts(load_warehouse(spark, root).result)


def order_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """How many days after their order date loaded orders arrived."""
    lw = load_warehouse(spark, root)
    # The UTC calendar day of arrival, whatever the session's time zone.
    utc_day = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    received = lw.staged.deliveries.select("delivery_id", utc_day.alias("received"))
    lag = F.datediff("received", "order_date").cast("int")
    return (
        lw.warehouse.sales_orders.join(received, "delivery_id")
        .groupBy(lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


# Staged feed checks ----------------------------------------------------------


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Null keys and keys repeated inside one delivery file of the staged feeds."""
    return quality.unique_key_violations(read_staged(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of required warehouse columns per staged delivery file."""
    return quality.not_null_violations(read_staged(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Staged child rows whose foreign key matches no staged parent at all."""
    return quality.foreign_key_orphans(read_staged(spark, root))


# Marts and order-line views ------------------------------------------------------


def enrich_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded line with its order, product, type and exact amount."""
    return load_warehouse(spark, root).enriched()


def line_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales mart: revenue per loaded order line."""
    return load_warehouse(spark, root).line_sales().drop("product_id", "year_month", "delivery_id")


def details_for_month(spark: SparkSession, root: str, month: str = "2015_06") -> DataFrame:
    """Loaded lines whose order is dated in ``month`` (yyyy_MM)."""
    wh = load_warehouse(spark, root).warehouse
    return export.details_for_month(wh.sales_orders, wh.order_details, month)


# Charts -------------------------------------------------------------------------


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and lines by category: the dashboard's main series."""
    return reports.sales_by_category(load_warehouse(spark, root).line_sales())


def sales_over_time(spark: SparkSession, root: str, grain: str = "month", start=None, end=None) -> DataFrame:
    """Revenue and lines per day, week or month."""
    return reports.sales_over_time(load_warehouse(spark, root).line_sales(), grain, start, end)


def sales_drill_down(
    spark: SparkSession, root: str, category: str = reports.DEFAULT_CATEGORY, grain: str = "month", start=None, end=None
) -> DataFrame:
    """One category broken down by product type name over time."""
    return reports.sales_drill_down(load_warehouse(spark, root).line_sales(), category, grain, start, end)


def total_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of the previous day, week and month relative to the latest sales date."""
    return reports.total_sales(load_warehouse(spark, root).line_sales())


def busy_days(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Turnover and traffic per calendar day."""
    return reports.busy_days(load_warehouse(spark, root).line_sales(), start, end)


def busy_hours(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and lines per weekday and hour of day."""
    return reports.busy_hours(load_warehouse(spark, root).line_sales())


def top_products(spark: SparkSession, root: str, start=None, end=None, k: int = reports.TOP_K) -> DataFrame:
    """The ten most popular product type names by lines sold."""
    return reports.top_products(load_warehouse(spark, root).line_sales(), start, end, k)


def cross_filter_top_products(
    spark: SparkSession, root: str, categories=(reports.DEFAULT_CATEGORY,), start=None, end=None
) -> DataFrame:
    """Top ten products within a category cross-filter."""
    return reports.cross_filter_top_products(load_warehouse(spark, root).line_sales(), categories, start, end)


def cross_filter_sales_over_time(
    spark: SparkSession, root: str, categories=(reports.DEFAULT_CATEGORY,), grain: str = "month", start=None, end=None
) -> DataFrame:
    """Revenue over time within a category cross-filter."""
    return reports.cross_filter_sales_over_time(load_warehouse(spark, root).line_sales(), categories, grain, start, end)


def sales_period_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-on-month revenue change against the calendar month before."""
    return reports.sales_period_change(load_warehouse(spark, root).line_sales())


def category_share_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of monthly revenue."""
    return reports.category_share_by_period(load_warehouse(spark, root).line_sales())


def approx_orders_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct orders with sold lines per day."""
    return reports.approx_orders_per_day(marts.dated_lines(load_warehouse(spark, root).warehouse))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """The daily revenue series."""
    return reports.daily_sales(load_warehouse(spark, root).line_sales())


def daily_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """One daily revenue series per category."""
    return reports.daily_sales(load_warehouse(spark, root).line_sales(), ["category"])


def daily_sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and units per product."""
    return reports.daily_sales_by_product(load_warehouse(spark, root).enriched())


def sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    """What each delivery added to each month's revenue, and the month's revenue as it then stood."""
    loaded = load_warehouse(spark, root)
    return reports.sales_restatement(loaded.line_sales(), delivery_order(loaded.staged.deliveries))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that orders hold together, and their lift over chance."""
    loaded = load_warehouse(spark, root)
    with shuffles_for(spark, loaded.staged.order_details.count()):
        return reports.products_bought_together(marts.named_lines(loaded.warehouse))


# Ingredients ----------------------------------------------------------------------


def split_ingredients(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, non-empty ingredient tokens of each loaded product type, with positions."""
    return menu_tokens(spark, root).select("product_type_id", "pos", "token")


def _stored_ingredients(spark: SparkSession, root: str) -> WarehouseStore:
    """A new warehouse whose dictionary and bridge hold the ingredients of every loaded product type."""
    store = WarehouseStore(spark, scratch_dir(spark, "menu"))
    store.init()
    store.add_ingredients(menu_tokens(spark, root))
    return store


def ingredient_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Case-insensitive ingredient dictionary with surrogate ids, first spelling kept."""
    return _stored_ingredients(spark, root).read(INGREDIENTS)


def ingredient_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (product type, ingredient) pairs."""
    return _stored_ingredients(spark, root).bridge().select("product_type_id", "ingredient")


def ingredient_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Ingredients written in several spellings, with each spelling's token count."""
    tokens = menu_tokens(spark, root)
    return ing.spelling_variants(tokens, ing.ingredient_dictionary(tokens))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price sent for a product, with the price that the warehouse kept and the row it came from."""
    staged, loaded = load_menu(spark, root, (PRODUCT_TYPES, PRODUCTS))
    return reports.price_history(staged.products, loaded[PRODUCTS], staged.deliveries)


def ingredient_usage(spark: SparkSession, root: str) -> DataFrame:
    """The ingredient mart: one row per sold line and ingredient, dated by the order."""
    return load_warehouse(spark, root).ingredient_usage().select("order_date", "ingredient")


def ingredient_usage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Sold lines using each ingredient per day."""
    return ing.usage_by_day(load_warehouse(spark, root).ingredient_usage())


def ingredient_demand_forecast(spark: SparkSession, root: str, start: dt.date = dt.date(2015, 12, 7)) -> DataFrame:
    """Expected and actual uses of each ingredient in the week from ``start``."""
    return demand.ingredient_demand(load_warehouse(spark, root).ingredient_usage(), start)


def top_ingredients(spark: SparkSession, root: str, start=None, end=None, k: int = 10) -> DataFrame:
    """The ten most used ingredients in [start, end) with their share of the ten."""
    return ing.top_ingredients(reports.filter_date_range(load_warehouse(spark, root).ingredient_usage(), start, end), k)


# Warehouse tables, marts and exports --------------------------------------------


def warehouse_init(spark: SparkSession, root: str) -> DataFrame:
    """Create missing warehouse tables on a loaded warehouse; existing rows are kept."""
    return load_warehouse(spark, root).store.init()


def mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild both marts in full from the loaded warehouse; (mart, rows)."""
    loaded = load_warehouse(spark, root)
    with shuffles_for(spark, loaded.staged.order_details.count()):
        return loaded.store.refresh_marts()


def missed_line_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Recover lines dropped because their order or product came late, in a branch of the loaded warehouse."""
    loaded = load_warehouse(spark, root)
    store = WarehouseStore(spark, scratch_dir(spark, "recovered-warehouse"), base=loaded.store)
    with shuffles_for(spark, loaded.staged.order_details.count()):
        return store.recover_missed(ld.with_delivery_order(loaded.staged))


def monthly_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write one orders and one order-lines CSV chunk per order month; count what was written."""
    wh = load_warehouse(spark, root).warehouse
    out = scratch_dir(spark, "monthly-export")
    export.export_monthly_csv(wh.sales_orders, wh.order_details, out)
    return export.written_month_counts(spark, out)


def month_replay(spark: SparkSession, root: str, month: str = "2015_06") -> DataFrame:
    """Hand one exported month to a new inbox delivery; (feed, rows) per file handed over."""
    wh = load_warehouse(spark, root).warehouse
    out = scratch_dir(spark, "monthly-export")
    orders = wh.sales_orders.where(year_month_label("order_date") == month)
    export.export_monthly_csv(orders, wh.order_details, out)
    return export.replay_months(spark, out, scratch_dir(spark, "inbox"), [month]).select("feed", "rows")


def monthly_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the warehouse from its monthly exports through the inbox; what each month loaded."""
    target = WarehouseStore(spark, scratch_dir(spark, "rebuilt-warehouse"))
    return inbox.backfill(spark, load_warehouse(spark, root).store, target, scratch_dir(spark, "backfill"))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ingredient mart with an id for every row, from 1 without gaps."""
    return load_warehouse(spark, root).store.number_mart(INGREDIENT_USAGE).select("id", "order_date", "ingredient")


def csv_staging_load(spark: SparkSession, root: str) -> DataFrame:
    """Validate every raw inbox file and stage the accepted ones; one status row per file."""
    files = read_table(spark, root, "inbox_files")
    return csv_inbox.stage_files(files, scratch_dir(spark, "staging"))


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Every content fault that makes a raw inbox file unloadable."""
    return csv_inbox.content_faults(read_table(spark, root, "inbox_files"))


# Forecasting ---------------------------------------------------------------------


def _split_series(lw: LoadedWarehouse, keys=()) -> DataFrame:
    daily = reports.daily_sales(lw.line_sales(), keys)
    return fc.chronological_split(fc.daily_features(daily, keys))


def _windows(lw: LoadedWarehouse, keys=()) -> DataFrame:
    split = _split_series(lw, keys)
    return fc.lookback_windows(fc.scaler_transform(split, keys), keys)


def daily_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar features of each day of the revenue series."""
    return fc.daily_features(reports.daily_sales(load_warehouse(spark, root).line_sales()))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Train, validation and test periods of the daily series."""
    return _split_series(load_warehouse(spark, root)).select("order_date", "split")


def scaler_fit(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of each feature over train days."""
    return fc.scaler_fit(_split_series(load_warehouse(spark, root)))


def scaler_transform(spark: SparkSession, root: str) -> DataFrame:
    """All three splits standardised with train statistics."""
    scaled = fc.scaler_transform(_split_series(load_warehouse(spark, root)))
    return scaled.select("order_date", "split", *fc.FEATURES)


def lookback_windows(spark: SparkSession, root: str) -> DataFrame:
    """Ten-row lookback samples of each split and the next day's scaled revenue."""
    return _windows(load_warehouse(spark, root)).select("split", "order_date", "window", "label")


def scaler_inverse(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in (previous day) test predictions returned to currency units."""
    return fc.last_value_predictions(_windows(load_warehouse(spark, root)))


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Test days with actual revenue and the stand-in prediction."""
    lw = load_warehouse(spark, root)
    split = _split_series(lw)
    windows = fc.lookback_windows(fc.scaler_transform(split))
    return fc.actual_vs_predicted(split, fc.last_value_predictions(windows))


def _fitted(lw: LoadedWarehouse) -> DataFrame:
    return fc.fit_forecaster(_windows(lw))


def forecast_train(spark: SparkSession, root: str) -> DataFrame:
    """Fit the revenue regressor: every round's losses and whether the stopped model keeps it."""
    history = fc.loss_history(_fitted(load_warehouse(spark, root)))
    marked = fc.mark_stopping(history)
    return marked.select(
        "round", "loss", "val_loss", (F.col("round") <= F.col("stop_round")).alias("kept"), "stop_round"
    )


def loss_history(spark: SparkSession, root: str) -> DataFrame:
    """Training and validation loss after each round of fitting."""
    return fc.loss_history(_fitted(load_warehouse(spark, root)))


def early_stopping(spark: SparkSession, root: str) -> DataFrame:
    """The round where validation loss stopped improving for ten rounds."""
    return fc.early_stopping(fc.loss_history(_fitted(load_warehouse(spark, root))))


def forecast_predict(spark: SparkSession, root: str) -> DataFrame:
    """One-step-ahead test predictions in scaled units."""
    return fc.scaled_predictions(_fitted(load_warehouse(spark, root)))


def daily_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The whole forecast: actual and predicted daily revenue over the test period."""
    lw = load_warehouse(spark, root)
    split = _split_series(lw)
    fitted = fc.fit_forecaster(fc.lookback_windows(fc.scaler_transform(split)))
    return fc.actual_vs_predicted(split, fc.currency_predictions(fitted))


def category_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The forecast per category series: scaling, windows and model per category."""
    keys = ["category"]
    lw = load_warehouse(spark, root)
    split = _split_series(lw, keys)
    fitted = fc.fit_forecasters(fc.lookback_windows(fc.scaler_transform(split, keys), keys), keys)
    return fc.actual_vs_predicted(split, fc.currency_predictions(fitted, keys), keys)


def monthly_forecast_run(spark: SparkSession, root: str, first_run: dt.date = forecast_runs.FIRST_RUN) -> DataFrame:
    """Refit at the start of each month and predict its days; every run's predictions are stored."""
    lw = load_warehouse(spark, root)
    return forecast_runs.run_forecasts(spark, reports.daily_sales(lw.line_sales()), lw.store.path("revenue_forecast"), first_run)
