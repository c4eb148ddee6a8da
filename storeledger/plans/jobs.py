"""One entry point per job: ``job(spark, source_dir, **params)``.

``source_dir`` is the folder holding the landed raw text tables
(``customers_raw``, ``products_raw``, ``stores_raw``,
``sales_transaction_raw`` and ``sales_unit_price_raw``, one Parquet table
each). Every job returns a lazy DataFrame; jobs that store tables write them
under the session's ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from storeledger.plans import (
    analytics, baskets, builds, completion, daily, delivery, history, lineage, marts, models, quality,
    refresh, reports, sketches, staging,
)
from storeledger.plans.warehouse import Warehouse
from storeledger.session import new_run_dir
from storeledger.sources import ingest, loads, raw, tables


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_landed(spark, source_dir)


# ---------------------------------------------------------------- loading
def _raw_root(spark: SparkSession, raw_root: str | None) -> str:
    return raw_root or new_run_dir(spark, "raw")


def ingest_customers(spark: SparkSession, source_dir: str,
                     raw_root: str | None = None) -> DataFrame:
    """Load the landed customer snapshot into the typed raw customer table
    (a new committed version under ``raw_root``); returns the stored rows."""
    return loads.load_customers(raw.read_raw(spark, source_dir, raw.CUSTOMERS),
                                f"{_raw_root(spark, raw_root)}/{raw.CUSTOMERS}")


def ingest_products(spark: SparkSession, source_dir: str,
                    raw_root: str | None = None) -> DataFrame:
    """Load the landed catalogue into the typed raw product table."""
    return loads.load_products(raw.read_raw(spark, source_dir, raw.PRODUCTS),
                               f"{_raw_root(spark, raw_root)}/{raw.PRODUCTS}")


def ingest_stores(spark: SparkSession, source_dir: str,
                  raw_root: str | None = None) -> DataFrame:
    """Load the landed store list into the typed raw store table: four known
    columns, extras dropped."""
    return loads.load_stores(raw.read_raw(spark, source_dir, raw.STORES),
                             f"{_raw_root(spark, raw_root)}/{raw.STORES}")


def ingest_sales(spark: SparkSession, source_dir: str,
                 raw_root: str | None = None) -> DataFrame:
    """Load accepted sales files of both layouts into the typed raw sales
    table, quarantining refused files; returns the stored rows."""
    root = _raw_root(spark, raw_root)
    stored, _ = loads.load_sales(
        raw.read_raw(spark, source_dir, raw.SALES_TOTAL),
        raw.read_raw(spark, source_dir, raw.SALES_UNIT),
        f"{root}/{raw.SALES_TOTAL}", f"{root}/quarantine",
    )
    return stored


# ---------------------------------------------------------------- staging
def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).stg_customers


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).stg_products


def stg_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).stg_stores


def stg_sales_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).stg_sales_transaction


# ---------------------------------------------------------------- marts
def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_customer


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_product


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_store


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).fact_sales


# ---------------------------------------------------------------- analytics
def daily_sales_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue, units, customers, price per unit and order value."""
    return _warehouse(spark, source_dir).daily_sales_kpi()


def daily_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales per store with the store's revenue rank in the day."""
    return _warehouse(spark, source_dir).daily_store_sales()


def customer_features(spark: SparkSession, source_dir: str,
                      as_of: dt.date = analytics.DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary features per customer row."""
    return _warehouse(spark, source_dir).customer_features(as_of)


# ---------------------------------------------------------------- checks
def source_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each of the four typed raw tables holds at least one row."""
    return quality.readiness_of(spark, _warehouse(spark, source_dir),
                                ingest.first_accepted_sales(*_sales_text(spark, source_dir)))


def quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures of the not-null, unique, accepted-value and relationship
    rules over the warehouse datasets."""
    return quality.quality_checks(_warehouse(spark, source_dir))


def refresh_warehouse(spark: SparkSession, source_dir: str,
                      as_of: dt.date = analytics.DEFAULT_AS_OF,
                      warehouse_root: str | None = None) -> DataFrame:
    """Load the raw tables, gate on readiness, rebuild and publish the eleven
    datasets, run the quality checks; returns one row per published dataset."""
    root = warehouse_root or new_run_dir(spark, "warehouse")
    loads.load_all(spark, source_dir, f"{root}/raw")
    report, _ = refresh.refresh_warehouse(spark, f"{root}/raw", root, as_of)
    return report


def refresh_analytics_incremental(spark: SparkSession, source_dir: str,
                                  delivery_day: dt.date = dt.date(2024, 12, 31),
                                  as_of: dt.date = analytics.DEFAULT_AS_OF,
                                  root: str | None = None) -> DataFrame:
    """Build both stored analytics tables from the files delivered before
    ``delivery_day``, then apply that day's files to them; returns how each
    affected sale date changed."""
    root = root or new_run_dir(spark, "daily")
    sales = _sales_text(spark, source_dir)
    loads.load_dimensions(spark, source_dir, f"{root}/raw")
    daily.build(spark, *[df.where(reports.delivery_day() < delivery_day) for df in sales], root, as_of)
    return daily.apply_day(spark, *sales, root, delivery_day, as_of)


def recover_refused_files(spark: SparkSession, source_dir: str,
                          as_of: dt.date = analytics.DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Build the stored analytics tables from the accepted files, then add the
    sound rows of the refused ones; returns what each sale date gains."""
    root = root or new_run_dir(spark, "recovery")
    loads.load_dimensions(spark, source_dir, f"{root}/raw")
    daily.build(spark, *_sales_text(spark, source_dir), root, as_of)
    return daily.recover_refused(spark, root, as_of)


def deduplicate_master_tables(spark: SparkSession, source_dir: str,
                              as_of: dt.date = analytics.DEFAULT_AS_OF) -> DataFrame:
    """How the published datasets follow when customers, products and stores
    are reloaded with one row per id."""
    root = new_run_dir(spark, "one_row_per_id")
    loads.load_all(spark, source_dir, f"{root}/raw")
    return builds.deduplicate_master_tables(spark, f"{root}/raw", f"{root}/warehouse", as_of)


def compare_warehouse_builds(spark: SparkSession, source_dir: str,
                             as_of: dt.date = analytics.DEFAULT_AS_OF) -> DataFrame:
    """The rows of each dataset that merging restated sales lines changes."""
    w = _warehouse(spark, source_dir)
    delivered = ingest_sales(spark, source_dir)
    merged = delivery.merge_into_table(spark, delivered, new_run_dir(spark, "sales_merged"))
    return builds.compare_builds(*[Warehouse(w.customers_raw, w.products_raw, w.stores_raw, sales)
                                   for sales in (delivered, merged)], as_of)


def published_datasets_after_reload(spark: SparkSession, source_dir: str,
                                    built_until: dt.date = dt.date(2024, 11, 30)) -> DataFrame:
    """Which published datasets follow a reload of the raw sales at once, and
    which keep the rows of their build."""
    return refresh.datasets_after_reload(spark, source_dir, new_run_dir(spark, "reload"),
                                         built_until)


def create_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the typed raw tables in a new warehouse, load them, and create
    them again; returns each table's state after both runs."""
    root = new_run_dir(spark, "raw")
    states = []
    for run in (1, 2):
        if run == 2:
            loads.load_all(spark, source_dir, root)
        for name, created in loads.create_raw_tables(spark, root).items():
            table = tables.read_current(spark, f"{root}/{name}")
            states.append((run, name, created, table.columns,
                           [kind for _, kind in table.dtypes], table.count()))
    return spark.createDataFrame(
        states, "run int, table_name string, created boolean, column_names array<string>, "
        "column_types array<string>, row_count bigint")


# ---------------------------------------------------------------- deliveries
def _sales_text(spark: SparkSession, source_dir: str):
    return (raw.read_raw(spark, source_dir, raw.SALES_TOTAL),
            raw.read_raw(spark, source_dir, raw.SALES_UNIT))


def rejected_sales_files(spark: SparkSession, source_dir: str,
                         load_root: str | None = None) -> DataFrame:
    """Load the sales feeds, quarantining refused files; returns the
    refused files with their offending-row counts."""
    root = load_root or new_run_dir(spark, "sales_load")
    _, report = loads.load_sales(*_sales_text(spark, source_dir), f"{root}/sales",
                                 f"{root}/quarantine")
    return report


def sales_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered sales file: status, rows, null-token cells and junk."""
    return loads.sales_load_audit(*_sales_text(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_arrival_report(ingest_sales(spark, source_dir))


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_delivery_report(ingest_sales(spark, source_dir))


def repeated_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeated_sales_lines(*_sales_text(spark, source_dir))


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.raw_column_profile(
        {name: raw.read_raw(spark, source_dir, name) for name in raw.RAW_TABLES}
    )


def merge_sales_restatements(spark: SparkSession, source_dir: str,
                             table_root: str | None = None) -> DataFrame:
    """Merge loaded sales into a stored table so that a restated line
    replaces its earlier versions; returns the stored rows."""
    root = table_root or new_run_dir(spark, "sales_merged")
    return delivery.merge_into_table(spark, ingest_sales(spark, source_dir), root)


def complete_recent_sales(spark: SparkSession, source_dir: str,
                          as_of: dt.date = dt.date(2024, 11, 30)) -> DataFrame:
    """What the last 30 days' sales will amount to once late files arrive."""
    return completion.complete_recent_sales(_warehouse(spark, source_dir).sales_raw, as_of)


def sales_line_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each sold item as files restate it."""
    return lineage.sales_line_history(_warehouse(spark, source_dir).sales_raw)


def _fact_with_files(w: Warehouse) -> DataFrame:
    return marts.fact_sales(staging.stg_sales_transaction(w.sales_raw, "file_name"),
                            w.dim_customer, w.dim_product, w.dim_store, carried=("file_name",))


def reconcile_sales_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file, its amount against the revenue reported from it."""
    w = _warehouse(spark, source_dir)
    return lineage.reconcile_sales_revenue(
        ingest.all_sales_lines(*_sales_text(spark, source_dir)), _fact_with_files(w),
        {"customer_id": w.dim_customer, "product_id": w.dim_product, "store_id": w.dim_store})


# ---------------------------------------------------------------- key quality
def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return reports.orphan_key_report(w.stg_sales_transaction, {
        "customer": (w.dim_customer, "customer_id", "customer_id"),
        "product": (w.dim_product, "product_id", "product_id"),
        "store": (w.dim_store, "store_id", "store_id"),
    })


def duplicate_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return reports.duplicate_dimension_keys({
        "customer": (w.dim_customer, "customer_id"),
        "product": (w.dim_product, "product_id"),
        "store": (w.dim_store, "store_id"),
    })


def customers_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return reports.customers_without_sales(w.dim_customer, w.fact_sales)


# ---------------------------------------------------------------- customers
def customer_feature_history(spark: SparkSession, source_dir: str,
                             first: dt.date = dt.date(2023, 1, 31),
                             last: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Customer features at every month end, from what was known by then."""
    w = _warehouse(spark, source_dir)
    return history.customer_feature_history(w.dim_customer, _fact_with_files(w), first, last)


def customer_rfm_scores(spark: SparkSession, source_dir: str,
                        as_of: dt.date = analytics.DEFAULT_AS_OF) -> DataFrame:
    return reports.customer_rfm_scores(customer_features(spark, source_dir, as_of))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(fact_sales(spark, source_dir))


def new_vs_returning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.new_vs_returning_daily(fact_sales(spark, source_dir))


def customer_purchase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_purchase_intervals(stg_sales_transaction(spark, source_dir))


def top_customers_by_monetary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_by_monetary(fact_sales(spark, source_dir))


def customer_channel_shift(spark: SparkSession, source_dir: str,
                           online_store: str = "ST-WEB-0001") -> DataFrame:
    """Customers moving between the online store and physical stores."""
    return reports.customer_channel_shift(stg_sales_transaction(spark, source_dir), online_store)


def match_returns_to_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned lines with the earlier purchases that cover them."""
    return reports.match_returns_to_purchases(stg_sales_transaction(spark, source_dir))


def product_abc_classes(spark: SparkSession, source_dir: str,
                        a_limit: Decimal = Decimal("0.80"),
                        b_limit: Decimal = Decimal("0.95")) -> DataFrame:
    """Products classed A, B or C by their part in total sales."""
    return reports.product_abc_classes(fact_sales(spark, source_dir), a_limit, b_limit)


# ---------------------------------------------------------------- baskets
def store_basket_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each product category in every store's monthly baskets."""
    w = _warehouse(spark, source_dir)
    return reports.store_basket_mix(w.stg_sales_transaction, w.dim_product)


def transaction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.transaction_summary(stg_sales_transaction(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.basket_size_distribution(transaction_summary(spark, source_dir))


def product_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_pair_cooccurrence(stg_sales_transaction(spark, source_dir))


def returns_by_store_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.returns_by_store_product(stg_sales_transaction(spark, source_dir))


# ---------------------------------------------------------------- time series
def daily_sales_calendar_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_sales_calendar_filled(daily_sales_kpi(spark, source_dir))


def store_weekday_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_weekday_pivot(fact_sales(spark, source_dir))


def store_month_year_over_year(spark: SparkSession, source_dir: str,
                               year: int = 2024) -> DataFrame:
    return reports.store_month_year_over_year(fact_sales(spark, source_dir), year)


def store_inactive_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_inactive_days(fact_sales(spark, source_dir))


def _store_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_daily_sales(fact_sales(spark, source_dir))


def store_running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_running_sales(_store_daily(spark, source_dir))


def store_sales_7day_moving_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_sales_7day_moving_avg(_store_daily(spark, source_dir))


def store_day_over_day_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_day_over_day_change(_store_daily(spark, source_dir))


def store_share_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_share_of_day(_store_daily(spark, source_dir))


def anomalous_store_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.anomalous_store_days(_store_daily(spark, source_dir))


def top_stores_per_day(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    fact = fact_sales(spark, source_dir)
    return reports.top_stores_per_day(
        analytics.rank_in_day(analytics.store_day_totals(fact)), k
    )


def top_products_per_store_month(spark: SparkSession, source_dir: str,
                                 k: int = 5) -> DataFrame:
    return reports.top_products_per_store_month(fact_sales(spark, source_dir), k)


# ---------------------------------------------------------------- sales cuts
def monthly_sales_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales_kpi(fact_sales(spark, source_dir))


def daily_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return reports.daily_category_sales(w.stg_sales_transaction, w.dim_product)


def daily_region_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_region_sales(fact_sales(spark, source_dir))


def sales_rollup_region_city_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_rollup_region_city_store(fact_sales(spark, source_dir))


def sales_by_gender_city(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return reports.sales_by_gender_city(w.stg_sales_transaction, w.dim_customer)


def product_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_monthly_sales(fact_sales(spark, source_dir))


def unit_price_vs_list_price(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return reports.unit_price_vs_list_price(w.stg_sales_transaction, w.dim_product)


def price_outlier_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_outlier_lines(stg_sales_transaction(spark, source_dir))


def backfill_daily_store_sales(spark: SparkSession, source_dir: str,
                               date_from: dt.date = dt.date(2024, 12, 1),
                               date_to: dt.date = dt.date(2024, 12, 31),
                               table_root: str | None = None) -> DataFrame:
    """Rebuild the stored daily store sales for a date range only."""
    root = table_root or new_run_dir(spark, "daily_store_sales")
    return delivery.backfill_daily_store_sales(fact_sales(spark, source_dir), root,
                                               date_from, date_to)


def publish_fact_sales_partitioned(spark: SparkSession, source_dir: str,
                                   table_root: str | None = None) -> DataFrame:
    """Store the fact partitioned by sale month; returns the stored rows."""
    root = table_root or new_run_dir(spark, "fact_sales_by_month")
    return delivery.publish_fact_partitioned(fact_sales(spark, source_dir), root)


# ---------------------------------------------------------------- sketches
def approx_daily_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per day from fixed-size HLL sketches."""
    return sketches.approx_daily_unique_customers(fact_sales(spark, source_dir))


def approx_store_basket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile basket value per store."""
    return sketches.approx_store_basket_quantiles(stg_sales_transaction(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least one percent of sales lines."""
    return sketches.approx_top_products(stg_sales_transaction(spark, source_dir))


def sample_sales_by_store(spark: SparkSession, source_dir: str,
                          fraction: float = 0.01) -> DataFrame:
    """A one-percent Bernoulli sample of staged lines."""
    return sketches.sample_sales_by_store(stg_sales_transaction(spark, source_dir), fraction)


# ---------------------------------------------------------------- basket mining
def frequent_itemsets(spark: SparkSession, source_dir: str,
                      min_support: float = 0.001) -> DataFrame:
    """Product sets bought together in at least the support threshold."""
    sets, _ = baskets.frequent_itemsets(stg_sales_transaction(spark, source_dir), min_support)
    return sets


def association_rules(spark: SparkSession, source_dir: str, min_support: float = 0.001,
                      min_confidence: float = 0.1) -> DataFrame:
    """'Customers who buy these also buy that' rules from the frequent sets."""
    sets, total = baskets.frequent_itemsets(stg_sales_transaction(spark, source_dir),
                                            min_support)
    return baskets.association_rules(sets, total, min_confidence)


# ---------------------------------------------------------------- models
def customer_segments_kmeans(spark: SparkSession, source_dir: str,
                             as_of: dt.date = analytics.DEFAULT_AS_OF) -> DataFrame:
    """Five customer segments by standardized log recency, frequency and
    monetary value."""
    return models.customer_segments(customer_rfm_scores(spark, source_dir, as_of))


def churn_prediction(spark: SparkSession, source_dir: str,
                     cutoff: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Churn probability per customer active before the cutoff."""
    return models.churn_prediction(fact_sales(spark, source_dir), cutoff)


def store_demand_forecast(spark: SparkSession, source_dir: str,
                          start: dt.date = dt.date(2024, 12, 4)) -> DataFrame:
    """Four-week daily revenue forecast per store."""
    return models.store_demand_forecast(fact_sales(spark, source_dir), start)


def product_recommendations(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Ten unbought products per customer from an ALS purchase model."""
    return models.product_recommendations(fact_sales(spark, source_dir), k)


def customer_lifetime_value(spark: SparkSession, source_dir: str,
                            as_of: dt.date = analytics.DEFAULT_AS_OF) -> DataFrame:
    """Predicted customer spend over the next twelve months."""
    return models.customer_lifetime_value(fact_sales(spark, source_dir), as_of)


# ---------------------------------------------------------------- export
def export_analytics_jdbc(spark: SparkSession, source_dir: str, url: str,
                          properties: dict[str, str] | None = None,
                          schema: str = "analytics",
                          as_of: dt.date = analytics.DEFAULT_AS_OF) -> list[str]:
    """Replace the rows of the three analytics tables in an external SQL
    warehouse reached at ``url``, keeping its table definitions."""
    from storeledger.sources import jdbc

    w = _warehouse(spark, source_dir)
    return jdbc.export_tables({
        "daily_sales_kpi": w.daily_sales_kpi(),
        "daily_store_sales": w.daily_store_sales(),
        "customer_features": w.customer_features(as_of),
    }, url, schema, properties)


def store_basket_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baskets, lines and basket value per store and month."""
    return reports.store_basket_stats(stg_sales_transaction(spark, source_dir))
