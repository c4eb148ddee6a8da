"""The warehouse refresh: gate on readiness, rebuild in order, publish,
then run the quality checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.plans import analytics, quality, views
from storeledger.plans.reports import delivery_day
from storeledger.plans.warehouse import Warehouse
from storeledger.sources import loads, raw, tables

# (dataset, layer, kind) in build order: every dataset comes after the
# datasets it reads.
DATASETS = (
    ("stg_customers", "staging", "view"),
    ("stg_products", "staging", "view"),
    ("stg_stores", "staging", "view"),
    ("stg_sales_transaction", "staging", "view"),
    ("dim_customer", "mart", "view"),
    ("dim_product", "mart", "view"),
    ("dim_store", "mart", "view"),
    ("fact_sales", "mart", "view"),
    ("daily_sales_kpi", "analytics", "view"),
    ("daily_store_sales", "analytics", "table"),
    ("customer_features", "analytics", "table"),
)


class SourcesNotReady(RuntimeError):
    """A raw table is empty, so the refresh must not run."""


def check_ready(spark: SparkSession, w: Warehouse) -> None:
    rows = quality.readiness_of(spark, w).collect()
    empty = sorted(r.table_name for r in rows if not r.ready)
    if empty:
        raise SourcesNotReady(f"raw tables without rows: {empty}")


def refresh_warehouse(spark: SparkSession, raw_root: str, warehouse_root: str,
                      as_of: dt.date = analytics.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Rebuild and publish the eleven datasets over the typed tables under
    ``raw_root``; returns ``(build report, quality report)``.

    Views are defined over the raw tables' names, so each later load shows in
    them at once. Tables are written as new committed versions under
    ``warehouse_root``, swap in only when complete and keep their rows until
    the next refresh. The quality report is stored beside them. All datasets
    are named ``<layer>_<dataset>`` in the current database."""
    w = Warehouse.from_published(spark, raw_root)
    check_ready(spark, w)
    views.define_views(spark, raw_root)
    stored = {
        "daily_store_sales": w.daily_store_sales(),
        "customer_features": w.customer_features(as_of),
    }
    root = warehouse_root.rstrip("/")
    counts = []
    for name, layer, kind in DATASETS:
        if kind == "table":
            tables.publish(stored[name], f"{root}/{layer}/{name}")
            tables.name_table(spark, f"{layer}_{name}", f"{root}/{layer}/{name}", stored[name].schema)
        counts.append((name, layer, kind, spark.table(f"{layer}_{name}").count()))
    report = spark.createDataFrame(
        counts, "dataset string, layer string, kind string, row_count bigint"
    )
    checks = tables.publish(quality.quality_checks(w), f"{root}/quality/quality_checks")
    return report, spark.read.parquet(checks)


def datasets_after_reload(spark: SparkSession, source_dir: str, root: str,
                          built_until: dt.date) -> DataFrame:
    """Build the warehouse from the sales files delivered up to
    ``built_until``, reload the raw sales with all files, and count every
    published dataset before and after the reload."""
    sales = [raw.read_raw(spark, source_dir, name) for name in (raw.SALES_TOTAL, raw.SALES_UNIT)]
    early = [df.where(delivery_day() <= F.lit(built_until)) for df in sales]
    typed, quarantine = f"{root}/raw/{raw.SALES_TOTAL}", f"{root}/raw/quarantine"
    loads.load_dimensions(spark, source_dir, f"{root}/raw")
    loads.load_sales(*early, typed, quarantine)
    report, _ = refresh_warehouse(spark, f"{root}/raw", f"{root}/warehouse")
    loads.load_sales(*sales, typed, quarantine)
    rows = [(r.dataset, r.layer, r.kind, r.row_count,
             spark.table(f"{r.layer}_{r.dataset}").count()) for r in report.collect()]
    return spark.createDataFrame(
        rows, "dataset string, layer string, kind string, rows_built bigint, rows_read bigint"
    )
