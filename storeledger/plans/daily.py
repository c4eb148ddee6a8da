"""Daily maintenance of the stored analytics tables.

A day's delivered files change few dates and few customers. So the typed
sales are stored in parts, one for each day of delivery, and a day's run adds
its part, then computes anew only the dates and customers that occur in it.
All other rows of the analytics tables are carried over, which costs little:
the tables have a row for each store and day, and for each customer.

Every step replaces what it stores as a whole and depends only on what is
stored before it. A run that stopped can be repeated from the start, and a run
that succeeded changes nothing if it is repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.broadcast import small_side
from storeledger.plans import analytics, delivery, marts, staging
from storeledger.plans.reports import delivery_day
from storeledger.plans.warehouse import Warehouse
from storeledger.sources import ingest, loads, raw, tables


RECOVERED = "recovered"


def sales_parts(spark: SparkSession, root: str, without: str | None = None) -> DataFrame:
    """The typed sales of all parts stored under ``root``, but for the part
    named ``without``, in one scan."""
    parts = [tables.current_version(spark, path) for path in tables.folders(spark, f"{root}/sales")
             if path != f"{root}/sales/{without}"]
    rows = [path for path in parts if path]
    if not rows:
        return spark.createDataFrame([], raw.SALES_TYPED)
    return spark.read.schema(raw.SALES_TYPED).parquet(*rows)


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse over the typed tables and all sales parts under ``root``."""
    stored = Warehouse.from_published(spark, f"{root}/raw")
    return Warehouse(stored.customers_raw, stored.products_raw, stored.stores_raw,
                     lambda: sales_parts(spark, root))


def build(spark: SparkSession, total_layout: DataFrame, unit_layout: DataFrame, root: str,
          as_of: dt.date = analytics.DEFAULT_AS_OF) -> None:
    """Store the given sales files as the first part, and both analytics tables
    built from them in full."""
    loads.load_sales(total_layout, unit_layout, f"{root}/sales/first", f"{root}/quarantine/first")
    w = warehouse(spark, root)
    tables.publish(w.daily_store_sales(), f"{root}/daily_store_sales")
    tables.publish(w.customer_features(as_of), f"{root}/customer_features")


def apply_day(spark: SparkSession, total_layout: DataFrame, unit_layout: DataFrame, root: str,
              day: dt.date, as_of: dt.date = analytics.DEFAULT_AS_OF) -> DataFrame:
    """Add the sales files delivered on ``day`` to the tables under ``root``.

    Returns ``(date, new_lines, sales_before, sales_after)`` for each sale date
    among the accepted new rows: how many these are, and the date's total sales
    from the files delivered before the day and up to it."""
    part = f"{root}/sales/{day:%Y%m%d}"
    delivered = [df.where(delivery_day() == F.lit(day)) for df in (total_layout, unit_layout)]
    new, _ = loads.load_sales(*delivered, part, f"{root}/quarantine/{day:%Y%m%d}")
    w = warehouse(spark, root)
    affected = _follow_part(w, part, root, as_of)
    change = _sales_change(w, w.sales_raw, "file_name", affected,
                           delivery_day() < F.lit(day), delivery_day() <= F.lit(day))
    return _with_lines(new, "new_lines", change)


def recover_refused(spark: SparkSession, root: str, as_of: dt.date = analytics.DEFAULT_AS_OF) -> DataFrame:
    """Add the sound rows of all refused files to the tables under ``root``.

    They are read from the quarantine, which keeps the files as delivered, and
    make up a part of the sales of their own. So a repeated run replaces that
    part by the same rows. Only the faulty rows are held back, under
    ``<root>/held_back``. Run it again after a refused file was delivered anew.

    Returns ``(date, recovered_lines, sales_before, sales_after)`` for each sale
    date among the added rows."""
    found = [tables.current_version(spark, path) for path in tables.folders(spark, f"{root}/quarantine")]
    text = spark.read.parquet(*[path for path in found if path])
    faulty, unit_layout = loads.faulty_row(text), F.col("unit_price").isNotNull()
    tables.publish(text.where(faulty), f"{root}/held_back")
    sound = text.where(~faulty)
    lines = ingest.all_sales_lines(sound.where(~unit_layout).drop("unit_price"),
                                   sound.where(unit_layout).drop("total_price"))
    part = f"{root}/sales/{RECOVERED}"
    added = loads.load_table(lines.select(*ingest.TYPED_SALES_COLUMNS), part)
    w = warehouse(spark, root)
    affected = _follow_part(w, part, root, as_of)
    sales = sales_parts(spark, root, RECOVERED).withColumn("added", F.lit(False)).unionByName(
        added.withColumn("added", F.lit(True)))
    change = _sales_change(w, sales, "added", affected, ~F.col("added"), F.lit(True))
    return _with_lines(added, "recovered_lines", change)


def _follow_part(w: Warehouse, part: str, root: str, as_of: dt.date):
    """Bring both analytics tables up to date with a part of the sales that was
    just stored; returns the condition for the dates that it affects."""
    spark = w.sales_raw.sparkSession
    # Rows that an earlier run stored in the part, and this one didn't, have changed too.
    versions = [f"{part}/{name}" for name in tables.committed_versions(spark, part)]
    changed = spark.read.schema(raw.SALES_TYPED).parquet(*versions)
    affected = _one_of([r[0] for r in changed.select("transaction_date").distinct().collect()])
    delivery.replace_days(w.fact_sales, f"{root}/daily_store_sales", affected)
    _replace_customers(w, changed, f"{root}/customer_features", as_of)
    return affected


def _one_of(dates: list[dt.date | None]):
    """A condition that a date column is among ``dates``, never NULL itself.
    It is plain enough for the scan to skip row groups of other dates."""
    def condition(column: str) -> Column:
        known = F.col(column).isin([d for d in dates if d is not None])
        return F.coalesce(known, F.lit(None in dates))

    return condition


def _replace_customers(w: Warehouse, changed: DataFrame, root: str, as_of: dt.date) -> None:
    """Compute the features of customers in ``changed`` anew, and carry all
    others over, with the days counted to ``as_of``."""
    ids = small_side(changed.select("customer_id").where("customer_id IS NOT NULL").distinct(), what="changed customers")
    stored = tables.read_current(changed.sparkSession, root)
    others = stored.join(ids, "customer_id", "left_anti").withColumns({
        "customer_tenure_days": F.datediff(F.lit(as_of), "customer_signup_date"),
        "recency_days": F.datediff(F.lit(as_of), "last_transaction_date")})
    anew = analytics.customer_features(
        w.dim_customer.join(ids, "customer_id", "left_semi"), w.fact_sales.join(ids, "customer_id", "left_semi"), as_of)
    tables.publish(others.select(*anew.columns).unionByName(anew), root)


def _sales_change(w: Warehouse, sales: DataFrame, carried: str, affected, before: Column, after: Column) -> DataFrame:
    """Total sales of the affected dates from the lines for which ``before``
    and ``after`` hold; both are conditions on the column ``carried``."""
    fact = marts.fact_sales(staging.stg_sales_transaction(sales, carried),
                            w.dim_customer, w.dim_product, w.dim_store, carried=(carried,))
    return fact.where(affected("transaction_date")).groupBy(F.col("transaction_date").alias("sold")).agg(
        F.sum(F.when(before, F.col("gross_sales"))).alias("sales_before"),
        F.sum(F.when(after, F.col("gross_sales"))).alias("sales_after"))


def _with_lines(new: DataFrame, counted: str, change: DataFrame) -> DataFrame:
    lines = new.groupBy(F.col("transaction_date").alias("date")).agg(F.count("*").alias(counted))
    return lines.join(change, F.col("date").eqNullSafe(F.col("sold"))).select(
        "date", counted, "sales_before", "sales_after")
