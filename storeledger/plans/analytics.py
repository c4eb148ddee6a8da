"""Analytics datasets published from the sales fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def ratio(numerator, denominator, guard):
    """``numerator / denominator`` where ``guard`` holds, else NULL.

    Decimal division rounds half away from zero at the result scale."""
    return F.when(guard, numerator / denominator)


def daily_sales_kpi(fact: DataFrame) -> DataFrame:
    """Per sale date: revenue, units, distinct customers, price per unit and
    order value. Copies from duplicate dimension keys count in the sums but
    not in the distinct counts; the NULL date is one group, sorted last.

    Lines are first summed up by order and customer, so that the distinct
    counts multiply only these sums and not the lines. They are dealt out by
    order before that: few lines of an order meet in a task that reads them, so
    sums made there would fill its memory and hardly save any rows."""
    order = ["transaction_date", "transaction_id", "customer_id"]
    orders = fact.select(*order, "gross_sales", "quantity").repartition(*order).groupBy(*order).agg(
        F.sum("gross_sales").alias("sales"), F.sum("quantity").alias("units"))
    day = orders.groupBy(F.col("transaction_date").alias("date")).agg(
        F.sum("sales").cast("decimal(28,2)").alias("total_sales"),
        F.sum("units").alias("total_qty"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("transaction_id").alias("orders"),
    )
    return day.select(
        "date",
        "total_sales",
        "total_qty",
        "unique_customers",
        ratio(F.col("total_sales"), F.col("total_qty"), F.col("total_qty") > 0)
        .alias("avg_price_per_unit"),
        ratio(F.col("total_sales"), F.col("orders"), F.col("orders") > 0)
        .alias("avg_order_value"),
    ).orderBy(F.asc_nulls_last("date"))


def store_day_totals(fact: DataFrame) -> DataFrame:
    """Sales and units per (date, store_id, store_name, store_city)."""
    return fact.groupBy(
        F.col("transaction_date").alias("date"), "store_id", "store_name", "store_city"
    ).agg(
        F.sum("gross_sales").alias("total_sales"),
        F.sum("quantity").alias("total_qty"),
    )


def rank_in_day(totals: DataFrame) -> DataFrame:
    """Rank store-days within their date by revenue, highest first.

    A NULL total ranks first (it counts as greater than any number); ties
    share a rank and leave a gap. The window holds one row per store of a
    day, so its partitions are bounded by the store count, not by sales."""
    day = Window.partitionBy("date").orderBy(F.desc_nulls_first("total_sales"))
    return totals.withColumn("sales_rank_in_day", F.rank().over(day).cast("bigint"))


def daily_store_sales(fact: DataFrame) -> DataFrame:
    return rank_in_day(store_day_totals(fact)).orderBy(
        F.asc_nulls_last("date"), F.asc("sales_rank_in_day")
    )


def customer_sales(fact: DataFrame) -> DataFrame:
    """Orders, spend and last sale date per customer key of the fact."""
    return fact.groupBy("customer_id").agg(
        F.count_distinct("transaction_id").alias("frequency"),
        F.sum("gross_sales").alias("monetary"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def customer_features(dim_customer: DataFrame, fact: DataFrame,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary features for every customer row.

    ``as_of`` stands in for today and filters nothing. The per-customer
    aggregate is computed before the join, so the join sees one row per
    customer key; a customer without sales gets NULL, not 0."""
    sales = customer_sales(fact.where(F.col("customer_id").isNotNull()))
    return with_features(dim_customer.join(sales, "customer_id", "left"), F.lit(as_of).cast("date"))


def with_features(customers: DataFrame, as_of: Column, carried: tuple[str, ...] = ()) -> DataFrame:
    """Features of customer rows that hold their orders, spend and last sale
    date, after any ``carried`` columns."""
    return customers.select(
        *carried,
        "customer_id",
        "customer_name",
        "customer_signup_date",
        F.datediff(as_of, "customer_signup_date").alias("customer_tenure_days"),
        "frequency",
        "monetary",
        "last_transaction_date",
        F.datediff(as_of, "last_transaction_date").alias("recency_days"),
        ratio(F.col("monetary"), F.col("frequency"), F.col("frequency") > 0)
        .alias("avg_order_value"),
    )
