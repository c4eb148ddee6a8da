"""Sales of recent days as they will stand once late files have arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.plans.reports import delivery_day
from storeledger.plans.staging import CENTS
from storeledger.session import work_dir

MONEY = "decimal(28,2)"


def sales_by_delay(sales: DataFrame, days: int) -> DataFrame:
    """Sales per sale date and delay, the days from the sale to its file's
    delivery, for delays of at most ``days``. Files delivered before the sale
    count as delay 0."""
    delay = F.datediff(delivery_day(), "transaction_date")
    sold = sales.where("transaction_date IS NOT NULL AND total_price IS NOT NULL AND quantity != 0")
    return sold.where(delay <= days).groupBy(
        F.col("transaction_date").alias("date"), F.greatest(delay, F.lit(0)).alias("delay")
    ).agg(F.sum(F.col("total_price").cast(CENTS)).alias("sales"))


def complete_recent_sales(sales: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """For each of the last ``days`` dates up to ``as_of``: the sales reported
    by then, the sales to expect ``days`` days after the date, and what they
    came to as far as files have arrived.

    From one day of delay to the next, the sales of all earlier dates together
    grew by some factor; the factors still ahead of a date complete it. Only
    dates whose next day of delay lies within ``as_of`` tell a factor, so later
    files change nothing but ``final_sales``. A factor without earlier sales is 1."""
    spark = sales.sparkSession
    work_dir(spark)
    # At most days + 1 rows for each sale date: small, and read twice.
    delayed = sales_by_delay(sales, days).checkpoint()
    today = F.lit(as_of)
    # A delay counts in the sales at its own day and at all later ones: as the
    # grown sales from the day before on, as the base from its own day on.
    first, last = F.greatest(F.col("delay") - 1, F.lit(0)), F.least(F.datediff(today, "date") - 1, F.lit(days - 1))
    growth = (
        delayed.where(first <= last)
        .select("delay", "sales", F.explode(F.sequence(first, last)).alias("day"))
        .groupBy("day").agg(F.sum("sales").cast("double").alias("grown"),
                            F.sum(F.when(F.col("delay") <= F.col("day"), F.col("sales"))).cast("double").alias("base"))
        .select("day", F.when(F.col("base") != 0, F.col("grown") / F.col("base")).alias("factor"))
    )
    recent = spark.range(days).select(F.col("id").cast("int").alias("age"),
                                      F.date_sub(today, F.col("id").cast("int")).alias("date"))
    ahead = (
        recent.select("date", F.explode(F.sequence("age", F.lit(days - 1))).alias("day"))
        .join(growth, "day", "left")
        .groupBy("date").agg(F.product(F.coalesce("factor", F.lit(1.0))).alias("factor"))
    )
    known = recent.join(delayed, "date", "left").groupBy("date").agg(
        _total(F.when(F.col("delay") <= F.col("age"), F.col("sales"))).alias("reported_sales"),
        _total(F.col("sales")).alias("final_sales"))
    return known.join(ahead, "date").select(
        "date", "reported_sales",
        (F.col("reported_sales").cast("double") * F.col("factor")).alias("expected_sales"),
        "final_sales")


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)
