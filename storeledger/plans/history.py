"""Customer features as they stood at past dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.plans import analytics
from storeledger.plans.reports import delivery_day


def customer_feature_history(dim_customer: DataFrame, fact: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Customer features at every month end from the month of ``first`` to that
    of ``last``, each from the files delivered by then.

    ``fact`` carries its lines' ``file_name``. A line is first known at the end
    of its delivery month and counts from there on. So lines are summed up by
    customer and month once, and the sums run on from month to month, however
    many snapshots there are. Customers appear once a sale of theirs is known."""
    first_end, last_end = F.last_day(F.lit(first)), F.last_day(F.lit(last))
    orders = (
        fact.where(F.col("customer_id").isNotNull() & (delivery_day() <= last_end))
        .groupBy("customer_id", "transaction_id",
                 F.greatest(F.last_day(delivery_day()), first_end).alias("known"))
        .agg(F.sum("gross_sales").alias("sales"), F.max("transaction_date").alias("latest"))
        .withColumn("first_known", F.min("known").over(Window.partitionBy("customer_id", "transaction_id")))
    )
    months = orders.groupBy("customer_id", "known").agg(
        F.count_if((F.col("known") == F.col("first_known")) & F.col("transaction_id").isNotNull()).alias("orders"),
        F.sum("sales").alias("sales"), F.max("latest").alias("latest"))
    # A customer has at most one row a month here.
    in_order = Window.partitionBy("customer_id").orderBy("known")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_change = F.lead("known").over(in_order)
    states = months.select(
        "customer_id", "known",
        F.coalesce(F.last_day(F.add_months(next_change, -1)), last_end).alias("until"),
        F.sum("orders").over(so_far).alias("frequency"),
        F.sum("sales").over(so_far).cast("decimal(28,2)").alias("monetary"),
        F.max("latest").over(so_far).alias("last_transaction_date"),
    )
    month_starts = F.sequence(F.trunc("known", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    snapshots = states.select(
        F.explode(month_starts).alias("month"), "customer_id", "frequency", "monetary", "last_transaction_date"
    ).withColumn("snapshot_date", F.last_day("month"))
    features = analytics.with_features(dim_customer.join(snapshots, "customer_id"), F.col("snapshot_date"),
                                       carried=("snapshot_date",))
    return features.drop("customer_name", "customer_signup_date")
