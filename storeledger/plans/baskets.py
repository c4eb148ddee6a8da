"""Frequent product sets and association rules over till baskets.

Baskets are the distinct products of each transaction. Frequent sets are
mined with Spark ML's parallel FP-growth, which partitions the conditional
pattern trees by item across the cluster; rules are derived from the sets
with joins, so no basket or item set is ever gathered in one place.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.ranking import attach_totals
from storeledger.plans.reports import basket_items
from storeledger.session import work_dir


def baskets(sales: DataFrame) -> DataFrame:
    """One row per transaction with at least one product: its product set."""
    return basket_items(sales).groupBy("transaction_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("items")
    )


def frequent_itemsets(sales: DataFrame, min_support: float = 0.001,
                      min_count: int = 2) -> tuple[DataFrame, int]:
    """Every product set in at least max(min_count, ceil(min_support x T))
    baskets, with its basket count; returns ``(sets, T)``."""
    work_dir(sales.sparkSession)
    basket_sets = baskets(sales).checkpoint(eager=True)
    total = basket_sets.count()
    threshold = max(min_count, math.ceil(min_support * total)) if total else min_count
    # FP-growth keeps sets with count >= ceil(minSupport x T); half a basket
    # below the threshold makes that ceiling exactly the threshold.
    support = (threshold - 0.5) / total if total else 1.0
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(basket_sets)
    sets = model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("transactions"),
    )
    return sets, total


def association_rules(sets: DataFrame, total: int, min_confidence: float = 0.1) -> DataFrame:
    """Rules ``antecedent -> consequent`` from every frequent set of two or
    more products: support, confidence and lift, keeping rules whose
    confidence reaches ``min_confidence``. Every subset of a frequent set is
    frequent, so the antecedent and consequent counts come from ``sets``."""
    spark = sets.sparkSession
    multi = sets.where(F.col("size") >= 2)
    rules = multi.select(
        F.col("items").alias("_set"),
        F.col("transactions").alias("_count"),
        F.explode("items").alias("consequent"),
    ).withColumn("antecedent", F.array_remove("_set", F.col("consequent")))
    antecedents = sets.select(F.col("items").alias("antecedent"),
                              F.col("transactions").alias("_ante"))
    singles = sets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("transactions").alias("_cons")
    )
    totals = spark.createDataFrame([(total,)], "_t bigint")
    joined = attach_totals(
        rules.join(antecedents, "antecedent").join(singles, "consequent"), totals
    )
    confidence = F.col("_count").cast("double") / F.col("_ante")
    return joined.select(
        "antecedent", "consequent",
        (F.col("_count").cast("double") / F.col("_t")).alias("support"),
        confidence.alias("confidence"),
        (confidence * F.col("_t") / F.col("_cons")).alias("lift"),
    ).where(F.col("confidence") >= min_confidence)
