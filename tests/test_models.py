"""Quality laws of the models, sketches and basket mining at the 0.01 scale."""

import datetime as dt
import itertools
import math
import os
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from storeledger.plans import baskets, jobs


@pytest.fixture(scope="module")
def source(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


def test_churn_auc(spark, source):
    scored = jobs.churn_prediction(spark, source).withColumn(
        "label", F.col("churned").cast("double"))
    rows = scored.collect()
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)
    assert auc >= 0.80, auc


def test_recommendations_are_unbought(spark, source):
    recs = jobs.product_recommendations(spark, source)
    fact = jobs.fact_sales(spark, source)
    bought = fact.select("customer_id", "product_id").distinct()
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    per = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("m"))
    assert per.where((F.col("n") > 10) | (F.col("m") > 10)).count() == 0


class Catalogue:
    """Stands in for a broadcast: ids and factors, the longest factors first."""

    def __init__(self, ids, factors):
        order = np.argsort(-np.linalg.norm(factors, axis=1))
        self.value = ids[order], factors[order]


def test_approx_daily_unique_customers(spark, source):
    approx = jobs.approx_daily_unique_customers(spark, source)
    exact = jobs.daily_sales_kpi(spark, source).select(
        F.col("date").alias("_date"), "unique_customers")
    rows = approx.join(exact, F.col("date").eqNullSafe(F.col("_date"))).collect()
    assert len(rows) == exact.count()
    errs = []
    for r in rows:
        diff = abs(r.approx_customers - r.unique_customers)
        assert diff <= 0.15 * r.unique_customers + 3
        errs.append(diff / max(r.unique_customers, 1))
    assert sum(errs) / len(errs) <= 0.05


def test_approx_quantiles_and_top_products(spark, source):
    from storeledger.plans.staging import line_amount

    sales = jobs.stg_sales_transaction(spark, source)
    values = (
        sales.where(F.col("store_id").isNotNull() & F.col("transaction_id").isNotNull())
        .groupBy("store_id", "transaction_id").agg(F.sum(line_amount()).alias("v"))
        .where(F.col("v").isNotNull())
    )
    by_store = {}
    for r in values.collect():
        by_store.setdefault(r.store_id, []).append(r.v)
    for r in jobs.approx_store_basket_quantiles(spark, source).collect():
        vs = sorted(by_store[r.store_id])
        n = len(vs)
        assert r.baskets == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
    n = sales.count()
    counts = {r.product_id: r["count"] for r in
              sales.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    top = {r.product_id: r.est_lines for r in jobs.approx_top_products(spark, source).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert all(counts[p] >= 0.005 * n and abs(top[p] - counts[p]) <= 0.001 * n for p in top)


def test_sample_stays_within_bounds(spark, source):
    sales = jobs.stg_sales_transaction(spark, source)
    sample = jobs.sample_sales_by_store(spark, source)
    sizes = Counter(r.store_id for r in sales.select("store_id").collect())
    kept = Counter(r.store_id for r in sample.select("store_id").collect())
    for store, n in sizes.items():
        assert abs(kept[store] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_frequent_itemsets_match_brute_force(spark):
    # Baskets made up for the test.
    rows = [("t1", "a"), ("t1", "b"), ("t1", "c"), ("t2", "a"), ("t2", "b"), ("t3", "a"),
            ("t3", "c"), ("t4", "a"), ("t4", "b"), ("t4", "c"), ("t5", "b"), ("t5", None),
            (None, "a"), ("t6", "d")]
    sales = spark.createDataFrame(rows, "transaction_id string, product_id string")
    sets, total = baskets.frequent_itemsets(sales, min_support=0.3)
    got = {tuple(r["items"]): r.transactions for r in sets.collect()}
    bask = {}
    for t, p in rows:
        if t is not None and p is not None:
            bask.setdefault(t, set()).add(p)
    assert total == len(bask)
    threshold = max(2, math.ceil(0.3 * total))
    items = sorted({p for b in bask.values() for p in b})
    expected = {}
    for size in range(1, len(items) + 1):
        for combo in itertools.combinations(items, size):
            c = sum(1 for b in bask.values() if set(combo) <= b)
            if c >= threshold:
                expected[combo] = c
    assert got == expected
    rules = {(tuple(r.antecedent), r.consequent): r for r in
             baskets.association_rules(sets, total, 0.1).collect()}
    r = rules[(("a",), "b")]
    assert r.support == pytest.approx(3 / 6)
    assert r.confidence == pytest.approx(3 / 4)
    assert r.lift == pytest.approx(0.75 * 6 / 4)
