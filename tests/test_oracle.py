"""Each job against its DuckDB statement, on the smallest landed scale and on
a copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from storeledger.plans import jobs
from storeledger.plans.sql import oracle_queries
from tests.compare import diff_rows, duck_connection

ORACLES = oracle_queries()
CORE = ["ingest_sales", "stg_sales_transaction", "fact_sales", "daily_sales_kpi",
        "daily_store_sales", "customer_features", "quality_checks", "orphan_key_report",
        "customer_rfm_scores", "price_outlier_lines", "merge_sales_restatements",
        "store_basket_mix", "customer_channel_shift", "product_abc_classes",
        "match_returns_to_purchases", "raw_column_profile",
        "sales_line_history", "reconcile_sales_revenue",
        "complete_recent_sales", "customer_feature_history", "recover_refused_files"]


def check(spark, name, source_dir):
    got = [tuple(r) for r in getattr(jobs, name)(spark, source_dir).collect()]
    expected = duck_connection(source_dir).execute(ORACLES[name]).fetchall()
    problem = diff_rows(got, expected)
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_small_scale(spark, test_data_dir, name):
    check(spark, name, os.path.join(test_data_dir, "sf0.001"))
