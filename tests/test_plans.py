"""Physical-plan checks: core jobs stay in the JVM and never pair every row
with every row."""

import os

import pytest

from storeledger.plans import jobs

JOBS = ["fact_sales", "daily_sales_kpi", "daily_store_sales", "customer_features",
        "quality_checks", "orphan_key_report", "store_share_of_day", "transaction_summary",
        "product_pair_cooccurrence", "customer_rfm_scores", "price_outlier_lines"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_steps(spark, test_data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(test_data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [step for step in FORBIDDEN if step in plan]


def test_daily_kpi_has_no_single_partition_window(spark, test_data_dir):
    df = jobs.daily_store_sales(spark, os.path.join(test_data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "SinglePartition" not in plan


def test_sales_jobs_scan_only_their_columns(spark, test_data_dir):
    df = jobs.store_running_sales(spark, os.path.join(test_data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "sales_transaction_raw" in line]
    assert scans and not any("transaction_id:" in s for s in scans)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_quality_checks_read_the_sales_once(spark, test_data_dir):
    scans = [line for line in plan_of(jobs.quality_checks(spark, os.path.join(test_data_dir, "sf0.001"))) if "FileScan" in line]
    assert sum("sales_transaction_raw" in s for s in scans) == 1
    assert sum("sales_unit_price_raw" in s for s in scans) == 1


def test_distinct_counts_multiply_orders_not_lines(spark, test_data_dir):
    plan = plan_of(jobs.daily_sales_kpi(spark, os.path.join(test_data_dir, "sf0.001")))
    below = plan[next(i for i, line in enumerate(plan) if "Expand" in line) + 1:]
    assert "HashAggregate(keys=[transaction_date" in below[0] and not any("Expand" in line for line in below)


def test_line_history_shuffles_the_lines_once(spark, test_data_dir):
    plan = plan_of(jobs.sales_line_history(spark, os.path.join(test_data_dir, "sf0.001")))
    assert sum("Exchange hashpartitioning" in line for line in plan) == 1


def test_duplicate_deliveries_shuffle_the_lines_once(spark, test_data_dir):
    plan = plan_of(jobs.duplicate_delivery_report(spark, os.path.join(test_data_dir, "sf0.001")))
    assert sum("Exchange hashpartitioning" in line for line in plan) == 1


def test_product_months_shuffle_the_lines_once_and_never_multiply_them(spark, test_data_dir):
    plan = plan_of(jobs.product_monthly_sales(spark, os.path.join(test_data_dir, "sf0.001")))
    assert not any("Expand" in line for line in plan)
    assert sum("Exchange hashpartitioning" in line for line in plan) == 1


def test_daily_kpi_sums_up_no_orders_while_reading_lines(spark, test_data_dir):
    plan = plan_of(jobs.daily_sales_kpi(spark, os.path.join(test_data_dir, "sf0.001")))
    lowest = max(i for i, line in enumerate(plan) if "Exchange hashpartitioning(transaction_date" in line)
    assert not any("Aggregate" in line for line in plan[lowest:])
