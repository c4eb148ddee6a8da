"""Daily maintenance of the analytics tables against full rebuilds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeledger.plans import daily, jobs
from storeledger.plans.reports import delivery_day
from storeledger.plans.warehouse import Warehouse
from storeledger.sources import loads, raw, tables

DAYS = [dt.date(2024, 12, 30), dt.date(2024, 12, 31)]
STORED = ("daily_store_sales", "customer_features")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def stored(spark, root):
    return [rows(tables.read_current(spark, f"{root}/{name}")) for name in STORED]


@pytest.fixture()
def source(test_data_dir):
    return f"{test_data_dir}/sf0.001"


@pytest.fixture()
def texts(spark, source):
    return [raw.read_raw(spark, source, name) for name in (raw.SALES_TOTAL, raw.SALES_UNIT)]


def started(spark, source, texts, root):
    loads.load_dimensions(spark, source, f"{root}/raw")
    daily.build(spark, *[df.where(delivery_day() < DAYS[0]) for df in texts], root)


def rebuilt(spark, source, texts, root, until):
    loads.load_dimensions(spark, source, f"{root}/raw")
    daily.build(spark, *[df.where(delivery_day() <= until) for df in texts], root)
    return stored(spark, root)


def test_days_add_up_to_a_full_rebuild(spark, source, texts, scratch, monkeypatch):
    root = f"{scratch}/daily"
    started(spark, source, texts, root)
    first = rows(daily.apply_day(spark, *texts, root, DAYS[0]))
    assert first and stored(spark, root) == rebuilt(spark, source, texts, f"{scratch}/a", DAYS[0])

    # The second day's run stops after the sales and one table are stored.
    publish = tables.publish

    def failing(df, path, *args, **kwargs):
        if path.endswith("customer_features"):
            raise RuntimeError("made-up failure for the test")
        return publish(df, path, *args, **kwargs)

    monkeypatch.setattr(tables, "publish", failing)
    with pytest.raises(RuntimeError, match="made-up"):
        daily.apply_day(spark, *texts, root, DAYS[1])
    monkeypatch.setattr(tables, "publish", publish)
    second = rows(daily.apply_day(spark, *texts, root, DAYS[1]))
    whole = rebuilt(spark, source, texts, f"{scratch}/b", DAYS[1])
    assert stored(spark, root) == whole
    assert rows(daily.apply_day(spark, *texts, root, DAYS[1])) == second
    assert rows(daily.apply_day(spark, *texts, root, DAYS[0])) == first
    assert stored(spark, root) == whole


def test_report_matches_the_daily_totals(spark, source, texts, scratch):
    got = jobs.refresh_analytics_incremental(spark, source, root=scratch)
    assert got.dtypes == [("date", "date"), ("new_lines", "bigint"), ("sales_before", "decimal(28,2)"), ("sales_after", "decimal(28,2)")]
    w = daily.warehouse(spark, scratch)
    after = {r.date: r.total_sales for r in w.daily_sales_kpi().collect()}
    day = w.sales_raw.where(delivery_day() == DAYS[1])
    lines = {r.transaction_date: r["count"] for r in day.groupBy("transaction_date").count().collect()}
    earlier = Warehouse(w.customers_raw, w.products_raw, w.stores_raw, w.sales_raw.where(delivery_day() < DAYS[1]))
    before = {r.date: r.total_sales for r in earlier.daily_sales_kpi().collect()}
    assert {r.date: tuple(r)[1:] for r in got.collect()} == {d: (n, before.get(d), after[d]) for d, n in lines.items()}


def test_a_corrected_day_replaces_its_rows(spark, source, texts, scratch):
    started(spark, source, texts, scratch)
    before = stored(spark, scratch)
    daily.apply_day(spark, *texts, scratch, DAYS[0])
    assert stored(spark, scratch) != before
    none = [df.where(F.lit(False)) for df in texts]
    assert daily.apply_day(spark, *none, scratch, DAYS[0]).count() == 0
    assert stored(spark, scratch) == before
