"""Changes of the raw tables and what they do to the datasets built from them."""

from collections import Counter

from storeledger.plans import daily, jobs
from storeledger.plans.warehouse import Warehouse
from storeledger.sources import loads, tables


def test_one_row_per_key_keeps_rows_without_a_key(spark):
    rows = spark.createDataFrame([("b", "1"), ("a", "1"), ("a", "1"), (None, "2"), ("x", None), ("x", None)],
                                 "city string, id string")
    assert Counter(map(tuple, loads.one_row_per_key(rows, "id").collect())) == Counter(
        [("a", "1"), (None, "2"), ("x", None), ("x", None)])


def test_builds_differ_by_the_rows_counted(spark, test_data_dir):
    source = f"{test_data_dir}/odd"
    w = Warehouse.from_landed(spark, source)
    merged = Warehouse(w.customers_raw, w.products_raw, w.stores_raw, jobs.merge_sales_restatements(spark, source))
    got = {r.dataset: tuple(r)[1:] for r in jobs.compare_warehouse_builds(spark, source).collect()}
    assert len(got) == 11
    for name, found in got.items():
        a, b = (Counter(map(tuple, x.dataset(name).collect())) for x in (w, merged))
        assert found == (a.total(), b.total(), (a - b).total(), (b - a).total()), name
    assert got["fact_sales"][2] > 0 == got["fact_sales"][3]


def test_views_follow_deduplicated_tables_and_stored_tables_the_refresh(spark, test_data_dir):
    got = {(r.step, r.dataset): (r.row_count, r.sales)
           for r in jobs.deduplicate_master_tables(spark, f"{test_data_dir}/odd").collect()}
    assert len(got) == 55
    for step in range(5):
        assert got[step, "fact_sales"][1] == got[step, "daily_sales_kpi"][1]
        built = 0 if step < 4 else 4
        for name in ("daily_store_sales", "customer_features"):
            assert got[step, name] == got[built, name]
    for step, name in enumerate(("dim_customer", "dim_product", "dim_store"), 1):
        assert got[step - 1, name][0] > got[step, name][0] == got[4, name][0]
    assert got[2, "fact_sales"][0] > got[3, "fact_sales"][0] == got[3, "stg_sales_transaction"][0]
    assert got[4, "daily_store_sales"][1] == got[4, "fact_sales"][1]


def test_recovery_equals_a_rebuild_and_adds_nothing_twice(spark, test_data_dir, scratch):
    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    def stored():
        return [rows(tables.read_current(spark, f"{scratch}/{name}"))
                for name in ("daily_store_sales", "customer_features")]

    first = rows(jobs.recover_refused_files(spark, f"{test_data_dir}/sf0.001", root=scratch))
    w = daily.warehouse(spark, scratch)
    whole = [rows(w.daily_store_sales()), rows(w.customer_features())]
    assert first and stored() == whole
    assert rows(daily.recover_refused(spark, scratch)) == first
    assert stored() == whole
    held, found = tables.read_current(spark, f"{scratch}/held_back"), tables.read_current(spark, f"{scratch}/quarantine/first")
    assert 0 < held.count() == found.count() - sum(r[1] for r in first)
