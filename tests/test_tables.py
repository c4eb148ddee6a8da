import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeledger.plans import refresh, reports, views
from storeledger.plans.warehouse import Warehouse
from storeledger.sources import ingest, jdbc, loads, raw, tables
from tests import fixtures as fx


def warehouse(spark):
    return Warehouse(
        ingest.type_customers(fx.frame(spark, fx.CUSTOMERS)),
        ingest.type_products(fx.frame(spark, fx.PRODUCTS)),
        ingest.type_stores(fx.frame(spark, fx.STORES)),
        ingest.type_sales(fx.frame(spark, fx.SALES), fx.empty_unit_layout(spark)),
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_create_raw_tables_keeps_existing_rows(spark, scratch):
    assert set(loads.create_raw_tables(spark, scratch).values()) == {True}
    assert tables.read_current(spark, f"{scratch}/stores_raw").count() == 0
    loads.load_stores(fx.frame(spark, fx.STORES), f"{scratch}/stores_raw")
    assert set(loads.create_raw_tables(spark, scratch).values()) == {False}
    assert tables.read_current(spark, f"{scratch}/stores_raw").count() == 4


def test_views_follow_every_load(spark, scratch):
    root = f"{scratch}/raw"
    sales, unit = fx.frame(spark, fx.SALES), fx.empty_unit_layout(spark)

    def load_sales(rows):
        loads.load_sales(rows, unit, f"{root}/sales_transaction_raw", f"{root}/quarantine")

    loads.load_customers(fx.frame(spark, fx.CUSTOMERS), f"{root}/customers_raw")
    loads.load_products(fx.frame(spark, fx.PRODUCTS), f"{root}/products_raw")
    loads.load_stores(fx.frame(spark, fx.STORES), f"{root}/stores_raw")
    load_sales(sales.where("transaction_id = 'T1'"))
    _, checks = refresh.refresh_warehouse(spark, root, f"{scratch}/warehouse")
    assert checks.count() == 15
    names = ["staging_stg_sales_transaction", "mart_fact_sales", "analytics_daily_sales_kpi",
             "analytics_daily_store_sales", "mart_dim_customer", "analytics_customer_features"]
    assert [spark.table(n).count() for n in names] == [2, 2, 1, 1, 4, 4]
    load_sales(sales)
    assert [spark.table(n).count() for n in names] == [10, 10, 4, 1, 4, 4]
    loads.load_customers(fx.frame(spark, fx.CUSTOMERS).where("customer_id = 'C1'"), f"{root}/customers_raw")
    assert [spark.table(n).count() for n in names] == [10, 10, 4, 1, 1, 4]
    assert {r.customer_name for r in spark.table("mart_fact_sales").collect()} == {"Ayu", None}
    loads.load_stores(fx.frame(spark, fx.STORES), f"{scratch}/other/stores_raw")
    assert tables.catalog_names(spark, f"{scratch}/other/stores_raw") == []


def test_names_of_other_tables_are_left_alone(spark, scratch):
    spark.sql(f"CREATE TABLE my_stores_raw (x int) USING parquet LOCATION '{scratch}/mine'")
    root = f"{scratch}/stores_raw"
    loads.load_stores(fx.frame(spark, fx.STORES), root)
    with pytest.raises(ValueError, match="left alone"):
        tables.name_table(spark, "my_stores_raw", root, raw.STORES_TYPED)
    assert spark.table("my_stores_raw").columns == ["x"]
    spark.sql("DROP TABLE my_stores_raw")


def test_views_say_the_same_as_the_datasets(spark, test_data_dir, scratch):
    loads.load_all(spark, f"{test_data_dir}/sf0.001", f"{scratch}/raw")
    views.define_views(spark, f"{scratch}/raw")
    w = Warehouse.from_published(spark, f"{scratch}/raw")
    for name, layer, kind in refresh.DATASETS:
        if kind == "view":
            dataset = getattr(w, name)
            dataset = dataset() if callable(dataset) else dataset
            view = spark.table(f"{layer}_{name}")
            assert view.dtypes == dataset.dtypes
            assert rows(view) == rows(dataset), name


def test_views_join_only_what_a_reader_uses(spark, scratch):
    root = f"{scratch}/raw"
    columns, customers = fx.CUSTOMERS
    twice = (columns, [*customers, ("C1", None, "F", "Medan", "")])
    loads.load_customers(fx.frame(spark, twice), f"{root}/customers_raw")
    loads.load_products(fx.frame(spark, fx.PRODUCTS), f"{root}/products_raw")
    loads.load_stores(fx.frame(spark, fx.STORES), f"{root}/stores_raw")
    loads.load_sales(fx.frame(spark, fx.SALES), fx.empty_unit_layout(spark),
                     f"{root}/sales_transaction_raw", f"{root}/quarantine")
    views.define_views(spark, root)
    w = Warehouse.from_published(spark, root)
    assert rows(spark.table("mart_fact_sales")) == rows(w.fact_sales)
    assert rows(spark.table("analytics_daily_sales_kpi")) == rows(w.daily_sales_kpi())
    for view, sales in (("mart_fact_sales", "gross_sales"), ("analytics_daily_sales_kpi", "total_sales")):
        totals = spark.table(view).agg(F.count("*"), F.sum(sales))
        plan = totals._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join LeftOuter") == plan.count("strategy=broadcast") == 3


def test_partitions_are_written_without_a_sort(spark, scratch):
    spark.sql(f"CREATE TABLE by_month (n int, month int) USING parquet PARTITIONED BY (month) LOCATION '{scratch}/t'")
    try:
        def sorts():
            plan = spark.sql("EXPLAIN INSERT INTO by_month SELECT int(id), int(id % 3) FROM range(9)").first()[0]
            return "Sort" in plan

        with tables.unsorted_partitions(spark):
            assert not sorts()
        assert sorts()
    finally:
        spark.sql("DROP TABLE by_month")


def test_failed_publish_keeps_previous_version(spark, scratch):
    root = f"{scratch}/t"
    tables.publish(spark.createDataFrame([(1,)], "x int"), root)
    bad = spark.createDataFrame([(0,)], "x int").select(
        F.when(F.col("x") == 0, F.raise_error(F.lit("made-up failure for the test")))
        .otherwise(F.col("x")).alias("x"))
    try:
        tables.publish(bad, root)
    except Exception:
        pass
    assert [r.x for r in tables.read_current(spark, root).collect()] == [1]


def test_jdbc_options_keep_table_definition():
    options = jdbc.jdbc_options("jdbc:example://warehouse", "analytics.daily_sales_kpi")
    assert options["truncate"] == "true" and options["dbtable"] == "analytics.daily_sales_kpi"


def test_restatement_rule_keeps_null_keys(spark):
    sales = ingest.type_sales(fx.frame(spark, fx.SALES), fx.empty_unit_layout(spark))
    with_null = sales.unionByName(sales.limit(1).withColumn("product_id", F.lit(None)))
    merged = reports.merge_sales_restatements(with_null)
    assert merged.count() == sales.count() + 1


def test_published_raw_tables_give_the_same_warehouse(spark, test_data_dir, scratch):
    import os

    source = os.path.join(test_data_dir, "sf0.001")
    loads.load_all(spark, source, f"{scratch}/raw")
    published = Warehouse.from_published(spark, f"{scratch}/raw")
    landed = Warehouse.from_landed(spark, source)
    assert rows(published.daily_sales_kpi()) == rows(landed.daily_sales_kpi())
    assert rows(published.customer_features()) == rows(landed.customer_features())
