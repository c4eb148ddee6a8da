import datetime as dt
from decimal import Decimal

from storeledger.plans.warehouse import Warehouse
from storeledger.sources import ingest
from tests import fixtures as fx

AS_OF = dt.date(2024, 2, 1)


def warehouse(spark):
    return Warehouse(
        ingest.type_customers(fx.frame(spark, fx.CUSTOMERS)),
        ingest.type_products(fx.frame(spark, fx.PRODUCTS)),
        ingest.type_stores(fx.frame(spark, fx.STORES)),
        ingest.type_sales(fx.frame(spark, fx.SALES), fx.empty_unit_layout(spark)),
    )


def d(value):
    return None if value is None else Decimal(value)


def test_staging_cleans_values(spark):
    w = warehouse(spark)
    customers = {r.customer_id: r for r in w.stg_customers.collect()}
    assert customers["C1"].customer_gender == "F"
    assert customers["C1"].customer_city == "Jakarta"
    assert customers["C2"].customer_gender == "M"
    assert customers["C3"].customer_gender is None
    assert customers["C3"].customer_signup_date is None
    products = {r.product_id: r for r in w.stg_products.collect()}
    assert (products["P1"].product_category, products["P1"].product_sub_category) == ("Drinks", "Hot")
    assert products["P1"].product_price == Decimal("12.75")
    assert products["P2"].product_price is None
    stores = {r.store_id: r for r in w.stg_stores.collect()}
    assert w.stg_stores.columns == ["store_id", "store_name", "city", "store_region"]
    assert stores["S2"].city == " Bandung"
    assert stores["S4"].store_region is None


def test_fact_gross_sales(spark):
    fact = warehouse(spark).fact_sales.collect()
    assert len(fact) == 10
    gross = {(r.transaction_id, r.product_id): r.gross_sales for r in fact}
    assert gross[("T1", "P1")] == Decimal("100.00")
    assert gross[("T3", "P9")] == Decimal("10.01")
    assert gross[("T4", "P1")] is None
    assert gross[("T5", "P1")] == Decimal("-12.75")
    assert gross[("T6", "P2")] is None
    assert gross[("T7", "P2")] is None
    orphan = [r for r in fact if r.transaction_id == "T3"][0]
    assert orphan.customer_name is None and orphan.store_name is None


def test_daily_sales_kpi(spark):
    rows = [tuple(r) for r in warehouse(spark).daily_sales_kpi().collect()]
    assert rows == [
        (dt.date(2024, 1, 10), d("250.01"), 8, 4, d("31.251250000000"), d("62.502500000000")),
        (dt.date(2024, 1, 11), d("-12.75"), -1, 1, None, d("-12.750000000000")),
        (dt.date(2024, 1, 12), d("25.50"), 6, 1, d("4.250000000000"), d("8.500000000000")),
        (None, d("5.00"), 1, 1, d("5.000000000000"), d("5.000000000000")),
    ]


def test_daily_store_sales(spark):
    rows = [tuple(r) for r in warehouse(spark).daily_store_sales().collect()]
    day = dt.date(2024, 1, 10)
    assert rows[0] == (day, "S3", "East", "Surabaya", None, 0, 1)
    assert sorted(rows[1:3]) == [
        (day, "S1", "North", "Jakarta", d("120.00"), 5, 2),
        (day, "S2", "South", " Bandung", d("120.00"), 2, 2),
    ]
    assert rows[3:] == [
        (day, "S9", None, None, d("10.01"), 1, 4),
        (dt.date(2024, 1, 11), "S1", "North", "Jakarta", d("-12.75"), -1, 1),
        (dt.date(2024, 1, 12), "S2", "South", " Bandung", None, 4, 1),
        (dt.date(2024, 1, 12), "S4", "Harbor", "Medan", d("25.50"), 2, 2),
        (None, "S1", "North", "Jakarta", d("5.00"), 1, 1),
    ]


def test_customer_features(spark):
    rows = {r.customer_id: tuple(r) for r in warehouse(spark).customer_features(AS_OF).collect()}
    assert rows["C1"] == ("C1", "Ayu", dt.date(2024, 1, 1), 31, 3, d("112.25"),
                          dt.date(2024, 1, 11), 21, d("37.416666666667"))
    assert rows["C2"] == ("C2", "Budi", dt.date(2023, 12, 31), 32, 3, d("120.00"),
                          dt.date(2024, 1, 12), 20, d("40.000000000000"))
    assert rows["C3"] == ("C3", "Citra", None, None, None, None, None, None, None)
    assert rows["007"] == ("007", "Dewi", dt.date(2024, 1, 15), 17, 1, None,
                           dt.date(2024, 1, 10), 22, None)


def test_duplicate_customer_multiplies_spend(spark):
    columns, rows = fx.CUSTOMERS
    doubled = (columns, rows + [("C2", "Budi", "M", "Bandung", "2023-12-31")])
    w = Warehouse(
        ingest.type_customers(fx.frame(spark, doubled)),
        ingest.type_products(fx.frame(spark, fx.PRODUCTS)),
        ingest.type_stores(fx.frame(spark, fx.STORES)),
        ingest.type_sales(fx.frame(spark, fx.SALES), fx.empty_unit_layout(spark)),
    )
    c2 = [r for r in w.customer_features(AS_OF).collect() if r.customer_id == "C2"]
    assert len(c2) == 2
    assert all(r.monetary == Decimal("240.00") and r.frequency == 3 for r in c2)
