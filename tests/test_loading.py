import datetime as dt
from decimal import Decimal

import pytest
from storeledger.sources import ingest, loads, tables
from storeledger.sources.headers import HeaderError
from tests import fixtures as fx


def sales_frame(spark, rows, columns=fx.SALES_COLUMNS):
    return fx.frame(spark, (columns, rows))


def test_unit_price_layout_multiplies_exactly(spark):
    unit = sales_frame(spark, [
        ("U1", "2024-01-05", "C1", "P1", "S1", "4", "2.50", "sales_unit_price_raw_f00_20240105.tsv"),
        ("U2", "2024-01-05", "C1", "P1", "S1", "3", "1.005", "sales_unit_price_raw_f00_20240105.tsv"),
        ("U3", "2024-01-05", "C1", "P1", "S1", "abc", "1.00", "sales_unit_price_raw_f00_20240105.tsv"),
    ], fx.UNIT_COLUMNS)
    empty_total = sales_frame(spark, [])
    rows = {r.transaction_id: r for r in ingest.type_sales(empty_total, unit).collect()}
    assert rows["U1"].total_price == Decimal("10.0000000000")
    assert rows["U2"].total_price == Decimal("3.0150000000")
    assert rows["U3"].total_price is None and rows["U3"].quantity is None
    from storeledger.plans.staging import stg_sales_transaction
    staged = {r.transaction_id: r for r in stg_sales_transaction(
        ingest.type_sales(empty_total, unit)).collect()}
    assert staged["U2"].total_price == Decimal("3.02")


def test_total_price_wins_and_blank_stays_null(spark):
    both = fx.SALES_COLUMNS[:-1] + ["unit_price", "file_name"]
    df = sales_frame(spark, [("T1", "2024-01-05", "C1", "P1", "S1", "2", "", "9.00", "f_20240105.tsv")], both)
    row = ingest.sales_lines(df).collect()[0]
    assert row.total_price is None


def test_missing_price_columns_fail_before_writing(spark):
    cols = fx.SALES_COLUMNS[:6] + ["file_name"]
    df = sales_frame(spark, [("T1", "2024-01-05", "C1", "P1", "S1", "2", "f_20240105.tsv")], cols)
    with pytest.raises(HeaderError):
        ingest.sales_lines(df)


def test_store_header_rules(spark):
    typed = ingest.type_stores(fx.frame(spark, fx.STORES))
    assert typed.columns == ["store_id", "store_name", "city", "region"]
    no_region = ([" Store_ID ", "STORE_NAME", "City"], [("S1", "North", "Jakarta")])
    with pytest.raises(HeaderError, match="region"):
        ingest.type_stores(fx.frame(spark, no_region))


def test_customer_header_rules(spark):
    columns, rows = fx.CUSTOMERS
    extra = (columns + ["vip"], [r + ("y",) for r in rows])
    with pytest.raises(HeaderError):
        ingest.type_customers(fx.frame(spark, extra))
    without_gender = ([c for c in columns if c != "gender"],
                      [(r[0], r[1], r[3], r[4]) for r in rows])
    typed = ingest.type_customers(fx.frame(spark, without_gender)).collect()
    assert all(r.gender is None for r in typed)
    reordered = ingest.type_customers(
        fx.frame(spark, (list(reversed(columns)), [tuple(reversed(r)) for r in rows]))
    )
    assert sorted(map(tuple, reordered.collect()), key=str) == sorted(
        map(tuple, ingest.type_customers(fx.frame(spark, fx.CUSTOMERS)).collect()), key=str)


@pytest.mark.parametrize("text,expected", [
    ("2024-01-05", dt.date(2024, 1, 5)),
    ("2024/1/5", dt.date(2024, 1, 5)),
    ("01/02/2024", dt.date(2024, 1, 2)),
    ("2024-01-05T23:30:00-08:00", dt.date(2024, 1, 5)),
    ("2024-01-05 08:20:05", dt.date(2024, 1, 5)),
    ("NA", None),
])
def test_date_layouts(spark, text, expected):
    cols, rows = fx.CUSTOMERS
    df = fx.frame(spark, (cols, [("C1", "A", "F", "X", text)]))
    assert ingest.type_customers(df).collect()[0].signup_date == expected


def test_invalid_customer_date_fails_and_keeps_previous_rows(spark, scratch):
    root = f"{scratch}/customers"
    first = loads.load_customers(fx.frame(spark, fx.CUSTOMERS), root).count()
    cols, rows = fx.CUSTOMERS
    bad = fx.frame(spark, (cols, rows + [("C5", "Eka", "F", "X", "2024-02-30")]))
    with pytest.raises(Exception):
        loads.load_customers(bad, root)
    assert tables.read_current(spark, root).count() == first == 4


def test_reload_is_idempotent(spark, scratch):
    root = f"{scratch}/products"
    loads.load_products(fx.frame(spark, fx.PRODUCTS), root)
    again = loads.load_products(fx.frame(spark, fx.PRODUCTS), root)
    assert again.count() == 2
    assert tables.read_current(spark, root).count() == 2


def test_refused_files(spark, scratch):
    rows = list(fx.SALES[1]) + [
        ("B1", "2024-02-30", "C1", "P1", "S1", "1", "1.00", "sales_transaction_raw_f00_20240113.tsv"),
        ("B2", "2024-01-13", "C1", "P1", "S1", "1", "1.00", "sales_transaction_raw_f00_20240113.tsv"),
        ("Q1", "2024-01-13", "C1", "P1", "S1", "2.5", "1.00", "sales_transaction_raw_f00_20240114.tsv"),
        ("Q2", "2024-01-13", "C1", "P1", "S1", "3.0", "1.00", "sales_transaction_raw_f00_20240115.tsv"),
    ]
    total = sales_frame(spark, rows)
    stored, report = loads.load_sales(total, fx.empty_unit_layout(spark), f"{scratch}/sales",
                                      f"{scratch}/quarantine")
    refused = {r.file_name: tuple(r)[1:] for r in report.collect()}
    assert refused == {
        "sales_transaction_raw_f00_20240113.tsv": (2, 1, 0),
        "sales_transaction_raw_f00_20240114.tsv": (1, 0, 1),
    }
    ids = {r.transaction_id for r in stored.collect()}
    assert "B2" not in ids and "Q1" not in ids and "Q2" in ids
    q2 = [r for r in stored.collect() if r.transaction_id == "Q2"][0]
    assert q2.quantity == 3
    assert tables.read_current(spark, f"{scratch}/quarantine").count() == 3


def test_sales_load_audit_counts(spark):
    rows = [
        ("A1", "NA", "", "P1", "S1", "two", "$4.50", "sales_transaction_raw_f00_20240105.tsv"),
        ("A2", "2024-01-05", "C1", "P1", "S1", "1", "1.00", "sales_transaction_raw_f00_20240105.tsv"),
    ]
    audit = loads.sales_load_audit(sales_frame(spark, rows), fx.empty_unit_layout(spark)).collect()
    assert [tuple(r) for r in audit] == [
        ("sales_transaction_raw_f00_20240105.tsv", "loaded", 2, 2, 1, 1)
    ]
