from decimal import Decimal

from storeledger.plans import reports


def test_smallest_quantity_counts_as_returned(spark):
    sales = spark.createDataFrame([("s", "p", -2147483648), ("s", "p", 2)], "store_id string, product_id string, quantity int")
    row = reports.returns_by_store_product(sales).head()
    assert (row.sold_units, row.returned_units) == (2, 2147483648)


def test_outliers_are_compared_in_decimals(spark):
    prices = ["3333.3333333333333", "3333.3333333333333", "6666.6666666666667", "6666.6666666666666", "3333.3333333333333"]
    sales = spark.createDataFrame(
        [(str(i), "p", "s", None, 1, Decimal(x)) for i, x in enumerate(prices)],
        "transaction_id string, product_id string, store_id string, transaction_date date, quantity int, unit_price decimal(29,13)")
    assert [r.transaction_id for r in reports.price_outlier_lines(sales).collect()] == ["2"]
