"""A small hand-built retail delivery with known results.

Names, ids and amounts are made up for the tests. A space that matters is
written explicitly; a blank cell is the empty string.
"""

CUSTOMERS = (
    ["customer_id", "customer_name", "gender", "city", "signup_date"],
    [
        ("C1", "Ayu", " f ", " Jakarta ", "2024-01-01"),
        ("C2", "Budi", "m", "Bandung", "2023-12-31"),
        ("C3", "Citra", "NA", "Surabaya", ""),
        ("007", "Dewi", "F", "Medan", "2024-01-15"),
    ],
)

PRODUCTS = (
    ["product_id", "product_name", "category", "sub_category", "price"],
    [
        ("P1", "Tea", " Drinks ", " Hot", "12.75"),
        ("P2", "Rice", "Food", "Staple", "abc"),
    ],
)

STORES = (
    [" Store_ID ", "STORE_NAME", "City", "region", "manager"],
    [
        ("S1", "North", "Jakarta", "West", "a"),
        ("S2", "South", " Bandung", "West", "b"),
        ("S3", "East", "Surabaya", "East", "c"),
        ("S4", "Harbor", "Medan", "NA", "d"),
    ],
)

SALES_COLUMNS = ["transaction_id", "transaction_date", "customer_id", "product_id",
                 "store_id", "quantity", "total_price", "file_name"]
SALES_FILE = "sales_transaction_raw_f00_20240112.tsv"
SALES = (
    SALES_COLUMNS,
    [
        ("T1", "2024-01-10", "C1", "P1", "S1", "4", "100.00", SALES_FILE),
        ("T1", "2024-01-10", "C1", "P2", "S1", "1", "20.00", SALES_FILE),
        ("T2", "2024-01-10", "C2", "P1", "S2", "2", "120.00", SALES_FILE),
        ("T3", "2024-01-10", "C9", "P9", "S9", "1", "10.005", SALES_FILE),
        ("T4", "2024-01-10", "007", "P1", "S3", "0", "50.00", SALES_FILE),
        ("T5", "2024-01-11", "C1", "P1", "S1", "-1", "-12.75", SALES_FILE),
        ("T6", "2024-01-12", "C2", "P2", "S2", "abc", "30.00", SALES_FILE),
        ("T7", "2024-01-12", "C2", "P2", "S2", "4", "", SALES_FILE),
        ("T8", "2024-01-12", "", "P1", "S4", "2", "25.50", SALES_FILE),
        ("T9", "", "C1", "P1", "S1", "1", "5.00", SALES_FILE),
    ],
)

UNIT_COLUMNS = ["transaction_id", "transaction_date", "customer_id", "product_id",
                "store_id", "quantity", "unit_price", "file_name"]


def frame(spark, table):
    columns, rows = table
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame(rows, schema)


def empty_unit_layout(spark):
    return frame(spark, (UNIT_COLUMNS, []))
