"""The five raw text tables as delivered, and the typed raw schemas.

Delivered extracts arrive as tab-separated files. Once landed they are kept
as text tables (every column a string) named after their feed; the loaders in
:mod:`storeledger.sources.ingest` type them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS = "customers_raw"
PRODUCTS = "products_raw"
STORES = "stores_raw"
SALES_TOTAL = "sales_transaction_raw"
SALES_UNIT = "sales_unit_price_raw"
RAW_TABLES = (CUSTOMERS, PRODUCTS, STORES, SALES_TOTAL, SALES_UNIT)

# Columns each feed must (or may) deliver, in table order.
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "gender", "city", "signup_date")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "sub_category", "price")
STORE_COLUMNS = ("store_id", "store_name", "city", "region")
SALES_KEY_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "customer_id",
    "product_id",
    "store_id",
    "quantity",
)
SALES_DATA_COLUMNS = SALES_KEY_COLUMNS + ("total_price",)

PRICE = T.DecimalType(27, 10)

CUSTOMERS_TYPED = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])
PRODUCTS_TYPED = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("price", PRICE),
])
STORES_TYPED = T.StructType([
    T.StructField(name, T.StringType()) for name in STORE_COLUMNS
])
SALES_TYPED = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_price", PRICE),
    T.StructField("file_name", T.StringType()),
])


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed raw text table from ``source_dir``, as a lazy scan that
    reads only the columns a job uses."""
    return spark.read.parquet(raw_path(source_dir, name))
