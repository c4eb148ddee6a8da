"""Mart views: the three dimensions and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.joins import left_join_attributes
from storeledger.plans.staging import line_amount

FACT_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "customer_id",
    "product_id",
    "store_id",
    "quantity",
    "unit_price",
    "gross_sales",
    "customer_name",
    "product_name",
    "store_name",
    "store_city",
    "store_region",
]


def dim_customer(stg_customers: DataFrame) -> DataFrame:
    """The staged customers unchanged; duplicates are kept, not merged."""
    return stg_customers.select(
        "customer_id",
        "customer_name",
        "customer_gender",
        "customer_city",
        "customer_signup_date",
    )


def dim_product(stg_products: DataFrame) -> DataFrame:
    return stg_products.select(
        "product_id",
        "product_name",
        F.col("product_category").alias("category"),
        F.col("product_sub_category").alias("sub_category"),
        F.col("product_price").alias("price"),
    )


def dim_store(stg_stores: DataFrame) -> DataFrame:
    return stg_stores.select(
        "store_id",
        "store_name",
        F.col("city").alias("store_city"),
        "store_region",
    )


def fact_sales(stg_sales: DataFrame, customers: DataFrame, products: DataFrame,
               stores: DataFrame, broadcast_max_rows: int | None = None,
               carried: tuple[str, ...] = ()) -> DataFrame:
    """Staged lines with gross sales and dimension attributes.

    gross_sales is quantity x unit_price cut back to cents, which is the
    staged amount whenever the quantity is non-zero. Each dimension is
    left-joined on exact key text: orphans keep NULL attributes and a key
    with k dimension rows yields k copies. Columns of the lines named in
    ``carried`` are kept beside the fact's own."""
    sales = stg_sales.select(
        "transaction_id",
        "transaction_date",
        "customer_id",
        "product_id",
        "store_id",
        "quantity",
        "unit_price",
        line_amount().alias("gross_sales"),
        *carried,
    )
    joined = left_join_attributes(
        sales, customers, "customer_id", ["customer_name"], broadcast_max_rows
    )
    joined = left_join_attributes(
        joined, products, "product_id", ["product_name"], broadcast_max_rows
    )
    joined = left_join_attributes(
        joined, stores, "store_id", ["store_name", "store_city", "store_region"],
        broadcast_max_rows,
    )
    return joined.select(*FACT_COLUMNS, *carried)
