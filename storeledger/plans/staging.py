"""Staging views: cleaned and renamed copies of the typed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import trim_spaces

CENTS = "decimal(18,2)"


def stg_customers(customers: DataFrame) -> DataFrame:
    """Gender trimmed and upper-cased (no value mapping), city trimmed."""
    return customers.select(
        "customer_id",
        "customer_name",
        F.upper(trim_spaces(F.col("gender"))).alias("customer_gender"),
        trim_spaces(F.col("city")).alias("customer_city"),
        F.col("signup_date").cast("date").alias("customer_signup_date"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Category and sub-category trimmed; the price keeps all ten places."""
    return products.select(
        "product_id",
        "product_name",
        trim_spaces(F.col("category")).alias("product_category"),
        trim_spaces(F.col("sub_category")).alias("product_sub_category"),
        F.col("price").alias("product_price"),
    )


def stg_stores(stores: DataFrame) -> DataFrame:
    """Stores renamed for staging; nothing is trimmed or case-folded."""
    return stores.select(
        "store_id", "store_name", "city", F.col("region").alias("store_region")
    )


def stg_sales_transaction(sales: DataFrame, *carried: str) -> DataFrame:
    """Line amounts rounded half away from zero to cents, and the unit price
    (amount / quantity, 13 places) where the quantity is non-zero. Columns
    named in ``carried`` are kept beside them."""
    total = F.col("total_price").cast(CENTS)
    quantity = F.col("quantity")
    return sales.select(
        "transaction_id",
        "customer_id",
        "product_id",
        "store_id",
        F.col("transaction_date").cast("date").alias("transaction_date"),
        quantity.alias("quantity"),
        total.alias("total_price"),
        F.when(quantity != 0, total / quantity).alias("unit_price"),
        *carried,
    )


def line_amount(quantity: str = "quantity", total: str = "total_price"):
    """A staged line's revenue: its amount when the quantity is non-NULL and
    non-zero, else NULL (a zero or unknown quantity earns nothing)."""
    return F.when(F.col(quantity) != 0, F.col(total))
