"""The warehouse: typed raw tables and every dataset built from them.

:class:`Warehouse` holds the four typed raw tables and exposes each staging,
mart and analytics dataset as a lazily built DataFrame, so a job composes
exactly the datasets it needs and Catalyst plans them as one query.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storeledger.plans import analytics, marts, staging
from storeledger.sources import ingest, raw


class Warehouse:
    """Datasets over one set of typed raw tables."""

    def __init__(self, customers, products, stores, sales,
                 broadcast_max_rows: int | None = None):
        """Each table is a DataFrame or a zero-argument function returning
        one; functions are called on first use, so a job only types the
        tables it reads."""
        self._sources = {
            "customers": customers,
            "products": products,
            "stores": stores,
            "sales": sales,
        }
        self.broadcast_max_rows = broadcast_max_rows

    def _source(self, name: str) -> DataFrame:
        value = self._sources[name]
        if callable(value):
            value = value()
            self._sources[name] = value
        return value

    @classmethod
    def from_landed(cls, spark: SparkSession, source_dir: str, **kwargs) -> "Warehouse":
        """Type the landed raw text tables of ``source_dir`` on the fly."""
        return cls(
            lambda: ingest.type_customers(raw.read_raw(spark, source_dir, raw.CUSTOMERS)),
            lambda: ingest.type_products(raw.read_raw(spark, source_dir, raw.PRODUCTS)),
            lambda: ingest.type_stores(raw.read_raw(spark, source_dir, raw.STORES)),
            lambda: ingest.type_sales(
                raw.read_raw(spark, source_dir, raw.SALES_TOTAL),
                raw.read_raw(spark, source_dir, raw.SALES_UNIT),
            ),
            **kwargs,
        )

    @classmethod
    def from_published(cls, spark: SparkSession, raw_root: str, **kwargs) -> "Warehouse":
        """Read the typed raw tables published by the load jobs under
        ``raw_root`` (``<raw_root>/<table>``, newest committed version).

        This is the production path: text is typed once when it is loaded,
        and every later job reads the stored typed rows, with column pruning
        and predicate pushdown into their Parquet files."""
        from storeledger.sources import tables

        def current(name, schema):
            return lambda: tables.read_current(spark, f"{raw_root}/{name}", schema).select(
                *[f.name for f in schema.fields])

        return cls(
            current(raw.CUSTOMERS, raw.CUSTOMERS_TYPED),
            current(raw.PRODUCTS, raw.PRODUCTS_TYPED),
            current(raw.STORES, raw.STORES_TYPED),
            current(raw.SALES_TOTAL, raw.SALES_TYPED),
            **kwargs,
        )

    @property
    def customers_raw(self) -> DataFrame:
        return self._source("customers")

    @property
    def products_raw(self) -> DataFrame:
        return self._source("products")

    @property
    def stores_raw(self) -> DataFrame:
        return self._source("stores")

    @property
    def sales_raw(self) -> DataFrame:
        return self._source("sales")

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.customers_raw)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.products_raw)

    @cached_property
    def stg_stores(self) -> DataFrame:
        return staging.stg_stores(self.stores_raw)

    @cached_property
    def stg_sales_transaction(self) -> DataFrame:
        return staging.stg_sales_transaction(self.sales_raw)

    # marts
    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return marts.dim_product(self.stg_products)

    @cached_property
    def dim_store(self) -> DataFrame:
        return marts.dim_store(self.stg_stores)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return marts.fact_sales(
            self.stg_sales_transaction,
            self.dim_customer,
            self.dim_product,
            self.dim_store,
            self.broadcast_max_rows,
        )

    # analytics
    def daily_sales_kpi(self) -> DataFrame:
        return analytics.daily_sales_kpi(self.fact_sales)

    def daily_store_sales(self) -> DataFrame:
        return analytics.daily_store_sales(self.fact_sales)

    def customer_features(self, as_of: dt.date = analytics.DEFAULT_AS_OF) -> DataFrame:
        return analytics.customer_features(self.dim_customer, self.fact_sales, as_of)

    def dataset(self, name: str, as_of: dt.date = analytics.DEFAULT_AS_OF) -> DataFrame:
        """A dataset by its name."""
        if name == "customer_features":
            return self.customer_features(as_of)
        found = getattr(self, name)
        return found if isinstance(found, DataFrame) else found()
