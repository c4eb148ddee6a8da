"""The published views, as SQL over the names of the raw tables.

Spark resolves these names each time a view is read, so a view shows the rows
of the latest load of every raw table below it. The statements say the same
as :mod:`storeledger.plans.staging`, :mod:`storeledger.plans.marts` and
:func:`storeledger.plans.analytics.daily_sales_kpi`, which build the same
datasets as DataFrames.

The sales fact joins each dimension twice: first the rows of ids that the
dimension repeats, which copy a line, then one row for each id. The second join
changes no row count, so Spark leaves it out where a reader uses none of its
columns, and the sales lines are not shuffled for it. The daily KPIs join their
distinct counts, which shuffle every order, to the sums of a day for the same
reason. A missing date is an empty text there, so that it finds its counts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from storeledger.operators.broadcast import fits
from storeledger.sources import loads, tables

#: Key of each dimension, and what the sales fact takes from it.
DIMENSIONS = {
    "customer": ("customer_id", ["customer_name"]),
    "product": ("product_id", ["product_name"]),
    "store": ("store_id", ["store_name", "store_city", "store_region"]),
}


def _joined_sides() -> dict[str, tuple[str, str]]:
    """Key and rows of all that the sales fact joins, by alias. Where an id has
    one row, its smallest attributes are those of that row."""
    sides = {}
    for name, (key, attributes) in DIMENSIONS.items():
        rows = f"mart_dim_{name} WHERE {key} IS NOT NULL"
        smallest = ", ".join(f"min({a}) AS {a}" for a in attributes)
        sides[f"repeated_{name}"] = key, f"""
            SELECT {key}, {", ".join(attributes)}
            FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS n FROM {rows}) WHERE n > 1"""
        sides[f"each_{name}"] = key, f"SELECT {key}, {smallest} FROM {rows} GROUP BY {key}"
    return sides


def fact_sales(spark: SparkSession) -> str:
    """Statement of the sales fact over the other marts. Sides that are small
    now are marked for a broadcast."""
    sides, small = _joined_sides(), []
    for name, (key, attributes) in DIMENSIONS.items():
        if fits(spark.table(f"mart_dim_{name}").select(key, *attributes)):
            small += [f"repeated_{name}", f"each_{name}"]
        elif fits(spark.sql(sides[f"repeated_{name}"][1])):
            small.append(f"repeated_{name}")
    attributes = [f"if(repeated_{name}.{key} IS NULL, each_{name}.{a}, repeated_{name}.{a}) AS {a}"
                  for name, (key, found) in DIMENSIONS.items() for a in found]
    joins = [f"LEFT JOIN ({rows}) {alias} ON s.{key} = {alias}.{key}" for alias, (key, rows) in sides.items()]
    return f"""
        SELECT {f"/*+ BROADCAST({', '.join(small)}) */" if small else ""}
               s.transaction_id, s.transaction_date, s.customer_id, s.product_id, s.store_id,
               s.quantity, s.unit_price, CASE WHEN s.quantity != 0 THEN s.total_price END AS gross_sales,
               {", ".join(attributes)}
        FROM staging_stg_sales_transaction s
        {" ".join(joins)}"""


VIEWS = {
    "staging_stg_customers": """
        SELECT customer_id, customer_name, upper(trim(BOTH ' ' FROM gender)) AS customer_gender,
               trim(BOTH ' ' FROM city) AS customer_city, signup_date AS customer_signup_date
        FROM customers_raw""",
    "staging_stg_products": """
        SELECT product_id, product_name, trim(BOTH ' ' FROM category) AS product_category,
               trim(BOTH ' ' FROM sub_category) AS product_sub_category, price AS product_price
        FROM products_raw""",
    "staging_stg_stores": """
        SELECT store_id, store_name, city, region AS store_region
        FROM stores_raw""",
    "staging_stg_sales_transaction": """
        SELECT transaction_id, customer_id, product_id, store_id, transaction_date, quantity,
               CAST(total_price AS decimal(18,2)) AS total_price,
               CASE WHEN quantity != 0 THEN CAST(total_price AS decimal(18,2)) / quantity END AS unit_price
        FROM sales_transaction_raw""",
    "mart_dim_customer": """
        SELECT customer_id, customer_name, customer_gender, customer_city, customer_signup_date
        FROM staging_stg_customers""",
    "mart_dim_product": """
        SELECT product_id, product_name, product_category AS category,
               product_sub_category AS sub_category, product_price AS price
        FROM staging_stg_products""",
    "mart_dim_store": """
        SELECT store_id, store_name, city AS store_city, store_region
        FROM staging_stg_stores""",
    "mart_fact_sales": fact_sales,
    "analytics_daily_sales_kpi": """
        SELECT date, total_sales, total_qty, unique_customers,
               CASE WHEN total_qty > 0 THEN total_sales / total_qty END AS avg_price_per_unit,
               CASE WHEN orders > 0 THEN total_sales / orders END AS avg_order_value
        FROM (SELECT coalesce(string(transaction_date), '') AS day, max(transaction_date) AS date,
                     CAST(sum(gross_sales) AS decimal(28,2)) AS total_sales, sum(quantity) AS total_qty
              FROM mart_fact_sales GROUP BY 1) sums
        LEFT JOIN (SELECT coalesce(string(transaction_date), '') AS day,
                          count(DISTINCT customer_id) AS unique_customers, count(DISTINCT transaction_id) AS orders
                   FROM (SELECT DISTINCT transaction_date, transaction_id, customer_id FROM staging_stg_sales_transaction)
                   GROUP BY 1) counts ON sums.day = counts.day
        ORDER BY date NULLS LAST""",
}


def define_views(spark: SparkSession, raw_root: str) -> None:
    """Name the raw tables under ``raw_root`` in the session's catalog and
    define the views over these names. Every later load into ``raw_root``
    moves its table's name to the new rows."""
    for name, schema in loads.TYPED_TABLES.items():
        tables.name_table(spark, name, f"{raw_root}/{name}", schema)
    for name, statement in VIEWS.items():
        text = statement(spark) if callable(statement) else statement
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {text}")
