"""Reports over the warehouse: data quality of keys, customers, baskets,
stores over time, products and deliveries.

Every function is a lazy DataFrame transformation over warehouse datasets.
Aggregations combine map-side before shuffling, windows are partitioned by
a key whose groups are bounded by the dimension sizes (stores of a day, days
of a store), and global orderings use the range-partitioned operators of
:mod:`storeledger.operators.ranking`.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.operators.broadcast import broadcast_if_small
from storeledger.operators.pairs import basket_pairs
from storeledger.operators.ranking import (
    attach_totals, count_below, distinct_value_positions, first_of_value,
)
from storeledger.plans.staging import line_amount
from storeledger.session import work_dir

DELIVERY_DAY = r"_([0-9]{8})\.[^.]*$"


def delivery_day(file_name: str = "file_name"):
    """The delivery day named by a file's trailing ``_yyyymmdd`` stamp."""
    return F.to_date(F.regexp_extract(F.col(file_name), DELIVERY_DAY, 1), "yyyyMMdd")


def month_of(col):
    return F.trunc(col, "month")


# ------------------------------------------------------------- key quality
def orphan_key_report(sales: DataFrame, dims: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Per dimension: staged lines whose non-NULL key matches no dimension
    id, their distinct keys and their revenue.

    ``dims`` maps the dimension name to ``(dimension, dimension id column,
    sales key column)``."""
    parts = []
    for name, (dim, dim_key, sales_key) in dims.items():
        keys = dim.select(F.col(dim_key).alias(sales_key)).where(
            F.col(sales_key).isNotNull()
        ).distinct()
        orphans = sales.where(F.col(sales_key).isNotNull()).join(
            broadcast_if_small(keys, counted=dim), sales_key, "left_anti"
        )
        parts.append(
            orphans.agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_distinct(sales_key).alias("distinct_keys"),
                F.sum(line_amount()).alias("gross_sales"),
            ).select(F.lit(name).alias("dimension"), "lines", "distinct_keys",
                     "gross_sales")
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_dimension_keys(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Dimension ids that occur in two or more rows, with the number of
    copies and of distinct whole rows among them."""
    parts = []
    for name, (dim, key) in dims.items():
        rows = dim.where(F.col(key).isNotNull()).groupBy(*dim.columns).count()
        parts.append(
            rows.groupBy(key)
            .agg(F.sum("count").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("dimension"), F.col(key).alias("key_value"),
                    "copies", "variants")
        )
    return reduce(DataFrame.unionByName, parts)


def customers_without_sales(dim_customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Customer rows whose id appears in no fact line (NULL ids always)."""
    buyers = fact.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return dim_customer.join(buyers, "customer_id", "left_anti").select(*dim_customer.columns)


# ------------------------------------------------------------- customers
def customer_rfm_scores(features: DataFrame) -> DataFrame:
    """Scores 1 to 5 for recency, frequency and monetary value, each from
    the share of buying customers with a smaller value."""
    buyers = (
        features.where(F.col("frequency").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.first("recency_days").alias("recency_days"),
            F.first("frequency").alias("frequency"),
            F.first("monetary").alias("monetary"),
        )
    )
    # One row per buying customer, stored once: the three exact rankings
    # below each read it, and must not each recompute the fact.
    work_dir(features.sparkSession)
    buyers = buyers.checkpoint(eager=True)
    totals = buyers.agg(
        F.count(F.lit(1)).alias("_n"), F.count("monetary").alias("_m")
    )
    # The three metrics are ranked together: one long table of
    # (metric, value) ranked within each metric, then pivoted back.
    long = buyers.select(
        "customer_id",
        F.explode(F.array(
            F.struct(F.lit("r").alias("metric"),
                     F.col("recency_days").cast("decimal(38,2)").alias("value")),
            F.struct(F.lit("f").alias("metric"),
                     F.col("frequency").cast("decimal(38,2)").alias("value")),
            F.struct(F.lit("m").alias("metric"),
                     F.col("monetary").cast("decimal(38,2)").alias("value")),
        )).alias("_m"),
    ).select("customer_id", "_m.metric", "_m.value")
    below = count_below(long, "value", "_below", ["metric"]).groupBy("customer_id").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("_below"))).alias(f"_{m}_below")
          for m in ("r", "f", "m")]
    )
    scored = attach_totals(buyers.join(below, "customer_id"), totals)
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        # A NULL recency (sales without dates) has no customer below it.
        (F.lit(5) - F.floor(F.lit(5) * F.coalesce(F.col("_r_below"), F.lit(0)) / F.col("_n")))
        .cast("int").alias("r_score"),
        (F.lit(1) + F.floor(F.lit(5) * F.col("_f_below") / F.col("_n"))).cast("int")
        .alias("f_score"),
        F.when(
            F.col("monetary").isNotNull(),
            F.lit(1) + F.floor(F.lit(5) * F.col("_m_below") / F.col("_m")),
        ).cast("int").alias("m_score"),
    )


def _buyer_days(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("customer_id", F.col("transaction_date").alias("date"))
        .distinct()
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers of each first-purchase month active k months later."""
    active = _buyer_days(fact).select("customer_id", month_of(F.col("date")).alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = active.join(first, "customer_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    )
    counts = activity.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def new_vs_returning_daily(fact: DataFrame) -> DataFrame:
    """Per day, distinct customers buying for the first time and returning."""
    days = _buyer_days(fact)
    first = days.groupBy("customer_id").agg(F.min("date").alias("first_date"))
    return (
        days.join(first, "customer_id")
        .groupBy("date")
        .agg(
            F.count_if(F.col("date") == F.col("first_date")).alias("new_customers"),
            F.count_if(F.col("date") > F.col("first_date")).alias("returning_customers"),
        )
    )


def customer_purchase_intervals(sales: DataFrame) -> DataFrame:
    """Purchase days per customer and the average gap between them."""
    rows = sales.where(
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    per = rows.groupBy("customer_id").agg(
        F.count_distinct("transaction_date").alias("purchase_days"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return per.withColumn(
        "avg_gap_days",
        F.when(
            F.col("purchase_days") >= 2,
            F.datediff("last_date", "first_date").cast("double")
            / (F.col("purchase_days") - 1),
        ),
    )


def top_customers_by_monetary(fact: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest revenue, ties at the cut kept.

    The rank is filtered right above the window, so Spark plans a partial
    top-k per task before the single final ordering."""
    spend = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("gross_sales").alias("monetary"))
        .where(F.col("monetary").isNotNull())
    )
    ranked = spend.withColumn(
        "monetary_rank", F.rank().over(Window.orderBy(F.desc("monetary"))).cast("bigint")
    )
    return ranked.where(F.col("monetary_rank") <= k)


# ------------------------------------------------------------- baskets
def transaction_summary(sales: DataFrame) -> DataFrame:
    """One row per till transaction: date, lines, products, units, amount."""
    return (
        sales.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.min("transaction_date").alias("transaction_date"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("product_id").alias("distinct_products"),
            F.sum("quantity").alias("total_qty"),
            F.sum(line_amount()).alias("total_amount"),
        )
    )


def basket_size_distribution(summary: DataFrame) -> DataFrame:
    """Transactions per number of distinct products, with their share."""
    sizes = summary.groupBy("distinct_products").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    total = sizes.agg(F.sum("transactions").alias("_all"))
    return attach_totals(sizes, total).select(
        "distinct_products", "transactions",
        (F.col("transactions") / F.col("_all")).cast("double").alias("share"),
    )


def basket_items(sales: DataFrame) -> DataFrame:
    """Distinct (transaction_id, product_id) pairs, both non-NULL."""
    return (
        sales.where(F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull())
        .select("transaction_id", "product_id")
        .distinct()
    )


def product_pair_cooccurrence(sales: DataFrame) -> DataFrame:
    """Product pairs bought together, with basket counts and lift."""
    items = basket_items(sales)
    support = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_baskets"))
    baskets = items.agg(F.count_distinct("transaction_id").alias("_t"))
    pairs = basket_pairs(items, "transaction_id", "product_id").groupBy(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b")
    ).agg(F.count(F.lit(1)).alias("transactions"))
    a = support.select(F.col("product_id").alias("product_a"), F.col("_baskets").alias("_ca"))
    b = support.select(F.col("product_id").alias("product_b"), F.col("_baskets").alias("_cb"))
    joined = attach_totals(pairs.join(a, "product_a").join(b, "product_b"), baskets)
    return joined.select(
        "product_a", "product_b", "transactions",
        (F.col("transactions").cast("double") * F.col("_t") / (F.col("_ca") * F.col("_cb")))
        .alias("lift"),
    )


def returns_by_store_product(sales: DataFrame) -> DataFrame:
    """Units sold and returned per store and product, and the return rate."""
    q = F.col("quantity").cast("bigint")
    per = sales.groupBy("store_id", "product_id").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold_units"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("returned_units"),
    )
    return per.withColumn(
        "return_rate",
        F.when(F.col("sold_units") > 0,
               F.col("returned_units").cast("double") / F.col("sold_units")),
    )


# ------------------------------------------------------------- calendar
def daily_sales_calendar_filled(kpi: DataFrame) -> DataFrame:
    """Every calendar day between the first and last sale date, zero-filled.

    The calendar is generated from the date range (one row per day), so its
    size depends on the span, not on the sales volume."""
    dated = kpi.where(F.col("date").isNotNull())
    calendar = dated.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("date")
    )
    has = F.col("_present")
    joined = calendar.join(
        dated.select("date", "total_sales", "total_qty", F.lit(True).alias("_present")),
        "date", "left",
    )
    return joined.select(
        "date",
        F.when(has, F.col("total_sales")).otherwise(F.lit(0).cast("decimal(28,2)"))
        .alias("total_sales"),
        F.when(has, F.col("total_qty")).otherwise(F.lit(0).cast("bigint")).alias("total_qty"),
        F.coalesce(has, F.lit(False)).alias("has_sales"),
    )


# ------------------------------------------------------------- stores
def store_daily_sales(fact: DataFrame) -> DataFrame:
    """Revenue per (store_id, date) for dated fact rows; a NULL store id is
    one store, and rows of a store id are summed whatever its name."""
    return (
        fact.where(F.col("transaction_date").isNotNull())
        .groupBy("store_id", F.col("transaction_date").alias("date"))
        .agg(F.sum("gross_sales").alias("daily_sales"))
    )


WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def store_weekday_pivot(fact: DataFrame) -> DataFrame:
    """Revenue per store on each weekday, one column per weekday."""
    dated = fact.where(F.col("transaction_date").isNotNull()).withColumn(
        "_weekday", F.weekday("transaction_date")
    )
    pivot = dated.groupBy("store_id").pivot("_weekday", list(range(7))).agg(
        F.sum("gross_sales")
    )
    return pivot.select(
        "store_id", *[F.col(str(i)).alias(day) for i, day in enumerate(WEEKDAYS)]
    )


def store_month_year_over_year(fact: DataFrame, year: int = 2024) -> DataFrame:
    """Monthly revenue per store in ``year`` against the same month of the
    year before, with the growth rate."""
    monthly = (
        fact.where(F.col("transaction_date").isNotNull())
        .groupBy("store_id", month_of(F.col("transaction_date")).alias("month"))
        .agg(F.sum("gross_sales").alias("sales"))
    )
    current = monthly.where(F.year("month") == year)
    previous = monthly.where(F.year("month") == year - 1).select(
        F.col("store_id").alias("_store"),
        F.add_months("month", 12).alias("_month"),
        F.col("sales").alias("sales_prev_year"),
    )
    joined = current.join(
        previous,
        F.col("store_id").eqNullSafe(F.col("_store")) & (F.col("month") == F.col("_month")),
        "left",
    )
    return joined.select(
        "store_id", "month", "sales", "sales_prev_year",
        F.when(
            F.col("sales").isNotNull() & F.col("sales_prev_year").isNotNull()
            & (F.col("sales_prev_year") != 0),
            (F.col("sales") - F.col("sales_prev_year")).cast("double")
            / F.col("sales_prev_year").cast("double"),
        ).alias("growth"),
    )


def store_inactive_days(fact: DataFrame) -> DataFrame:
    """Per store: first and last sale day, active and idle days, and the
    longest run of days without sales between two sale days.

    The window runs over one store's distinct sale days, bounded by the
    calendar span, never by the number of sales."""
    days = (
        fact.where(F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("store_id", F.col("transaction_date").alias("date"))
        .distinct()
    )
    ordered = Window.partitionBy("store_id").orderBy("date")
    gaps = days.withColumn("_gap", F.datediff("date", F.lag("date").over(ordered)) - 1)
    per = gaps.groupBy("store_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_idle_run"),
    )
    return per.select(
        "store_id", "first_date", "last_date", "active_days",
        (F.datediff("last_date", "first_date") + 1 - F.col("active_days"))
        .cast("bigint").alias("idle_days"),
        "longest_idle_run",
    )


def store_running_sales(daily: DataFrame) -> DataFrame:
    """Daily sales and the running total to date, per store."""
    to_date = Window.partitionBy("store_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn(
        "running_sales", F.sum("daily_sales").over(to_date).cast("decimal(38,2)")
    )


def store_sales_7day_moving_avg(daily: DataFrame) -> DataFrame:
    """Sales over the seven calendar days ending each sale day, per store
    (a range frame over the day number, so missing days count as 0)."""
    day_no = F.unix_date("date")
    week = Window.partitionBy("store_id").orderBy(day_no).rangeBetween(-6, 0)
    summed = daily.withColumn(
        "sales_7d",
        F.sum(F.coalesce(F.col("daily_sales"), F.lit(0))).over(week).cast("decimal(38,2)"),
    )
    return summed.select(
        "store_id", "date", "sales_7d",
        (F.col("sales_7d").cast("double") / 7).alias("avg_7d"),
    )


def store_day_over_day_change(daily: DataFrame) -> DataFrame:
    """Each store-day against the store's previous sale day."""
    ordered = Window.partitionBy("store_id").orderBy("date")
    lagged = daily.select(
        "store_id", "date", "daily_sales",
        F.lag("date").over(ordered).alias("prev_date"),
        F.lag("daily_sales").over(ordered).alias("prev_sales"),
    )
    return lagged.withColumn("change", F.col("daily_sales") - F.col("prev_sales"))


def store_share_of_day(daily: DataFrame) -> DataFrame:
    """Each store's share of the day's revenue. The day total is a grouped
    aggregate joined back on the date (a window by date would put one whole
    day in one task)."""
    days = daily.groupBy("date").agg(
        F.sum("daily_sales").cast("decimal(38,2)").alias("day_sales")
    )
    joined = daily.join(days, "date")
    return joined.select(
        "store_id", "date", "daily_sales", "day_sales",
        F.when(
            F.col("daily_sales").isNotNull() & F.col("day_sales").isNotNull()
            & (F.col("day_sales") != 0),
            F.col("daily_sales").cast("double") / F.col("day_sales").cast("double"),
        ).alias("share"),
    )


def anomalous_store_days(daily: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Store-days more than ``threshold`` population standard deviations
    from the store's mean daily sales."""
    valued = daily.where(F.col("daily_sales").isNotNull())
    stats = valued.groupBy("store_id").agg(
        F.avg(F.col("daily_sales").cast("double")).alias("mean"),
        F.stddev_pop(F.col("daily_sales").cast("double")).alias("sd"),
    )
    stats = stats.withColumnRenamed("store_id", "_store")
    joined = valued.join(stats, F.col("store_id").eqNullSafe(F.col("_store"))).drop("_store")
    z = (F.col("daily_sales").cast("double") - F.col("mean")) / F.col("sd")
    return joined.where(
        (F.col("sd") > 0)
        & (F.abs(F.col("daily_sales").cast("double") - F.col("mean")) > threshold * F.col("sd"))
    ).select("store_id", "date", "daily_sales", "mean", "sd", z.alias("z"))


def top_stores_per_day(store_day_ranked: DataFrame, k: int = 3) -> DataFrame:
    return store_day_ranked.where(F.col("sales_rank_in_day") <= k)


def top_products_per_store_month(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the most units per store and month, ties kept."""
    units = (
        fact.groupBy(
            "store_id", month_of(F.col("transaction_date")).alias("month"), "product_id"
        )
        .agg(F.sum("quantity").alias("units"))
        .where(F.col("units").isNotNull())
    )
    ranked = units.withColumn(
        "units_rank",
        F.rank().over(Window.partitionBy("store_id", "month").orderBy(F.desc("units")))
        .cast("bigint"),
    )
    return ranked.where(F.col("units_rank") <= k)


# ------------------------------------------------------------- sales cuts
def monthly_sales_kpi(fact: DataFrame) -> DataFrame:
    per = fact.groupBy(month_of(F.col("transaction_date")).alias("month")).agg(
        F.sum("gross_sales").alias("total_sales"),
        F.sum("quantity").alias("total_qty"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("transaction_id").alias("orders"),
    )
    return per.withColumn(
        "avg_order_value",
        F.when(F.col("orders") > 0, F.col("total_sales") / F.col("orders")),
    )


def daily_category_sales(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Daily revenue per product category, joined from the product
    dimension onto the staged lines (k matching rows give k copies)."""
    from storeledger.operators.joins import left_join_attributes

    lines = left_join_attributes(sales, dim_product, "product_id", ["category"])
    return lines.groupBy(F.col("transaction_date").alias("date"), "category").agg(
        F.sum(line_amount()).alias("total_sales"),
        F.sum("quantity").alias("total_qty"),
        F.count(F.lit(1)).alias("lines"),
    )


def daily_region_sales(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.col("transaction_date").alias("date"), "store_region").agg(
        F.sum("gross_sales").alias("total_sales"),
        F.sum("quantity").alias("total_qty"),
        F.count_distinct("store_id").alias("stores"),
    )


def sales_rollup_region_city_store(fact: DataFrame) -> DataFrame:
    """Totals per store, city, region and overall in one rollup."""
    rolled = fact.rollup("store_region", "store_city", "store_id").agg(
        F.sum("gross_sales").alias("total_sales"),
        F.sum("quantity").alias("total_qty"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
        .when(F.col("_gid") == 3, 1).otherwise(0)
    )
    return rolled.select(
        level.cast("int").alias("level"), "store_region", "store_city", "store_id",
        "total_sales", "total_qty",
    )


def sales_by_gender_city(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    from storeledger.operators.joins import left_join_attributes

    lines = left_join_attributes(
        sales, dim_customer, "customer_id", ["customer_gender", "customer_city"]
    )
    return lines.groupBy("customer_gender", "customer_city").agg(
        F.sum(line_amount()).alias("total_sales"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
    )


def product_monthly_sales(fact: DataFrame) -> DataFrame:
    """Units, sales, stores and customers per product and month. The lines are
    shuffled once, to their product and month, and counted there."""
    keys = ["product_id", "month"]
    lines = fact.select(
        "product_id", month_of(F.col("transaction_date")).alias("month"),
        "quantity", "gross_sales", "store_id", "customer_id").repartition(*keys)
    return lines.select(
        "*", first_of_value("store_id", keys).alias("_store"),
        first_of_value("customer_id", keys).alias("_customer"),
    ).groupBy(*keys).agg(
        F.sum("quantity").alias("units"),
        F.sum("gross_sales").alias("sales"),
        F.count_if("_store").alias("stores"),
        F.count_if("_customer").alias("customers"),
    )


def unit_price_vs_list_price(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Average realized unit price per product against each list price."""
    sold = (
        sales.where((F.col("quantity") > 0) & F.col("total_price").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("amount"))
    )
    prices = (
        dim_product.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
        .select("product_id", F.col("price").alias("list_price"))
        .distinct()
    )
    joined = prices.join(sold, "product_id")
    avg = F.col("amount").cast("double") / F.col("units")
    return joined.select(
        "product_id", "list_price", "units", "amount",
        avg.alias("avg_unit_price"),
        F.when(F.col("list_price") != 0,
               F.lit(1.0) - avg / F.col("list_price").cast("double")).alias("discount"),
    )


def price_outlier_lines(sales: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Priced lines with a unit price above ``high`` x or below ``low`` x the
    product's median unit price (the value at position ceil(n/2)).

    The median is exact: prices are collapsed to distinct values per
    product and positioned with range-partitioned prefix counts, so even a
    product on a third of all lines is never held by one task."""
    from storeledger.operators.ranking import distinct_value_positions

    priced = sales.where(
        F.col("product_id").isNotNull() & (F.col("quantity") > 0)
        & F.col("unit_price").isNotNull()
    )
    positions = distinct_value_positions(priced, "unit_price", ["product_id"])
    sizes = positions.groupBy("product_id").agg(F.sum("_count").alias("_n"))
    target = F.ceil(F.col("_n") / 2)
    medians = positions.join(sizes, "product_id").where(
        (F.col("_below") < target) & (F.col("_below") + F.col("_count") >= target)
    ).select("product_id", F.col("unit_price").alias("median_unit_price"))
    joined = priced.join(medians, "product_id")
    return joined.where(
        (F.col("unit_price") > F.col("median_unit_price") * F.lit(Decimal(str(high))))
        | (F.col("unit_price") < F.col("median_unit_price") * F.lit(Decimal(str(low))))
    ).select("transaction_id", "product_id", "store_id", "transaction_date",
             "unit_price", "median_unit_price")


# ------------------------------------------------------------- deliveries
def late_arrival_report(sales: DataFrame) -> DataFrame:
    """Lines, files and transactions per day of lag between the sale date
    and its file's delivery day."""
    dated = sales.where(F.col("transaction_date").isNotNull()).withColumn(
        "lag_days", F.datediff(delivery_day(), F.col("transaction_date"))
    )
    return dated.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct("transaction_id").alias("transactions"),
    )


SALES_VALUE_COLUMNS = ["transaction_id", "transaction_date", "customer_id", "product_id",
                       "store_id", "quantity", "total_price"]


def duplicate_delivery_report(sales: DataFrame) -> DataFrame:
    """Loaded lines delivered unchanged in two or more files, with the
    first and last delivering file. Equal lines are brought together once; the
    files are counted where they lie."""
    keyed = sales.select(*SALES_VALUE_COLUMNS, "file_name").repartition(*SALES_VALUE_COLUMNS).withColumn("_delivery", F.struct(delivery_day().alias("d"),
                                                   F.col("file_name").alias("f")))
    groups = keyed.groupBy(*SALES_VALUE_COLUMNS).agg(
        F.count_distinct("file_name").alias("files"),
        F.min("_delivery").alias("_first"),
        F.max("_delivery").alias("_last"),
    )
    return groups.where(F.col("files") >= 2).select(
        *SALES_VALUE_COLUMNS, "files",
        F.col("_first.f").alias("first_file"), F.col("_last.f").alias("last_file"),
    )


def repeated_sales_lines(total_layout: DataFrame, unit_layout: DataFrame) -> DataFrame:
    """Delivered text rows occurring more than once within one file."""
    cols = ["file_name", "transaction_id", "transaction_date", "customer_id",
            "product_id", "store_id", "quantity"]
    text = total_layout.select(*cols, F.col("total_price").alias("price_text")).unionByName(
        unit_layout.select(*cols, F.col("unit_price").alias("price_text"))
    )
    return (
        text.groupBy(*cols, "price_text")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def raw_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: rows, NULL cells, blank cells, null-token
    cells, distinct values and the longest value in code points."""
    from storeledger.functions.text import NULL_TOKENS

    tokens = [t for t in NULL_TOKENS if t]
    parts = []
    for name, df in tables.items():
        cells = df.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                for c in df.columns
            ])).alias("_cell")
        ).select(F.lit(name).alias("table_name"), "_cell.column_name", "_cell.v")
        parts.append(cells)
    found = reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("null_cells"),
        F.count_if(F.col("v") == "").alias("blank_cells"),
        F.count_if(F.col("v").isin(tokens)).alias("token_cells"),
        F.count_distinct("v").alias("distinct_values"),
        F.max(F.char_length("v")).cast("int").alias("max_length"),
    )
    # A table without rows still lists its columns.
    columns = found.sparkSession.createDataFrame(
        [(name, c) for name, df in tables.items() for c in df.columns],
        "table_name string, column_name string",
    )
    counts = ["rows", "null_cells", "blank_cells", "token_cells", "distinct_values"]
    return columns.join(found, ["table_name", "column_name"], "left").fillna(0, counts)


def merge_sales_restatements(sales: DataFrame) -> DataFrame:
    """Keep, for each (transaction_id, product_id), only the rows of its
    latest delivered file (by delivery day, then file name); rows with a
    NULL key are kept as they are."""
    keyed = sales.where(F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull())
    stamp = F.struct(delivery_day().alias("d"), F.col("file_name").alias("f"))
    latest = keyed.groupBy("transaction_id", "product_id").agg(F.max(stamp).alias("_latest"))
    # Rows with a NULL key find no match and are kept as they are.
    joined = sales.join(latest, ["transaction_id", "product_id"], "left")
    return joined.where(
        F.col("_latest").isNull() | (F.col("file_name") == F.col("_latest.f"))
    ).select(*sales.columns)


def store_basket_stats(sales: DataFrame) -> DataFrame:
    """Per store and sale month: baskets (transactions), lines, total basket
    value, the average value of valued baskets and the average lines per
    basket. Baskets are aggregated first, so a store's month is summarised
    from one row per basket."""
    per_basket = (
        sales.where(F.col("store_id").isNotNull() & F.col("transaction_id").isNotNull())
        .groupBy("store_id", month_of(F.col("transaction_date")).alias("month"),
                 "transaction_id")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum(line_amount()).alias("_value"))
    )
    per = per_basket.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("_lines").alias("lines"),
        F.sum("_value").cast("decimal(28,2)").alias("total_value"),
        F.count("_value").alias("_valued"),
    )
    return per.select(
        "store_id", "month", "baskets", "lines", "total_value",
        F.when(F.col("_valued") > 0, F.col("total_value") / F.col("_valued"))
        .alias("avg_basket_value"),
        (F.col("lines") / F.col("baskets")).cast("double").alias("avg_lines"),
    )


def store_basket_mix(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per store, sale month and product category: the baskets holding the
    category and the basket items in it, each with its share of the store's
    month. Repeated lines and repeated catalogue rows count once."""
    place = ["store_id", "month"]
    items = sales.where(
        F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull()
    ).select(*place[:1], month_of(F.col("transaction_date")).alias("month"),
             "transaction_id", "product_id").distinct()
    categories = products.where(F.col("product_id").isNotNull()).select(
        "product_id", "category").distinct()
    mix = (
        items.join(broadcast_if_small(categories), "product_id", "left")
        .groupBy(*place, "transaction_id", "category").agg(F.count(F.lit(1)).alias("_items"))
        .groupBy(*place, "category")
        .agg(F.count(F.lit(1)).alias("baskets"), F.sum("_items").alias("items"))
    )
    totals = (
        items.select(*place, "transaction_id").distinct().groupBy(*place)
        .agg(F.count(F.lit(1)).alias("_baskets"))
        .select(F.col("store_id").alias("_store"), F.col("month").alias("_month"), "_baskets")
    )
    # A store's month has at most one row per category.
    of_month = F.sum("items").over(Window.partitionBy(*place))
    return mix.withColumn("_all_items", of_month).join(
        totals, F.col("store_id").eqNullSafe(F.col("_store"))
        & F.col("month").eqNullSafe(F.col("_month"))
    ).select(
        *place, "category", "baskets",
        (F.col("baskets") / F.col("_baskets")).alias("basket_share"),
        "items", (F.col("items") / F.col("_all_items")).alias("item_share"),
    )


def customer_channel_shift(sales: DataFrame, online_store: str) -> DataFrame:
    """Customers per month by their channel (online, physical or both) and
    the channel of their latest earlier month with purchases."""
    online = F.col("store_id") == online_store
    channel = F.when(F.bool_and(online), "online").when(F.bool_or(online), "both").otherwise(
        "physical")
    months = (
        sales.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
                    & F.col("store_id").isNotNull())
        .groupBy("customer_id", month_of(F.col("transaction_date")).alias("month"))
        .agg(channel.alias("to_channel"))
    )
    before = F.lag("to_channel").over(Window.partitionBy("customer_id").orderBy("month"))
    return (
        months.withColumn("from_channel", before).where(F.col("from_channel").isNotNull())
        .groupBy("month", "from_channel", "to_channel")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def product_abc_classes(fact: DataFrame, a_limit: Decimal, b_limit: Decimal) -> DataFrame:
    """Products classed by the share of all positive sales that better
    selling products hold: A below ``a_limit``, B below ``b_limit``, else C.
    Limits are compared in decimals, before the share is rounded."""
    per_product = (
        fact.where(F.col("product_id").isNotNull()).groupBy("product_id")
        .agg(F.sum("gross_sales").cast("decimal(28,2)").alias("sales"))
    )
    places = distinct_value_positions(
        per_product.where(F.col("sales") > 0).withColumn("_weight", F.col("sales")),
        "sales", weight="_weight")
    total = places.agg(F.sum("_count").alias("_total"))
    above = attach_totals(places, total).select(
        F.col("sales").alias("_sales"), F.col("_total").cast("decimal(30,2)").alias("_total"),
        (F.col("_total") - F.col("_below") - F.col("_count")).cast("decimal(30,2)")
        .alias("_above"),
    )
    below_limit = [F.col("_above") < F.col("_total") * F.lit(x) for x in (a_limit, b_limit)]
    return per_product.join(above, F.col("sales") == F.col("_sales"), "left").select(
        "product_id", "sales",
        F.coalesce(F.col("_above").cast("double") / F.col("_total").cast("double"), F.lit(1.0))
        .alias("share_above"),
        F.when(below_limit[0], "A").when(below_limit[1], "B").otherwise("C").alias("abc_class"),
    )


def match_returns_to_purchases(sales: DataFrame) -> DataFrame:
    """Every returned line with the customer's purchases of that product up
    to the day of the return: the latest purchase, the units bought, the units
    returned so far and whether purchases cover them.

    Lines are summed per customer, product and day before the running totals,
    so a window holds one row per day."""
    keys = ["customer_id", "product_id", "transaction_date"]
    units = F.col("quantity").cast("bigint")
    days = sales.where(F.col("quantity") != 0).dropna(subset=keys).groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(units > 0, units)), F.lit(0)).alias("_bought"),
        F.coalesce(F.sum(F.when(units < 0, -units)), F.lit(0)).alias("_returned"),
    )
    so_far = Window.partitionBy(*keys[:2]).orderBy(keys[2]).rowsBetween(
        Window.unboundedPreceding, 0)
    bought_on = F.when(F.col("_bought") > 0, F.col("transaction_date"))
    running = days.select(
        *keys, "_returned",
        F.max(bought_on).over(so_far).alias("purchase_date"),
        F.sum("_bought").over(so_far).alias("bought_units"),
        F.sum("_returned").over(so_far).alias("returned_units"),
    ).where(F.col("_returned") > 0)
    return sales.where(F.col("quantity") < 0).join(running, keys, "left").select(
        "transaction_id", "customer_id", "product_id", "store_id", "transaction_date",
        "quantity", "purchase_date",
        F.datediff("transaction_date", "purchase_date").alias("days_held"),
        "bought_units", "returned_units",
        (F.col("returned_units") <= F.col("bought_units")).alias("covered"),
    )
