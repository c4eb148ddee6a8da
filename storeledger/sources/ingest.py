"""Typing rules that turn delivered text rows into the typed raw tables.

Every function here is a lazy DataFrame transformation. The customer and
product feeds must carry exactly their five columns; the store and sales
feeds are matched after trimming and lower-casing header names and drop any
extra column. Cells that are NULL or a null token load as NULL; everything
else is kept exactly as written unless a column is typed.

Sales files are loaded or refused whole: a file with a non-NULL date that is
not a real calendar date, with a fractional / out-of-range numeric quantity,
or with a row of more cells than its header, is refused and reported instead
of loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import (
    bad_date,
    null_if_token,
    parse_calendar_date,
    parse_decimal,
)
from storeledger.functions.numbers import quantity_probe
from storeledger.operators.broadcast import small_side
from storeledger.sources import raw
from storeledger.sources.headers import (
    HeaderError,
    conform_columns,
    normalize_headers,
    require_columns,
    require_exact_columns,
)

PRICE_TYPE = "decimal(27,10)"
# Types of a fractional quantity: all places of most, fewer of very large ones.
# Times a price, the first keeps the price's ten places.
FRACTION_TYPES = ("decimal(28,18)", "decimal(20,6)")


def _strict_date(cell, feed: str, column: str):
    parsed = parse_calendar_date(cell)
    failure = F.raise_error(
        F.concat(F.lit(f"{feed}: invalid {column} "), cell)
    ).cast("date")
    return F.when(cell.isNotNull() & parsed.isNull(), failure).otherwise(parsed)


def type_customers(df: DataFrame, strict: bool = True) -> DataFrame:
    """Typed customer rows; any invalid non-NULL signup_date fails the load
    when the rows are computed (``strict``)."""
    df = require_exact_columns(df, raw.CUSTOMER_COLUMNS, raw.CUSTOMERS)
    text = {name: null_if_token(F.col(name)) for name in raw.CUSTOMER_COLUMNS}
    signup = (
        _strict_date(text["signup_date"], raw.CUSTOMERS, "signup_date")
        if strict
        else parse_calendar_date(text["signup_date"])
    )
    return df.select(
        text["customer_id"].alias("customer_id"),
        text["customer_name"].alias("customer_name"),
        text["gender"].alias("gender"),
        text["city"].alias("city"),
        signup.alias("signup_date"),
    )


def bad_customer_dates(df: DataFrame) -> DataFrame:
    """Customer rows whose signup_date breaks the date rule."""
    df = require_exact_columns(df, raw.CUSTOMER_COLUMNS, raw.CUSTOMERS)
    return df.where(bad_date(null_if_token(F.col("signup_date"))))


def type_products(df: DataFrame) -> DataFrame:
    """Typed product rows; invalid prices load as NULL and never fail."""
    df = require_exact_columns(df, raw.PRODUCT_COLUMNS, raw.PRODUCTS)
    text = {name: null_if_token(F.col(name)) for name in raw.PRODUCT_COLUMNS}
    return df.select(
        text["product_id"].alias("product_id"),
        text["product_name"].alias("product_name"),
        text["category"].alias("category"),
        text["sub_category"].alias("sub_category"),
        parse_decimal(text["price"], PRICE_TYPE).alias("price"),
    )


def type_stores(df: DataFrame) -> DataFrame:
    """Typed store rows: four required columns, extras (such as the
    manager) dropped, values untrimmed."""
    df = normalize_headers(df)
    require_columns(df, raw.STORE_COLUMNS, raw.STORES)
    df = conform_columns(df, raw.STORE_COLUMNS)
    return df.select(*[null_if_token(F.col(n)).alias(n) for n in raw.STORE_COLUMNS])


def sales_lines(df: DataFrame, feed: str = "sales") -> DataFrame:
    """Type one sales feed's rows and flag the values that refuse a file.

    The price layout is chosen per feed from its columns: ``total_price``
    wins when present, otherwise the amount is quantity times
    ``unit_price``. Returns the typed sales columns plus ``bad_date``,
    ``bad_quantity`` and ``misaligned`` flags; the last comes from reading the
    delivered file and is false for rows that never were in one. Each cell is parsed once: a first projection
    holds the parsed values, the second derives flags and types from them
    (Spark keeps non-trivial expressions that are used twice in their own
    projection rather than inlining them)."""
    df = normalize_headers(df)
    require_columns(df, raw.SALES_KEY_COLUMNS + ("file_name",), feed)
    if "total_price" in df.columns:
        price_cell = null_if_token(F.col("total_price"))
        layout = "total"
    elif "unit_price" in df.columns:
        price_cell = null_if_token(F.col("unit_price"))
        layout = "unit"
    else:
        raise HeaderError(
            f"{feed}: needs total_price or unit_price; found {list(df.columns)}"
        )
    # Layer 1: null tokens to NULL, once per cell.
    cleaned = df.select(
        *[null_if_token(F.col(c)).alias(c) for c in raw.SALES_KEY_COLUMNS],
        price_cell.alias("_price_text"),
        F.col("file_name"),
        (F.col("misaligned") if "misaligned" in df.columns else F.lit(False)).alias("misaligned"),
    )
    # Layer 2: parse each cleaned cell once.
    parsed = cleaned.select(
        "transaction_id",
        F.col("transaction_date").alias("_date_cell"),
        parse_calendar_date(F.col("transaction_date")).alias("transaction_date"),
        "customer_id",
        "product_id",
        "store_id",
        quantity_probe(F.col("quantity")).alias("_qty"),
        F.col("quantity").alias("_qty_cell"),
        parse_decimal(F.col("_price_text"), PRICE_TYPE).alias("_price"),
        "file_name",
        "misaligned",
    )
    quantity = F.col("_qty.value")
    if layout == "total":
        total = F.col("_price")
    else:
        # Only refused files hold such a quantity; their amounts are still reported.
        amounts = [(parse_decimal(F.col("_qty_cell"), kind) * F.col("_price")).try_cast(PRICE_TYPE)
                   for kind in FRACTION_TYPES]
        total = F.when(F.col("_qty.bad"), F.coalesce(*amounts)).otherwise(
            (quantity * F.col("_price")).try_cast(PRICE_TYPE))
    return parsed.select(
        "transaction_id",
        "transaction_date",
        "customer_id",
        "product_id",
        "store_id",
        quantity.alias("quantity"),
        total.alias("total_price"),
        "file_name",
        bad_date(F.col("_date_cell"), F.col("transaction_date")).alias("bad_date"),
        F.col("_qty.bad").alias("bad_quantity"),
        "misaligned",
    )


def all_sales_lines(total_layout: DataFrame, unit_layout: DataFrame) -> DataFrame:
    """Typed and flagged lines of both sales layouts."""
    return sales_lines(total_layout, raw.SALES_TOTAL).unionByName(
        sales_lines(unit_layout, raw.SALES_UNIT)
    )


def sales_file_status(lines: DataFrame) -> DataFrame:
    """One row per delivered file: rows, offending rows and whether it is
    refused. Aggregated map-side, so a huge file costs no single task."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("bad_date")).alias("bad_date_rows"),
        F.count_if(F.col("bad_quantity")).alias("fractional_quantity_rows"),
        F.count_if(F.col("misaligned")).alias("misaligned_rows"),
    ).withColumn(
        "refused",
        (F.col("bad_date_rows") > 0) | (F.col("fractional_quantity_rows") > 0)
        | (F.col("misaligned_rows") > 0),
    )


def refused_files(lines: DataFrame) -> DataFrame:
    """Refused files with their offending-row counts."""
    return (
        sales_file_status(lines)
        .where("refused")
        .select("file_name", "rows", "bad_date_rows", "fractional_quantity_rows")
    )


def split_sales(lines: DataFrame, refused: DataFrame | None = None):
    """(accepted, quarantined) rows of typed lines.

    The refused-file list has one row per file, far fewer than lines; it is
    stored once, and broadcast when its checked size allows, so the lines
    are never shuffled for this step. Pass an already stored ``refused``
    report to reuse it."""
    if refused is None:
        names = small_side(refused_files(lines).select("file_name"),
                           what="refused sales files")
    else:
        names = small_side(refused.select("file_name"), what="refused sales files",
                           materialize=False)
    accepted = lines.join(names, "file_name", "left_anti")
    quarantined = lines.join(names, "file_name", "left_semi")
    return accepted, quarantined


TYPED_SALES_COLUMNS = [f.name for f in raw.SALES_TYPED.fields]


def first_accepted_sales(total_layout: DataFrame, unit_layout: DataFrame, rows: int = 1000) -> DataFrame:
    """Typed rows of the first files found that are accepted; none if all are
    refused. Files are tried in groups, of those that the next ``rows`` lines
    belong to, and each group looks at four times as many lines as the one
    before. So one group is mostly enough, whatever the size of the sales."""
    feeds, tried = (total_layout, unit_layout), []
    while True:
        untried = [df.select("file_name").where(~F.col("file_name").isin(tried)).limit(rows) for df in feeds]
        names = [r.file_name for r in untried[0].unionByName(untried[1]).distinct().collect()]
        group = type_sales(*[df.where(F.col("file_name").isin(names)) for df in feeds])
        if not names or group.head(1):
            return group
        tried, rows = tried + names, 4 * rows


def type_sales(total_layout: DataFrame, unit_layout: DataFrame) -> DataFrame:
    """The typed raw sales table: rows of accepted files of both layouts.

    Accepting a file needs its dates and quantities first: one pass reads
    just those columns and keeps the names of refused files. The rows
    themselves stay a lazy scan, so a job reads and types only the columns
    it uses."""
    accepted, _ = split_sales(all_sales_lines(total_layout, unit_layout))
    return accepted.select(*TYPED_SALES_COLUMNS)
