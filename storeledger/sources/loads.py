"""Loading jobs: type a feed and replace its stored raw table as a whole.

Each load writes a new committed version (see :mod:`storeledger.sources.tables`),
so a failed load - a header error, an invalid customer date surfacing
mid-write, a lost executor - keeps the previous rows, and loading the same
input twice gives the same rows, never doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions import bad_date, is_number, null_if_token, quantity_is_bad
from storeledger.functions.text import is_null_token
from storeledger.session import work_dir
from storeledger.sources import ingest, raw, tables
from storeledger.sources.headers import normalize_headers


def load_table(df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` as the new version of the table at ``root`` and
    return the stored rows."""
    path = tables.publish(df, root)
    return df.sparkSession.read.parquet(path)


def load_customers(raw_df: DataFrame, root: str) -> DataFrame:
    return load_table(ingest.type_customers(raw_df), root)


def load_products(raw_df: DataFrame, root: str) -> DataFrame:
    return load_table(ingest.type_products(raw_df), root)


def load_stores(raw_df: DataFrame, root: str) -> DataFrame:
    return load_table(ingest.type_stores(raw_df), root)


def raw_sales_text(total_layout: DataFrame, unit_layout: DataFrame) -> DataFrame:
    """Both sales layouts as delivered text, one table with both price
    columns (the one a layout lacks is NULL)."""
    return total_layout.unionByName(unit_layout, allowMissingColumns=True)


def load_sales(total_layout: DataFrame, unit_layout: DataFrame, root: str,
               quarantine_root: str) -> tuple[DataFrame, DataFrame]:
    """Load accepted sales files into the table at ``root`` and write the
    delivered rows of refused files to ``quarantine_root``.

    Returns ``(stored rows, refused-file report)``."""
    work_dir(total_layout.sparkSession)
    lines = ingest.all_sales_lines(total_layout, unit_layout)
    report = ingest.refused_files(lines).checkpoint(eager=True)
    accepted, _ = ingest.split_sales(lines, report)
    stored = load_table(accepted.select(*ingest.TYPED_SALES_COLUMNS), root)
    names = ingest.small_side(report.select("file_name"), what="refused sales files",
                              materialize=False)
    quarantined = raw_sales_text(total_layout, unit_layout).join(
        names, "file_name", "left_semi"
    )
    tables.publish(quarantined, quarantine_root)
    return stored, report


def faulty_row(text: DataFrame) -> Column:
    """Whether a delivered sales row is one of those that refuse its file."""
    misaligned = F.coalesce("misaligned", F.lit(False)) if "misaligned" in text.columns else F.lit(False)
    return (bad_date(null_if_token(F.col("transaction_date")))
            | quantity_is_bad(null_if_token(F.col("quantity"))) | misaligned)


DATA_COLUMNS = raw.SALES_KEY_COLUMNS


def sales_load_audit(total_layout: DataFrame, unit_layout: DataFrame) -> DataFrame:
    """Per delivered sales file: status, rows, null-token cells and junk
    quantities and prices.

    One scan and one map-side-combined aggregation; the refusal flags use
    the same rules as the loader, so the loaded files' rows add up to the
    typed sales table."""
    text = raw_sales_text(normalize_headers(total_layout), normalize_headers(unit_layout))
    is_total = F.col("total_price").isNotNull() | F.col("unit_price").isNull()
    price = F.when(is_total, F.col("total_price")).otherwise(F.col("unit_price"))
    token_cells = sum(
        F.when(is_null_token(F.col(c)), 1).otherwise(0) for c in DATA_COLUMNS
    ) + F.when(is_null_token(price), 1).otherwise(0)
    junk_quantity = ~is_null_token(F.col("quantity")) & ~is_number(F.col("quantity"))
    junk_price = ~is_null_token(price) & ~is_number(price)
    counts = text.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(token_cells).cast("bigint").alias("null_token_cells"),
        F.count_if(junk_quantity).alias("junk_quantity"),
        F.count_if(junk_price).alias("junk_price"),
        F.count_if(faulty_row(text)).alias("offending"),
    )
    return counts.select(
        "file_name",
        F.when(F.col("offending") > 0, "refused").otherwise("loaded").alias("status"),
        "rows", "null_token_cells", "junk_quantity", "junk_price",
    )


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` with one left of each non-NULL key, the smallest by
    its other columns; rows without a key all stay."""
    others = [c for c in df.columns if c != key]
    kept = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*others)).alias("kept"))
    return kept.select(key, "kept.*").select(*df.columns).unionByName(df.where(F.col(key).isNull()))


def load_dimensions(spark, source_dir: str, raw_root: str) -> dict[str, DataFrame]:
    """Load customers, products and stores from the landed text tables of
    ``source_dir`` into typed tables under ``raw_root``."""
    loaders = {raw.CUSTOMERS: load_customers, raw.PRODUCTS: load_products,
               raw.STORES: load_stores}
    return {name: load(raw.read_raw(spark, source_dir, name), f"{raw_root}/{name}")
            for name, load in loaders.items()}


def load_all(spark, source_dir: str, raw_root: str) -> dict[str, DataFrame]:
    """Load all feeds from the landed text tables of ``source_dir`` into
    typed tables under ``raw_root`` (sales quarantine beside them); returns
    the stored tables. Feeds are loaded one after another; each replaces its
    table atomically, so a failure keeps that table's previous rows."""
    stored = load_dimensions(spark, source_dir, raw_root)
    stored[raw.SALES_TOTAL], _ = load_sales(
        raw.read_raw(spark, source_dir, raw.SALES_TOTAL),
        raw.read_raw(spark, source_dir, raw.SALES_UNIT),
        f"{raw_root}/{raw.SALES_TOTAL}", f"{raw_root}/quarantine")
    return stored


TYPED_TABLES = {
    raw.CUSTOMERS: raw.CUSTOMERS_TYPED,
    raw.PRODUCTS: raw.PRODUCTS_TYPED,
    raw.STORES: raw.STORES_TYPED,
    raw.SALES_TOTAL: raw.SALES_TYPED,
}


def create_raw_tables(spark, raw_root: str) -> dict[str, bool]:
    """Create each typed raw table that has no committed version yet, empty;
    returns which ones were created. Existing tables keep their rows."""
    created = {}
    for name, schema in TYPED_TABLES.items():
        root = f"{raw_root}/{name}"
        created[name] = tables.current_version(spark, root) is None
        if created[name]:
            tables.publish(spark.createDataFrame([], schema), root)
    return created
