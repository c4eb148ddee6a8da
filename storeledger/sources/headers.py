"""Header rules applied to a feed's columns before any row is typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HeaderError(ValueError):
    """A delivered header breaks its feed's rules; nothing is written."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding spaces from column names and lower-case them."""
    return df.toDF(*[name.strip().lower() for name in df.columns])


def require_columns(df: DataFrame, required, feed: str) -> None:
    """Fail, naming the missing and the found columns, if any is absent."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise HeaderError(
            f"{feed}: missing required column(s) {missing}; found {list(df.columns)}"
        )


def require_exact_columns(df: DataFrame, expected, feed: str) -> DataFrame:
    """Exact-header feeds: an extra column fails the load, an absent column
    loads as NULL, and columns come back in table order."""
    extra = [name for name in df.columns if name not in expected]
    if extra:
        raise HeaderError(
            f"{feed}: unexpected column(s) {extra}; expected {list(expected)}"
        )
    return conform_columns(df, expected)


def conform_columns(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` by name in order, NULL for those that are absent;
    any other column is dropped."""
    return df.select(
        *[
            (F.col(name) if name in df.columns else F.lit(None).cast("string")).alias(name)
            for name in columns
        ]
    )


def check_header(columns, feed: str) -> list[str]:
    """Problems with a delivered header line (empty when it is valid)."""
    from storeledger.sources import raw

    problems: list[str] = []
    names = list(columns)
    normalized = [name.strip().lower() for name in names]
    if len(set(normalized)) != len(normalized):
        problems.append("repeated column names")
    if feed == raw.CUSTOMERS or feed == raw.PRODUCTS:
        expected = raw.CUSTOMER_COLUMNS if feed == raw.CUSTOMERS else raw.PRODUCT_COLUMNS
        extra = [n for n in names if n not in expected]
        absent = [n for n in expected if n not in names]
        if extra:
            problems.append(f"unexpected columns {extra}")
        if absent:
            problems.append(f"absent columns load as NULL {absent}")
    elif feed == raw.STORES:
        absent = [n for n in raw.STORE_COLUMNS if n not in normalized]
        if absent:
            problems.append(f"missing required columns {absent}")
    elif feed in (raw.SALES_TOTAL, raw.SALES_UNIT):
        absent = [n for n in raw.SALES_KEY_COLUMNS if n not in normalized]
        if absent:
            problems.append(f"missing required columns {absent}")
        if "total_price" not in normalized and "unit_price" not in normalized:
            problems.append("neither total_price nor unit_price")
    else:
        problems.append(f"unknown feed {feed}")
    return problems
