"""Text cleaning rules shared by every loader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that the loaders read as missing values: the empty string and the
# usual spreadsheet / pandas spellings of "not available". Matching is exact:
# no trimming, and case counts.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_null_token(col: Column, tokens=NULL_TOKENS) -> Column:
    """True where the cell is NULL or exactly one of ``tokens``."""
    return col.isNull() | col.isin(list(tokens))


def null_if_token(col: Column, tokens=NULL_TOKENS) -> Column:
    """The cell as written, or NULL when it is NULL or a null token."""
    return F.when(~is_null_token(col, tokens), col)


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break
    spaces stay, and a cell of only spaces becomes the empty string."""
    return F.trim(col)
