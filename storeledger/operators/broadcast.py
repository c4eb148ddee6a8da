"""Size-checked broadcasts.

A side is broadcast only after its rows and its bytes are checked against
bounds; beyond them the join falls back to Spark's shuffle join (with AQE
skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.session import work_dir

DEFAULT_MAX_ROWS = 1_000_000
MAX_BYTES = 64 * 1024 * 1024


def fits(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, max_bytes: int = MAX_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` of cell
    text (plus eight bytes a cell)."""
    text = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    width = sum(text, F.lit(8 * len(text))).cast("bigint")
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(width).alias("bytes")).first()
    return found["rows"] <= max_rows and (found["bytes"] or 0) <= max_bytes


def small_side(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, what: str = "side",
               materialize: bool = True) -> DataFrame:
    """``df`` with a broadcast hint when it is small enough. It is stored in
    the checkpoint folder first, so the check and the join read the same
    rows; pass ``materialize=False`` for a side that is stored already."""
    if materialize:
        work_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    return F.broadcast(df) if fits(df, max_rows) else df


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS,
                       counted: DataFrame | None = None) -> DataFrame:
    """``df`` with a broadcast hint when ``counted`` (default ``df``) is small
    enough. Pass as ``counted`` a cheaper plan that is at least as large, for
    example the scan before a ``distinct``."""
    return F.broadcast(df) if fits(df if counted is None else counted, max_rows) else df
