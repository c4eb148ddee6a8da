"""Global ranks by a distributed radix sort on whole-number keys.

The keys' digits are taken from the last to the first. Every pass is a stable
counting sort: rows lie in blocks of their present order, each block counts
its digits, sums over these counts give every digit of every block its first
place, and each row moves there. No pass brings more rows together than a
block holds, however often a digit or a key occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.tables import Workspace

#: Places whose rows are counted together.
BLOCK = 1 << 14
DIGIT_BITS = 16


def _digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """Digits to sort by, the last first. Bits that all rows share are left
    out. The sign bit is turned, so that negative keys come first."""
    plain = {key: F.col(key).bitwiseXOR(F.lit(-1 << 63)) for key in keys}
    shared = rows.agg(*[f(plain[key]).alias(f"{name}_{key}") for key in keys for name, f in (("any", F.bit_or), ("all", F.bit_and))]).head()
    found = []
    for key in reversed(keys):
        differ = ((shared[f"any_{key}"] or 0) ^ (shared[f"all_{key}"] or 0)) & (1 << 64) - 1
        for low in range(0, differ.bit_length(), DIGIT_BITS):
            if differ >> low & (1 << DIGIT_BITS) - 1:
                found.append(F.shiftrightunsigned(plain[key], low).bitwiseAND((1 << DIGIT_BITS) - 1))
    return found


def radix_ranks(rows: DataFrame, keys: list[str], space: Workspace) -> DataFrame:
    """``rows`` with ``rank``, their place from 1 in ascending order of
    ``keys``, which are whole numbers and not null.

    Rows with equal keys take places next to each other, in any order."""
    rows = space.store(rows.withColumn("at", F.monotonically_increasing_id()), "pass-0")
    for number, digit in enumerate(_digits(rows, keys) or [F.lit(0)], 1):
        rows = space.store(_counting_pass(rows, digit), f"pass-{number}")
        space.drop(f"pass-{number - 1}")
    return rows.select("*", (F.col("at") + 1).alias("rank")).drop("at")


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """``rows`` with their places ``at`` after a stable sort by ``digit``."""
    marked = rows.withColumns({"digit": digit, "block": F.floor(F.col("at") / BLOCK)})
    counts = marked.groupBy("digit", "block").agg(F.count("*").alias("n"))
    totals = counts.groupBy("digit").agg(F.sum("n").alias("n")).toArrow().sort_by("digit")  # one row for each digit at most
    ends = np.cumsum(totals["n"].to_numpy(), dtype=np.int64)
    first = rows.sparkSession.createDataFrame(pa.table({"digit": totals["digit"], "first": ends - totals["n"].to_numpy()}))
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy("digit", "block").orderBy("at"))
    places = counts.join(F.broadcast(first), "digit").select("digit", "block", (F.col("first") + F.col("before")).alias("place"))
    return marked.withColumn("inside", inside).join(places, ["digit", "block"]).select(
        *[c for c in rows.columns if c != "at"], (F.col("place") + F.col("inside") - 1).alias("at"))
