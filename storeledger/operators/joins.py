"""Dimension joins for the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.broadcast import DEFAULT_MAX_ROWS, broadcast_if_small, fits


def left_join_attributes(fact: DataFrame, dim: DataFrame, key: str, attributes,
                         broadcast_max_rows: int | None = None) -> DataFrame:
    """Attach ``attributes`` of ``dim`` to every ``fact`` row by exact key.

    Keys are compared as written (no trimming or case folding); a NULL key
    matches nothing; a key with k dimension rows yields k copies. The
    dimension is broadcast only when its checked row count is within
    ``broadcast_max_rows``; otherwise see :func:`_join_large`."""
    limit = DEFAULT_MAX_ROWS if broadcast_max_rows is None else broadcast_max_rows
    side = dim.select(F.col(key).alias("_dim_key"), *attributes).where(
        F.col("_dim_key").isNotNull()
    )
    if limit > 0 and fits(side, limit):
        return fact.join(F.broadcast(side), fact[key] == side["_dim_key"], "left").drop("_dim_key")
    return _join_large(fact, side, key, attributes, limit)


def _join_large(fact: DataFrame, side: DataFrame, key: str, attributes, limit: int) -> DataFrame:
    """The join with a dimension too large to broadcast.

    Rows are first copied for the keys that the dimension repeats, which are
    few as a rule and then broadcast. The attributes come from a second join
    with one row per key. That one changes no row count, so Spark leaves it out
    of queries that use none of the attributes, and their rows are not shuffled
    for it; else both sides are shuffled on the key and AQE splits hot keys. A
    task's part of the dimension is hashed, so that the many rows need no sort."""
    repeats = side.groupBy("_dim_key").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    if limit > 0:
        repeats = broadcast_if_small(repeats, limit)
    copies = F.sequence(F.lit(0), F.coalesce(F.col("_copies") - 1, F.lit(0)).cast("int"))
    copied = fact.join(repeats, fact[key] == repeats["_dim_key"], "left").select(
        *fact.columns, F.explode(copies).alias("_copy"))
    # Sorted, so that every task finds a key's rows in the same order.
    rows = side.groupBy("_dim_key").agg(
        F.sort_array(F.collect_list(F.struct(*attributes))).alias("_rows")).hint("shuffle_hash")
    found = F.get(F.col("_rows"), F.col("_copy"))
    return copied.join(rows, copied[key] == rows["_dim_key"], "left").select(
        *fact.columns, *[found[name].alias(name) for name in attributes])
