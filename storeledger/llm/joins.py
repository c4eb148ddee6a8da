"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_frequent(rows: DataFrame, table: DataFrame, on: list[str], frequent: Column) -> DataFrame:
    """Inner join of ``rows`` to ``table``, which has each key once.

    Rows whose key is ``frequent`` meet a broadcast of those few keys, all
    others are shuffled. The condition must bound the number of frequent keys,
    as a least share of a total does."""
    few, many = table.where(frequent), table.where(~frequent)
    rest = rows.join(F.broadcast(few.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(few), on).unionByName(rest.join(many, on))
