"""Item pairs within baskets, split so no task holds a whole large basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 512


def basket_pairs(items: DataFrame, basket: str, item: str,
                 chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Unordered item pairs ``(item_a < item_b)`` of every basket.

    ``items`` holds distinct ``(basket, item)`` rows. A basket with s items
    yields s(s-1)/2 pairs; a basket larger than ``chunk`` is salted: its
    left-hand items are spread over ceil(s / chunk) sub-keys and its
    right-hand items replicated to each, so every task builds at most about
    chunk x s pairs while the pairs themselves stay exact."""
    sizes = items.groupBy(basket).agg(F.count(F.lit(1)).alias("_size"))
    salted = items.join(sizes, basket).withColumn(
        "_salts", F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(chunk))).cast("int")
    )
    left = salted.select(
        F.col(basket).alias("_basket"),
        F.pmod(F.xxhash64(item), F.col("_salts")).alias("_salt"),
        F.col(item).alias("item_a"),
    )
    right = salted.select(
        F.col(basket).alias("_basket"),
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"),
        F.col(item).alias("item_b"),
    )
    return (
        left.join(right, ["_basket", "_salt"])
        .where(F.col("item_a") < F.col("item_b"))
        .select(F.col("_basket").alias(basket), "item_a", "item_b")
    )
