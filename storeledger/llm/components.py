"""Connected components of a graph of links, on Spark throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.tables import Workspace


def components(links: DataFrame, space: Workspace) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    The component is named by its smallest node. Each round hooks the
    neighbours of every node to the smallest of them, first the larger ones,
    then the smaller ones, until each component is a star around its smallest
    node. Links never grow in number, and rounds with the logarithm of a
    component's length. Every round is stored, so a lost executor costs no
    more than the round at hand."""
    links = space.store(_directed(links), "links-0")
    state, k = None, 0
    while (now := _fingerprint(links)) != state:
        state, k = now, k + 1
        links = space.store(_small_star(_large_star(links)), f"links-{k}")
        space.drop(f"links-{k - 1}")
    centers = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        centers.withColumn("component", F.col("node")))


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _fingerprint(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
