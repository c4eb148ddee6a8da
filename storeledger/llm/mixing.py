"""Mixing sources to target weights, by budgets handed down a tree.

Documents form a tree of domains, languages and sources. A token budget is
handed down from the top: every node splits what it got among its children by
their weights. A child that holds too little gets what it can give, and its
siblings share the rest; only what a whole branch can't give goes to the
branches beside it. Each source then fills its budget from seeded epochs: its
documents in an order drawn anew for every epoch, up to the budget's last
token. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.joins import join_frequent
from storeledger.llm.tables import Workspace, read

#: Slices of a source's shuffled order; only the one where the budget ends is sorted by document.
SLICES = 65_536
#: Target weights of the corpus. What isn't named has weight 1.
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}
DOMAIN_WEIGHTS = {"long": 2.0, "short": 1.0}
LONG_CHARS = 3000
#: Leaves with more than this part of all tokens are few enough to broadcast.
LARGE_LEAVES = 10_000


def _weight(column: str, weights: dict[str, float]) -> Column:
    named = [F.when(F.col(column) == name, F.lit(float(w))) for name, w in weights.items()]
    return F.coalesce(*named, F.lit(1.0))


def _split(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``.

    Children are taken in order of how soon they are full. One is full if,
    with all before it full, its share of the rest exceeds its capacity."""
    order = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(*parents)
    rest = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    weight = F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = nodes.withColumn("per_weight", rest / weight)
    full = F.col("capacity") <= F.col("per_weight") * F.col("weight")
    level = F.max(F.when(~full, F.col("per_weight"))).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.withColumn("level", level).withColumn(
        "budget", F.when(full, F.col("capacity")).otherwise(F.col("level") * F.col("weight"))).drop("level", "per_weight")


def budgets(leaves: DataFrame, tree: list[str], weights: dict[str, dict[str, float]], total: float | None, epochs: int) -> DataFrame:
    """``(*tree, tokens, budget)`` of each leaf from ``leaves(*tree, tokens)``."""
    leaves = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(epochs)))
    given = leaves.agg(F.sum("tokens").cast("double").alias("budget")) if total is None else leaves.sparkSession.range(1).select(F.lit(float(total)).alias("budget"))
    for depth, column in enumerate(tree, 1):
        parents = tree[:depth - 1]
        nodes = leaves.groupBy(*tree[:depth]).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(column, weights.get(column, {})))
        nodes = nodes.join(given, parents) if parents else nodes.join(F.broadcast(given))
        given = _split(nodes.withColumn("node", F.col(column)), parents or [F.lit(0)]).select(*tree[:depth], "budget")
    return leaves.select(*tree, "tokens").join(given, tree)


def mix(documents: DataFrame, tree: dict[str, Column], weights: dict[str, dict[str, float]], total: float | None = None,
        epochs: int = 4, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` chosen for the mixture, with ``copies``, how many epochs
    take each.

    ``tree`` names the levels from the top, ``weights`` the weights of their
    values; 1 is the weight of all others. ``total`` is the number of tokens
    to draw, by default as many as there are; a source gives each document at
    most ``epochs`` times, so the whole may fall short. The document that
    reaches the budget is the last one taken. Tokens are words. Null levels
    form a group of their own. Empty and null texts have no tokens and are
    left out. Repeated rows and rows without an id are drawn like others. A
    column named ``copies`` in the input is replaced."""
    if any(w <= 0 for level in weights.values() for w in level.values()):
        raise ValueError("weights must be positive")
    space, levels = Workspace(documents.sparkSession, "mixing"), [f"level_{i}" for i in range(len(tree))]
    branches = [F.coalesce(c.cast("string"), F.lit("\0")).alias(n) for c, n in zip(tree.values(), levels)]
    marked = documents.select(
        F.struct(*[c for c in documents.columns if c != "copies"]).alias("document"), F.coalesce(text_col, F.lit("")).alias("text"),
        F.col(id_col).cast("string").alias("id"), *branches).withColumn("row", F.xxhash64("id", "text", *levels))
    # Rows that repeat are drawn together, with the tokens of all.
    tokens = F.regexp_count("text", F.lit(r"\S+")).cast("long")
    rows = marked.select("row", *levels, tokens.alias("tokens")).where("tokens > 0")
    rows = space.store(rows.groupBy("row", *levels).agg(F.sum("tokens").alias("tokens")), "tokens")
    leaves = rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    plan = budgets(leaves, levels, {n: weights.get(name, {}) for n, name in zip(levels, tree)}, total, epochs)
    whole = F.floor(F.col("budget") / F.col("tokens"))
    plan = space.store(plan.select(*levels, whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest"), F.col("tokens").alias("held")), "plan")
    share = (plan.agg(F.sum("held")).head()[0] or 0) / LARGE_LEAVES
    placed = join_frequent(rows, plan, levels, F.col("held") > share).withColumn("place", F.xxhash64(F.lit(seed), "whole", "row"))
    placed = placed.withColumn("slice", F.pmod(F.shiftrightunsigned("place", 40), F.lit(SLICES)))
    slices = placed.groupBy(*levels, "slice").agg(F.sum("tokens").alias("in_slice"), F.first("rest").alias("budget"))
    before = F.sum("in_slice").over(Window.partitionBy(*levels).orderBy("slice")) - F.col("in_slice")
    slices = slices.withColumn("before", before).where("before < budget").withColumn("ends", F.col("before") + F.col("in_slice") > F.col("budget"))
    taken = placed.join(slices.select(*levels, "slice", "before", "ends"), [*levels, "slice"], "left")
    at = F.sum("tokens").over(Window.partitionBy(*levels, "slice").orderBy("place", "row")) - F.col("tokens") + F.col("before")
    last = taken.where("ends").withColumn("more", (at < F.col("rest")).cast("int"))
    others = taken.where(~F.coalesce("ends", F.lit(False))).withColumn("more", F.col("before").isNotNull().cast("int"))
    copies = (F.col("whole") + F.col("more")).cast("int").alias("copies")
    chosen = space.store(last.unionByName(others).select("row", copies).where("copies > 0"), "chosen")
    return marked.select("row", "document").join(chosen, "row").select("document.*", "copies")


def corpus_tree() -> dict[str, Column]:
    """Domain (long or short form), language and source of the corpus."""
    return {"domain": F.when(F.length("text") >= LONG_CHARS, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


def mix_corpus(documents: DataFrame) -> DataFrame:
    """The corpus mixed to its target weights of domains and languages."""
    return mix(documents, corpus_tree(), {"domain": DOMAIN_WEIGHTS, "lang": LANGUAGE_WEIGHTS})


def corpus_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents of ``source_dir`` drawn for training, with their epochs."""
    return mix_corpus(read(spark, source_dir, "documents"))
