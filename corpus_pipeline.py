"""Training corpus pipeline: from raw documents to a weighted mixture.

Toxic documents go, then lines that repeat, near copies and documents that
hold benchmark text. What is left is mixed to target weights. Every stage
takes ``(spark, docs, source_dir)`` and works on all that the one before kept;
``source_dir`` holds the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.decontaminate import without_benchmark
from storeledger.llm.lines import without_repeated_lines
from storeledger.llm.mixing import mix_corpus
from storeledger.llm.simhash import near_duplicates
from storeledger.llm.tables import Workspace, read
from storeledger.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifiers accept."""
    return without_toxic(docs, read(spark, source_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones. A document that has
    lost all its text that way is a copy and goes."""
    found = without_repeated_lines(docs)
    left = (F.col("n_removed") == 0) | (F.trim(F.translate("text", "\n\t\r", "   ")) != "")
    return found.where(left).drop("n_removed").withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.

    Documents without an id take part and stay where no copy has one. Of rows
    that repeat both id and text, one stays."""
    key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.sha2("text", 256).alias("text"))
    keyed = docs.withColumn("row_key", key)
    found = near_duplicates(keyed, "row_key").where("row_key = component_id").groupBy("row_key").count()
    found = Workspace(spark, "near-copies").store(found, "first")
    kept = keyed.join(found.select("row_key"), "row_key", "left_semi")
    if found.where("count > 1").head(1):
        kept = kept.dropDuplicates(["row_key"])
    return kept.select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no noteworthy share of benchmark text."""
    return without_benchmark(docs, read(spark, source_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents drawn to the target weights, with the epochs that take each."""
    return mix_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``, each stored and reread."""
    docs, space = read(spark, source_dir, "documents"), Workspace(spark, "corpus")
    for i, (name, stage) in enumerate(STAGES[:-1]):
        docs = space.store(stage(spark, docs, source_dir), f"{i}-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, source_dir)
