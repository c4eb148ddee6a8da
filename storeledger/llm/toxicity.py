"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other. Each linear model sees the
document's words and the probabilities of the categories before it. For
training these are predicted by models that did not see the document, so a
later model learns how far to trust the earlier ones.

Features are words and their beginnings: endings vary with grammar, and a
beginning seen in training carries over to forms that were not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.labelled import held_out, training_sample
from storeledger.llm.tables import Workspace, read

PUNCTUATION = " .,;:!?\"'()[]{}<>*_-|"
STEMS = (4, 5, 6)


def features(text: str) -> set[str]:
    """Lower-cased words, and word beginnings marked by ``*``."""
    words = {w.strip(PUNCTUATION) for w in text.lower().split()}
    stems = {w[:n] + "*" for n in STEMS for w in words if len(w) >= n}
    return (words | stems) - {""}


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([sorted(features(t.as_py() or "")) for t in batch.column(0)], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([found, *batch.columns[1:]], names=["features", *batch.schema.names[1:]])


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 250, rate: float = 0.05, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression; the last column of ``x`` is constant."""
    w, m, v = np.zeros(x.shape[1], np.float32), 0.0, 0.0
    for step in range(1, steps + 1):
        g = x.T @ ((predict(x, w) - y) / max(1, len(y))).astype(np.float32) + penalty * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w


def predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


@dataclass
class Chain:
    """Weights by feature for each category, of earlier categories, and biases."""

    number: dict[str, int]
    words: np.ndarray
    earlier: list[np.ndarray]
    bias: np.ndarray

    def probabilities(self, text: str) -> list[float]:
        known = [self.number[f] for f in features(text) if f in self.number]
        sums, found = self.words[:, known].sum(axis=1) + self.bias, []
        for total, weights in zip(sums, self.earlier):
            found.append(float(1 / (1 + np.exp(-np.clip(total + np.dot(weights, found), -30, 30)))))
        return found


def fit_chain(x: np.ndarray, labels: np.ndarray, names: list[str], folds: int = 3) -> Chain:
    """A chain over the columns of ``labels``, in order."""
    fold, one = np.arange(len(x)) % folds, np.ones((len(x), 1), np.float32)
    outside, models = np.zeros((len(x), 0), np.float32), []
    for y in labels.T:
        inputs = np.concatenate((x, outside, one), axis=1)
        models.append(fit_linear(inputs, y))
        unseen = np.zeros((len(x), 1), np.float32)
        for f in range(folds):
            unseen[fold == f, 0] = predict(inputs[fold == f], fit_linear(inputs[fold != f], y[fold != f]))
        outside = np.concatenate((outside, unseen), axis=1)
    n = len(names)
    return Chain({f: i for i, f in enumerate(names)}, np.array([m[:n] for m in models]), [m[n:-1] for m in models], np.array([m[-1] for m in models]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, categories: dict[str, Column], max_documents: int = 12_000,
                 max_features: int = 1000) -> Chain | None:
    """A chain fitted on at most ``max_documents`` labelled documents.

    It uses the ``max_features`` features whose share differs most clearly
    between documents with and without any one category. None if there is
    nothing to learn from."""
    sample = training_sample(documents, labels, categories, max_documents).select("text", "key", *categories)
    sample = Workspace(documents.sparkSession, "toxicity").store(sample, "sample")
    types = ", ".join(f"{c} double" for c in categories)
    rows = sample.mapInArrow(_features, f"features array<string>, key {sample.schema['key'].dataType.simpleString()}, {types}")
    totals = rows.agg(F.count("*"), *[F.sum(c) for c in categories]).head()
    if not totals[0]:
        return None
    seen = rows.select(F.explode("features").alias("feature"), *categories).groupBy("feature").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).where("n >= 3")
    clarity = []
    for c, with_c in zip(categories, totals[1:]):
        without = totals[0] - with_c
        gap = F.col(c) / max(1, with_c) - (F.col("n") - F.col(c)) / max(1, without)
        share = (F.col("n") + 1) / (totals[0] + 2)
        clarity.append(F.abs(gap) / F.sqrt(share * (1 - share)))
    best = F.greatest(*clarity) if len(clarity) > 1 else clarity[0]
    names = [r.feature for r in seen.orderBy(best.desc(), "feature").limit(max_features).collect()]
    number = F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")
    table = rows.select("key", F.array_intersect("features", number).alias("features"), *categories).orderBy(F.xxhash64("key")).toArrow()
    place = {f: i for i, f in enumerate(names)}
    x = np.zeros((table.num_rows, len(names)), np.float32)
    for i, found in enumerate(table["features"].to_pylist()):
        x[i, [place[f] for f in found]] = 1
    return fit_chain(x, np.stack([table[c].to_numpy() for c in categories], axis=1), names)


def _score(batches: Iterator[pa.RecordBatch], chain: Broadcast, n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [chain.value.probabilities(t.as_py() or "") if chain.value else [0.0] * n for t in batch.column("searched")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.list_(pa.float64()))], names=[*batch.schema.names[:-1], "scores"])


def toxicity_scores(documents: DataFrame, labels: DataFrame, categories: dict[str, Column], text_col: str = "text",
                    id_col: str = "doc_id", keep: list[str] | None = None, **options) -> DataFrame:
    """``documents`` with ``toxicity``, a struct of each category's probability.

    Every row is scored by its text alone, repeated ones and those without an
    id too. A null text counts as empty. Without any labels all score 0.
    ``keep`` names the columns to return, all by default; a column named
    ``toxicity`` in the input is replaced."""
    keep = [c for c in (keep or documents.columns) if c != "toxicity"]
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    chain = documents.sparkSession.sparkContext.broadcast(fit_toxicity(texts, labels, categories, **options))
    names = [f"c{i}" for i in range(len(keep))]
    rows = documents.select(*keep, F.col(text_col).alias("searched")).toDF(*names, "searched")
    types = "".join(f"{n} {rows.schema[n].dataType.simpleString()}, " for n in names)
    scored = rows.mapInArrow(partial(_score, chain=chain, n=len(categories)), f"{types}scores array<double>")
    scores = F.struct(*[F.col("scores")[i].alias(c) for i, c in enumerate(categories)])
    return scored.select(*[F.col(n).alias(c) for n, c in zip(names, keep)], scores.alias("toxicity"))


def label_categories() -> dict[str, Column]:
    """Categories of the labels table, in the order of the chain."""
    return {"low_quality": 1 - F.col("quality"), "toxic": F.col("toxic")}


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` less those that are toxic with ``threshold`` or more."""
    return toxicity_scores(documents, labels, label_categories()).where(F.col("toxicity.toxic") < threshold).drop("toxicity")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document of ``source_dir``, learned from its labels."""
    scored = toxicity_scores(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"), label_categories(), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "toxicity.*", (F.col("toxicity.toxic") >= 0.5).alias("is_toxic"))
