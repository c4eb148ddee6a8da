"""Text quality by attention-based multiple-instance learning.

Only whole documents have labels, but what makes one good or bad may sit in a
few passages. Every passage is encoded by its characters and repetitions. A
gated attention layer weighs the passages, and the classifier scores their
weighted sum. Encoder, attention and classifier are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.labelled import held_out, training_sample
from storeledger.llm.packed import chunks
from storeledger.llm.tables import read

PASSAGE_BYTES = 512
_KINDS = {**{c: 0 for c in range(97, 123)}, **{c: 1 for c in range(65, 91)}, **{c: 2 for c in range(48, 58)}, 32: 3, 10: 4}
_OTHERS = [c for c in range(33, 127) if c not in _KINDS]
_OTHER, N_KINDS = len(_OTHERS) + 6, len(_OTHERS) + 7
#: Letters, capitals, digits, blanks, line ends, each other ASCII sign, bytes beyond ASCII, control bytes.
BYTE_KIND = np.array([_KINDS.get(c, 5 + _OTHERS.index(c) if c in _OTHERS else _OTHER - (c > 127)) for c in range(256)])
N_FEATURES = N_KINDS + 4


def encode(text: bytes) -> np.ndarray:
    """Features of every passage of a text; an empty text is one passage."""
    n = max(1, -(-len(text) // PASSAGE_BYTES))
    out = np.zeros((n, N_FEATURES), dtype=np.float32)
    out[:, -1] = 1
    for first in range(0, n, 4096):
        part = text[first * PASSAGE_BYTES:(first + 4096) * PASSAGE_BYTES]
        rows = out[first:first + 4096]
        data = np.frombuffer(part, dtype=np.uint8)
        at = np.arange(len(data)) // PASSAGE_BYTES * N_KINDS + BYTE_KIND[data]
        counts = np.bincount(at, minlength=len(rows) * N_KINDS).reshape(-1, N_KINDS)
        rows[:, :N_KINDS] = np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
        for i, row in enumerate(rows):
            words = part[i * PASSAGE_BYTES:(i + 1) * PASSAGE_BYTES].split()
            if words:
                row[N_KINDS:-1] = len(set(words)) / len(words), min(1, len(words) / 200), sum(a == b for a, b in zip(words, words[1:])) / len(words)
    return out


class AttentionModel:
    """Gated attention over passages, trained by gradient descent."""

    def __init__(self, hidden: int = 24, gates: int = 12, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.weights = [draw(0, s, shape) for s, shape in (
            (0.3, (N_FEATURES, hidden)), (0.3, (hidden, gates)), (0.3, (hidden, gates)), (0.3, (gates, 1)), (0.3, (hidden, 1)), (0, (1, 1)))]

    def forward(self, x: np.ndarray, starts: np.ndarray):
        """``starts`` has the first passage of every document."""
        encoder, tangent, gate, attention, classifier, bias = self.weights
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        e = np.tanh(x @ encoder)
        t, g = np.tanh(e @ tangent), 1 / (1 + np.exp(-(e @ gate)))
        power = np.exp((t * g) @ attention)
        a = power / np.add.reduceat(power, starts)[bag]
        z = np.add.reduceat(a * e, starts)
        return 1 / (1 + np.exp(-np.clip(z @ classifier + bias, -30, 30))), bag, e, t, g, a, z

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        encoder, tangent, gate, attention, classifier, _ = self.weights
        y, bag, e, t, g, a, z = self.forward(x, starts)
        dy = (y - labels[:, None]) / len(labels)
        dz = (dy @ classifier.T)[bag]
        da = (dz * e).sum(axis=1, keepdims=True)
        ds = a * (da - np.add.reduceat(a * da, starts)[bag])
        dtg = ds @ attention.T
        dt, dg = dtg * g * (1 - t * t), dtg * t * g * (1 - g)
        de = (a * dz + dt @ tangent.T + dg @ gate.T) * (1 - e * e)
        return [x.T @ de, e.T @ dt, e.T @ dg, (t * g).T @ ds, z.T @ dy, dy.sum(axis=0, keepdims=True)]

    def fit(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.03) -> AttentionModel:
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            for w, g, m, v in zip(self.weights, self.gradients(x, starts, labels), first, second):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self


def _encode_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts, labels in chunks(batches, "text", "label"):
        yield pa.RecordBatch.from_arrays([pa.array([encode(t).tobytes() for t in texts]), pa.array(labels)], names=["passages", "label"])


def fit_quality(documents: DataFrame, labels: DataFrame, label_col: str = "quality", max_documents: int = 4000) -> AttentionModel | None:
    """A model fitted on all passages of at most ``max_documents`` labelled
    documents. None if there is nothing to learn from."""
    sample = training_sample(documents, labels, {"label": F.col(label_col)}, max_documents)
    rows = sample.mapInArrow(_encode_sample, "passages binary, label double").toArrow()
    if not rows.num_rows:
        return None
    passages = [np.frombuffer(p, dtype=np.float32).reshape(-1, N_FEATURES) for p in rows["passages"].to_pylist()]
    starts = np.cumsum([0, *(len(p) for p in passages[:-1])])
    return AttentionModel().fit(np.concatenate(passages), starts, rows["label"].to_numpy())


def _score(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [np.full(batch.num_rows if model.value is None else 0, 0.5)]
        for (texts,) in chunks(iter([batch] if model.value else []), "text"):
            passages = [encode(t) for t in texts]
            starts = np.cumsum([0, *(len(p) for p in passages[:-1])])
            scores.append(model.value.forward(np.concatenate(passages), starts)[0][:, 0])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate(scores), pa.float64())], names=["id", "score"])


def quality_scores(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``(id_col, score)``: probability that each text has label 1.

    Every row is scored by its text alone, repeated ones and those without an
    id too. A null text counts as empty. Without any labels all score 0.5."""
    model = documents.sparkSession.sparkContext.broadcast(fit_quality(
        documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), labels, **options))
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(partial(_score, model=model), f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document of ``source_dir``, learned from its labels."""
    scored = quality_scores(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
