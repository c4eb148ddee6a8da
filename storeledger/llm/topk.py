"""Exact top-k search by inner product, with multi-resolution pruning.

Vectors are cut into segments, and each segment is summed up by its mean and
its deviation. By Cauchy-Schwarz these bound an inner product from above (and
a distance from below): a segment of ``n`` components adds at most
``n * (mean * mean' + deviation * deviation')``. A task checks one segment per
vector first, then 4, then 16, and computes exact scores only for pairs whose
bound still reaches the query's k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.tables import one_row_per_id, read

SEGMENTS = (1, 4, 16)
#: Queries searched in one pass over the vectors, and vectors compared at a time.
QUERY_BLOCK, ROW_BLOCK = 4096, 1024


def _matrix(column: pa.Array, scale: int) -> np.ndarray:
    """Scaled whole-number components, filled with zeros to whole segments."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = -(-max(lengths.max(initial=1), 1) // SEGMENTS[-1]) * SEGMENTS[-1]
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _summary(matrix: np.ndarray, segments: int, weighted: bool) -> np.ndarray:
    parts = matrix.reshape(len(matrix), segments, -1)
    stats = np.concatenate((parts.mean(axis=2), parts.std(axis=2)), axis=1)
    return stats * parts.shape[2] if weighted else stats


class _Best:
    """The ``k`` best (score, smaller id first) of each query so far."""

    def __init__(self, n: int, k: int):
        self.k, self.query, self.score, self.id = k, np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = np.full(n, -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.least[query[rank == self.k - 1]] = score[rank == self.k - 1]
        self.query, self.score, self.id = query[kept], score[kept], ids[kept]


def _search(batches: Iterator[pa.RecordBatch], block: Broadcast, k: int, scale: int) -> Iterator[pa.RecordBatch]:
    query_ids, queries = block.value
    best = _Best(len(query_ids), k)
    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), scale)
        width = max(queries.shape[1], vectors.shape[1])
        wide, vectors = _widened(queries, width), _widened(vectors, width)
        summaries = [_summary(wide, s, True) for s in SEGMENTS]
        for at in range(0, len(ids), ROW_BLOCK):
            rows, row_ids = vectors[at:at + ROW_BLOCK], ids[at:at + ROW_BLOCK]
            q, r = np.arange(len(query_ids)), np.arange(len(rows))
            alive = np.ones((len(q), len(r)), dtype=bool)
            for segments, summary in zip(SEGMENTS, summaries):
                # Scores are whole, so half a unit covers what rounding may take from a bound.
                alive &= summary[q] @ _summary(rows[r], segments, False).T >= best.least[q, None] - 0.5
                some_q, some_r = alive.any(axis=1), alive.any(axis=0)
                q, r, alive = q[some_q], r[some_r], alive[some_q][:, some_r]
            scores = wide[q] @ rows[r].T
            alive &= (scores >= best.least[q, None]) & (query_ids[q, None] != row_ids[r])
            a, b = np.nonzero(alive)
            best.add(q[a], scores[a, b], row_ids[r[b]])
    yield pa.RecordBatch.from_arrays([pa.array(query_ids[best.query]), pa.array(best.id), pa.array(best.score.astype(np.int64))], names=["query_id", "id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` best rows of each query.

    Components are scaled and rounded down to whole numbers, and the score is
    their inner product; equal scores rank by smaller id. A query never finds
    its own id. Vectors that are null or hold null or non-finite components
    take no part, nor do rows without an id; rows that share an id count as
    one. Vectors of unequal length meet in the components that both have.
    Scores are exact up to 2^53."""
    spark = vectors.sparkSession
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = lambda df: one_row_per_id(df.where(whole), id_col, vector_col).select(F.col(id_col).cast("long"), vector_col)
    rows, asked = clean(vectors), clean(queries)
    blocks = asked.count() // QUERY_BLOCK + 1
    found = None
    for b in range(blocks):
        table = asked.where(F.pmod(F.xxhash64(id_col), F.lit(blocks)) == b).toArrow().combine_chunks()
        block = (table[id_col].to_numpy(), _matrix(table[vector_col].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.float64())), scale))
        part = rows.mapInArrow(partial(_search, block=spark.sparkContext.broadcast(block), k=k, scale=scale), "query_id long, id long, score long")
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding of ``source_dir``."""
    vectors = read(spark, source_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
