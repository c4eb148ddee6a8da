"""Importance resampling of documents towards a target distribution.

Words and pairs of words are hashed into a fixed number of buckets. A bucket's
gain says how much more of the target falls into it than of the documents, and
a document's weight is the mean gain of its features. Noise drawn from the
document's id turns the highest weights into a sample without replacement,
which a distributed radix sort ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.decontaminate import WORD_BYTES
from storeledger.llm.packed import chunks
from storeledger.llm.radix import radix_ranks
from storeledger.llm.tables import Workspace, one_row_per_id, read

BUCKETS = 10_000


def features(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and of every two consecutive words, a space
    between them, text after text; and the number of words of each text."""
    lists = [text.translate(WORD_BYTES).split() for text in texts]
    counts = np.array([len(words) for words in lists], dtype=np.int64)
    words = [word for found in lists for word in found]
    single = list(map(crc32, words))
    # The checksum goes on from that of the word before and the space.
    double = list(map(crc32, words[1:], map(crc32, repeat(b" "), single)))
    found = np.zeros((len(words), 2), dtype=np.int64)
    found[:, 0] = single
    found[1:, 1] = double
    first = (np.cumsum(counts) - counts)[counts > 0]
    real = np.ones(found.shape, dtype=bool)
    real[first, 1] = False
    return found[real] % buckets, counts


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, dtype=np.int64)
    for (texts,) in chunks(batches, "text"):
        total += np.bincount(features(texts, buckets)[0], minlength=buckets)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""
    parts = texts.select("text").mapInArrow(partial(_count, buckets=buckets), "bucket long, n long")
    whole = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[whole["bucket"].to_numpy()] = whole["n"].to_numpy()
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in ``target`` over
    its share in ``source``, with one more in every bucket."""
    s, t, size = int(source.sum()), int(target.sum()), len(source)
    return np.array([
        math.floor(1000 * math.log((b + 1) * (s + size) / ((a + 1) * (t + size)))) for a, b in zip(source.tolist(), target.tolist())], dtype=np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], table: Broadcast) -> Iterator[pa.RecordBatch]:
    gain = table.value
    for texts, ids in chunks(batches, "text", "id"):
        found, words = features(texts, len(gain))
        n = np.maximum(2 * words - 1, 0)
        sums = np.concatenate(([0], np.cumsum(gain[found])))
        ends = np.cumsum(n)
        weight = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
        yield pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, (words, n, weight))], names=["id", "n_words", "n_features", "weight"])


def noise(id_col: str, seed: int) -> Column:
    """Thousandths of a Gumbel variate drawn by the id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(2.0 ** 32))))


def resample(documents: DataFrame, target: DataFrame, share: float = 0.25, least_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_features, weight, score, rank)`` for every document.

    A ``share`` of the documents with ``least_words`` or more is drawn, those
    with the highest scores; ``rank`` is their place and null for all others.
    Ties go to the smaller id. Ids are whole numbers. A null text counts as
    empty and has weight 0. Rows without an id are left out, and rows that
    share an id count as one document with the greatest text. ``target`` has
    texts in the same column; without any, weights follow the documents
    alone. Texts are read whole, each within one task."""
    rows = one_row_per_id(documents, id_col, text_col).select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id"))
    gain = gains(bucket_counts(rows, buckets), bucket_counts(target.select(F.col(text_col).alias("text")), buckets))
    weighed = rows.mapInArrow(partial(_weigh, table=rows.sparkSession.sparkContext.broadcast(gain)), "id long, n_words long, n_features long, weight long")
    space = Workspace(documents.sparkSession, "importance")
    scored = space.store(weighed.withColumn("score", F.col("weight") + noise("id", seed)), "scores")
    long_enough = F.col("n_words") >= least_words
    drawn = int(share * scored.where(long_enough).count())
    ranked = radix_ranks(scored.where(long_enough).withColumn("last", -F.col("score")), ["last", "id"], space)
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    found = ranked.withColumn("rank", rank).unionByName(scored.where(~long_enough), allowMissingColumns=True)
    return found.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the documents of ``source_dir``, drawn towards its benchmark."""
    return resample(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
