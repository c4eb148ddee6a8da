"""Removal of training documents that contain benchmark text.

Each task builds suffix arrays over the words of its documents, a shard at a
time, and binary-searches every suffix of the benchmark in them. That gives
the places of all verbatim matches, whatever their length, without a join on
word n-grams. Suffixes are held as their first words' numbers, so a shard's
memory is bounded.

The benchmark is sent to the tasks in blocks of bounded size, and a document's
matches from all blocks are put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.packed import chunks
from storeledger.llm.tables import read

#: Lower-cases A-Z, keeps digits, letters and all bytes beyond ASCII, and turns the rest into spaces.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Text bytes of the benchmark in one block.
BLOCK_BYTES = 16_000_000
MATCHES = "n_words bigint, starts array<int>, ends array<int>, items array<string>"


class Windows:
    """The windows of a block of benchmark items, as numbered words.

    A window is every run of ``size`` consecutive words of an item, or the
    whole item if that is shorter."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.size, self.number = size, {}
        found: dict[bytes, set[str]] = {}
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in text.encode().translate(WORD_BYTES).split()]
            for i in range(max(1, len(ids) - size + 1) if ids else 0):
                found.setdefault(np.array(ids[i:i + size], dtype=">u4").tobytes(), set()).add(item)
        self.items = [sorted(items) for items in found.values()]
        self.lengths = np.array([len(k) // 4 for k in found], dtype=np.int64)
        width = 4 * size
        self.first = np.array([k.ljust(width, b"\0") for k in found], dtype=f"S{width}")
        self.last = np.array([k.ljust(width, b"\xff") for k in found], dtype=f"S{width}")

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, list[int], list[int], list[str]]]:
        """Number of words, matched runs of words and matched items by text."""
        lists = [t.translate(WORD_BYTES).split() for t in texts]
        counts = np.array([len(x) for x in lists])
        if not len(self.lengths):
            yield from ((int(n), [], [], []) for n in counts)
            return
        # A zero stands for words that no item has, and between texts.
        offsets = np.concatenate(([0], np.cumsum(counts + 1)))
        ids = np.zeros(offsets[-1] + self.size, dtype=">u4")
        for at, words in zip(offsets, lists):
            ids[at:at + len(words)] = np.fromiter(map(self.number.get, words, repeat(0)), dtype=np.uint32, count=len(words))
        positions, order = self._suffix_array(ids)
        low, high = np.searchsorted(order, self.first, "left"), np.searchsorted(order, self.last, "right")
        which = np.repeat(np.arange(len(low)), high - low)
        at = positions[np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[which]]
        change = np.zeros(len(ids) + 1, dtype=np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + self.lengths[which], -1)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], np.cumsum(change) > 0, [False]))))
        starts, ends = edges[::2], edges[1::2]
        owner = np.searchsorted(offsets, at, "right") - 1
        pairs = np.unique(owner * len(low) + which)
        run_of, item_of = np.searchsorted(starts, offsets), np.searchsorted(pairs, np.arange(len(texts) + 1) * len(low))
        for i, n in enumerate(counts):
            runs = slice(run_of[i], run_of[i + 1])
            items = {x for w in pairs[item_of[i]:item_of[i + 1]] % len(low) for x in self.items[w]}
            yield int(n), (starts[runs] - offsets[i]).tolist(), (ends[runs] - offsets[i]).tolist(), sorted(items)

    def _suffix_array(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the order of the words that follow, and those words.

        Suffixes too short to hold a window before a word that no item has
        can't match and are left out."""
        gaps = np.flatnonzero(ids == 0)
        known = np.flatnonzero(ids)
        run = gaps[np.searchsorted(gaps, known)] - known
        positions = known[run >= self.lengths.min()]
        words = np.lib.stride_tricks.sliding_window_view(ids, self.size)[positions]
        suffixes = np.ascontiguousarray(words).view(f"S{4 * self.size}").ravel()
        order = np.argsort(suffixes, kind="stable")
        return positions[order], suffixes[order]


def _search(batches: Iterator[pa.RecordBatch], windows: Broadcast, columns: list[str]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("n_words", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
    for batch in batches:
        found = [row for (texts,) in chunks(iter([batch]), "searched") for row in windows.value.matches(texts)]
        result = pa.table([pa.array(x, t) for x, t in zip(zip(*found), schema.types)] if found else schema.empty_table().columns, schema=schema)
        for name in columns:
            result = result.append_column(name, batch.column(name))
        yield from result.combine_chunks().to_batches()


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in lists of about ``limit`` bytes of text."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    n = total // limit + 1
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        yield [(row.item or "", row.text) for row in block.toLocalIterator()]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = 13, keep: list[str] | None = None,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with the benchmark text that each contains.

    Adds ``match.n_words``, ``match.starts`` and ``match.ends`` (the longest
    runs of words, end exclusive, that matching windows cover) and
    ``match.items`` (ids of the items found, as text, in order). ``keep``
    names the columns to return, all by default. A null text has no words.
    Items without words match nothing; items that share an id count as one;
    those without an id have an empty one. A column named ``match`` in the
    input is replaced. Of the benchmark, ``block_bytes`` are sent out at a
    time; each further block reads the texts once more."""
    spark = documents.sparkSession
    keep = [c for c in (keep or documents.columns) if c != "match"]
    rows = documents.select(*keep, F.col(text_col).alias("match"))
    names = [f"c{i}" for i in range(len(keep))]
    rows = rows.toDF(*names, "searched")
    for k, items in enumerate(_blocks(benchmark, item_col, item_text_col, block_bytes)):
        windows = spark.sparkContext.broadcast(Windows(items, window))
        before = [] if k == 0 else ["match"]
        carried = [*names, *before, "searched"]
        types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in carried)
        rows = rows.mapInArrow(partial(_search, windows=windows, columns=carried), f"{MATCHES}, {types}")
        found = F.struct("n_words", "starts", "ends", "items")
        rows = rows.select(*names, (_joined(found) if before else found).alias("match"), "searched")
    return rows.select(*[F.col(n).alias(c) for n, c in zip(names, keep)], "match")


def _joined(found):
    """Matches of one more block added to those before."""
    spans = F.array_sort(F.concat(F.arrays_zip("match.starts", "match.ends"), F.arrays_zip("starts", "ends")))
    merged = F.aggregate(
        spans, F.array().cast("array<struct<starts:int,ends:int>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["starts"] <= F.element_at(done, -1)["ends"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["starts"].alias("starts"), F.greatest(F.element_at(done, -1)["ends"], s["ends"]).alias("ends")))),
        ).otherwise(F.concat(done, F.array(F.struct(s["starts"].alias("starts"), s["ends"].alias("ends"))))))
    return F.struct(
        F.col("n_words"), merged["starts"].alias("starts"), merged["ends"].alias("ends"),
        F.array_sort(F.array_union("match.items", "items")).alias("items"))


def n_hit():
    """Words of a document that lie in benchmark text."""
    zero = F.lit(0).cast("long")
    return F.aggregate("match.ends", zero, lambda s, x: s + x) - F.aggregate("match.starts", zero, lambda s, x: s + x)


def is_contaminated(share: float = 0.05):
    """Whether benchmark text makes up at least ``share`` of the words."""
    return (n_hit() > 0) & (n_hit() / F.greatest("match.n_words", F.lit(1)) >= share)


def without_benchmark(documents: DataFrame, benchmark: DataFrame, share: float = 0.05, **options) -> DataFrame:
    """``documents`` less those with a ``share`` of benchmark text or more."""
    found = benchmark_matches(documents, benchmark, **options)
    return found.where(~is_contaminated(share)).drop("match")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark text in every document of ``source_dir``."""
    found = benchmark_matches(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "match.n_words", n_hit().alias("n_hit"), F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("match.items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
