"""Removal of repeated byte strings, by distributed prefix doubling.

Every position gets a name for the bytes that follow it: 8 bytes, then 16, 32,
64 and 100, each name made from two of the step before at a growing offset.
Equal strings have equal names. Between the steps Spark brings positions of
equal names together, and those that turn out unique go no further.

Comparing every position at every step would move many times the input. So
the first step takes runs of neighbouring positions together: all positions
whose 100 bytes have the same smallest 32-byte name in the same place form a
run. Equal 100-byte strings fall into runs with the same such name, their key.
Runs equal as a whole are settled at once: all but the earliest go. Only the
earliest of each kind whose key also has others is compared position by
position, in a second step.

A passage found after other text each time makes another run each time, all
with one key. Positions of such a crowded key are dealt out by their own names
instead, after what repeats within a task's texts is settled there, so that
they spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.packed import CHUNK_BYTES, chunks, deal, gathered
from storeledger.llm.tables import Workspace, one_row_per_id, read, text_bytes
from storeledger.llm.words import pair
from storeledger.operators.broadcast import small_side

#: Length of the names that make keys.
KEY = 32
BUCKET_BYTES = 16_000_000
#: A key is crowded when its runs hold more than this part of a bucket's positions.
CROWDED = 1 / 16


def names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the ``KEY`` and of the ``length`` bytes from each position on."""
    name, size = data.astype(np.uint64), 1
    while size < 8:
        name = name[:-size] | name[size:] << np.uint64(8 * size)
        size *= 2
    key = None
    while size < length:
        step = min(size, length - size)
        name = pair(name[:-step], name[step:])
        size += step
        key = name if size == KEY else key
    return key, name


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.concatenate((values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Texts with their number and offset; long ones come in overlapping parts."""
    short = [i for i, t in enumerate(texts) if len(t) <= 2 * CHUNK_BYTES]
    if short:
        yield [texts[i] for i in short], np.array(short), np.zeros(len(short), np.int64)
    for i in set(range(len(texts))) - set(short):
        for at in range(0, len(texts[i]), CHUNK_BYTES):
            yield [texts[i][at:at + CHUNK_BYTES + length - 1]], np.array([i]), np.array([at])


def _runs(texts: list[bytes], length: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of positions: key, name of the whole run, text, start and size."""
    for parts, number, offset in _pieces(texts, length):
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        if len(data) < length:
            continue
        short, full = names(data, length)
        width = length - KEY + 1
        key = _smallest(short, width)
        sizes = np.array([len(p) for p in parts])
        starts = np.cumsum(sizes) - sizes
        valid = np.zeros(len(data) + 1, dtype=np.int64)
        inside = sizes >= length
        np.add.at(valid, starts[inside], 1)
        np.add.at(valid, (starts + sizes - length + 1)[inside], -1)
        valid = np.cumsum(valid)[:len(key)] > 0
        # A new run starts where the smallest name changes, or the same comes in once more at the far end.
        new = np.append(True, (key[1:] != key[:-1]) | (short[width:] == key[1:]) | ~valid[:-1])
        first = np.flatnonzero(new & valid)
        edges = np.flatnonzero(np.append(new | ~valid, True))
        last = edges[np.searchsorted(edges, first, "right")] - 1
        text = np.searchsorted(starts, first, "right") - 1
        yield {
            "key": key[first], "whole": pair(full[first], full[last] + (last - first).astype(np.uint64)), "text": number[text],
            "start": first - starts[text] + offset[text], "size": last - first + 1}


def _repeated(group: np.ndarray, *order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows by group and order, and which of them are not their group's first."""
    rows = np.lexsort((*reversed(order), group))
    return rows, np.append(False, group[rows][1:] == group[rows][:-1])[:len(rows)]


RUN = "doc binary, start binary, size binary"


def _find_runs(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Runs dealt out by key. Those that repeat within the chunk are settled
    here and go to any bucket, with key and name zero, so that a string found
    everywhere sends one run for each chunk."""
    for texts, ids in chunks(batches, "text", "doc_id"):
        ids = np.array(ids, dtype=np.int64)
        for run in _runs(texts, length):
            doc = ids[run["text"]]
            rows, again = _repeated(run["whole"], doc, run["start"])
            key, whole = run["key"][rows], run["whole"][rows]
            bucket = np.where(again, doc[rows] % buckets, (key % np.uint64(buckets)).astype(np.int64))
            key[again] = whole[again] = 0
            yield deal(bucket, key=key, whole=whole, doc=doc[rows], start=run["start"][rows].astype(np.uint32), size=run["size"][rows].astype(np.uint8))


def _settle_runs(rows: pa.Table) -> pa.Table:
    """Runs to remove (key null), and those to compare by position."""
    key, whole, doc = gathered(rows, "key", np.uint64), gathered(rows, "whole", np.uint64), gathered(rows, "doc", np.int64)
    start, size = gathered(rows, "start", np.uint32), gathered(rows, "size", np.uint8)
    order, again = _repeated(whole, doc, start)
    key, whole, doc, start, size = (x[order] for x in (key, whole, doc, start, size))
    again |= whole == 0
    left = np.flatnonzero(~again)
    _, kind, kinds = np.unique(key[left], return_inverse=True, return_counts=True)
    compared = left[kinds[kind] > 1]
    kept = np.concatenate((np.flatnonzero(again), compared))
    settled = np.arange(len(kept)) < again.sum()
    return pa.table([pa.array(doc[kept]), pa.array(start[kept].astype(np.int64)), pa.array(size[kept].astype(np.int64)),
                     pa.array(key[kept].view(np.int64), mask=settled)], names=["doc_id", "start", "size", "key"])


def _name_positions(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The ``length``-byte names of all positions in the runs to compare."""
    for texts, ids, runs in chunks(batches, "text", "doc_id", "runs"):
        spread, waiting = [], 0
        for text, doc, own in zip(texts, ids, runs):
            key, start, size, crowded = (np.array([r[c] for r in own], dtype=np.int64) for c in ("key", "start", "size", "crowded"))
            bucket = (key.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            for at in range(0, len(text), CHUNK_BYTES):
                here = (start >= at) & (start < at + CHUNK_BYTES)
                if not here.any():
                    continue
                part = np.frombuffer(text[at:at + CHUNK_BYTES + 2 * length], dtype=np.uint8)
                named = names(part, length)[1]
                for some, by_key in ((here & (crowded == 0), True), (here & (crowded == 1), False)):
                    s, n = start[some], size[some]
                    position = np.repeat(s - np.cumsum(n) + n, n) + np.arange(n.sum())
                    if by_key and len(s):
                        yield _packed_runs(bucket[some], np.full(len(s), doc, np.int64), s, n, named[position - at])
                    elif len(s):
                        spread.append((np.full(len(position), doc, np.int64), position, named[position - at]))
                        waiting += len(position)
                if waiting > CHUNK_BYTES:
                    yield _by_own_name(spread, buckets)
                    spread, waiting = [], 0
        if spread:
            yield _by_own_name(spread, buckets)


def _packed_runs(bucket: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray, name: np.ndarray) -> pa.RecordBatch:
    runs = deal(bucket, doc=doc, start=start.astype(np.uint32), size=size.astype(np.uint8))
    return pa.RecordBatch.from_arrays([*runs.columns, deal(np.repeat(bucket, size), name=name).column("name")],
                                      names=["bucket", "doc", "start", "size", "name"])


def _by_own_name(found: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    """Positions as runs of one, dealt out by name. Those whose string starts
    earlier in these texts are settled; they get name zero and stay with their
    document, so a string found everywhere is compared once for each task's texts."""
    doc, position, name = map(np.concatenate, zip(*found))
    order, again = _repeated(name, doc, position)
    settled = np.zeros(len(name), dtype=bool)
    settled[order[again]] = True
    bucket = np.where(settled, doc % buckets, (name % np.uint64(buckets)).astype(np.int64))
    return _packed_runs(bucket, doc, position, np.ones(len(doc), np.int64), np.where(settled, np.uint64(0), name))


def _settle_positions(length: int) -> Callable[[pa.Table], pa.Table]:
    def settle(rows: pa.Table) -> pa.Table:
        """Stretches of positions whose string starts earlier elsewhere."""
        size = gathered(rows, "size", np.uint8).astype(np.int64)
        doc = np.repeat(gathered(rows, "doc", np.int64), size)
        position = np.repeat(gathered(rows, "start", np.uint32) - np.cumsum(size) + size, size) + np.arange(size.sum())
        name = gathered(rows, "name", np.uint64)
        order, again = _repeated(name, doc, position)
        again |= name[order] == 0
        doc, position = doc[order[again]], position[order[again]]
        order = np.lexsort((position, doc))
        doc, position = doc[order], position[order]
        new = np.append(True, (doc[1:] != doc[:-1]) | (position[1:] != position[:-1] + 1))[:len(doc)]
        first = np.flatnonzero(new)
        return pa.table([doc[first], position[first], np.diff(np.append(first, len(doc)))], names=["doc_id", "start", "size"])

    return settle


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Texts without the removed bytes."""
    for texts, ids, runs in chunks(batches, "text", "doc_id", "runs"):
        rows = []
        for text, own in zip(texts, runs):
            spans = np.array(sorted((r["start"], r["start"] + r["size"] + length - 1) for r in own or ()), dtype=np.int64).reshape(-1, 2)
            ends = np.maximum.accumulate(spans[:, 1])
            new = np.append(True, spans[1:, 0] > ends[:-1])[:len(spans)]
            starts, ends = spans[new, 0].tolist(), ends[np.append(new[1:], True)[:len(spans)]].tolist()
            kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
            rows.append((len(text), len(text) - len(kept), len(starts), kept))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, zip(*rows))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_removed, n_spans, kept)`` of every document.

    ``kept`` is the text as UTF-8 bytes without any byte that lies in a string
    of ``length`` bytes which also starts earlier: in a document with a smaller
    id, or before in the same one, overlaps included. ``n_spans`` counts the
    stretches cut out. What repeats is judged on the input, not on what is
    left. Ids are whole numbers; rows without one are left out, and rows that
    share an id count as one document with the greatest text. A null text
    counts as empty."""
    if length < 2 * KEY:
        raise ValueError(f"length must be at least {2 * KEY}")
    spark = documents.sparkSession
    space = Workspace(spark, "substrings")
    rows = one_row_per_id(documents, id_col, text_col).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    buckets = text_bytes(rows, "text") // BUCKET_BYTES + 1
    runs = rows.mapInArrow(partial(_find_runs, length=length, buckets=buckets), f"bucket long, key binary, whole binary, {RUN}")
    settled = space.store(runs.groupBy("bucket").applyInArrow(lambda t: _settle_runs(t), "doc_id long, start long, size long, key long"), "runs")
    compared = _by_document(_crowded(settled.where("key is not null"), int(CROWDED * BUCKET_BYTES)), "key", "start", "size", "crowded")
    named = rows.join(compared, "doc_id").select("text", "doc_id", "runs").mapInArrow(
        partial(_name_positions, length=length, buckets=buckets), f"bucket long, {RUN}, name binary")
    positions = space.store(named.groupBy("bucket").applyInArrow(_settle_positions(length), "doc_id long, start long, size long"), "positions")
    removed = _by_document(settled.where("key is null").drop("key").unionByName(positions), "start", "size")
    return rows.join(removed, "doc_id", "left").select("text", "doc_id", "runs").mapInArrow(
        partial(_cut, length=length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("doc_id", id_col)


def _crowded(runs: DataFrame, limit: int) -> DataFrame:
    """Runs, with ``crowded`` 1 where those of the same key hold more than
    ``limit`` positions. Few keys can, so their list is small."""
    keys = runs.groupBy("key").agg(F.sum("size").alias("positions")).where(F.col("positions") > limit).select("key", F.lit(1).alias("found"))
    return runs.join(small_side(keys, what="crowded keys"), "key", "left").withColumn("crowded", F.coalesce("found", F.lit(0))).drop("found")


def _by_document(runs: DataFrame, *columns: str) -> DataFrame:
    """A document's runs in one row; they are fewer than its bytes."""
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("runs"))


def repeated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What repeats of 100 bytes or more leave of the documents of ``source_dir``."""
    found = remove_repeats(read(spark, source_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
