"""Removal of lines that repeat, exactly or within a few edits.

Two lines within ``k`` edits share a piece: cut one into ``k + 1`` segments,
and an edit at most spoils one each, so another stands unchanged in the other
line, close to its old place. Each line is indexed by its segments and length,
and probes the index with its own substrings at the few places where a segment
of a line of similar length could be. Lines that meet there are compared by a
banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.packed import chunks, deal, gathered
from storeledger.llm.tables import Workspace, read, text_bytes

EDITS = 2
#: Shorter lines must repeat exactly: a few edits make another heading or number of them.
MIN_CHARS = 30
BUCKET_BYTES = 12_000_000
#: Lines compared with each other in one group, and lines in one task.
GROUP_LINES, TASK_LINES = 1000, 20_000


def within(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance is at most ``edits``.

    Keeps a band of ``2 * edits + 1`` diagonals as bits, one word for each
    number of edits, and moves all of them with every character."""
    if abs(len(a) - len(b)) > edits:
        return False
    start, most = 0, min(len(a), len(b))
    while start < most and a[start] == b[start]:
        start += 1
    end = 0
    while end < most - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    inside = lambda i: sum(1 << d for d in range(2 * edits + 1) if 0 <= i + d - edits <= len(b))
    reached = [((1 << e + 1) - 1 << edits) & inside(0) for e in range(edits + 1)]
    for i, c in enumerate(a):
        same = sum(1 << d for d in range(2 * edits + 1) if 0 <= i + d - edits < len(b) and b[i + d - edits] == c)
        valid, new = inside(i + 1), []
        for e in range(edits + 1):
            now = reached[e] & same
            if e:
                now |= reached[e - 1] | reached[e - 1] >> 1 | new[e - 1] << 1
            new.append(now & valid)
        reached = new
        if not reached[-1]:
            return False
    return bool(reached[-1] >> (len(b) - len(a) + edits) & 1)


def name(line: str) -> int:
    """A line's 64-bit name, as a signed number."""
    return xxhash.xxh64_intdigest(line.encode()) - (1 << 63)


def keys(line: str, edits: int) -> Iterator[tuple[int, bool]]:
    """Keys under which a line is indexed (False) and probes (True)."""
    size = len(line)
    for length in range(max(edits + 1, size - edits), size + 1):
        gap, short = size - length, length // (edits + 1)
        longer, at = length % (edits + 1), 0
        for i in range(edits + 1):
            n = short + (i > edits - longer)
            seed = length * (edits + 1) + i
            if not gap:
                yield xxhash.xxh64_intdigest(line[at:at + n].encode(), seed), False
            low, high = max(0, at - i, at + gap - (edits - i)), min(size - n, at + i, at + gap + edits - i)
            for p in range(low, high + 1):
                yield xxhash.xxh64_intdigest(line[p:p + n].encode(), seed), True
            at += n


def _lines(text: bytes, least: int) -> list[str]:
    return [line for line in text.decode().split("\n") if len(line) >= least]


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts, ids in chunks(batches, "text", "doc_id"):
        rows = [(doc, i, name(line)) for text, doc in zip(texts, ids) for i, line in enumerate(text.decode().split("\n")) if line.strip()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "line", "name"])


def _keys(batches: Iterator[pa.RecordBatch], least: int, edits: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for (texts,) in chunks(batches, "text"):
        found = [(key, name(line), probes) for line in {x for t in texts for x in _lines(t, least)} for key, probes in keys(line, edits)]
        if found:
            key, named, probes = zip(*found)
            key = np.array(key, dtype=np.uint64)
            yield deal((key % np.uint64(buckets)).astype(np.int64), key=key, name=np.array(named, dtype=np.int64), probes=np.array(probes, dtype=np.uint8))


def _meeting(rows: pa.Table) -> pa.Table:
    """Keys under which a line probes and another one is indexed."""
    key, named, probes = gathered(rows, "key", np.uint64), gathered(rows, "name", np.int64), gathered(rows, "probes", np.uint8)
    order = np.lexsort((named, probes, key))
    key, named, probes = key[order], named[order], probes[order]
    new = np.append(True, (key[1:] != key[:-1]) | (named[1:] != named[:-1]) | (probes[1:] != probes[:-1]))
    key, named, probes = key[new], named[new], probes[new]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    several = np.minimum.reduceat(named, starts) != np.maximum.reduceat(named, starts)
    both = several & (np.minimum.reduceat(probes, starts) == 0) & (np.maximum.reduceat(probes, starts) == 1)
    kept = np.repeat(both, np.diff(np.append(starts, len(key))))
    return pa.table([key[kept].view(np.int64), named[kept], probes[kept] == 1], names=["key", "name", "probes"])


def _texts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The text of each line to compare, for every group it is in."""
    for texts, ids, wanted in chunks(batches, "text", "doc_id", "wanted"):
        rows = []
        for text, doc, own in zip(texts, ids, wanted):
            named = {name(line): line for line in _lines(text, least)}
            rows += [(w["cell"], w["probes"], doc, w["line"], w["name"], named[w["name"]]) for w in own if w["name"] in named]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["cell", "probes", "doc_id", "line", "name", "text"])


def _letters(lines: list[str]) -> np.ndarray:
    """Numbers of each kind of character; an edit changes two by one."""
    return np.array([np.bincount(np.frombuffer(x.encode("utf-32-le"), np.uint32) & 63, minlength=64) for x in lines], dtype=np.int32)


def _compare(rows: pa.Table, edits: int) -> pa.Table:
    """Names of lines within ``edits`` of an earlier one."""
    groups: dict[int, tuple[list, list]] = {}
    for row in zip(*(rows[c].to_pylist() for c in ("cell", "probes", "doc_id", "line", "name", "text"))):
        groups.setdefault(row[0], ([], []))[row[1]].append(row[2:])
    gone: set[int] = set()
    for indexed, probing in groups.values():
        if not indexed or not probing:
            continue
        letters = _letters([x[3] for x in indexed])
        for one, own in zip(probing, _letters([x[3] for x in probing])):
            for i in np.flatnonzero(np.abs(letters - own).sum(axis=1) <= 2 * edits):
                other = indexed[i]
                later = max(one, other)[2]
                if one[2] != other[2] and later not in gone and within(one[3], other[3], edits):
                    gone.add(later)
    return pa.table([pa.array(sorted(gone), pa.int64())], names=["name"])


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        new, removed = [], []
        for text, known, kept in zip(*(batch.column(c) for c in ("text", "known", "kept"))):
            lines, left = (text.as_py() or "").split("\n"), set(kept.as_py() or ())
            out = []
            for line in lines:
                if not line.strip() or not known.as_py():
                    out.append(line)
                elif (n := name(line)) in left:
                    left.remove(n)
                    out.append(line)
            new.append("\n".join(out) if text.is_valid else None)
            removed.append(len(lines) - len(out))
        yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(new, pa.string()), pa.array(removed, pa.int64())], names=["document", "text", "removed"])


def without_repeated_lines(documents: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` whose texts have lost every line that an earlier line
    repeats, with ``n_removed``, the number of lines lost.

    Earlier is a smaller id, or before in the same text; a line repeats one
    that is at most ``edits`` characters inserted, left out or replaced away.
    It goes even if the earlier one goes too. Lines of fewer than
    ``min_chars`` characters go only if they repeat exactly, and blank lines
    stay. Ids are whole numbers. Texts without an id
    stay as they are and count for nothing; rows that share an id count as one
    document, and keep the lines they have in common. Null texts stay null. A
    column named ``n_removed`` in the input is replaced."""
    spark, columns = documents.sparkSession, [c for c in documents.columns if c != "n_removed"]
    space = Workspace(spark, "lines")
    rows = documents.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id")).where("doc_id is not null and text is not null")
    buckets = text_bytes(rows) // BUCKET_BYTES + 1
    named = rows.mapInArrow(_names, "doc_id long, line long, name long")
    first = named.groupBy("name").agg(F.min(F.struct("doc_id", "line")).alias("at"))
    first = space.store(first.select("name", "at.*"), "first")
    dealt = rows.select("text").mapInArrow(partial(_keys, least=min_chars, edits=edits, buckets=buckets), "bucket long, key binary, name binary, probes binary")
    meeting = space.store(dealt.groupBy("bucket").applyInArrow(lambda t: _meeting(t), "key long, name long, probes boolean"), "meeting")
    near = _near(rows, first, _cells(meeting), meeting.count() // TASK_LINES + 1, min_chars, edits)
    near = space.store(near.distinct(), "near")
    kept = first.join(near, "name", "left_anti").groupBy("doc_id").agg(F.collect_list("name").alias("kept"))
    whole = documents.select(F.struct(*columns).alias("document"), F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"))
    whole = whole.join(kept, "doc_id", "left").select("document", "text", F.col("doc_id").isNotNull().alias("known"), "kept")
    kind = whole.schema["document"].dataType.simpleString()
    rebuilt = whole.mapInArrow(_rebuild, f"document {kind}, text string, removed long")
    return rebuilt.select(*[F.col("text").alias(c) if c == text_col else F.col("document")[c].alias(c) for c in columns], F.col("removed").alias("n_removed"))


def _cells(meeting: DataFrame) -> DataFrame:
    """Lines by group. Where many meet under one key, they are cut into parts,
    and each part that probes meets each part that is indexed in a group of
    its own, so that no group grows with the data."""
    parts = meeting.groupBy("key").agg((F.count("*") / GROUP_LINES).cast("int").alias("n")).where("n > 0").select("key", (F.col("n") + 1).alias("parts"))
    rows = meeting.join(parts, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("own", F.pmod("name", "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = F.when(F.col("probes"), F.xxhash64("key", "own", F.col("other").cast("long"))).otherwise(F.xxhash64("key", F.col("other").cast("long"), "own"))
    return rows.select("name", "probes", cell.alias("cell"))


def _near(rows: DataFrame, first: DataFrame, cells: DataFrame, tasks: int, least: int, edits: int) -> DataFrame:
    wanted = cells.join(first, "name").groupBy("doc_id").agg(F.collect_list(F.struct("cell", "probes", "line", "name")).alias("wanted"))
    texts = rows.join(wanted, "doc_id").select("text", "doc_id", "wanted").mapInArrow(
        partial(_texts, least=least), "cell long, probes boolean, doc_id long, line long, name long, text string")
    return texts.groupBy(F.pmod("cell", F.lit(tasks)).alias("task")).applyInArrow(lambda t: _compare(t, edits), "name long")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of ``source_dir`` without repeated lines."""
    return without_repeated_lines(read(spark, source_dir, "documents")).select("doc_id", "n_removed", "text")
