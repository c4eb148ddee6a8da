"""SimHash near-duplicate detection with pigeonring candidate filtering.

A document's fingerprint has a bit set where over half of its hashed word
shingles have it. Documents whose fingerprints differ in few bits are linked,
directly or through others, to one component.

Cut a fingerprint into a ring of ``m`` segments. If two fingerprints differ
in at most ``d`` bits, then from some segment on, every run of ``l``
consecutive segments differs in at most ``l * d / m`` bits. With four
segments and three bits that means: one segment is equal, it and the next
differ in one bit at most, three in two at most. The equal segment and an
equal half of the next are the join key, the rest of the chain prunes what
meets there, and only survivors get the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.components import components
from storeledger.llm.tables import Workspace, read
from storeledger.llm.words import LOWER

#: Fingerprints that are compared within one task at most.
GROUP_LIMIT = 4096
SEED = 42
SEGMENTS = 4


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's lower-cased word shingles, repeats included."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle, len(words))
    parts = map(line.__getitem__, map(slice, starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist()))
    total, n = np.zeros(64, np.int64), len(words) - size + 1
    hashes = map(xxhash.xxh64_intdigest, parts, repeat(SEED))
    for done in range(0, n, 1 << 16):
        block = np.fromiter(hashes, dtype=">u8", count=min(1 << 16, n - done))
        total += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint((t.as_py() or "").encode(), shingle) for t in batch.column(1)), dtype=np.uint64, count=batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``documents``.

    ``component_id`` is the smallest id that chains of links reach, the row's
    own included; ``fingerprint`` is a signed 64-bit number. A null text
    counts as empty; empty texts have fingerprint zero and link as any other.
    Rows that repeat an id, or have none, take part like all others; a
    component without any id gets null. ``max_bits`` may be 0 to 3."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    spark = documents.sparkSession
    space = Workspace(spark, "simhash")
    id_type = documents.schema[id_col].dataType.simpleString()
    marked = space.store(
        documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
            partial(_fingerprints, shingle=shingle), f"id {id_type}, fingerprint bigint"), "fingerprints")
    smallest = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    linked = components(_links(smallest.select("fingerprint"), space, max_bits), space)
    reach = smallest.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    reach = space.store(reach, "reach")
    named = reach.groupBy("component").agg(F.min("first").alias("component_id"))
    named = reach.join(named, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def _levels() -> list[tuple[int, list[tuple[int, ...]]]]:
    """Segment counts and the segments a key takes, ever more selective.

    After the chains of the ring come keys of all but three of 8 and then of
    16 segments. Two fingerprints within three bits share one of them too, and
    what the last leave open is 12 bits, so no more than 4096 fingerprints can
    share a key there, whatever the data."""
    ring = [(2 * i, 2 * i + 1, (2 * i + 2 + half) % 8) for i in range(SEGMENTS) for half in (0, 1)]
    return [(8, ring)] + [(m, list(combinations(range(m), m - 3))) for m in (8, 16)]


def _keys(fingerprints: DataFrame, segments: int, takes: list[tuple[int, ...]]) -> DataFrame:
    """A row for each fingerprint and key; the key is the masked fingerprint."""
    width = 64 // segments
    masks = [sum(((1 << width) - 1) << (64 - width * (s + 1)) for s in take) for take in takes]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("take"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)])
    return fingerprints.select("fingerprint", F.explode(keys).alias("key"))


def _links(fingerprints: DataFrame, space: Workspace, max_bits: int) -> DataFrame:
    """Links that connect whatever fingerprints within ``max_bits`` connect."""
    fingerprints = space.store(fingerprints, "distinct")
    found = []
    for level, (segments, takes) in enumerate(_levels()):
        keys = _keys(fingerprints, segments, takes)
        sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        sizes = space.store(sizes, f"sizes-{level}")
        few = keys.join(sizes.where(F.col("n") <= GROUP_LIMIT).select("key"), "key")
        groups = few.groupBy("key").agg(F.collect_list("fingerprint").alias("members")).select(
            F.col("key.take").alias("take"), "members")
        links = groups.mapInArrow(partial(_connect, ring=level == 0, max_bits=max_bits), "a bigint, b bigint")
        found.append(space.store(links, f"found-{level}"))
        crowded = sizes.where(F.col("n") > GROUP_LIMIT).select("key")
        if not crowded.head(1):
            break
        fingerprints = space.store(keys.join(crowded, "key").select("fingerprint").distinct(), f"crowded-{level}")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def _connect(batches: Iterator[pa.RecordBatch], ring: bool, max_bits: int) -> Iterator[pa.RecordBatch]:
    """For each group, links that join its members as all their pairs would:
    a search from member to member that leaves out those already reached."""
    for batch in batches:
        a, b = [], []
        for take, members in zip(batch.column(0).to_pylist(), batch.column(1)):
            rest = np.sort(np.array(members.values, dtype=np.int64)).view(np.uint64)
            reached: list[np.uint64] = []
            while len(rest):
                if reached:
                    one = reached.pop()
                else:
                    one, rest = rest[0], rest[1:]
                near = _within(rest ^ one, take // 2 if ring else None, max_bits)
                if near.any():
                    hits = rest[near]
                    a.append(np.full(len(hits), one))
                    b.append(hits)
                    reached.extend(hits)
                    rest = rest[~near]
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])


def _within(differing: np.ndarray, start: int | None, max_bits: int) -> np.ndarray:
    """Which differences pass the chain from ``start`` and the full check.

    The budget of a chain is its share of three bits, the most that keys are
    built for, so smaller ``max_bits`` lose nothing."""
    passed = np.ones(len(differing), dtype=bool)
    if start is not None:
        spent = np.zeros(len(differing), dtype=np.int64)
        for length in range(1, SEGMENTS):
            shift = np.uint64(64 - 16 * ((start + length - 1) % SEGMENTS + 1))
            spent += np.bitwise_count((differing >> shift) & np.uint64(0xFFFF))
            passed &= spent <= length * 3 // SEGMENTS
    passed[passed] = np.bitwise_count(differing[passed]) <= max_bits
    return passed


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and component of every document of ``source_dir``."""
    found = near_duplicates(read(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
