"""Periodic runs of words in texts, found from string synchronising sets.

A run is a stretch that repeats its first words at least three times, such as
a phrase that a generator got stuck in. At every scale, windows of words are
hashed, and a position is selected where its window has the smallest hash of
those around it. The choice depends on nearby words only, so a run selects
the same places in each of its periods. Neighbouring selected positions with
equal context propose their distance as a period. Periods below the smallest
scale would select too much; regions with these are found by comparing every
word with the one so many words before.

Proposed periods are then checked word by word, which gives exact runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.packed import chunks
from storeledger.llm.words import mix, pair

#: Periods below this are compared directly. A power of two, at least 4.
SMALLEST = 8
COPIES = 3
LEAST_WORDS = COPIES * SMALLEST


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _synchronised(names: np.ndarray, width: int) -> np.ndarray:
    """Positions whose name, or that ``width`` later, is the smallest of all
    from one to the other. There is one among any ``width`` positions."""
    least = _window_minimum(names, width + 1)
    return np.flatnonzero((least == names[:len(least)]) | (least == names[width:]))


def _proposals(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods of possible runs from ``SMALLEST`` words on.

    At scale ``n``, contexts of 1.5 and of 2 times ``n`` words find periods
    from ``n`` to their length: they are too long to come twice in a period,
    and short enough to come twice in three."""
    names, width = words, 1
    while width < SMALLEST // 2:
        names, width = pair(names[:-width], names[width:]), 2 * width
    while COPIES * 2 * width <= longest:
        scale = 2 * width
        if len(names) <= 2 * scale:
            return
        selected = _synchronised(names, width)
        names = pair(names[:-width], names[width:])
        for length in (scale + width, 2 * scale):
            at = selected[selected < len(names) - (length - scale)]
            context = pair(names[at], names[at + length - scale])
            order = np.argsort(context, kind="stable")
            at, equal = at[order], context[order][1:] == context[order][:-1]
            distance = np.diff(at)
            found = equal & (distance >= scale) & (distance < 2 * scale)
            yield at[:-1][found], distance[found]
        width = scale


def _stretches(words: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """Start and length of all long enough stretches with the period."""
    same = np.concatenate(([False], words[period:] == words[:-period], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
    long_enough = lengths >= max(LEAST_WORDS, COPIES * period)
    return zip(starts[long_enough].tolist(), lengths[long_enough].tolist())


def find_runs(lists: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of the runs of each list of words, by start, then period."""
    number: dict[bytes, int] = {}
    counts = np.array([len(words) for words in lists], dtype=np.int64)
    starts = np.cumsum(counts + 1) - counts - 1
    ids = np.arange(-1, -counts.sum() - len(lists) - 1, -1)  # unlike any word, and all different
    for at, words in zip(starts.tolist(), lists):
        ids[at:at + len(words)] = [number.setdefault(word, len(number)) for word in words]
    found: list[dict[tuple[int, int], int]] = [{} for _ in lists]

    def keep(text: int, start: int, length: int, period: int) -> None:
        # The same stretch also has all multiples of its period.
        found[text][start, length] = min(period, found[text].get((start, length), period))

    for period in range(1, min(SMALLEST, len(ids))):
        for start, length in _stretches(ids, period):
            text = int(np.searchsorted(starts, start, "right")) - 1
            keep(text, start - int(starts[text]), length, period)
    wanted = set()
    for at, period in _proposals(mix(ids.view(np.uint64)), int(counts.max(initial=0))):
        wanted |= set(zip((np.searchsorted(starts, at, "right") - 1).tolist(), period.tolist()))
    for text, period in wanted:
        if COPIES * period <= counts[text]:
            for start, length in _stretches(ids[starts[text]:starts[text] + counts[text]], period):
                keep(text, start, length, period)
    return [sorted((start, length, period) for (start, length), period in runs.items()) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut to its first period. A word
    goes if any run repeats it."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def _strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_COLUMNS = "struct<start: bigint, length: bigint, period: bigint>"


def _runs(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    fields = [field.name for field in RUN]
    for texts, ids in chunks(batches, "text", "id"):
        lists = [text.split() for text in texts]
        found = find_runs(lists)
        strongest = [run and dict(zip(fields, run)) for run in map(_strongest, found)]
        yield pa.RecordBatch.from_arrays([
            pa.array(ids), pa.array([[dict(zip(fields, run)) for run in runs] for runs in found], pa.list_(RUN)), pa.array(strongest, RUN),
            pa.array([collapse(*pair).decode() for pair in zip(lists, found)], pa.string())], names=[name, "runs", "strongest", "collapsed"])


def periodic_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, runs, strongest, collapsed)`` for every row of ``documents``.

    Words are split at ASCII white space. ``runs`` has start, length and
    smallest period, in words, of every stretch of at least 24 words and three
    periods that no word beside it extends. ``strongest`` is the one with most
    periods, null without any. ``collapsed`` is the text with each run cut to
    its first period and single spaces between words.

    A null text counts as empty. Rows that repeat, or have no id, are treated
    like others. A text is searched whole, within one task, which holds its
    words in memory."""
    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(text_col).alias("text"), F.col(id_col).alias("id")).mapInArrow(
        partial(_runs, name=id_col), f"`{id_col}` {kind}, runs array<{RUN_COLUMNS}>, strongest {RUN_COLUMNS}, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Runs of each of ``documents(doc_id, text)`` as numbers and digests."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    top = F.col("strongest")
    return periodic_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.floor(1000 * top["length"] / top["period"]).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
