"""Number columns that travel between Spark tasks as packed arrays.

Texts give hundreds of positions each. Instead of a row for every position,
a task deals its positions out to buckets and sends one row for each bucket,
with the numbers of a column side by side in a binary value. Spark shuffles
and groups these rows by bucket as it does any others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that a task turns into number arrays at a time.
CHUNK_BYTES = 2_000_000


def deal(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket: ``bucket`` and the columns' values, in order."""
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    ids, starts = np.unique(bucket[order], return_index=True)
    edges = np.append(starts, len(order))
    arrays = [pa.array(ids.astype(np.int64))]
    for values in columns.values():
        values = np.ascontiguousarray(values[order])
        offsets = pa.py_buffer((edges * values.itemsize).astype(np.int64))
        large = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, offsets, pa.py_buffer(values)])
        arrays.append(large.cast(pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *columns])


def gathered(rows: pa.Table, column: str, dtype) -> np.ndarray:
    """The numbers of a packed column of all ``rows``, one after the other."""
    return np.frombuffer(b"".join(rows[column].to_pylist()), dtype=dtype)


def chunks(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[list, ...]]:
    """Rows of Arrow batches in groups of about ``CHUNK_BYTES`` of text.

    The first column is the text and comes as UTF-8 bytes, empty for null."""
    for batch in batches:
        texts = batch.column(columns[0]).cast(pa.binary())
        lengths = np.nan_to_num(np.array(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False), dtype=float))
        group = (np.cumsum(lengths) // CHUNK_BYTES).astype(np.int64)
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                part = [texts.slice(start, end - start).to_pylist()]
                part[0] = [text or b"" for text in part[0]]
                yield (*part, *(batch.column(c).slice(start, end - start).to_pylist() for c in columns[1:]))
