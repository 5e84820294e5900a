"""Columns of numbers that travel through a shuffle as packed arrays.

Texts hold hundreds of words each, so a row for every word would cost far more than
its value.  A batch of texts sends one row to each bucket instead, with its part of
every column as compressed bytes; ``repartitionById`` brings a bucket's rows to one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def bucket_of(codes: np.ndarray, buckets: int) -> np.ndarray:
    return ((codes.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def press(column: np.ndarray) -> bytes:
    """A column as compressed bytes, the first byte of all values before the second of all."""
    planes = np.ascontiguousarray(column).view(np.uint8).reshape(len(column), column.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def release(pressed: pa.Buffer | bytes, kind: str) -> np.ndarray:
    """The column that :func:`press` compressed."""
    pressed = memoryview(pressed)
    planes = pa.decompress(pressed[8:], int.from_bytes(pressed[:8], "little"), codec="zstd", asbytes=True)
    kind = np.dtype(kind)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(kind.itemsize, -1).T).view(kind).reshape(-1)


def pack_rows(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with its part of every column as bytes."""
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    ends = [*starts[1:], len(order)]
    arrays = [pa.array(numbers, pa.int32())]
    for column in columns.values():
        column = column[order]
        arrays.append(pa.array([press(column[a:b]) for a, b in zip(starts, ends)], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def unpack_rows(batches: Iterator[pa.RecordBatch], **kinds: str) -> list[np.ndarray]:
    """All rows of a partition, column by column."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in kinds}
    for batch in batches:
        for name, kind in kinds.items():
            parts[name] += [release(x.as_buffer(), kind) for x in batch.column(name)]
    return [np.concatenate([np.empty(0, kind), *parts[name]]) for name, kind in kinds.items()]


def unique_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position for each distinct row, in the rows' order, and how often the row occurs."""
    order = np.lexsort(columns[::-1])
    fresh = np.zeros(len(order), dtype=bool)
    fresh[:1] = True
    for column in columns:
        sorted_column = column[order]
        fresh[1:] |= sorted_column[1:] != sorted_column[:-1]
    starts = np.flatnonzero(fresh)
    return order[starts], np.diff(starts, append=len(order))
