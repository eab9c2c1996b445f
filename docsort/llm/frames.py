"""Small helpers that the operators of this subpackage share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def free_names(frame: DataFrame, *wanted: str) -> list[str]:
    """The wanted names, each with underscores put before it until no column of the frame has it."""
    taken, names = {name.lower() for name in frame.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        names.append(name)
    return names


def let(value: Column, body) -> Column:
    """Evaluates a value once and hands it to the body, inside a lambda too."""
    return F.transform(F.array(value), body)[0]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow column as one UTF-8 array and the offsets of each; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, so that what a function builds from one of them stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, as sorted ranges that neither overlap nor touch."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    return starts[new], reach[np.r_[new[1:] - 1, len(starts) - 1]]


def finite_vectors(frame: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not empty and holds finite numbers only."""
    finite = F.forall(vector, lambda entry: F.coalesce(F.abs(entry) < float("inf"), F.lit(False)))
    return frame.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


def vector_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of lists of one length, without nulls, as a matrix with a row for each list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
