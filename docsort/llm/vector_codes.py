"""Product quantisation: a vector becomes one short code for each of its parts, by codebooks learned from all vectors.

Every part is compared with all entries of its codebook. The distinct parts of a batch, sorted, form a trie with one level for
each dimension. Parts that begin alike share the distances added up so far, so each node of the trie adds one dimension only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from docsort.llm.frames import finite_vectors, vector_rows

_SUBTREE = 1024


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, and its squared distance; a tie goes to the first entry.

    The parts are distinct and sorted by their first dimension, then the next. The trie is walked depth first. Subtrees of up to
    a thousand leaves are worked through level by level, which bounds memory however many parts there are.
    """
    width = parts.shape[1]
    choice, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    waiting = [(0, len(parts), 0, np.zeros(len(entries), np.int64))] if len(parts) else []
    while waiting:
        low, high, depth, reached = waiting.pop()
        if high - low > _SUBTREE:
            values = parts[low:high, depth]
            cuts = [0, *(np.flatnonzero(np.diff(values)) + 1), high - low]
            for start, end in zip(cuts[-2::-1], cuts[:0:-1]):
                waiting.append((low + start, low + end, depth + 1, reached + (values[start] - entries[:, depth]) ** 2))
            continue
        node, totals = np.zeros(high - low, np.int64), reached[None]
        for level in range(depth, width):
            values = parts[low:high, level]
            new = np.r_[True, (np.diff(node) != 0) | (np.diff(values) != 0)]
            first = np.flatnonzero(new)
            totals = totals[node[first]] + (values[first, None] - entries[:, level]) ** 2
            node = np.cumsum(new) - 1
        choice[low:high] = totals.argmin(axis=1)
        distance[low:high] = totals.min(axis=1)
    return choice, distance


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in sorted order, how often each occurs, and where each row went."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.r_[True, (np.diff(ordered, axis=0) != 0).any(axis=1)][: len(parts)]
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], np.bincount(place), place


def _whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Scaled and floored entries. Those beyond 2^27 count as 2^27, so that no squared distance overflows."""
    return np.clip(np.floor(scale * vectors.astype(np.float64)), -(2.0**27), 2.0**27).astype(np.int64)


@dataclass(frozen=True)
class Codebooks:
    """Whole-number entries by part, entry and position within the part, and the factor that vectors are scaled by."""

    entries: np.ndarray
    scale: int

    @property
    def dims(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """The SHA-256 of all entries as decimal numbers with commas between them."""
        return hashlib.sha256(",".join(str(value) for value in self.entries.ravel().tolist()).encode()).hexdigest()

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """The scaled and floored vectors, cut into parts: by part, row and position."""
        whole = _whole_numbers(vectors, self.scale)
        return whole.reshape(len(vectors), len(self.entries), -1).transpose(1, 0, 2)


def learn_codebooks(
    frame: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16, size: int = 64, rounds: int = 2, scale: int = 256
) -> Codebooks | None:
    """Learns a codebook for each part from all vectors; None if there is no vector to learn from.

    The vectors with the least keys give the first entries (a row without key comes last). Each round assigns every part to its nearest
    entry and moves each entry to the floored mean of its parts; an entry without parts stays. Rows whose vector is null, empty or
    not finite teach nothing, nor do vectors whose length differs from that of the first or does not divide into parts.
    Each task sends one sum for each entry and dimension, so a round moves no vectors.
    """
    usable = finite_vectors(frame, vector).where(F.size(vector) % parts == 0).select(F.col(key).alias("k"), F.col(vector).alias("v"))
    first = usable.orderBy(F.asc_nulls_last("k"), "v").limit(size).collect()
    if not first:
        return None
    start = np.array([row.v for row in first if len(row.v) == len(first[0].v)], np.float64)
    whole = _whole_numbers(start, scale).reshape(len(start), parts, -1)
    books = Codebooks(whole.transpose(1, 0, 2).copy(), scale)
    vectors = usable.where(F.size("v") == books.dims).select("v")
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    n_parts, n_entries, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)  # the last place counts the parts
        for batch in batches:
            for number, rows in enumerate(books.parts(vector_rows(batch.column(0))) if len(batch) else ()):
                distinct, counts, _ = distinct_parts(rows)
                choice, _ = nearest_entries(distinct, books.entries[number])
                np.add.at(sums[number], choice, np.c_[distinct, np.ones_like(counts)] * counts[:, None])
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], ["slot", "total"])

    found = vectors.mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(n_parts * n_entries * (width + 1), np.int64)
    sums[found["slot"].to_numpy()] = found["total"].to_numpy()
    sums = sums.reshape(n_parts, n_entries, width + 1)
    counts = sums[:, :, width:]
    return Codebooks(np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books.entries), books.scale)


def encode(frame: DataFrame, books: Codebooks, vector: str = "embedding", code: str = "code", error: str = "error") -> DataFrame:
    """Replaces the vector by its code (one byte for each part) and the squared distance between the scaled vector and its entries.

    Other columns stay. Rows whose vector is null, empty, not finite or of another length than the codebooks are left out.
    """
    usable = finite_vectors(frame, vector).where(F.size(vector) == books.dims)
    others = [name for name in frame.columns if name != vector]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((len(batch), len(books.entries)), np.uint8)
            errors = np.zeros(len(batch), np.int64)
            for number, rows in enumerate(books.parts(vector_rows(batch.column(batch.num_columns - 1))) if len(batch) else ()):
                distinct, _, place = distinct_parts(rows)
                choice, distance = nearest_entries(distinct, books.entries[number])
                codes[:, number] = choice[place]
                errors += distance[place]
            packed = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed, pa.array(errors)], [*others, code, error])

    kept = [frame.schema[name] for name in others]
    schema = T.StructType([*kept, T.StructField(code, T.BinaryType()), T.StructField(error, T.LongType())])
    return usable.select(*others, vector).mapInArrow(assign, schema)
