"""Whitening of embeddings: principal components of all distinct vectors, scaled to unit variance.

The covariance is exact. Vectors are rounded to whole numbers; a task cuts the numbers of each dimension into bit planes, packed across
rows into 64-bit words. The number of rows that have bit a in one dimension and bit b in another is a popcount of two planes'
AND, and these counts, weighted by 2^(a+b), add up to the cross-product of the dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from docsort.llm.frames import finite_vectors, free_names, vector_rows

SCALE, ORIGIN = 64, 1_000_000
_ROWS = 1 << 14
_LARGEST = 2**63 - 1


def whole_numbers(vector: str) -> Column:
    """The vector in steps of 1/64, moved so that usual entries are positive. Entries beyond 2^50 count as 2^50."""

    def whole(entry: Column) -> Column:
        bounded = F.greatest(F.least(entry.cast("double"), F.lit(2.0**50)), F.lit(-(2.0**50)))
        return F.floor(bounded * SCALE) + F.lit(ORIGIN).cast("long")

    return F.transform(vector, whole)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """The exact sums of products of each two columns, as Python integers."""
    least = rows.min(axis=0)
    shifted = (rows - least).astype(np.uint64)
    planes, owners, weights = [], [], []
    for column in range(rows.shape[1]):
        for bit in range(int(shifted[:, column].max()).bit_length()):
            bits = np.packbits(((shifted[:, column] >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8))
            planes.append(np.pad(bits, (0, -len(bits) % 8)).view(np.uint64))
            owners.append(column), weights.append(1 << bit)
    products = np.zeros((rows.shape[1], rows.shape[1]), object)
    owners, weights = np.array(owners, np.int64), np.array(weights, object)
    packed = np.array(planes, np.uint64).reshape(len(planes), -1 if planes else 1)
    for plane, owner, weight in zip(packed, owners, weights):
        both = np.bitwise_count(packed & plane).sum(axis=1, dtype=np.int64)
        np.add.at(products[owner], owners, both.astype(object) * weights * weight)
    # undo the shift: (x + m)(y + l) = xy + ml + xl + my, summed over the rows
    least, sums = least.astype(object), shifted.astype(object).sum(axis=0)
    return products + len(rows) * np.outer(least, least) + np.outer(sums, least) + np.outer(least, sums)


@dataclass(frozen=True)
class Whitening:
    """The fitted components: count and sums of the distinct vectors, directions by component, eigenvalues, and how good they are."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(frame: DataFrame, vector: str = "embedding", components: int = 16) -> Whitening | None:
    """Fits components to the distinct rounded vectors; None if there is no usable vector.

    Rows whose vector is null, empty or not finite are left out, and so are vectors of another length than most distinct ones have.
    Directions without variance cannot be scaled to one, so fewer components come back where the vectors span fewer.
    Each task sends one sum for each two dimensions, so what reaches the driver does not grow with the rows.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                rows = vector_rows(batch.column(0).filter(pa.array(lengths == length)))
                rows = np.c_[rows, np.ones(len(rows), np.int64)]  # a column of ones: its products are sums and the count
                for start in range(0, len(rows), _ROWS):
                    totals[length] = totals.get(length, 0) + cross_products(rows[start : start + _ROWS])
        for length, products in totals.items():
            a, b = np.triu_indices(length + 1)
            sums = pa.array([Decimal(value) for value in products[a, b]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(a), length)), pa.array(a), pa.array(b), sums], ["length", "a", "b", "total"])

    distinct = finite_vectors(frame, vector).select(whole_numbers(vector).alias("x")).distinct()
    partial = distinct.mapInArrow(add_up, "length long, a long, b long, total decimal(38,0)")
    found = partial.groupBy("length", "a", "b").agg(F.sum("total").alias("total")).collect()
    counts = {row.length: int(row.total) for row in found if row.a == row.b == row.length}
    if not counts:
        return None
    length = min(counts, key=lambda each: (-counts[each], each))
    products = np.zeros((length + 1, length + 1), object)
    for row in found:
        if row.length == length:
            products[row.a, row.b] = products[row.b, row.a] = int(row.total)
    return _components(counts[length], products[:-1, -1], products[:-1, :-1], components)


def _components(n: int, sums: np.ndarray, products: np.ndarray, components: int) -> Whitening:
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[value / (n * n) for value in row] for row in centred.tolist()])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = np.flatnonzero(values > max(values[0], 0) * 1e-12)[:components]
    directions, values = vectors[:, kept].T, values[kept]
    scaled = directions / np.sqrt(values)[:, None]
    gap = np.abs(scaled @ covariance @ scaled.T - np.eye(len(kept)))
    return Whitening(n, sums, directions, values, values / max(np.trace(covariance), 1e-300), float(gap.max(initial=0)))


def whiten(frame: DataFrame, model: Whitening, vector: str = "embedding", name: str = "whitened", deviation: str = "deviation") -> DataFrame:
    """Replaces the vector by its whitened components, and adds the exact squared distance of n times the vector from the sums.

    Other columns stay. Rows whose vector is null, empty, not finite or of another length than the model's are left out. A squared distance
    beyond the range of a long is null.
    """
    others = [column for column in frame.columns if column != vector]
    (x,) = free_names(frame, "x")
    usable = finite_vectors(frame, vector).where(F.size(vector) == len(model.sums))
    scaled = model.directions.T / np.sqrt(model.eigenvalues)
    bound = int(np.abs(model.sums).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = vector_rows(batch.column(batch.num_columns - 1)) if len(batch) else np.zeros((0, len(model.sums)), np.int64)
            small = model.n * int(np.abs(rows).max(initial=0)) + bound < 2**62
            offset = model.n * rows - model.sums.astype(np.int64) if small else model.n * rows.astype(object) - model.sums
            if len(rows) and int(np.abs(offset).max()) ** 2 * rows.shape[1] > _LARGEST:
                offset = offset.astype(object)
            squares = [int(value) if value <= _LARGEST else None for value in (offset * offset).sum(axis=1)]
            values = (offset / model.n).astype(np.float64) @ scaled
            ends = np.arange(len(rows) + 1, dtype=np.int32) * scaled.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, pa.array(squares, pa.int64())], [*others, name, deviation])

    kept = [frame.schema[column] for column in others]
    schema = T.StructType([*kept, T.StructField(name, T.ArrayType(T.DoubleType())), T.StructField(deviation, T.LongType())])
    return usable.select(*others, whole_numbers(vector).alias(x)).mapInArrow(project, schema)
