"""Class-weighted one-vs-rest linear SVM with squared hinge loss, trained on Spark.

For each class k, with y = +1 on its rows and -1 elsewhere, the model minimises

    0.5 * (|w|^2 + b^2) + sum_i c_i * max(0, 1 - y_i (w . x_i + b))^2

where c_i = C * weight_k on positive rows and C on the rest (with two classes there
is one model and every row takes its own class weight). The intercept is
regularised like any weight. The objective is strictly convex and piecewise
quadratic, so a Newton method reaches the unique optimum.

Training is data-parallel, the way MLlib trains its linear models: the feature rows
stay on the executors; each pass broadcasts the current coefficients, every task sums
its rows' loss and gradient (or Hessian-vector product) for all K classes at once in
NumPy over Arrow batches, and Spark adds the per-task sums with a map-side-combined
aggregate. Only K x (V + 1) numbers reach the driver, which runs Newton's method with
conjugate gradients (Lin, Weng and Keerthi, "Trust region Newton method for large-scale
logistic regression", JMLR 2008).

Few rows decide the curvature: those inside the margin of some class. They are set aside after each Newton
step, so that the conjugate gradients read only them. A step ends where the objective is least along its
direction; a pass finds that point for all classes at once. Equal rows are merged into one that weighs as much, so
oversampled copies cost nothing. Where the distinct rows are few, the conjugate gradients are preconditioned with
their exact curvature, and a Newton step takes one product. And a pass works only on the classes that have
not converged yet, in no more tasks than there are cores, as each task adds a row of sums for every feature.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsort.session import checkpoint_root

log = logging.getLogger(__name__)

# Up to this many distinct rows precondition the solver. The driver holds their features and a square matrix of this size.
SAMPLE_ROWS = 4_000
# Least stored feature weights per training task; more tasks only add per-pass overhead.
NNZ_PER_PARTITION = 500_000


@dataclass(frozen=True)
class SvmSettings:
    """Solver settings. ``max_iter`` bounds Newton iterations; training stops once each
    class's gradient norm is below ``tol`` times its starting norm or below ``abs_tol``
    (the distance to the optimum is at most the gradient norm). The hinge loss is
    fitted by MLlib, which takes ``tol`` for the change of the objective."""

    C: float = 1.0
    max_iter: int = 100
    loss: str = "squared_hinge"  # or "hinge"
    tol: float = 1e-4
    abs_tol: float = 0.0
    max_cg: int = 250


# Step lengths at which the slope of the objective is taken; between two of them it is nearly straight.
STEPS = 2.0 ** np.arange(-6, 4.25, 0.25)
BLOCK_NNZ = 250_000
BLOCK_SCHEMA = "labels binary, copies binary, offsets binary, features binary, indices binary, values binary, nnz long"
ACTIVE_SCHEMA = "curvature binary, offsets binary, features binary, indices binary, values binary"


def _pack_blocks(batches):
    """Packs (label_id, indices, values, copies) rows into blocks of NumPy buffers. A block lists its features once; its indices point there."""
    for rb in batches:
        if rb.num_rows == 0:
            continue
        lab = rb.column(0).to_numpy(zero_copy_only=False).astype(np.int32)
        copies = rb.column(3).to_numpy(zero_copy_only=False).astype(np.float64)
        ind, val = rb.column(1), rb.column(2)
        offs = ind.offsets.to_numpy().astype(np.int64)
        idx = ind.values.to_numpy(zero_copy_only=False)[offs[0] : offs[-1]].astype(np.int32)
        vals = val.values.to_numpy(zero_copy_only=False)[offs[0] : offs[-1]].astype(np.float64)
        offs = offs - offs[0]
        start = 0
        while start < len(lab):
            stop = start + 1
            limit = offs[start] + BLOCK_NNZ
            stop = max(stop, int(np.searchsorted(offs, limit, side="right")) - 1)
            stop = min(stop, len(lab))
            lo, hi = offs[start], offs[stop]
            features, places = np.unique(idx[lo:hi], return_inverse=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "labels": [lab[start:stop].tobytes()],
                    "copies": [copies[start:stop].tobytes()],
                    "offsets": [(offs[start : stop + 1] - lo).tobytes()],
                    "features": [features.tobytes()],
                    "indices": [places.astype(np.int32).tobytes()],
                    "values": [vals[lo:hi].tobytes()],
                    "nnz": [int(hi - lo)],
                },
                schema=pa.schema(
                    [("labels", pa.binary()), ("copies", pa.binary()), ("offsets", pa.binary()), ("features", pa.binary()), ("indices", pa.binary()), ("values", pa.binary()), ("nnz", pa.int64())]
                ),
            )
            start = stop


@dataclass(frozen=True)
class _Costs:
    """What each row costs each model. There is a group of one-vs-rest models (or a single one for two classes) for every C."""

    Cs: np.ndarray
    weights: np.ndarray
    binary: bool

    @property
    def models(self) -> int:
        return len(self.Cs) * (1 if self.binary else len(self.weights))

    def of(self, labels: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row and model: +1 or -1, and the cost c_i of its loss."""
        if self.binary:
            positive, cost = (labels == 1)[:, None], (self.weights[labels] * copies)[:, None]
        else:
            positive = labels[:, None] == np.arange(len(self.weights))[None, :]
            cost = copies[:, None] * np.where(positive, self.weights[None, :], 1.0)
        return np.tile(np.where(positive, 1.0, -1.0), len(self.Cs)), np.hstack([C * cost for C in self.Cs])


class _Rows:
    """Sparse rows with a constant last feature, multiplied with one column for each model."""

    def __init__(self, offsets: np.ndarray, indices: np.ndarray, values: np.ndarray, n_features: int):
        self.size, self.n_features = len(offsets) - 1, n_features
        self.lengths = np.diff(offsets)
        self.filled = np.flatnonzero(self.lengths)
        self.starts = offsets[self.filled] - offsets[0]
        self.indices, self.values = indices.astype(np.int64), values

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(self.size), self.lengths)

    def times(self, W: np.ndarray) -> np.ndarray:
        out = np.zeros((self.size, W.shape[1]))
        if len(self.filled):
            for k, w in enumerate(np.ascontiguousarray(W.T)):
                out[self.filled, k] = np.add.reduceat(self.values * w.take(self.indices), self.starts)
        return out + W[-1]

    def transposed_times(self, A: np.ndarray) -> np.ndarray:
        out = np.empty((self.n_features + 1, A.shape[1]))
        for k, a in enumerate(np.ascontiguousarray(A.T)):
            out[:-1, k] = np.bincount(self.indices, self.values * np.repeat(a, self.lengths), self.n_features)
        out[-1] = A.sum(axis=0)
        return out


def _buffers(batches, *kinds):
    """The columns of each row of binary values, as arrays of the given kinds."""
    for rb in batches:
        for b in range(rb.num_rows):
            yield [np.frombuffer(rb.column(i)[b].as_py(), kind) for i, kind in enumerate(kinds)]


def _blocks(batches, costs: _Costs, models: np.ndarray, n_features: int):
    """Each packed block's rows, its features and the constant one, and the signs and costs of the given models."""
    for labels, copies, offsets, features, indices, values in _buffers(
        batches, np.int32, np.float64, np.int64, np.int32, np.int32, np.float64
    ):
        Y, cost = (each[:, models] for each in costs.of(labels, copies))
        yield _Rows(offsets, indices, values, len(features)), np.append(features, n_features), Y, cost


SUMS_SCHEMA = "part int, sums binary"


def _cut(total: np.ndarray, parts: int) -> pa.RecordBatch:
    """A task's sums in parts, each of which is added up elsewhere."""
    cut = [part.tobytes() for part in np.array_split(total, parts)]
    return pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()), "sums": pa.array(cut, pa.binary())})


def _add_fn(kind: type):
    """Adds up equal parts and gives the sums as numbers of the given kind."""

    def fn(batches):
        found: dict[int, np.ndarray] = {}
        for rb in batches:
            for part, sums in zip(rb.column(0).to_pylist(), rb.column(1), strict=True):
                found[part] = found.get(part, 0.0) + np.frombuffer(sums.as_buffer())
        sums = [total.astype(kind).tobytes() for total in found.values()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(found, pa.int32()), "sums": pa.array(sums, pa.binary())})

    return fn


def _step_fn(bc, costs: _Costs, n_features: int, parts: int):
    """Sums the gradient of the loss at W + D, the loss there, and the slope of the loss along D after each of ``STEPS``."""

    def fn(batches):
        W, D, models = bc.value
        total = np.zeros((n_features + 2 + len(STEPS), W.shape[1]))
        for X, own, Y, cost in _blocks(batches, costs, models, n_features):
            at, along = 1.0 - Y * X.times(W[own]), 0.0
            if D is not None:
                along = Y * X.times(D[own])
                total[n_features + 2 :] += [(-2.0 * cost * along * np.maximum(at - step * along, 0.0)).sum(axis=0) for step in STEPS]
            M = np.maximum(at - along, 0.0)
            total[own] += X.transposed_times(-2.0 * cost * Y * M)
            total[n_features + 1] += (cost * M * M).sum(axis=0)
        yield _cut(total, parts)

    return fn


def _active_fn(bc, costs: _Costs, n_features: int):
    """Keeps the rows inside the margin of any of the models, with the curvature of each one's loss."""

    def fn(batches):
        W, models = bc.value
        for X, own, Y, cost in _blocks(batches, costs, models, n_features):
            curvature = 2.0 * cost * (Y * X.times(W[own]) < 1.0)
            active = curvature.any(axis=1)
            kept = np.repeat(active, X.lengths)
            used = np.zeros(X.n_features, bool)
            used[X.indices[kept]] = True
            columns = {
                "curvature": curvature[active],
                "offsets": np.append(0, np.cumsum(X.lengths[active])),
                "features": own[:-1][used].astype(np.int32),
                "indices": (np.cumsum(used) - 1)[X.indices[kept]].astype(np.int32),
                "values": X.values[kept],
            }
            yield pa.RecordBatch.from_pydict({name: pa.array([column.tobytes()], pa.binary()) for name, column in columns.items()})

    return fn


def _curvature_fn(bc, n_features: int, parts: int):
    """Sums the product of the loss's Hessian with D over the active rows."""

    def fn(batches):
        D, columns, width = bc.value
        total = np.zeros((n_features + 1, D.shape[1]))
        for curvature, offsets, features, indices, values in _buffers(
            batches, np.float64, np.int64, np.int32, np.int32, np.float64
        ):
            X, own = _Rows(offsets, indices, values, len(features)), np.append(features, n_features)
            total[own] += X.transposed_times(curvature.reshape(-1, width)[:, columns] * X.times(D[own]))
        yield _cut(total, parts)

    return fn


class _Passes:
    """Distributed loss / gradient and Hessian-vector passes over cached feature rows."""

    def __init__(self, data: DataFrame, n_features: int, costs: _Costs):
        self.data, self.spark, self.V, self.costs = data, data.sparkSession, n_features, costs
        self.partitions = data.rdd.getNumPartitions()
        self.parts = 1 if self.partitions == 1 else 4 * self.partitions
        self.active: DataFrame | None = None
        self.count, self.seconds = 0, 0.0

    def _sum(self, rows: DataFrame, make, models: np.ndarray, shared: tuple, kind: type = np.float64) -> np.ndarray:
        """Adds up what the tasks find for the given models; the columns of the others are zero."""
        started = time.perf_counter()
        bc = self.spark.sparkContext.broadcast(shared)
        try:
            sums = rows.mapInArrow(make(bc), SUMS_SCHEMA)
            if self.partitions > 1:
                sums = sums.repartition(self.partitions, "part").mapInArrow(_add_fn(kind), SUMS_SCHEMA)
            else:
                kind = np.float64
            found = sorted(sums.toArrow().to_pylist(), key=lambda row: row["part"])
        finally:
            bc.unpersist()
        self.count += 1
        self.seconds += time.perf_counter() - started
        total = np.concatenate([np.frombuffer(row["sums"], kind) for row in found]).reshape(-1, int(models.sum()))
        out = np.zeros((len(total), len(models)))
        out[:, models] = total
        return out

    def step(self, W: np.ndarray, D: np.ndarray | None, models: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The objective of the given models at W + D, its gradient, and its slopes along D after each of ``STEPS``."""
        shared = W[:, models], None if D is None else D[:, models], np.flatnonzero(models)
        out = self._sum(self.data, lambda bc: _step_fn(bc, self.costs, self.V, self.parts), models, shared)
        D = np.zeros_like(W) if D is None else D
        end = W + D
        slopes = out[self.V + 2 :] + (W * D).sum(axis=0) + STEPS[:, None] * (D * D).sum(axis=0)
        return out[self.V + 1] + 0.5 * (end * end).sum(axis=0), out[: self.V + 1] + end, slopes

    def move_to(self, W: np.ndarray, models: np.ndarray) -> None:
        """Sets the rows aside that have a part in the given models' Hessian at W."""
        self.release()
        self.at = self.spark.sparkContext.broadcast((W[:, models], np.flatnonzero(models)))
        self.columns = np.cumsum(models) - 1
        self.width = int(models.sum())
        self.active = self.data.mapInArrow(_active_fn(self.at, self.costs, self.V), ACTIVE_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)

    def hess(self, D: np.ndarray, models: np.ndarray) -> np.ndarray:
        """The product of the given models' Hessian with D, at the place that ``move_to`` was given. Single precision is
        enough between the tasks and the driver, as the gradient that a step ends with is exact."""
        shared = D[:, models].astype(np.float32), self.columns[models], self.width
        return self._sum(self.active, lambda bc: _curvature_fn(bc, self.V, self.parts), models, shared, np.float32) + D

    def release(self) -> None:
        if self.active is not None:
            self.active.unpersist()
            self.at.unpersist()
            self.active = None


class _NoCurvature:
    """The identity as preconditioner: plain conjugate gradients."""

    def move_to(self, W: np.ndarray, models: np.ndarray) -> None:
        pass

    def solve(self, R: np.ndarray, models: np.ndarray) -> np.ndarray:
        return np.where(models, R, 0.0)


class _RowCurvature:
    """The identity plus the curvature of all rows, and its inverse by the Woodbury formula."""

    def __init__(self, rows: pa.Table, n_features: int, costs: _Costs):
        rows = rows.combine_chunks()
        indices, values = (rows.column(name).combine_chunks() for name in ("indices", "values"))
        labels, copies = (rows.column(name).to_numpy() for name in ("label_id", "copies"))
        offsets = indices.offsets.to_numpy()
        self.X = _Rows(offsets, indices.values.to_numpy()[offsets[0] : offsets[-1]], values.flatten().to_numpy(), n_features)
        self.Y, self.cost = costs.of(labels, copies.astype(np.float64))
        self.gram = _gram(self.X)
        self.models: dict[int, list] = {}

    def move_to(self, W: np.ndarray, models: np.ndarray) -> None:
        """Takes the curvature at W of the given models; the others are left as they are."""
        active = self.Y * self.X.times(W) < 1.0
        for k in np.flatnonzero(models):
            rows = np.flatnonzero(active[:, k])
            root = np.sqrt(2.0 * self.cost[rows, k])
            inner = self.gram[np.ix_(rows, rows)] * root * root[:, None]
            inner[np.diag_indices(len(rows))] += 1.0
            self.models[k] = [rows, root, inner, 0]

    def solve(self, R: np.ndarray, models: np.ndarray) -> np.ndarray:
        """The approximate inverse Hessian of the given models times R; zero for the others."""
        T = self.X.times(R)
        U = np.zeros_like(T)
        for k in np.flatnonzero(models):
            rows, root, inner, uses = self.models[k]
            if uses == 1:  # an inverse pays from the second use on
                self.models[k][2] = inner = np.linalg.inv(inner)
            scaled = root * T[rows, k]
            U[rows, k] = root * (inner @ scaled if uses else np.linalg.solve(inner, scaled))
            self.models[k][3] += 1
        return np.where(models, R - self.X.transposed_times(U), 0.0)


def _gram(X: _Rows, common: int = 64) -> np.ndarray:
    """All inner products of the rows. Frequent features are multiplied as a dense matrix, rare ones pair by pair."""
    n = X.size
    order = np.argsort(X.indices, kind="stable")
    feature, row, value = X.indices[order], X.rows[order], X.values[order]
    frequent = np.flatnonzero(np.bincount(feature, minlength=1) > common)
    gram = np.ones((n, n), np.float64)  # the constant feature
    for part in np.array_split(frequent, -(-len(frequent) // 2048) or 1):
        here = np.isin(feature, part)
        dense = np.zeros((n, len(part)), np.float64)
        dense[row[here], np.searchsorted(part, feature[here])] = value[here]
        gram += dense @ dense.T
    rare = ~np.isin(feature, frequent)
    feature, row, value = feature[rare], row[rare], value[rare]
    flat = gram.reshape(-1)
    np.add.at(flat, row * n + row, (value * value))
    for apart in range(1, common):  # a rare feature's rows stand next to each other
        same = np.flatnonzero(feature[apart:] == feature[:-apart]) if apart < len(feature) else np.empty(0, np.int64)
        if not len(same):
            break
        one, other, product = row[same], row[same + apart], (value[same] * value[same + apart])
        np.add.at(flat, one * n + other, product)
        np.add.at(flat, other * n + one, product)
    return gram


def fit_squared_hinge(
    vectors: DataFrame,
    n_features: int,
    n_classes: int,
    class_weights: np.ndarray,
    settings: SvmSettings = SvmSettings(),
    *more: SvmSettings,
) -> np.ndarray:
    """Fits the one-vs-rest models on ``vectors(label_id, indices, values)``.

    Returns a ``(n_features + 1) x n_classes`` array: one column per class, the
    last row holding intercepts. With two classes the single model w is returned
    as the columns (-w, +w), so margins read as [-m, +m]. The models of ``more`` settings are
    fitted in the same passes; their columns follow.
    """
    each = (settings, *more)
    costs = _Costs(np.array([float(s.C) for s in each]), np.asarray(class_weights, dtype=np.float64), n_classes == 2)
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(
        F.col("label_id").cast("int"), F.col("indices").cast("array<int>"), F.col("values").cast("array<double>")
    )
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).checkpoint(eager=True)
    few = rows.toArrow() if rows.count() ** 2 * len(each) <= SAMPLE_ROWS**2 else None
    # Rows are packed once into NumPy blocks of about BLOCK_NNZ weights, so every
    # pass moves a few large binary values from the JVM to Python rather than
    # millions of array elements. The blocks are checkpointed to the shared
    # folder: passes plan a plain scan, and a lost executor re-reads its blocks.
    packed = rows.mapInArrow(_pack_blocks, BLOCK_SCHEMA).checkpoint(eager=True)
    size = packed.agg(F.sum("nnz"), F.count(F.lit(1))).first()
    nnz, blocks = int(size[0] or 0), int(size[1] or 0)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    wanted = max(1, min(packed.rdd.getNumPartitions(), -(-nnz // NNZ_PER_PARTITION), cores))
    data = (packed.coalesce(wanted) if wanted < packed.rdd.getNumPartitions() else packed).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    passes = _Passes(data, n_features, costs)
    try:
        data.count()
        log.info("squared-hinge SVM: %d stored weights in %d blocks, %d tasks", nnz, blocks, wanted)
        near = _NoCurvature() if few is None else _RowCurvature(few, n_features, costs)
        W = _newton_cg(passes, near, n_features + 1, each)
        log.info("squared-hinge SVM: %d distributed passes, %.1f s", passes.count, passes.seconds)
    finally:
        passes.release()
        data.unpersist()
    return np.hstack([part for w in W.T[:, :, None] for part in (-w, w)]) if costs.binary else W


def _newton_cg(passes: _Passes, near: _NoCurvature | _RowCurvature, V1: int, settings: Sequence[SvmSettings]) -> np.ndarray:
    K = passes.costs.models
    tol, abs_tol, max_iter = (np.repeat([getattr(s, name) for s in settings], K // len(settings)) for name in ("tol", "abs_tol", "max_iter"))
    W = np.zeros((V1, K))
    f, G, _ = passes.step(W, None, np.ones(K, bool))
    g0 = np.linalg.norm(G, axis=0)
    for done in range(max(max_iter)):
        gnorm = np.linalg.norm(G, axis=0)
        relative = gnorm / np.maximum(g0, 1e-300)
        log.debug("newton step: largest relative gradient %.3g after %d passes", float(relative.max()), passes.count)
        todo = (gnorm > np.maximum(tol * g0, abs_tol)) & (done < max_iter)
        if not todo.any():
            break
        near.move_to(W, todo)
        passes.move_to(W, todo)
        # As long as rows still enter and leave the margins, a closer solution of the step's equations is no closer to the optimum.
        P = _pcg(passes, near, G, todo, np.minimum(0.1, relative**0.25) * gnorm, max(s.max_cg for s in settings))
        f_new, G_new, slopes = passes.step(W, P, todo)
        step = _least_along(np.vstack([(G * P).sum(axis=0), slopes]))
        other = todo & (np.abs(step - 1.0) > 0.05)
        step = np.where(other, step, 1.0)
        W = W + P * step
        if other.any():
            f_other, G_other, _ = passes.step(W, None, other)
            f_new, G_new = np.where(other, f_other, f_new), np.where(other, G_other, G_new)
        f_new, G_new = np.where(todo, f_new, f), np.where(todo, G_new, G)
        # close to the optimum the objective cannot tell steps apart, but the gradient can
        stuck = (f_new >= f) & (np.linalg.norm(G_new, axis=0) >= gnorm)
        f, G = f_new, G_new
        if stuck[todo].all():
            log.warning("squared-hinge SVM: no further progress at a gradient norm of %.3g", float(gnorm.max()))
            break
    return W


def _least_along(slopes: np.ndarray) -> np.ndarray:
    """The step at which each column's slopes, taken at 0 and at ``STEPS``, reach zero; the longest step if they never do."""
    at = np.append(0.0, STEPS)
    after = np.clip((slopes < 0.0).sum(axis=0), 1, len(STEPS))
    columns = np.arange(slopes.shape[1])
    low, high = slopes[after - 1, columns], slopes[after, columns]
    share = np.where(high > low, -low / np.where(high > low, high - low, 1.0), 1.0)
    return at[after - 1] + np.clip(share, 0.0, 1.0) * (at[after] - at[after - 1])


def _pcg(passes: _Passes, near: _NoCurvature | _RowCurvature, G, todo, tol, max_cg) -> np.ndarray:
    """Solves H P = -G for the models in ``todo`` with preconditioned conjugate gradients."""
    X = np.zeros_like(G)
    R = np.where(todo, -G, 0.0)
    Z = near.solve(R, todo)
    P = Z.copy()
    rz = (R * Z).sum(axis=0)
    live = todo.copy()
    for _ in range(max_cg):
        HP = passes.hess(np.where(live, P, 0.0), live)
        pHp = (P * HP).sum(axis=0)
        alpha = np.where(live & (pHp > 0), rz / np.where(pHp > 0, pHp, 1.0), 0.0)
        X += P * alpha
        R -= HP * alpha
        live &= np.linalg.norm(R, axis=0) > tol
        if not live.any():
            break
        Z = near.solve(R, live)
        rz_new = (R * Z).sum(axis=0)
        P = Z + P * np.where(live, rz_new / np.where(rz > 0, rz, 1.0), 0.0)
        rz = rz_new
    return X


def fit_hinge(
    vectors: DataFrame, n_features: int, n_classes: int, class_weights: np.ndarray, settings: SvmSettings = SvmSettings(loss="hinge")
) -> np.ndarray:
    """Fits the same models with the plain hinge loss ``c_i * max(0, 1 - y_i (w . x_i + b))``, one MLlib ``LinearSVC`` for each.

    Costs and result are those of ``fit_squared_hinge``, but the intercept is not regularised.
    """
    binary = n_classes == 2
    to_vector = F.udf(lambda indices, values: Vectors.sparse(n_features, indices, values), VectorUDT())
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select("label_id", to_vector("indices", "values").alias("features")).checkpoint()
    weights = F.array(*[F.lit(float(w)) for w in class_weights])
    columns = []
    for k in [1] if binary else range(n_classes):
        own = (F.col("label_id") == k).cast("double")
        cost = weights[F.col("label_id")] if binary else F.when(F.col("label_id") == k, float(class_weights[k])).otherwise(1.0)
        labelled = rows.select("features", own.alias("label"), cost.alias("cost"))
        # MLlib divides the loss by the sum of the weights
        strength = 1.0 / (settings.C * labelled.agg(F.sum("cost")).first()[0])
        tolerance = max(settings.tol, 1e-12)
        model = LinearSVC(weightCol="cost", regParam=strength, maxIter=settings.max_iter, tol=tolerance, standardization=False).fit(labelled)
        columns.append(np.append(model.coefficients.toArray(), model.intercept))
    W = np.stack(columns, axis=1)
    return np.hstack([-W, W]) if binary else W


def fit_svm(
    vectors: DataFrame, n_features: int, n_classes: int, class_weights: np.ndarray, settings: SvmSettings, *more: SvmSettings
) -> np.ndarray:
    """Fits the one-vs-rest models with the loss that the settings name; the columns of ``more`` settings follow."""
    each = (settings, *more)
    for s in each:
        if s.loss not in ("squared_hinge", "hinge"):
            raise ValueError("loss must be one of squared_hinge, hinge")
    data = vectors, n_features, n_classes, class_weights
    if all(s.loss == "squared_hinge" for s in each):
        return fit_squared_hinge(*data, *each)
    return np.hstack([fit_hinge(*data, s) if s.loss == "hinge" else fit_squared_hinge(*data, s) for s in each])


def balanced_weights(counts: np.ndarray) -> np.ndarray:
    """Balanced class weights N / (K * n_k)."""
    counts = np.asarray(counts, dtype=np.float64)
    return counts.sum() / (len(counts) * counts)
