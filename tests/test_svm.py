import numpy as np
import pytest

from docsort.operators import svm
from docsort.operators.svm import SvmSettings, balanced_weights, fit_squared_hinge, fit_svm
from docsort.operators.textmodel import softmax_confidence

EXACT = SvmSettings(C=1.0, max_iter=100, tol=0.0, abs_tol=1e-10)


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "label_id int, indices array<int>, values array<double>")


def test_three_one_hot_rows(spark):
    rows = [(k, [k], [1.0]) for k in range(3)]
    W = fit_squared_hinge(_vectors(spark, rows), 3, 3, balanced_weights([1, 1, 1]), EXACT)
    assert W[:, 0] == pytest.approx([22 / 27, -14 / 27, -14 / 27, -2 / 9], abs=1e-7)
    assert W[:, 1] == pytest.approx([-14 / 27, 22 / 27, -14 / 27, -2 / 9], abs=1e-7)


def test_uneven_classes_weight_positive_rows_only(spark):
    rows = [(0, [0], [1.0]), (0, [0], [1.0]), (1, [1], [1.0]), (2, [2], [1.0])]
    W = fit_squared_hinge(_vectors(spark, rows), 3, 3, balanced_weights([2, 1, 1]), EXACT)
    assert W[:, 0] == pytest.approx([0.871287, -0.534653, -0.534653, -0.198020], abs=1e-6)
    assert W[:, 1] == pytest.approx([-0.614801, 0.895636, -0.512334, -0.231499], abs=1e-6)


def _objective(w, X, y, c):
    m = np.maximum(0.0, 1.0 - y * (X @ w))
    return 0.5 * w @ w + (c * m * m).sum()


def _brute_force(X, y, c, iters=20000, lr=None):
    """Plain gradient descent on the same objective (bias as a constant feature)."""
    w = np.zeros(X.shape[1])
    L = 1.0 + 2.0 * c.max() * np.linalg.norm(X, 2) ** 2
    for _ in range(iters):
        m = np.maximum(0.0, 1.0 - y * (X @ w))
        g = w - 2.0 * X.T @ (c * y * m)
        w -= g / L
    return w


def test_binary_matches_brute_force_and_partitioning(spark):
    rng = np.random.default_rng(3)
    n, d = 40, 6
    X = rng.normal(size=(n, d)) * (rng.random((n, d)) < 0.6)
    lab = (X[:, 0] + 0.5 * rng.normal(size=n) > 0).astype(int)
    rows = []
    for i in range(n):
        idx = np.nonzero(X[i])[0]
        rows.append((int(lab[i]), idx.tolist(), X[i, idx].tolist()))
    counts = np.bincount(lab, minlength=2)
    weights = balanced_weights(counts)
    C = 2.0
    Xb = np.hstack([X, np.ones((n, 1))])
    y = np.where(lab == 1, 1.0, -1.0)
    c = C * weights[lab]
    expected = _brute_force(Xb, y, c)
    settings = SvmSettings(C=C, max_iter=100, tol=0.0, abs_tol=1e-9)
    for parts in (1, 3):
        W = fit_squared_hinge(_vectors(spark, rows).repartition(parts), d, 2, weights, settings)
        assert W[:, 1] == pytest.approx(expected, abs=1e-5)
        assert W[:, 0] == pytest.approx(-expected, abs=1e-5)
        assert _objective(W[:, 1], Xb, y, c) <= _objective(expected, Xb, y, c) + 1e-9


def test_rows_without_terms_train_intercepts(spark):
    rows = [(0, [], []), (0, [], []), (1, [0], [1.0])]
    W = fit_squared_hinge(_vectors(spark, rows), 1, 2, balanced_weights([2, 1]), EXACT)
    assert np.isfinite(W).all() and W[1, 1] < 0


def _random_rows(n, d, classes, seed):
    rng = np.random.default_rng(seed)
    X = rng.random((n, d)) * (rng.random((n, d)) < 0.4)
    labels = (X[:, :classes] + 0.1 * rng.random((n, classes))).argmax(axis=1)
    return [(int(k), np.flatnonzero(x).tolist(), x[x > 0].tolist()) for k, x in zip(labels, X)], np.bincount(labels, minlength=classes)


@pytest.mark.parametrize("classes", [2, 3])
def test_settings_fitted_together_give_the_models_of_separate_fits(spark, monkeypatch, classes):
    rows, counts = _random_rows(200, 12, classes, 5)
    vectors, weights = _vectors(spark, rows).repartition(3), balanced_weights(counts)
    settings = [SvmSettings(C=C, tol=0.0, abs_tol=1e-8) for C in (1.0, 10.0)]
    apart = np.hstack([fit_squared_hinge(vectors, 12, classes, weights, s) for s in settings])
    monkeypatch.setattr(svm, "SAMPLE_ROWS", 0)
    monkeypatch.setattr(svm, "NNZ_PER_PARTITION", 300)
    assert fit_svm(vectors, 12, classes, weights, *settings) == pytest.approx(apart, abs=1e-6)


def test_conjugate_gradients_read_only_rows_inside_a_margin(spark):
    # with w = 2 the first two rows lie outside the margins of both labels
    rows = [(1, [0], [1.0], 1), (0, [0], [-1.0], 1), (1, [0], [0.25], 1), (0, [], [], 1)]
    data = spark.createDataFrame(rows, "label_id int, indices array<int>, values array<double>, copies long").coalesce(1)
    data = data.mapInArrow(svm._pack_blocks, svm.BLOCK_SCHEMA)
    passes = svm._Passes(data, 1, svm._Costs(np.array([1.0]), np.ones(2), True))
    W, model = np.array([[2.0], [0.0]]), np.array([True])
    passes.move_to(W, model)
    curvature = b"".join(row.curvature for row in passes.active.collect())
    assert np.frombuffer(curvature).tolist() == [2.0, 2.0]
    assert passes.hess(np.array([[1.0], [0.0]]), model)[:, 0] == pytest.approx([1 + 2 * 0.25**2, 2 * 0.25])
    passes.release()


def test_confidence_goldens(spark):
    rows = [([2.0, 1.0, 0.0],), ([0.0, 0.0, 0.0],), ([1000.0, 0.0, 0.0],), ([16 / 27, -20 / 27, -20 / 27],)]
    df = spark.createDataFrame(rows, "s array<double>")
    assert [r[0] for r in df.select(softmax_confidence("s")).collect()] == [66.5, 33.3, 100.0, 65.5]


def test_hinge_loss_reaches_the_least_objective(spark):
    rng = np.random.default_rng(6)
    X = rng.normal(size=(60, 3))
    lab = rng.integers(0, 3, 60)
    rows = [(int(k), [0, 1, 2], x.tolist()) for k, x in zip(lab, X)]
    weights = balanced_weights(np.bincount(lab))
    W = fit_svm(_vectors(spark, rows), 3, 3, weights, SvmSettings(C=0.5, max_iter=300, tol=1e-10, loss="hinge"))

    def objective(w, k):
        y, c = np.where(lab == k, 1.0, -1.0), 0.5 * np.where(lab == k, weights[k], 1.0)
        return 0.5 * w[:3] @ w[:3] + (c * np.maximum(0, 1 - y * (X @ w[:3] + w[3]))).sum()

    for k in range(3):
        best = objective(W[:, k], k)
        for scale in (0.3, 0.03, 0.003):  # the objective is convex: no better point nearby, none at all
            assert all(objective(W[:, k] + scale * step, k) > best - 1e-3 for step in rng.normal(size=(200, 4)))


def test_an_unknown_loss_is_an_error(spark):
    with pytest.raises(ValueError, match="squared_hinge"):
        fit_svm(_vectors(spark, [(0, [0], [1.0])]), 1, 2, np.ones(2), SvmSettings(loss="log"))
