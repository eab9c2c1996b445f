"""Cross-validation: folds that keep copies together, several fits in one model, and wrong labels that are found."""

import numpy as np
import pytest

from docsort.operators.sampling import grouped_folds
from docsort.operators.svm import SvmSettings
from docsort.operators.textmodel import VectorizerSettings, decision_scores, fit_text_classifier, fit_vectors, training_vectors

WORDS = {"Heart": "pulse valve aorta beat", "Bone": "joint fracture spine cast"}


def _texts(n):
    """Made-up reports of two categories that share some of their words; each has one word of its own."""
    return [(i, label, f"patient {i} was seen in the clinic with {words} number{i}") for i, (label, words) in enumerate(list(WORDS.items()) * n)]


def test_folds_share_out_labels_and_keep_copies_together(spark):
    rows = [(i, "ab"[i % 4 == 0], f"text {i}") for i in range(200)] + [(1000 + i, "a", "copied") for i in range(10)] + [(2000, "b", None)]
    frame = spark.createDataFrame(rows, "row_id long, label string, same string")
    fold = {row.row_id: row.fold for row in grouped_folds(frame, ["same"]).collect()}
    assert len(fold) == len(rows) and set(fold.values()) == set(range(5))
    assert len({fold[1000 + i] for i in range(10)}) == 1
    for label in "ab":
        groups = {same: fold[i] for i, each, same in rows if each == label}
        sizes = np.bincount(list(groups.values()), minlength=5)
        assert sizes.max() - sizes.min() <= 1


def test_models_side_by_side_give_the_margins_of_single_ones(spark):
    frame = spark.createDataFrame(_texts(12), "row_id long, label string, text string")
    vectorizer, settings = VectorizerSettings(1, 2, 1, 1000), [SvmSettings(C=C, max_iter=1000, tol=1e-6) for C in (0.1, 5.0)]
    both = decision_scores(fit_vectors(training_vectors(frame, vectorizer), settings), frame, "row_id", "text")
    margins = {row.row_id: row.scores for row in both.collect()}
    for place, one in enumerate(settings):
        for row in decision_scores(fit_text_classifier(frame, vectorizer, one), frame, "row_id", "text").collect():
            assert margins[row.row_id][2 * place : 2 * place + 2] == pytest.approx(row.scores, abs=1e-5)
