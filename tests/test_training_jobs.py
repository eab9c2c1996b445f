"""Training recipes, corpus preparation and the category model on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from docsort.operators import svm
from docsort.plans import model_jobs, recipes


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_prepared_corpus_is_split_by_quota_and_written(spark, tables):
    rows = model_jobs.prepare_corpus(spark, tables)
    total = rows.count()
    assert rows.where("split = 'test'").count() == -(-total // 5)
    assert rows.where(F.col("clean_text").rlike("[^a-z ]")).count() == 0


def test_a_small_sample_of_curvature_leads_to_the_same_optimum(spark, monkeypatch):
    random = [(i % 3, [i % 3, 3 + i * 7 % 11], [1.0, 0.5 + i % 5]) for i in range(90)]
    frame = spark.createDataFrame(random + random[:30], "label_id int, indices array<int>, values array<double>").repartition(4)
    weights, settings = svm.balanced_weights([40, 40, 40]), svm.SvmSettings(C=10, tol=0, abs_tol=1e-7)
    whole = svm.fit_squared_hinge(frame, 14, 3, weights, settings)
    monkeypatch.setattr(svm, "SAMPLE_ROWS", 5)
    monkeypatch.setattr(svm, "NNZ_PER_PARTITION", 50)
    assert abs(svm.fit_squared_hinge(frame, 14, 3, weights, settings) - whole).max() < 1e-6


def test_many_distinct_rows_are_not_multiplied_with_each_other(spark, monkeypatch):
    rows = [(i % 2, [i % 2, 2 + i % 9], [1.0, 0.1 * i]) for i in range(40)]
    frame = spark.createDataFrame(rows, "label_id int, indices array<int>, values array<double>")
    multiplied = []
    gram = svm._gram
    monkeypatch.setattr(svm, "_gram", lambda X: multiplied.append(X.size) or gram(X))
    for most in (40, 39):
        monkeypatch.setattr(svm, "SAMPLE_ROWS", most)
        svm.fit_squared_hinge(frame, 11, 2, svm.balanced_weights([20, 20]))
    assert multiplied == [40]
