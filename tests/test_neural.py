"""The softmax head: its log, its accuracy, and inference on vectors that cannot be scored (made up for the test)."""

import math

import numpy as np
import pandas as pd
import pytest

from docsort.operators import neural
from docsort.plans import neural_jobs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Four separable classes of random vectors, and some odd ones."""
    random = np.random.default_rng(3)
    centres = random.normal(0, 1, (4, 64))
    rows = [(i, [float(x) for x in centres[i % 4] + random.normal(0, 0.3, 64)], 10 * (i % 4)) for i in range(400)]
    rows += [(900, None, 0), (901, [1.0], 0), (902, [math.nan] * 64, 10), (903, rows[0][1], None), (904, [None] * 64, 10)]
    folder = str(tmp_path_factory.mktemp("head"))
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_the_log_has_every_batch_of_every_epoch_and_losses_fall(spark, tables):
    rows = sorted(neural_jobs.loss_by_epoch(spark, tables).collect())
    assert [(row.epoch, row.batches) for row in rows] == [(1, 20), (2, 20), (3, 20)]
    assert rows[0].mean_loss > rows[1].mean_loss > rows[2].mean_loss >= 0


def test_the_head_tells_separable_classes_apart(spark, tables):
    report = {row.label: row for row in neural_jobs.fine_tune_embedding_head(spark, tables).collect()}
    assert {label: row.support for label, row in report.items()} == {0: 20, 10: 20, 20: 20, 30: 20}
    assert min(row.f1 for row in report.values()) > 0.9


def test_vectors_that_cannot_be_scored_get_nulls(spark, tables):
    found = {row.vec_id: row for row in neural_jobs.batch_infer(spark, tables).collect()}
    assert len(found) == 405
    assert all(found[i].logits is None and found[i].prediction is None for i in (900, 901, 904))
    assert found[903].prediction == found[0].prediction == 0


def test_one_task_walks_like_plain_gradient_descent(spark, tmp_path):
    rows = [(i, [float(i % 3), 1.0], i % 2) for i in range(10)]
    frame = spark.createDataFrame(rows, "row_id long, features array<double>, label_id int")
    head = neural.train_softmax_head(frame, 2, str(tmp_path / "log"), (1,), 100, rate=0.5)
    X, y = np.array([[*x, 1.0] for _, x, _ in rows]), np.eye(2)[[label for *_, label in rows]]
    expected = -0.5 * (0.5 - y).T @ X / 10  # one batch from a zero head
    assert np.allclose(np.c_[head.W, head.b], expected)
    assert spark.read.parquet(str(tmp_path / "log" / "losses")).first().loss == pytest.approx(math.log(2))


def test_texts_are_tokenized_a_few_at_a_time():
    class Encoded:
        def __init__(self, text):
            self.ids = [len(text)] * 3

    class Tokenizer:
        most = 0

        def encode_batch(self, texts, add_special_tokens):
            self.most = max(self.most, len(texts))
            return map(Encoded, texts)

    tokenizer, texts = Tokenizer(), pd.Series(["a" * (i % 7) for i in range(1000)] + [None])
    found = list(neural._subword_ids(tokenizer, texts, 2))
    assert found == [[i % 7] * 2 for i in range(1000)] + [[0, 0]]
    assert tokenizer.most == neural.TEXTS_AT_A_TIME
