"""Linear text classifiers as tables: fit, score, predict, save and load.

A model is four small tables: ``classes(label, label_id, intercept)`` in sorted
label order, ``vocabulary(term, term_id, df, idf)``, ``coefficients(term_id,
label_id, coef)`` (non-zero entries only) and one ``params`` row holding the
n-gram range, the stop words and whether tf is sublinear. Scoring is one
Spark plan: documents are hash-partitioned by key once, and the n-gram counts,
the TF-IDF norm and the per-class sums all run inside those partitions against
broadcast model tables whose size is bounded by the vocabulary cap.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsort.operators import features as FT
from docsort.operators.ranking import bounded_broadcast
from docsort.operators.svm import SvmSettings, balanced_weights, fit_svm
from docsort.session import checkpoint_root
from docsort.sources.tables import literal_frame

log = logging.getLogger(__name__)

# Coefficient tables up to this many rows are broadcast to the scoring tasks.
COEFFICIENT_BROADCAST_MAX_ROWS = 5_000_000


@dataclass(frozen=True)
class VectorizerSettings:
    """How texts become TF-IDF vectors."""

    lo: int = 1
    hi: int = 2
    min_df: int = 1
    max_features: int | None = None
    sublinear: bool = True
    stop_words: tuple[str, ...] = field(default_factory=tuple)


@dataclass
class TextModel:
    """A fitted linear text classifier held as Spark tables."""

    classes: DataFrame
    vocabulary: DataFrame
    coefficients: DataFrame
    vectorizer: VectorizerSettings
    labels: list[str]
    intercepts: list[float]


def _terms(docs: DataFrame, text: str, v: VectorizerSettings) -> DataFrame:
    return FT.add_terms(docs, text, "terms", list(v.stop_words), v.lo, v.hi)


@dataclass
class TrainingVectors:
    """Labelled TF-IDF vectors with the vocabulary that they were made with, ready for any number of fits."""

    rows: DataFrame
    vocabulary: DataFrame
    n_features: int
    vectorizer: VectorizerSettings
    labels: list[str]
    label_counts: list[int]


def fit_text_classifier(
    train: DataFrame,
    vectorizer: VectorizerSettings,
    svm: SvmSettings,
    key: str = "row_id",
    text: str = "text",
    label: str = "label",
) -> TextModel:
    """Fits vocabulary, idf and a balanced one-vs-rest SVM on ``train``.

    Every training row counts in N and in the class weights, including rows
    with no vocabulary term (they train the intercepts).
    """
    return fit_vectors(training_vectors(train, vectorizer, key, text, label), [svm])


def training_vectors(
    train: DataFrame, vectorizer: VectorizerSettings, key: str = "row_id", text: str = "text", label: str = "label"
) -> TrainingVectors:
    """Fits vocabulary and idf on ``train`` and gives its vectors; rows without a label are left out."""
    spark = train.sparkSession
    checkpoint_root(spark)
    rows = train.select(key, text, label).where(F.col(label).isNotNull())
    counts = sorted((r[0], int(r[1])) for r in rows.groupBy(label).count().collect())
    labels = [c[0] for c in counts]
    if len(labels) < 2:
        raise ValueError("training needs at least two labels")
    label_ids = literal_frame(spark, [(lab, i) for i, lab in enumerate(labels)], "label string, label_id int")
    keys = rows.select(key, label).join(F.broadcast(label_ids.withColumnRenamed("label", label)), label)
    keys = keys.select(key, "label_id")
    n_docs = sum(c[1] for c in counts)
    docs = _terms(FT.partition_documents(rows.select(key, text), key), text, vectorizer)
    # Term counts are the expensive part (tokens, n-grams); they are checkpointed
    # once to the shared folder, keeping their partitioning by document key.
    tf = FT.term_frequencies(docs, key, "terms").checkpoint(eager=True)
    log.debug("term counts of %d documents checkpointed", n_docs)
    vocab = FT.fit_vocabulary(tf, vectorizer.min_df, vectorizer.max_features)
    vocab = FT.fit_idf(vocab, n_docs).checkpoint(eager=True)
    n_features = vocab.count()
    log.debug("vocabulary of %d terms checkpointed", n_features)
    weights = FT.tfidf(tf, vocab, key, vectorizer.sublinear, vocabulary_bound=vectorizer.max_features)
    vectors = FT.sparse_vectors(weights, key)
    empty_i = F.array().cast("array<int>")
    empty_v = F.array().cast("array<double>")
    labelled = keys.join(vectors, key, "left").select(
        "label_id", F.coalesce("indices", empty_i).alias("indices"), F.coalesce("values", empty_v).alias("values")
    )
    return TrainingVectors(labelled, vocab, n_features, vectorizer, labels, [c[1] for c in counts])


def fit_vectors(train: TrainingVectors, settings: Sequence[SvmSettings]) -> TextModel:
    """Fits a balanced one-vs-rest SVM for each of the settings on the same vectors.

    The model holds them side by side, so one pass over the texts scores them all: ``scores`` has the margins of all labels for the first
    settings, then those for the next.
    """
    weights = balanced_weights(train.label_counts)
    W = fit_svm(train.rows, train.n_features, len(train.labels), weights, *settings)
    return _model_from_weights(train.rows.sparkSession, W, train.labels * len(settings), train.vocabulary, train.vectorizer)


def _model_from_weights(
    spark: SparkSession, W: np.ndarray, labels: list[str], vocab: DataFrame, vectorizer: VectorizerSettings
) -> TextModel:
    V = W.shape[0] - 1
    term_ids, label_ids = np.nonzero(W[:V])
    pdf = pd.DataFrame(
        {"term_id": term_ids.astype(np.int32), "label_id": label_ids.astype(np.int32), "coef": W[term_ids, label_ids]}
    )
    coefficients = spark.createDataFrame(pdf, "term_id int, label_id int, coef double")
    intercepts = [float(x) for x in W[V]]
    classes = literal_frame(
        spark,
        [(lab, i, intercepts[i]) for i, lab in enumerate(labels)], "label string, label_id int, intercept double"
    )
    return TextModel(classes, vocab.select("term", "term_id", "df", "idf"), coefficients, vectorizer, labels, intercepts)


def decision_scores(model: TextModel, docs: DataFrame, key: str, text: str) -> DataFrame:
    """Adds ``scores``: margins ``w_k . x + b_k`` in label order for every row of ``docs``.

    A text with no known term (or a null text) gets the intercepts alone.
    """
    v = model.vectorizer
    K = len(model.labels)
    base = FT.partition_documents(docs, key)
    terms = _terms(base.select(key, text), text, v)
    tf = FT.term_frequencies(terms, key, "terms")
    weights = FT.tfidf(tf, model.vocabulary, key, v.sublinear, vocabulary_bound=v.max_features)
    # The coefficient table has at most K x max_features rows.
    bound = None if v.max_features is None else K * v.max_features
    coef = (
        F.broadcast(model.coefficients)
        if bound is not None and bound <= COEFFICIENT_BROADCAST_MAX_ROWS
        else bounded_broadcast(model.coefficients, COEFFICIENT_BROADCAST_MAX_ROWS)
    )
    dots = (
        weights.join(coef, "term_id")
        .groupBy(key, "label_id")
        .agg(F.sum(F.col("weight") * F.col("coef")).alias("dot"))
        .groupBy(key)
        .agg(F.map_from_entries(F.collect_list(F.struct("label_id", "dot"))).alias("_dots"))
    )
    intercepts = F.array(*[F.lit(float(b)) for b in model.intercepts])
    scores = F.transform(
        F.sequence(F.lit(0), F.lit(K - 1)),
        lambda k: F.coalesce(F.element_at(F.col("_dots"), k), F.lit(0.0)) + F.element_at(intercepts, k + 1),
    )
    return base.join(dots, key, "left").withColumn("scores", scores).drop("_dots")


def predicted_label(scores, labels: list[str]) -> Column:
    """The label of the largest score; a tie goes to the first label in order."""
    s = F.col(scores) if isinstance(scores, str) else scores
    pos = F.array_position(s, F.array_max(s)).cast("int")
    return F.element_at(F.array(*[F.lit(x) for x in labels]), pos)


def softmax_confidence(scores) -> Column:
    """100 times the largest softmax value of the margins, to one decimal (halves up).

    Computed as 100 / sum_j exp(s_j - max s), so large margins cannot overflow.
    """
    s = F.col(scores) if isinstance(scores, str) else scores
    top = F.array_max(s)
    total = F.aggregate(s, F.lit(0.0), lambda acc, x: acc + F.exp(x - top))
    return F.round(F.lit(100.0) / total, 1)


def predict(model: TextModel, docs: DataFrame, key: str, text: str, out: str = "prediction") -> DataFrame:
    """Adds ``scores``, the predicted label and the softmax confidence."""
    scored = decision_scores(model, docs, key, text)
    return scored.withColumn(out, predicted_label("scores", model.labels)).withColumn(
        "confidence", softmax_confidence("scores")
    )


def save_model(model: TextModel, path: str) -> None:
    """Writes the model tables under ``path``, which must not hold a model yet."""
    v = model.vectorizer
    spark = model.classes.sparkSession
    model.classes.write.mode("errorifexists").parquet(f"{path}/classes")
    model.vocabulary.write.mode("errorifexists").parquet(f"{path}/vocabulary")
    model.coefficients.write.mode("errorifexists").parquet(f"{path}/coefficients")
    params = literal_frame(
        spark,
        [(v.lo, v.hi, v.min_df, v.max_features, v.sublinear, list(v.stop_words))],
        "lo int, hi int, min_df int, max_features int, sublinear boolean, stop_words array<string>",
    )
    params.write.mode("errorifexists").parquet(f"{path}/params")


def load_model(spark: SparkSession, path: str) -> TextModel:
    """Reads a model written by ``save_model``."""
    p = spark.read.parquet(f"{path}/params").first()
    v = VectorizerSettings(p.lo, p.hi, p.min_df, p.max_features, p.sublinear, tuple(p.stop_words))
    classes = spark.read.parquet(f"{path}/classes")
    rows = sorted(classes.collect(), key=lambda r: r.label_id)
    return TextModel(
        classes,
        spark.read.parquet(f"{path}/vocabulary"),
        spark.read.parquet(f"{path}/coefficients"),
        v,
        [r.label for r in rows],
        [float(r.intercept) for r in rows],
    )
