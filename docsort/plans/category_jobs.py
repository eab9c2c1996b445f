"""The category model: training it once, measuring it, and finding it again.

Scoring jobs only load the model. ``category_model_report`` trains and saves one and prints where it lies; the setting
``docsort.category.model`` then names that folder to the scoring jobs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsort.functions.text import combine_text, strip_text
from docsort.operators import corpus, metrics, sampling
from docsort.operators.svm import SvmSettings
from docsort.operators.textmodel import TextModel, VectorizerSettings, fit_text_classifier, load_model, predict, save_model
from docsort.plans.recipes import RECIPE_TOLERANCE
from docsort.session import checkpoint_root, new_output_dir
from docsort.sources.tables import literal_frame, read_table, small_list

log = logging.getLogger(__name__)

MODEL_SETTING = "docsort.category.model"
SEED = 42


def load_category_model(spark: SparkSession) -> tuple[TextModel, str]:
    """The saved model that the setting ``docsort.category.model`` names, and its path. Never trains."""
    path = spark.conf.get(MODEL_SETTING, None)
    if path is None:
        raise ValueError(f"set {MODEL_SETTING} to the folder of a saved model; category_model_report trains and saves one")
    return load_model(spark, path), path


def category_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_id, text, label) of the transcripts that belong to a category: sample name, description and transcription, if longer than
    50 characters together."""
    transcripts = read_table(spark, tables_dir, "transcripts").where(F.col("transcription").isNotNull())
    text = combine_text("sample_name", "description", "transcription")
    rows = transcripts.select("row_id", text.alias("text"), strip_text("medical_specialty").alias("label"))
    categories = read_table(spark, tables_dir, "categories").select(F.col("category").alias("label")).distinct()
    return corpus.drop_short(rows.join(categories, "label", "left_semi"), "text", 50)


def split_category_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows with a ``split``: a fifth of them, by label, is for tests."""
    checkpoint_root(spark)
    rows = category_rows(spark, tables_dir)
    split = sampling.stratified_split(rows.select("row_id", "label"), seed=SEED).select("row_id", "split")
    return rows.join(split, "row_id").checkpoint()


def category_vectorizer(spark: SparkSession, tables_dir: str) -> VectorizerSettings:
    """1-3-grams without stop words, at most 150,000."""
    return VectorizerSettings(1, 3, 1, 150_000, True, tuple(small_list(read_table(spark, tables_dir, "stop_words"), "word")))


def category_svm(C: float) -> SvmSettings:
    """The category model's solver settings for one strength of regularisation."""
    return SvmSettings(C=C, max_iter=1000, tol=RECIPE_TOLERANCE)


def fit_category_model(spark: SparkSession, tables_dir: str, train: DataFrame, C: float = 5.0) -> TextModel:
    """Fits the classifier on all given rows: 1-3-grams without stop words, at most 150,000, and a balanced SVM."""
    return fit_text_classifier(train, category_vectorizer(spark, tables_dir), category_svm(C))


def train_category_model(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Trains on the train rows, saves the model under ``path``, and returns the predictions of the saved model for the test rows."""
    split = split_category_rows(spark, tables_dir)
    save_model(fit_category_model(spark, tables_dir, split.where("split = 'train'").drop("split")), path)
    log.info("category model saved under %s", path)
    return predict(load_model(spark, path), split.where("split = 'test'").drop("split"), "row_id", "text")


def category_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains and saves a category model and reports per label how well it does on transcripts that it has not seen."""
    folder = new_output_dir(spark, "category_model")
    tested = train_category_model(spark, tables_dir, f"{folder}/model")
    tested.select("row_id", "label", "prediction", "confidence").write.parquet(f"{folder}/test_predictions")
    return metrics.class_report(spark.read.parquet(f"{folder}/test_predictions"))


def confidence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the saved category model is right at each tenth of the confidence that users see, on the test rows."""
    model, _ = load_category_model(spark)
    tested = predict(model, split_category_rows(spark, tables_dir).where("split = 'test'").drop("split"), "row_id", "text")
    band = F.least(F.floor(F.col("confidence") / 10), F.lit(9)).cast("int")
    found = tested.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("confidence").alias("mean_confidence"),
        (F.avg((F.col("label") == F.col("prediction")).cast("int")) * 100).alias("right_percent"),
    )
    bands = literal_frame(spark, [(i,) for i in range(10)], "band int")
    return bands.join(found, "band", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
