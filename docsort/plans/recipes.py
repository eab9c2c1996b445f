"""Training recipes: prepare a labelled corpus, balance, split, fit, evaluate and save.

Each preset fixes the label set, the text, the row filters, the balancing and the
vectoriser and SVM settings. ``run_recipe`` runs one preset over the tables of a
folder and returns the per-label report on the held-out rows; the fitted model,
the probe predictions and the accuracy are written under a new output folder.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsort.functions.text import combine_text, strip_text
from docsort.operators import corpus, metrics, sampling
from docsort.operators.svm import SvmSettings
from docsort.operators.textmodel import TextModel, VectorizerSettings, fit_text_classifier, predict, save_model
from docsort.sources.tables import read_table, small_list
from docsort.session import checkpoint_root, new_output_dir

log = logging.getLogger(__name__)

THREE_LABELS = ("Radiology", "Surgery", "Neurology")
SIX_LABELS = ("Radiology", "Surgery", "Neurology", "Gastroenterology", "Cardiovascular / Pulmonary", "General Medicine")
SEED = 42


@dataclass(frozen=True)
class Recipe:
    """One training preset."""

    name: str
    text: str  # 'clean', 'transcription', 'combined' or 'short'
    labels: tuple[str, ...] | None = None  # None: the 8 commonest raw labels
    min_chars: int | None = None  # keep rows whose stripped text is longer
    drop_blank: bool = False
    cap: tuple[str, int] | None = None  # (label, n) downsampled before splitting
    balance_to: int | None = None  # every label to exactly n rows, before splitting
    seed_rows: bool = False  # add the hand-written seed examples
    coded_notes: bool = False  # add decoded coded notes (transcripts keep only Radiology, Surgery)
    hi: int = 2
    min_df: int = 2
    max_features: int = 100_000
    stop_words: bool = True
    C: float = 1.0
    max_iter: int = 5000
    extra: dict = field(default_factory=dict)


PRESETS: dict[str, Recipe] = {
    r.name: r
    for r in [
        Recipe("cleaned_top8", "clean", hi=2, min_df=2, max_features=50_000, stop_words=False, C=1, max_iter=2000),
        Recipe("raw_top8", "transcription", hi=3, min_df=2, max_features=80_000, C=5, max_iter=3000),
        Recipe("combined_top8", "combined", min_chars=50, hi=2, min_df=2, max_features=100_000, C=1, max_iter=5000),
        Recipe("short_top8", "short", drop_blank=True, hi=3, min_df=1, max_features=50_000, C=10, max_iter=5000),
        Recipe("three_class", "combined", THREE_LABELS, min_chars=50, hi=2, min_df=2, max_features=100_000, C=1),
        Recipe(
            "three_class_capped", "combined", THREE_LABELS, min_chars=50, cap=("Surgery", 400), hi=2, min_df=2,
            max_features=100_000, C=2,
        ),
        Recipe(
            "six_class_seeded", "combined", SIX_LABELS, min_chars=50, balance_to=1000, seed_rows=True, hi=3, min_df=1,
            max_features=150_000, C=5, max_iter=10_000,
        ),
        Recipe(
            "six_class_merged", "combined", SIX_LABELS, min_chars=50, balance_to=1200, coded_notes=True, hi=3,
            min_df=1, max_features=200_000, C=10, max_iter=10_000,
        ),
    ]
}

# Each class stops once its gradient norm is below this share of its starting norm.
RECIPE_TOLERANCE = 1e-4


@dataclass
class RecipeResult:
    report: DataFrame
    model: TextModel
    predictions: DataFrame
    output_dir: str | None


def top8_corpus(transcripts: DataFrame, text_col) -> DataFrame:
    """Rows of the 8 commonest raw labels, with (row_id, text, label) and the label stripped."""
    top = corpus.keep_top_labels(transcripts.withColumn("_raw_label", F.col("medical_specialty")), 8, "_raw_label")
    return top.select("row_id", text_col.alias("text"), strip_text("medical_specialty").alias("label"))


def recipe_corpus(spark: SparkSession, tables_dir: str, r: Recipe) -> DataFrame:
    """The labelled (row_id, text, label) rows of a recipe, before balancing and splitting."""
    t = read_table(spark, tables_dir, "transcripts")
    if r.text == "clean":
        stops = small_list(read_table(spark, tables_dir, "stop_words"), "word")
        rows = top8_corpus(t, F.col("transcription")).where(F.col("text").isNotNull() & F.col("label").isNotNull())
        return corpus.clean_text(rows, "text", stops, read_table(spark, tables_dir, "word_forms"), out="text")
    text = {
        "transcription": F.col("transcription"),
        "combined": combine_text("sample_name", "description", "transcription"),
        "short": combine_text("description", "sample_name"),
    }[r.text]
    if r.labels is None:
        rows = top8_corpus(t, text)
        if r.text == "transcription":
            rows = rows.where(F.col("text").isNotNull())
        rows = rows.where(F.col("label").isNotNull())
    else:
        keep = ("Radiology", "Surgery") if r.coded_notes else r.labels
        rows = t.select("row_id", "transcription", text.alias("text"), strip_text("medical_specialty").alias("label"))
        if not r.coded_notes:
            rows = rows.where(F.col("transcription").isNotNull())
        rows = rows.where(F.col("label").isin(list(keep))).drop("transcription")
    if r.min_chars is not None:
        rows = corpus.drop_short(rows, "text", r.min_chars)
    if r.drop_blank:
        rows = corpus.drop_blank(rows, "text")
    inputs = [("transcripts", rows.withColumnRenamed("row_id", "source_id"))]
    if r.seed_rows:
        seeds = read_table(spark, tables_dir, "example_texts").where(F.col("kind") == "seed")
        inputs.append(("seeds", seeds.select(F.col("example_id").alias("source_id"), "text", "label")))
    if r.coded_notes:
        notes = read_table(spark, tables_dir, "coded_notes")
        decoded = corpus.decode_label_codes(notes, read_table(spark, tables_dir, "specialty_codes"))
        decoded = decoded.where(F.col("label").isin(list(r.labels)))
        inputs.append(("coded_notes", decoded.select(F.col("note_id").alias("source_id"), "text", "label")))
    if len(inputs) == 1:
        return rows
    return corpus.union_corpora(*inputs).select("row_id", "text", "label")


def split_recipe_rows(rows: DataFrame, r: Recipe) -> DataFrame:
    """Caps or balances as the recipe says, then adds the 80/20 ``split``."""
    if r.cap is not None:
        rows = sampling.downsample(rows, r.cap[1], [r.cap[0]], seed=SEED)
    if r.balance_to is not None:
        rows = sampling.balance_classes(rows, list(r.labels), r.balance_to, seed=SEED)
    if r.cap is not None or r.balance_to is not None:
        # The split counts labels and then ranks rows: checkpointing the sampled rows
        # keeps both from recomputing the sampling.
        rows = rows.checkpoint(eager=True)
    return sampling.stratified_split(rows, seed=SEED)


def run_recipe(
    spark: SparkSession, tables_dir: str, r: Recipe, output_dir: str | None = None
) -> RecipeResult:
    """Runs one preset. Fits on train rows only and reports on test rows."""
    checkpoint_root(spark)
    rows = recipe_corpus(spark, tables_dir, r)
    # Checkpointed: the split is read by several jobs, which then plan a plain scan.
    split = split_recipe_rows(rows, r).checkpoint(eager=True)
    stops = tuple(small_list(read_table(spark, tables_dir, "stop_words"), "word")) if r.stop_words else ()
    vec = VectorizerSettings(1, r.hi, r.min_df, r.max_features, True, stops)
    svm = SvmSettings(C=float(r.C), max_iter=r.max_iter, tol=RECIPE_TOLERANCE)
    started = time.perf_counter()
    split.count()
    log.info("%s: corpus and split %.1f s", r.name, time.perf_counter() - started)
    model = fit_text_classifier(split.where(F.col("split") == "train"), vec, svm)
    log.info("%s: fit %.1f s", r.name, time.perf_counter() - started)
    test = split.where(F.col("split") == "test").select("row_id", "text", "label")
    predictions = predict(model, test, "row_id", "text")
    report = metrics.class_report(predictions, "label", "prediction")
    if output_dir is None:
        output_dir = new_output_dir(spark, r.name)
    save_model(model, f"{output_dir}/model")
    log.info("%s: model saved %.1f s", r.name, time.perf_counter() - started)
    predictions.select("row_id", "label", "prediction", "confidence").write.mode("errorifexists").parquet(
        f"{output_dir}/test_predictions"
    )
    log.info("%s: test rows scored %.1f s", r.name, time.perf_counter() - started)
    metrics.accuracy(spark.read.parquet(f"{output_dir}/test_predictions")).write.mode("errorifexists").parquet(
        f"{output_dir}/accuracy"
    )
    probes = read_table(spark, tables_dir, "example_texts").where(F.col("kind") == "probe")
    probe_pred = predict(model, probes.select("example_id", "text", "label"), "example_id", "text")
    probe_pred = probe_pred.select(
        "example_id",
        F.col("label").alias("expected"),
        F.col("prediction").alias("predicted"),
        F.when(F.col("label").isNotNull(), F.col("label") == F.col("prediction")).alias("correct"),
    )
    probe_pred.write.mode("errorifexists").parquet(f"{output_dir}/probes")
    log.info("%s: probes scored %.1f s", r.name, time.perf_counter() - started)
    metrics.whole_percent(spark.read.parquet(f"{output_dir}/probes")).write.mode("errorifexists").parquet(
        f"{output_dir}/probe_score"
    )
    report = metrics.class_report(spark.read.parquet(f"{output_dir}/test_predictions"), "label", "prediction")
    return RecipeResult(report, model, predictions, output_dir)
