"""Named jobs over a folder of tables: sampling, features, training, scoring, evaluation.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that
must leave files behind (models, written corpora, appended reports) write them
under a new folder below the session's work folder (see ``docsort.session``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsort.functions.text import combine_text, strip_text
from docsort.operators import corpus, metrics, sampling
from docsort.operators import features as FT
from docsort.operators.classify import classified_pastes, first_keyword_category, match_keywords
from docsort.operators.svm import SvmSettings
from docsort.operators.textmodel import (
    TextModel,
    VectorizerSettings,
    decision_scores,
    fit_text_classifier,
    predict,
    predicted_label,
    softmax_confidence,
)
from docsort.plans import recipes
from docsort.plans.category_jobs import load_category_model
from docsort.session import checkpoint_root, new_output_dir
from docsort.sources import report_log
from docsort.sources.tables import read_table, small_list

log = logging.getLogger(__name__)

SEED = 42
SIX_LABELS = list(recipes.SIX_LABELS)
THREE_LABELS = list(recipes.THREE_LABELS)
DEFAULT_CATEGORY = "General Medicine"


def _stops(spark: SparkSession, d: str) -> list[str]:
    return small_list(read_table(spark, d, "stop_words"), "word")


def _categories(spark: SparkSession, d: str) -> list[tuple[str, list[str]]]:
    rows = read_table(spark, d, "categories").select("category", "keywords").limit(10_001).collect()
    if len(rows) > 10_000:
        raise ValueError("categories table too large")
    return [(r[0], list(r[1] or [])) for r in rows]


def labelled_transcripts(spark: SparkSession, d: str, labels: list[str] | None = None) -> DataFrame:
    """(row_id, text, label) of transcripts with a transcription; label stripped, and
    among ``labels`` when given."""
    t = read_table(spark, d, "transcripts").where(F.col("transcription").isNotNull())
    rows = t.select("row_id", F.col("transcription").alias("text"), strip_text("medical_specialty").alias("label"))
    return rows.where(F.col("label").isin(labels)) if labels is not None else rows.where(F.col("label").isNotNull())


# ---------------------------------------------------------------- sampling


def stratified_split(spark: SparkSession, d: str) -> DataFrame:
    """Top-8-label transcripts split 80/20 with exact per-label quotas."""
    t = read_table(spark, d, "transcripts")
    rows = recipes.top8_corpus(t, F.col("transcription")).where(F.col("text").isNotNull())
    return sampling.stratified_split(rows.select("row_id", "label"), seed=SEED).select("row_id", "label", "split")


def downsample(spark: SparkSession, d: str) -> DataFrame:
    """Three-class transcripts with Surgery capped at 400 rows."""
    rows = labelled_transcripts(spark, d, THREE_LABELS).select("row_id", "label")
    return sampling.downsample(rows, 400, ["Surgery"], seed=SEED).select(*rows.columns)


def oversample(spark: SparkSession, d: str) -> DataFrame:
    """1,000 draws with replacement from every six-category label."""
    rows = labelled_transcripts(spark, d, SIX_LABELS).select("row_id", "label")
    return sampling.oversample(rows, 1000, seed=SEED, labels=SIX_LABELS)


def balance_classes(spark: SparkSession, d: str) -> DataFrame:
    """Every six-category label brought to exactly 1,000 rows."""
    rows = labelled_transcripts(spark, d, SIX_LABELS).select("row_id", "label")
    return sampling.balance_classes(rows, SIX_LABELS, 1000, seed=SEED)


def class_weights(spark: SparkSession, d: str) -> DataFrame:
    """Balanced weights N / (K n_k) of the six-category corpus."""
    rows = labelled_transcripts(spark, d, SIX_LABELS)
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # The window spans the per-label counts: one row per label.
    every = Window.partitionBy()
    return counts.select(
        "label", "n", (F.sum("n").over(every) / (F.count(F.lit(1)).over(every) * F.col("n"))).alias("weight")
    )


def encode_labels(spark: SparkSession, d: str) -> DataFrame:
    """Label ids 0..K-1 in sorted order over transcripts with text and label."""
    return sampling.encode_labels(labelled_transcripts(spark, d))


def shuffle_rows(spark: SparkSession, d: str) -> DataFrame:
    """All transcripts in a seeded order."""
    return sampling.shuffle_rows(read_table(spark, d, "transcripts").select("row_id"), SEED)


def assign_batches(spark: SparkSession, d: str) -> DataFrame:
    """Batches of 16 transcripts for epochs 1..3, reshuffled each epoch."""
    rows = read_table(spark, d, "transcripts").where(F.col("transcription").isNotNull()).select("row_id")
    return sampling.assign_batches(rows, 16, (1, 2, 3), SEED)


def six_class_stage_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows per label after filtering, after adding seed rows and after balancing to 1,000."""
    r = recipes.PRESETS["six_class_seeded"]
    t = read_table(spark, d, "transcripts").where(F.col("transcription").isNotNull())
    filtered = corpus.drop_short(
        t.select(
            "row_id",
            combine_text("sample_name", "description", "transcription").alias("text"),
            strip_text("medical_specialty").alias("label"),
        ).where(F.col("label").isin(SIX_LABELS)),
        "text",
        50,
    )
    seeded = recipes.recipe_corpus(spark, d, r)
    balanced = sampling.balance_classes(seeded, SIX_LABELS, 1000, seed=SEED)
    parts = [(n, df) for n, df in [("filtered", filtered), ("seeded", seeded), ("balanced", balanced)]]
    out = None
    for name, df in parts:
        c = df.groupBy("label").agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "label", "n")
        out = c if out is None else out.unionByName(c)
    return out


# ---------------------------------------------------------------- features


def _transcript_terms(spark: SparkSession, d: str, hi: int = 2) -> DataFrame:
    t = read_table(spark, d, "transcripts").where(F.col("transcription").isNotNull()).select("row_id", "transcription")
    docs = FT.partition_documents(t, "row_id")
    return FT.add_terms(docs, "transcription", "terms", _stops(spark, d), 1, hi)


def term_frequencies(spark: SparkSession, d: str) -> DataFrame:
    """Count and sublinear weight of each 1-2-gram per transcript."""
    return FT.term_frequencies(_transcript_terms(spark, d), "row_id", "terms")


def _vocabulary(spark: SparkSession, d: str):
    docs = _transcript_terms(spark, d)
    checkpoint_root(spark)
    # Term counts feed the vocabulary, its cut and the weights: checkpointed once.
    tf = FT.term_frequencies(docs, "row_id", "terms").checkpoint(eager=True)
    vocab = FT.fit_vocabulary(tf, 2, 50_000)
    return docs, tf, vocab


def _n_transcripts(spark: SparkSession, d: str) -> int:
    return read_table(spark, d, "transcripts").where(F.col("transcription").isNotNull()).count()


def fit_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    """The 1-2-gram vocabulary of the transcripts: min_df 2, top 50,000 by total count."""
    return _vocabulary(spark, d)[2]


def fit_idf(spark: SparkSession, d: str) -> DataFrame:
    """Smoothed idf of every vocabulary term."""
    _, _, vocab = _vocabulary(spark, d)
    return FT.fit_idf(vocab, _n_transcripts(spark, d)).select("term", "df", "idf")


def tfidf(spark: SparkSession, d: str) -> DataFrame:
    """L2-normalised sublinear TF-IDF weights of every transcript over the vocabulary."""
    _, tf, vocab = _vocabulary(spark, d)
    vocab = FT.fit_idf(vocab, _n_transcripts(spark, d)).checkpoint(eager=True)
    return FT.tfidf(tf, vocab, "row_id", vocabulary_bound=50_000)


# ---------------------------------------------------------------- training


def fit_svm(spark: SparkSession, d: str) -> DataFrame:
    """Three-class squared-hinge SVM on 1-2-gram TF-IDF, solved to the optimum.

    Rows (label, term, coef) for every vocabulary term, and (label, null, b) for intercepts.
    """
    rows = labelled_transcripts(spark, d, THREE_LABELS)
    vec = VectorizerSettings(1, 2, 2, 100_000, True, tuple(_stops(spark, d)))
    # A gradient norm below 1e-6 puts every coefficient within 1e-6 of the optimum
    # (the objective is 1-strongly convex).
    model = fit_text_classifier(rows, vec, SvmSettings(C=1.0, max_iter=100, tol=0.0, abs_tol=1e-6))
    per_label = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(i).alias("label_id")) for i, lab in enumerate(model.labels)])
    dense = model.vocabulary.select("term", "term_id", F.inline(per_label))
    coefs = dense.join(model.coefficients, ["term_id", "label_id"], "left").select(
        "label", "term", F.coalesce("coef", F.lit(0.0)).alias("coef")
    )
    intercepts = model.classes.select("label", F.lit(None).cast("string").alias("term"), F.col("intercept").alias("coef"))
    return coefs.unionByName(intercepts)


def _run_recipe(name: str):
    def job(spark: SparkSession, d: str) -> DataFrame:
        return recipes.run_recipe(spark, d, recipes.PRESETS[name]).report

    job.__name__ = f"train_{name}"
    job.__doc__ = f"Runs the '{name}' training recipe and returns its per-label test report."
    return job


train_cleaned_top8 = _run_recipe("cleaned_top8")
train_raw_top8 = _run_recipe("raw_top8")
train_combined_top8 = _run_recipe("combined_top8")
train_short_top8 = _run_recipe("short_top8")
train_three_class = _run_recipe("three_class")
train_three_class_capped = _run_recipe("three_class_capped")
train_six_class_seeded = _run_recipe("six_class_seeded")
train_six_class_merged = _run_recipe("six_class_merged")


def prepare_corpus(spark: SparkSession, d: str) -> DataFrame:
    """Top-8 transcripts with cleaned text and an 80/20 split, written as CSV (all, train, test)."""
    from docsort.sources.csv import write_corpus_csv

    t = read_table(spark, d, "transcripts")
    rows = recipes.top8_corpus(t, F.col("transcription")).where(F.col("text").isNotNull() & F.col("label").isNotNull())
    cleaned = corpus.clean_text(rows, "text", _stops(spark, d), read_table(spark, d, "word_forms"))
    split = sampling.stratified_split(cleaned, seed=SEED).select("row_id", "text", "label", "clean_text", "split")
    out = new_output_dir(spark, "prepared_corpus")
    split.write.parquet(f"{out}/prepared")
    stored = spark.read.parquet(f"{out}/prepared")
    cols = ["text", "label", "clean_text"]
    write_corpus_csv(stored.select(*cols), f"{out}/cleaned_data")
    write_corpus_csv(stored.where(F.col("split") == "train").select(*cols), f"{out}/train")
    write_corpus_csv(stored.where(F.col("split") == "test").select(*cols), f"{out}/test")
    return stored


# ---------------------------------------------------------------- scoring


def _distinct_pastes(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "pastes").dropDuplicates(["paste_id"])


def score_documents(spark: SparkSession, d: str) -> DataFrame:
    """Margins, predicted category and confidence of every pasted text."""
    model = load_category_model(spark)[0]
    pastes = _distinct_pastes(spark, d).where(F.col("text").isNotNull()).select("paste_id", "text")
    scored = decision_scores(model, pastes, "paste_id", "text")
    return scored.select(
        "paste_id", "scores", predicted_label("scores", model.labels).alias("category"), softmax_confidence("scores").alias("confidence")
    )


def spot_check_probes(spark: SparkSession, d: str) -> DataFrame:
    """Predictions for the probe sentences, marked right or wrong where a label is known."""
    model = load_category_model(spark)[0]
    probes = read_table(spark, d, "example_texts").where(F.col("kind") == "probe").select("example_id", "label", "text")
    pred = predict(model, probes, "example_id", "text")
    out = pred.select(
        "example_id",
        F.col("label").alias("expected"),
        F.col("prediction").alias("predicted"),
        F.when(F.col("label").isNotNull(), F.col("label") == F.col("prediction")).alias("correct"),
    )
    folder = new_output_dir(spark, "spot_check")
    out.write.parquet(f"{folder}/probes")
    stored = spark.read.parquet(f"{folder}/probes")
    metrics.whole_percent(stored).write.parquet(f"{folder}/score")
    return stored


def reclassify_reports(spark: SparkSession, d: str) -> DataFrame:
    """Every stored report re-scored by a new model, flagged when its category changes."""
    model = load_category_model(spark)[0]
    reports = read_table(spark, d, "reports").where(F.col("extracted_text").isNotNull())
    base = reports.select("id", "user_id", F.col("category").alias("old_category"), "extracted_text")
    pred = predict(model, base, "id", "extracted_text", out="category")
    matched = match_keywords(pred, read_table(spark, d, "categories"), "extracted_text", "category", "keywords")
    changed = F.coalesce(F.col("category") != F.col("old_category"), F.lit(True))
    return matched.select("id", "user_id", "category", "confidence", "keywords", changed.alias("changed"))


def log_pastes(spark: SparkSession, model: TextModel, pastes: DataFrame, categories: DataFrame, log_path: str) -> tuple[DataFrame, DataFrame]:
    """Classifies distinct pasted texts and appends the admitted ones to a report log, with ids above the largest ever given.

    Returns the new rows as written beside the log, and the rejected pastes.
    """
    state = report_log.read_state(spark, log_path)
    rows, rejected = classified_pastes(model, pastes, categories, state.last_id)
    folder = new_output_dir(spark, "pasted_reports")
    rows.write.parquet(folder)
    stored = spark.read.parquet(folder)
    report_log.append_reports(spark, stored.drop("paste_id"), log_path, state)
    return stored, rejected


def classify_pastes_batch(spark: SparkSession, d: str) -> DataFrame:
    """Classifies every distinct pasted text and appends the admitted ones to the report log."""
    log_path = new_output_dir(spark, "report_log")
    report_log.start_log(spark, read_table(spark, d, "reports"), log_path)
    stored, rejected = log_pastes(spark, load_category_model(spark)[0], _distinct_pastes(spark, d), read_table(spark, d, "categories"), log_path)
    rejected.write.parquet(f"{log_path}/rejected")
    return stored


def classify_report_texts(spark: SparkSession, d: str) -> DataFrame:
    """Per user, how many stored reports the saved model scores and how many of them change category.

    Each run's counts are kept with the path of the model that made them, so that runs compare.
    """
    model, path = load_category_model(spark)
    reports = read_table(spark, d, "reports").where(F.col("extracted_text").isNotNull())
    base = reports.select("id", "user_id", F.col("category").alias("stored"), "extracted_text")
    scored = predict(model, base, "id", "extracted_text", out="new")
    changed = F.when(F.col("new").eqNullSafe(F.col("stored")), 0).otherwise(1)
    counts = scored.groupBy("user_id").agg(F.count(F.lit(1)).alias("reports"), F.sum(changed).cast("bigint").alias("changed"))
    folder = new_output_dir(spark, "category_changes")
    counts.withColumn("model", F.lit(path)).write.parquet(folder)
    return spark.read.parquet(folder).drop("model")


# ---------------------------------------------------------------- evaluation with keyword predictions


def keyword_predictions(spark: SparkSession, d: str) -> DataFrame:
    """Transcripts with a category label, predicted by the first category (by name)
    whose keyword occurs in the lower-cased transcription, else General Medicine.
    A model-free baseline for the evaluation jobs."""
    cats = _categories(spark, d)
    rows = labelled_transcripts(spark, d, [c for c, _ in cats])
    return rows.select("row_id", "label", first_keyword_category("text", cats, DEFAULT_CATEGORY).alias("prediction"))


def accuracy(spark: SparkSession, d: str) -> DataFrame:
    """Correct, total and percent of the keyword baseline."""
    return metrics.accuracy(keyword_predictions(spark, d))


def class_report(spark: SparkSession, d: str) -> DataFrame:
    """Per-label precision, recall, F1 and support of the keyword baseline."""
    return metrics.class_report(keyword_predictions(spark, d))


def report_averages(spark: SparkSession, d: str) -> DataFrame:
    """Macro and weighted averages of the keyword baseline's report."""
    return metrics.report_averages(metrics.class_report(keyword_predictions(spark, d)))


def match_report_keywords(spark: SparkSession, d: str) -> DataFrame:
    """Keywords of each stored report's category found in its text."""
    reports = read_table(spark, d, "reports").select("id", "category", "extracted_text")
    out = match_keywords(reports, read_table(spark, d, "categories"), "extracted_text", "category", "matched")
    return out.select("id", "matched")



# Reference SQL (DuckDB dialect) for the jobs above, over views named after the tables.
_STRIP = r"regexp_replace({}, '^[\t-\r\x1c-\x1f\x{{85}}\pZ]+|[\t-\r\x1c-\x1f\x{{85}}\pZ]+$', '', 'g')"

_SIX_ROWS_SQL = f"""
  SELECT row_id, transcription AS text, {_STRIP.format('medical_specialty')} AS label FROM transcripts
  WHERE transcription IS NOT NULL
    AND {_STRIP.format('medical_specialty')} IN ('Radiology', 'Surgery', 'Neurology', 'Gastroenterology',
                                                 'Cardiovascular / Pulmonary', 'General Medicine')
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT label, count(*)::BIGINT AS n FROM ({_SIX_ROWS_SQL}) GROUP BY label)
SELECT label, n, (sum(n) OVER ()) / ((count(*) OVER ()) * n) AS weight FROM c
"""

ENCODE_LABELS_SQL = f"""
WITH l AS (SELECT DISTINCT {_STRIP.format('medical_specialty')} AS label FROM transcripts
           WHERE transcription IS NOT NULL AND medical_specialty IS NOT NULL)
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_id FROM l
"""

_KEYWORD_PREDICTIONS_SQL = f"""
WITH rows AS (
  SELECT row_id, {_STRIP.format('medical_specialty')} AS label, lower(transcription) AS low
  FROM transcripts WHERE transcription IS NOT NULL),
labelled AS (SELECT * FROM rows WHERE label IN (SELECT category FROM categories)),
hits AS (
  SELECT r.row_id, min(c.category) AS cat FROM labelled r JOIN categories c
    ON len(list_filter(c.keywords, lambda k: contains(r.low, k))) > 0
  GROUP BY r.row_id)
SELECT l.row_id, l.label, coalesce(h.cat, 'General Medicine') AS prediction FROM labelled l LEFT JOIN hits h USING (row_id)
"""

KEYWORD_PREDICTIONS_SQL = _KEYWORD_PREDICTIONS_SQL

ACCURACY_SQL = f"""
WITH p AS ({_KEYWORD_PREDICTIONS_SQL})
SELECT count_if(label = prediction)::BIGINT AS correct, count(*)::BIGINT AS total,
       round(100.0 * count_if(label = prediction) / count(*), 1)::DOUBLE AS percent
FROM p
"""

_CLASS_REPORT_BODY = """
truth AS (SELECT label, count(*) AS support, count_if(label = prediction) AS right_n FROM p GROUP BY label),
pred AS (SELECT prediction AS label, count(*) AS predicted FROM p GROUP BY prediction),
both_sides AS (
  SELECT coalesce(t.label, q.label) AS label, coalesce(t.support, 0) AS support, coalesce(t.right_n, 0) AS right_n,
         coalesce(q.predicted, 0) AS predicted
  FROM truth t FULL OUTER JOIN pred q ON t.label = q.label),
pr AS (
  SELECT label, CASE WHEN predicted > 0 THEN right_n / predicted ELSE 0.0 END::DOUBLE AS precision,
         CASE WHEN support > 0 THEN right_n / support ELSE 0.0 END::DOUBLE AS recall, support::BIGINT AS support
  FROM both_sides),
report AS (
  SELECT label, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1, support
  FROM pr)
"""

CLASS_REPORT_SQL = f"""
WITH p AS ({_KEYWORD_PREDICTIONS_SQL}), {_CLASS_REPORT_BODY}
SELECT label, precision, recall, f1, support FROM report
"""

REPORT_AVERAGES_SQL = f"""
WITH p AS ({_KEYWORD_PREDICTIONS_SQL}), {_CLASS_REPORT_BODY}
SELECT 'macro' AS average, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1, sum(support)::BIGINT AS support
FROM report
UNION ALL
SELECT 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM report
"""

MATCH_KEYWORDS_SQL = """
SELECT r.id, CASE WHEN r.extracted_text IS NULL OR c.keywords IS NULL THEN []::VARCHAR[]
                  ELSE list_filter(c.keywords, lambda k: contains(lower(r.extracted_text), k)) END AS matched
FROM reports r LEFT JOIN categories c ON c.category = r.category
"""

_TERMS_SQL = r"""
stops AS (SELECT list(word) AS sw FROM stop_words),
toks AS (
  SELECT row_id, list_filter(regexp_extract_all(lower(transcription), '[\p{L}\p{N}_]{2,}'), lambda t: NOT list_contains(sw, t)) AS tk
  FROM transcripts, stops WHERE transcription IS NOT NULL),
grams AS (SELECT row_id, tk || list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1]) AS g FROM toks),
tf AS (SELECT row_id, term, count(*)::BIGINT AS tf FROM (SELECT row_id, unnest(g) AS term FROM grams) GROUP BY row_id, term),
ndocs AS (SELECT count(*) AS n FROM transcripts WHERE transcription IS NOT NULL),
stats AS (SELECT term, count(*)::BIGINT AS df, sum(tf)::BIGINT AS total FROM tf GROUP BY term HAVING count(*) >= 2),
vocab AS (
  SELECT term, df, total FROM stats ORDER BY total DESC, term LIMIT 50000),
numbered AS (
  SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_id, df, total,
         ln((1 + (SELECT n FROM ndocs)) / (1 + df)) + 1 AS idf
  FROM vocab)
"""

TERM_FREQUENCIES_SQL = f"""
WITH {_TERMS_SQL}
SELECT row_id, term, tf, 1 + ln(tf) AS sublinear_tf FROM tf
"""

FIT_VOCABULARY_SQL = f"""
WITH {_TERMS_SQL}
SELECT term, term_id, df, total FROM numbered
"""

FIT_IDF_SQL = f"""
WITH {_TERMS_SQL}
SELECT term, df, idf FROM numbered
"""

TFIDF_SQL = f"""
WITH {_TERMS_SQL},
raw AS (SELECT t.row_id, v.term_id, (1 + ln(t.tf)) * v.idf AS raw FROM tf t JOIN numbered v USING (term))
SELECT row_id, term_id, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_id)) AS weight FROM raw
"""

SIX_CLASS_STAGE_COUNTS_SQL = f"""
WITH filtered AS (
  SELECT {_STRIP.format('medical_specialty')} AS label FROM transcripts
  WHERE transcription IS NOT NULL
    AND {_STRIP.format('medical_specialty')} IN ('Radiology', 'Surgery', 'Neurology', 'Gastroenterology',
                                                 'Cardiovascular / Pulmonary', 'General Medicine')
    AND length({_STRIP.format("coalesce(sample_name, '') || ' ' || coalesce(description, '') || ' ' || coalesce(transcription, '')")}) > 50),
seeded AS (SELECT label FROM filtered UNION ALL SELECT label FROM example_texts WHERE kind = 'seed'),
fc AS (SELECT 'filtered' AS stage, label, count(*)::BIGINT AS n FROM filtered GROUP BY label),
sc AS (SELECT 'seeded' AS stage, label, count(*)::BIGINT AS n FROM seeded GROUP BY label)
SELECT * FROM fc UNION ALL SELECT * FROM sc
UNION ALL SELECT 'balanced', label, 1000::BIGINT FROM sc
WHERE label IN ('Radiology', 'Surgery', 'Neurology', 'Gastroenterology', 'Cardiovascular / Pulmonary', 'General Medicine')
"""
