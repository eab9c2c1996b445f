"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

import glob
import math
import os

import duckdb
import pytest

from docsort.plans import corpus_jobs, ingest_jobs, model_jobs, report_jobs

CASES = [
    (corpus_jobs.label_counts, corpus_jobs.LABEL_COUNTS_SQL),
    (corpus_jobs.top_labels, corpus_jobs.TOP_LABELS_SQL),
    (corpus_jobs.coded_label_counts, corpus_jobs.CODED_LABEL_COUNTS_SQL),
    (corpus_jobs.corpus_shape, corpus_jobs.CORPUS_SHAPE_SQL),
    (corpus_jobs.null_counts, corpus_jobs.NULL_COUNTS_SQL),
    (corpus_jobs.distinct_labels, corpus_jobs.DISTINCT_LABELS_SQL),
    (corpus_jobs.preview_rows, corpus_jobs.PREVIEW_ROWS_SQL),
    (corpus_jobs.strip_labels_and_texts, corpus_jobs.STRIP_TEXT_SQL),
    (corpus_jobs.combined_texts, corpus_jobs.COMBINE_TEXT_SQL),
    (corpus_jobs.drop_short_texts, corpus_jobs.DROP_SHORT_TEXTS_SQL),
    (corpus_jobs.keep_top_labels, corpus_jobs.KEEP_TOP_LABELS_SQL),
    (corpus_jobs.decode_coded_labels, corpus_jobs.DECODE_CODED_LABELS_SQL),
    (corpus_jobs.union_corpora, corpus_jobs.UNION_CORPORA_SQL),
    (corpus_jobs.tokenize_transcripts, corpus_jobs.TOKENIZE_SQL),
    (corpus_jobs.lemmatize_transcripts, corpus_jobs.LEMMATIZE_SQL),
    (corpus_jobs.clean_transcripts, corpus_jobs.CLEAN_TEXT_SQL),
    (corpus_jobs.suggest_keywords, corpus_jobs.SUGGEST_KEYWORDS_SQL),
    (model_jobs.class_weights, model_jobs.CLASS_WEIGHTS_SQL),
    (model_jobs.encode_labels, model_jobs.ENCODE_LABELS_SQL),
    (model_jobs.keyword_predictions, model_jobs.KEYWORD_PREDICTIONS_SQL),
    (model_jobs.accuracy, model_jobs.ACCURACY_SQL),
    (model_jobs.class_report, model_jobs.CLASS_REPORT_SQL),
    (model_jobs.report_averages, model_jobs.REPORT_AVERAGES_SQL),
    (model_jobs.match_report_keywords, model_jobs.MATCH_KEYWORDS_SQL),
    (model_jobs.term_frequencies, model_jobs.TERM_FREQUENCIES_SQL),
    (model_jobs.fit_vocabulary, model_jobs.FIT_VOCABULARY_SQL),
    (model_jobs.fit_idf, model_jobs.FIT_IDF_SQL),
    (model_jobs.tfidf, model_jobs.TFIDF_SQL),
    (model_jobs.six_class_stage_counts, model_jobs.SIX_CLASS_STAGE_COUNTS_SQL),
    (report_jobs.register_users, report_jobs.REGISTER_USERS_SQL),
    (report_jobs.find_users, report_jobs.FIND_USERS_SQL),
    (report_jobs.report_history, report_jobs.REPORT_HISTORY_SQL),
    (report_jobs.parse_report_keywords, report_jobs.PARSE_REPORT_KEYWORDS_SQL),
    (report_jobs.assign_report_ids, report_jobs.ASSIGN_REPORT_IDS_SQL),
    (report_jobs.audit_report_log, report_jobs.AUDIT_REPORT_LOG_SQL),
    (ingest_jobs.admit_text, ingest_jobs.ADMIT_TEXT_SQL),
    (ingest_jobs.admit_files, ingest_jobs.ADMIT_FILES_SQL),
]


def _norm(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        return "<nan>" if math.isnan(v) else f"{round(v, 6):.6f}"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_norm(x) for x in v) + "]"
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ")
    return str(v)


def _duckdb(tables_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, sf, job, sql):
    tables = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if sf == "odd" and not os.path.isdir(
        os.path.join(data_dir, "odd")
    ) else os.path.join(data_dir, sf)
    if not os.path.isdir(tables):
        pytest.skip(f"no {sf} tables")
    df = job(spark, tables)
    cols, expected = _duckdb(tables, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == sorted(tuple(_norm(v) for v in r) for r in expected)
