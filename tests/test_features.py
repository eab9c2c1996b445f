import math

import pytest

from docsort.operators import features as FT


def _docs(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "row_id long, text string")


def test_tfidf_golden(spark):
    docs = FT.add_terms(_docs(spark, ["aa aa bb", "bb cc", "cc cc cc dd"]), "text", "terms", [], 1, 1)
    tf = FT.term_frequencies(docs)
    vocab = FT.fit_idf(FT.fit_vocabulary(tf, 1, None), 3)
    w = FT.tfidf(tf, vocab).join(vocab, "term_id")
    got = {(r.row_id, r.term): round(r.weight, 6) for r in w.collect()}
    assert got == {
        (1, "aa"): 0.912202, (1, "bb"): 0.409742,
        (2, "bb"): 0.707107, (2, "cc"): 0.707107,
        (3, "cc"): 0.847408, (3, "dd"): 0.530941,
    }


def test_idf_of_term_in_every_document_is_one(spark):
    tf = FT.term_frequencies(FT.add_terms(_docs(spark, ["xx yy", "xx"]), "text", "terms", [], 1, 1))
    vocab = {r.term: r.idf for r in FT.fit_idf(FT.fit_vocabulary(tf), 2).collect()}
    assert vocab["xx"] == pytest.approx(1.0)
    assert vocab["yy"] == pytest.approx(math.log(3 / 2) + 1)


def test_ranking_terms_does_not_count_them_again(spark):
    tf = FT.term_frequencies(FT.add_terms(_docs(spark, ["bb bb aa cc", "aa dd"]), "text", "terms", [], 1, 1))
    plan = FT.fit_vocabulary(tf, 1, 2)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" not in plan


def test_vocabulary_cut_by_total_then_term(spark):
    # totals: bb 3, aa 2, cc 2, dd 2, ee 1; min_df 1, keep 3 -> bb, then aa and cc by term order
    texts = ["bb bb bb aa cc dd", "aa cc dd ee"]
    tf = FT.term_frequencies(FT.add_terms(_docs(spark, texts), "text", "terms", [], 1, 1))
    vocab = FT.fit_vocabulary(tf, 1, 3).orderBy("term_id").collect()
    assert [(r.term, r.term_id, r.total) for r in vocab] == [("aa", 0, 2), ("bb", 1, 3), ("cc", 2, 2)]
    assert [r.term for r in FT.fit_vocabulary(tf, 2, None).orderBy("term").collect()] == ["aa", "cc", "dd"]


def test_vocabulary_cut_matches_sorting(spark):
    import random

    rnd = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 30))) for _ in range(80)]
    tf = FT.term_frequencies(FT.add_terms(_docs(spark, texts), "text", "terms", [], 1, 2))
    stats = {}
    for r in tf.collect():
        df, tot = stats.get(r.term, (0, 0))
        stats[r.term] = (df + 1, tot + r.tf)
    for min_df, k in [(1, 25), (2, 40), (3, 1000)]:
        kept = [t for t, (df, _) in stats.items() if df >= min_df]
        expected = sorted(sorted(kept, key=lambda t: (-stats[t][1], t))[:k])
        got = [r.term for r in FT.fit_vocabulary(tf, min_df, k).orderBy("term_id").collect()]
        assert got == expected


def test_null_and_empty_texts(spark):
    docs = FT.add_terms(_docs(spark, [None, "", "!!", "ok ok"]), "text", "terms", ["the"], 1, 2)
    rows = {r.row_id: r.terms for r in docs.collect()}
    assert rows == {1: None, 2: [], 3: [], 4: ["ok", "ok", "ok ok"]}
    assert sorted((r.row_id, r.term, r.tf) for r in FT.term_frequencies(docs).collect()) == [(4, "ok", 2), (4, "ok ok", 1)]


def test_term_counts_need_no_second_shuffle(spark):
    docs = FT.add_terms(FT.partition_documents(_docs(spark, ["aa bb", "bb cc"]), "row_id"), "text", "terms", [], 1, 2)
    tf = FT.term_frequencies(docs)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = tf._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
