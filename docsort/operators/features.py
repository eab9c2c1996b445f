"""Word n-gram TF-IDF features as long tables.

Documents are hash-partitioned by their key once; every later step (term
counts, the per-document norm, the vectors handed to training) groups by that
key, so it runs inside the same partitions with no further shuffle of
document data. Only the vocabulary aggregate shuffles, and it combines counts
map-side first, so a term present in every document costs one partial row per task.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsort.functions.text import ngrams, tokenize
from docsort.operators.ranking import bounded_broadcast, bucketed_rank
from docsort.session import checkpoint_root

# A vocabulary larger than this is joined with a shuffle instead of a broadcast.
VOCABULARY_BROADCAST_MAX_ROWS = 1_000_000


def add_terms(
    df: DataFrame,
    text: str,
    out: str = "terms",
    stop_words: list[str] | None = None,
    lo: int = 1,
    hi: int = 2,
    pre_tokenized: bool = False,
) -> DataFrame:
    """Adds ``out``: the lo..hi word n-grams of ``text`` (all 1-grams, then 2-grams, ...).

    Tokens are lower-cased runs of two or more letters, digits or underscores
    (or the given token array when ``pre_tokenized``); stop words are removed
    before n-grams are formed, so n-grams span removed words. A null text gives null.
    """
    tokens = F.col(text) if pre_tokenized else tokenize(text)
    staged = df.withColumn("_no_text", F.col(text).isNull()).withColumn("_tokens", tokens)
    staged = remove_stop_words(staged, "_tokens", "_kept", stop_words or [])
    if "_kept" not in staged.columns:
        staged = staged.withColumnRenamed("_tokens", "_kept")
    else:
        staged = staged.drop("_tokens")
    kept = F.col("_kept")
    grams = F.concat(*[ngrams(kept, n) for n in range(lo, hi + 1)]) if hi > lo or lo > 1 else kept
    return staged.withColumn(out, F.when(F.col("_no_text"), F.lit(None)).otherwise(grams)).drop("_kept", "_no_text")


def remove_stop_words(df: DataFrame, tokens: str, out: str, stop_words: list[str]) -> DataFrame:
    """Adds ``out``: ``tokens`` without the listed words (exact match, order and repeats
    kept), using MLlib's hash-set remover. A null array gives an empty one; with no
    stop words the frame is returned unchanged."""
    if not stop_words:
        return df
    # The remover cannot take a null array, so nulls pass as empty arrays.
    staged = df.withColumn("_sw_in", F.coalesce(F.col(tokens), F.array().cast("array<string>")))
    remover = StopWordsRemover(inputCol="_sw_in", outputCol=out, stopWords=list(stop_words), caseSensitive=True)
    return remover.transform(staged).drop("_sw_in")


def spread_rows(df: DataFrame) -> DataFrame:
    """Spreads rows over at least as many partitions as the cluster has cores.

    A table stored as one large row group is read by one task; CPU-heavy text
    expressions on it would then run on one core. Inputs that already have
    enough partitions are returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def partition_documents(df: DataFrame, key: str, num_partitions: int | None = None) -> DataFrame:
    """Hash-partitions documents by ``key`` so per-document aggregates need no later shuffle.

    The partition count is explicit (``spark.sql.shuffle.partitions`` by default) so
    adaptive execution does not merge the partitions of this CPU-heavy text stage
    into fewer tasks than there are cores.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key)


def term_frequencies(docs: DataFrame, key: str = "row_id", terms: str = "terms", sublinear: bool = True) -> DataFrame:
    """One row per (document, term) present: tf and ``sublinear_tf = 1 + ln(tf)``."""
    # explode_outer plus a null filter, rather than explode: the optimizer infers a
    # "non-empty array" filter for explode and pushes it below the projection that
    # builds the terms, which would evaluate the n-gram expression a second time.
    exploded = docs.select(key, F.explode_outer(terms).alias("term")).where(F.col("term").isNotNull())
    counted = exploded.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    return counted.withColumn("sublinear_tf", F.lit(1.0) + F.log(F.col("tf").cast("double")))


def fit_vocabulary(tf: DataFrame, min_df: int = 1, max_features: int | None = None) -> DataFrame:
    """Terms in at least ``min_df`` documents, then the ``max_features`` with the largest
    total count (ties by term); ``term_id`` numbers kept terms in term order.

    Returns (term, term_id, df, total). The cut never sorts all terms in one task:
    a histogram of totals (one row per distinct total) finds the threshold, and only
    the terms at or above it are ranked, in (total, first letters) cells.
    """
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    stats = stats.where(F.col("df") >= min_df)
    if max_features is not None:
        hist = stats.groupBy("total").agg(F.count(F.lit(1)).alias("n_terms"))
        cum = Window.orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, 0)
        reach = hist.select("total", F.sum("n_terms").over(cum).alias("reach"))
        threshold = reach.where(F.col("reach") >= max_features).agg(F.max("total")).first()[0]
        if threshold is not None:
            # Fewer than max_features terms lie above the threshold; ties at it are
            # cut by term order. The terms that are left are kept, as ranking reads them several times.
            checkpoint_root(tf.sparkSession)
            candidates = stats.where(F.col("total") >= F.lit(threshold)).checkpoint()
            ranked = bucketed_rank(
                candidates,
                [],
                [F.desc("total"), F.asc("term")],
                [-F.col("total"), F.substring("term", 1, 2)],
                rank_col="_by_count",
            )
            stats = ranked.where(F.col("_by_count") <= max_features).drop("_by_count")
    numbered = bucketed_rank(stats, [], [F.asc("term")], [F.substring("term", 1, 2)], rank_col="_by_term")
    return numbered.select("term", (F.col("_by_term") - 1).cast("int").alias("term_id"), "df", "total")


def fit_idf(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """Adds the smoothed ``idf = ln((1 + N) / (1 + df)) + 1`` (a term in every document weighs 1)."""
    return vocabulary.withColumn(
        "idf", F.log((F.lit(1.0 + n_docs)) / (F.lit(1.0) + F.col("df").cast("double"))) + F.lit(1.0)
    )


def tfidf(
    tf: DataFrame, vocabulary: DataFrame, key: str = "row_id", sublinear: bool = True, vocabulary_bound: int | None = None
) -> DataFrame:
    """L2-normalised TF-IDF weights: one row per (document, vocabulary term present).

    Terms outside the vocabulary are ignored and do not enter the norm; a document
    with no vocabulary term has no rows (the zero vector). The vocabulary is
    broadcast when ``vocabulary_bound`` (its size cap) or a count proves it small.
    """
    table = vocabulary.select("term", "term_id", "idf")
    if vocabulary_bound is not None and vocabulary_bound <= VOCABULARY_BROADCAST_MAX_ROWS:
        vocab = F.broadcast(table)
    else:
        vocab = bounded_broadcast(table, VOCABULARY_BROADCAST_MAX_ROWS)
    tf_col = F.col("sublinear_tf") if sublinear else F.col("tf").cast("double")
    raw = tf.join(vocab, "term").select(key, "term_id", (tf_col * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term_id", (F.col("raw") / norm).alias("weight"))


def sparse_vectors(weights: DataFrame, key: str = "row_id") -> DataFrame:
    """Gathers (key, term_id, weight) rows into (key, indices, values), sorted by term id."""
    pairs = weights.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("_tw"))
    return pairs.select(
        key,
        F.transform("_tw", lambda s: s["term_id"]).alias("indices"),
        F.transform("_tw", lambda s: s["weight"]).alias("values"),
    )
