"""Jobs over a tables folder: each applies one operator, with its production settings, to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from docsort.llm import (
    byte_bpe, decontaminate, html_text, language_id, personal_data, quality_model, quality_rules, simhash, suffix_dedup, url_filter,
    vector_codes, warc, whitening,
)
from docsort.session import checkpoint_root, new_output_dir
from docsort.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHINGLE_WORDS, MAX_DISTANCE = 3, 3
REPEAT_BYTES = 200
ACCEPT_SCORE = 0.7
SALTS = 32
WHITENED_COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
COMPRESSED_COLUMNS = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
URL_RULES = (
    url_filter.UrlRule("allow", "com/"),
    url_filter.UrlRule("block", "example.com/en/"),
    url_filter.UrlRule("allow", "www.example.com/en/"),
    url_filter.UrlRule("block", "net/es/"),
    url_filter.UrlRule("block", "net/fr/"),
)


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual ranks from a tokenizer folder, by default the one that ``TOKENIZER_DIR`` names."""
    return byte_bpe.load_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def held_out(key: str = "doc_id") -> Column:
    """A stable quarter of the documents that no model learns from; a row without key is not held out."""
    return language_id.held_out(key)


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that also start elsewhere."""
    documents = read_table(spark, tables_dir, "documents")
    return suffix_dedup.remove_repeats(documents, "doc_id", "text", REPEAT_BYTES)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the base spans of each kind, and listings of the base spans and of all spans."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_spans(documents, personal_data.learn(documents)).select("doc_id", "base", "spans")
    kinds = F.array(*[F.lit(kind) for kind in personal_data.KINDS])

    def listed(spans: str) -> Column:
        each = F.transform(spans, lambda span: F.concat_ws(":", kinds[span["kind"]], span["start"], span["end"]))
        return F.array_join(each, ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on each page's URL, by rule or by the words in it."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judge(pages, URL_RULES, url_filter.count_words(pages, "html"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    dictionaries = language_id.learn_dictionaries(documents.where(~held_out()))
    found = language_id.identify(documents, dictionaries)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "certain")


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality ledger of each document, with the base verdict and that of the current policy."""
    rows = quality_rules.ledger(read_table(spark, tables_dir, "documents"))
    failed = quality_rules.fails
    return rows.select("*", failed("base").alias("base_failed"), (~failed("base") & ~failed("v2")).alias("kept"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates that it belongs to."""
    documents = read_table(spark, tables_dir, "documents")
    groups = simhash.near_duplicate_groups(documents, MAX_DISTANCE, SHINGLE_WORDS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, or the same item with other numbers, units or names."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontaminate.leaks_by_document(documents, benchmark)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the pages to WARC archives, normalises these, and returns what is read back from them."""
    folder = new_output_dir(spark, "warc")
    pages = warc.with_record_types(read_table(spark, tables_dir, "pages"))
    archives = warc.write_monolithic(pages, f"{folder}/stream").checkpoint()
    records = warc.read_records(warc.normalise(archives, f"{folder}/records").checkpoint())
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    documents, ranks = read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_ranks()
    encoded = byte_bpe.encode(documents, ranks, ids="ids", decoded="decoded", keep_text=False)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _quality_scores(documents: DataFrame, tables_dir: str) -> DataFrame:
    labels = read_table(documents.sparkSession, tables_dir, "labels")
    model = quality_model.train_on(documents.where(~held_out()), labels.where(~held_out()))
    return quality_model.score(documents, model, name="quality_score")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, learned from the labels of those that are not held out."""
    scored = _quality_scores(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tables_dir)
    score = F.col("quality_score")
    return scored.select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= ACCEPT_SCORE).cast("int").alias("predicted")
    )


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of each embedding, a row for each, with the fit's own measures."""
    embeddings = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(embeddings)
    if model is None:
        return spark.createDataFrame([], WHITENED_COLUMNS)
    whitened = whitening.whiten(embeddings, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return whitened.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of each embedding, its error, and the error of all embeddings that share its label."""
    embeddings = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.learn_codebooks(embeddings)
    if books is None:
        return spark.createDataFrame([], COMPRESSED_COLUMNS)
    checkpoint_root(spark)
    coded = vector_codes.encode(embeddings, books).withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS))).checkpoint()
    # each total goes to every salt, so that the rows of a common label are joined in many tasks
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<long>"))
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).withColumn("of_salt", salts)
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")) & (F.col("salt") == F.col("of_salt")))
    return joined.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    return _quality_scores(documents, tables_dir).where(F.col("quality_score") >= ACCEPT_SCORE).drop("quality_score")


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the least id. A row without id stays only if its whole group has none."""
    return simhash.keep_representatives(documents, MAX_DISTANCE, SHINGLE_WORDS)


def keep_clean(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that leak no benchmark item."""
    return decontaminate.drop_leaking(documents, read_table(spark, tables_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind in brackets; ``n_chars`` follows the new text."""
    return personal_data.redact_texts(documents, personal_data.learn(documents))


def encode_tokens(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers, and their number."""
    columns = documents.select("doc_id", "lang", "source", "text")
    encoded = byte_bpe.encode(columns, tokenizer_ranks(), ids="token_ids", keep_text=False)
    n_tokens = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids")
