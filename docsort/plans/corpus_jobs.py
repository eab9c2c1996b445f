"""Named jobs over a folder of tables: corpus profiling and text preparation.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsort.functions.text import combine_text, letters_only, split_words, strip_text, tokenize
from docsort.operators import corpus, profile
from docsort.operators import features as FT
from docsort.operators.duplicates import copy_groups
from docsort.operators.keywords import distinctive_words
from docsort.session import new_output_dir
from docsort.sources.tables import read_table, small_list

# Default parameters of the jobs below.
TOP_K_LABELS = 8
MIN_TEXT_CHARS = 50
PREVIEW_ROWS = 5
PREVIEW_WIDTH = 100


def stop_word_list(spark: SparkSession, tables_dir: str) -> list[str]:
    return small_list(read_table(spark, tables_dir, "stop_words"), "word")


def corpus_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and column names of the two raw corpora."""
    return profile.table_shape(
        spark,
        {
            "transcripts": read_table(spark, tables_dir, "transcripts"),
            "coded_notes": read_table(spark, tables_dir, "coded_notes"),
        },
    )


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the two raw corpora."""
    return profile.null_counts(
        {
            "transcripts": read_table(spark, tables_dir, "transcripts"),
            "coded_notes": read_table(spark, tables_dir, "coded_notes"),
        }
    )


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcripts per raw specialty label, largest first."""
    return profile.label_counts(read_table(spark, tables_dir, "transcripts"), "medical_specialty")


def coded_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded notes per source file and raw label, before decoding."""
    notes = read_table(spark, tables_dir, "coded_notes")
    return notes.where(F.col("label").isNotNull()).groupBy("file_name", "label").agg(F.count(F.lit(1)).alias("n"))


def top_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 8 commonest raw specialty labels."""
    return profile.top_labels(read_table(spark, tables_dir, "transcripts"), TOP_K_LABELS, "medical_specialty")


def distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stripped specialty labels and the first row of each."""
    return profile.distinct_labels(read_table(spark, tables_dir, "transcripts"))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 5 transcripts by row id, strings cut to 100 characters."""
    return profile.preview_rows(read_table(spark, tables_dir, "transcripts"), PREVIEW_ROWS, PREVIEW_WIDTH)


def strip_labels_and_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels and transcriptions without outer white space."""
    t = FT.spread_rows(read_table(spark, tables_dir, "transcripts").select("row_id", "medical_specialty", "transcription"))
    return t.select("row_id", strip_text("medical_specialty").alias("label"), strip_text("transcription").alias("text"))


def combined_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample name, description and transcription joined by single spaces."""
    t = read_table(spark, tables_dir, "transcripts")
    return t.select("row_id", combine_text("sample_name", "description", "transcription").alias("combined"))


def drop_short_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined texts whose stripped length is above 50 characters."""
    t = read_table(spark, tables_dir, "transcripts")
    combined = t.select("row_id", combine_text("sample_name", "description", "transcription").alias("text"))
    return corpus.drop_short(combined, "text", MIN_TEXT_CHARS)


def keep_top_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcripts whose raw label is one of the 8 commonest."""
    t = read_table(spark, tables_dir, "transcripts").select("row_id", F.col("medical_specialty").alias("label"))
    return corpus.keep_top_labels(t, TOP_K_LABELS, "label").select("row_id", "label")


def decode_coded_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded notes with label codes replaced by specialty names."""
    notes = read_table(spark, tables_dir, "coded_notes")
    codes = read_table(spark, tables_dir, "specialty_codes")
    return corpus.decode_label_codes(notes, codes).select("note_id", "label", "text")


def union_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcripts and coded notes stacked into one (text, label) corpus with new row ids."""
    t = read_table(spark, tables_dir, "transcripts").select(
        F.col("row_id").alias("source_id"), F.col("transcription").alias("text"), F.col("medical_specialty").alias("label")
    )
    n = read_table(spark, tables_dir, "coded_notes").select(F.col("note_id").alias("source_id"), "text", "label")
    return corpus.union_corpora(("transcripts", t), ("coded_notes", n))


def tokenize_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of two or more characters per transcription."""
    t = FT.spread_rows(read_table(spark, tables_dir, "transcripts").select("row_id", "transcription"))
    return t.select("row_id", tokenize("transcription").alias("tokens"))


def transcript_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word 1- to 3-grams of each transcription after stop-word removal."""
    stops = stop_word_list(spark, tables_dir)
    t = read_table(spark, tables_dir, "transcripts")
    docs = FT.partition_documents(t.select("row_id", "transcription"), "row_id")
    return FT.add_terms(docs, "transcription", "ngrams", stops, 1, 3).select("row_id", "ngrams")


def lemmatize_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letters-only transcription tokens replaced by their lexicon lemmas."""
    t = FT.partition_documents(read_table(spark, tables_dir, "transcripts").select("row_id", "transcription"), "row_id")
    t = t.select("row_id", split_words(letters_only("transcription")).alias("tokens"))
    lex = read_table(spark, tables_dir, "word_forms")
    return corpus.lemmatize(t, "tokens", lex, key="row_id", out="lemmas", partitioned=True).select("row_id", "lemmas")


def clean_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned transcription text: letters only, no stop words, lemmatised."""
    stops = stop_word_list(spark, tables_dir)
    t = read_table(spark, tables_dir, "transcripts").select("row_id", "transcription")
    lex = read_table(spark, tables_dir, "word_forms")
    return corpus.clean_text(t, "transcription", stops, lex).select("row_id", "clean_text")


def corpus_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact and near copies among all transcriptions, grouped so that a split can keep copies together.

    The total of each kind is saved beside the groups.
    """
    transcripts = read_table(spark, tables_dir, "transcripts").select("row_id", "transcription")
    folder = new_output_dir(spark, "corpus_duplicates")
    copy_groups(transcripts, "row_id", "transcription").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    groups.groupBy("kind").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/totals")
    return groups


def suggest_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each category's transcripts apart, and whether its hand-written keyword list has them."""
    categories = read_table(spark, tables_dir, "categories").select("category", "keywords")
    rows = read_table(spark, tables_dir, "transcripts").where("transcription is not null")
    rows = rows.select("transcription", strip_text("medical_specialty").alias("category")).join(categories, "category", "left_semi")
    words = distinctive_words(rows, "transcription", "category", read_table(spark, tables_dir, "stop_words"))
    listed = categories.select(F.col("category").alias("label"), "keywords")
    found = F.coalesce(F.array_contains("keywords", F.col("keyword")), F.lit(False))
    return words.join(listed, "label").select(F.col("label").alias("category"), "position", "keyword", "score", found.alias("listed"))


# Reference SQL (DuckDB dialect) for the jobs above, over views named after the tables.
# Outer white space as Python's str.strip() sees it: tab..CR, U+001C..U+001F, U+0085 and
# the Unicode separators (which include the space).
STRIP_SQL_PATTERN = r"^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$"

LABEL_COUNTS_SQL = """
SELECT medical_specialty AS label, count(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY count(*) DESC, medical_specialty))::INTEGER AS position
FROM transcripts WHERE medical_specialty IS NOT NULL GROUP BY medical_specialty
"""

TOP_LABELS_SQL = """
SELECT * FROM (
  SELECT medical_specialty AS label, count(*)::BIGINT AS n,
         (row_number() OVER (ORDER BY count(*) DESC, medical_specialty))::INTEGER AS position
  FROM transcripts WHERE medical_specialty IS NOT NULL GROUP BY medical_specialty)
WHERE position <= 8
"""

CODED_LABEL_COUNTS_SQL = """
SELECT file_name, label, count(*)::BIGINT AS n FROM coded_notes WHERE label IS NOT NULL GROUP BY file_name, label
"""

CORPUS_SHAPE_SQL = """
SELECT 'transcripts' AS table_name, count(*)::BIGINT AS n_rows, 6::INTEGER AS n_columns,
       ['row_id', 'description', 'medical_specialty', 'sample_name', 'transcription', 'keywords'] AS column_names
FROM transcripts
UNION ALL
SELECT 'coded_notes', count(*)::BIGINT, 4::INTEGER, ['note_id', 'file_name', 'label', 'text'] FROM coded_notes
"""

NULL_COUNTS_SQL = """
SELECT 'transcripts' AS table_name, c AS column_name, n AS n_null FROM (
  SELECT count_if(row_id IS NULL)::BIGINT AS row_id, count_if(description IS NULL)::BIGINT AS description,
         count_if(medical_specialty IS NULL)::BIGINT AS medical_specialty, count_if(sample_name IS NULL)::BIGINT AS sample_name,
         count_if(transcription IS NULL)::BIGINT AS transcription, count_if(keywords IS NULL)::BIGINT AS keywords
  FROM transcripts) UNPIVOT (n FOR c IN (row_id, description, medical_specialty, sample_name, transcription, keywords))
UNION ALL
SELECT 'coded_notes', c, n FROM (
  SELECT count_if(note_id IS NULL)::BIGINT AS note_id, count_if(file_name IS NULL)::BIGINT AS file_name,
         count_if(label IS NULL)::BIGINT AS label, count_if(text IS NULL)::BIGINT AS text
  FROM coded_notes) UNPIVOT (n FOR c IN (note_id, file_name, label, text))
"""

DISTINCT_LABELS_SQL = f"""
SELECT regexp_replace(medical_specialty, '{STRIP_SQL_PATTERN}', '', 'g') AS label, min(row_id) AS first_row_id
FROM transcripts WHERE medical_specialty IS NOT NULL GROUP BY 1
"""

PREVIEW_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY row_id))::INTEGER AS position, row_id,
       substring(description, 1, 100) AS description, substring(medical_specialty, 1, 100) AS medical_specialty,
       substring(sample_name, 1, 100) AS sample_name, substring(transcription, 1, 100) AS transcription,
       substring(keywords, 1, 100) AS keywords
FROM transcripts ORDER BY row_id LIMIT 5
"""

STRIP_TEXT_SQL = f"""
SELECT row_id, regexp_replace(medical_specialty, '{STRIP_SQL_PATTERN}', '', 'g') AS label,
       regexp_replace(transcription, '{STRIP_SQL_PATTERN}', '', 'g') AS text
FROM transcripts
"""

COMBINE_TEXT_SQL = """
SELECT row_id, coalesce(sample_name, '') || ' ' || coalesce(description, '') || ' ' || coalesce(transcription, '') AS combined
FROM transcripts
"""

DROP_SHORT_TEXTS_SQL = f"""
SELECT row_id, text FROM (
  SELECT row_id, coalesce(sample_name, '') || ' ' || coalesce(description, '') || ' ' || coalesce(transcription, '') AS text
  FROM transcripts)
WHERE length(regexp_replace(text, '{STRIP_SQL_PATTERN}', '', 'g')) > 50
"""

KEEP_TOP_LABELS_SQL = """
WITH top AS (
  SELECT medical_specialty AS label FROM transcripts WHERE medical_specialty IS NOT NULL
  GROUP BY medical_specialty ORDER BY count(*) DESC, medical_specialty LIMIT 8)
SELECT row_id, medical_specialty AS label FROM transcripts WHERE medical_specialty IN (SELECT label FROM top)
"""

DECODE_CODED_LABELS_SQL = f"""
WITH s AS (
  SELECT note_id, text, regexp_replace(label, '{STRIP_SQL_PATTERN}', '', 'g') AS code_text
  FROM coded_notes WHERE label IS NOT NULL AND text IS NOT NULL)
SELECT s.note_id, c.label, s.text
FROM s JOIN specialty_codes c
  ON regexp_full_match(s.code_text, '[0-9]+') AND TRY_CAST(s.code_text AS DECIMAL(38, 0)) = c.code
"""

UNION_CORPORA_SQL = """
SELECT row_id * 2 AS row_id, 'transcripts' AS source, row_id AS source_id, transcription AS text, medical_specialty AS label
FROM transcripts
UNION ALL
SELECT note_id * 2 + 1, 'coded_notes', note_id, text, label FROM coded_notes
"""

TOKENIZE_SQL = r"""
SELECT row_id, CASE WHEN transcription IS NULL THEN NULL
                    ELSE regexp_extract_all(lower(transcription), '[\p{L}\p{N}_]{2,}') END AS tokens
FROM transcripts
"""

SUGGEST_KEYWORDS_SQL = rf"""
WITH t AS (
  SELECT row_id, regexp_replace(medical_specialty, '{STRIP_SQL_PATTERN}', '', 'g') AS category,
         list_distinct(regexp_extract_all(lower(transcription), '[\p{{L}}\p{{N}}_]{{2,}}')) AS words
  FROM transcripts WHERE transcription IS NOT NULL),
r AS (SELECT * FROM t WHERE category IN (SELECT category FROM categories)),
w AS (SELECT category, word, count(*) AS n FROM (SELECT category, unnest(words) AS word FROM r)
      WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY category, word),
s AS (SELECT category, count(*) AS size, (SELECT count(*) FROM r) AS total FROM r GROUP BY category),
a AS (SELECT category, word, n / size AS own, (sum(n) OVER (PARTITION BY word) - n) / nullif(total - size, 0) AS other
      FROM w JOIN s USING (category)),
p AS (SELECT category, word, round(own - coalesce(other, 0), 6) AS score FROM a),
k AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY score DESC, word) AS position FROM p WHERE score > 0)
SELECT category, position::INTEGER AS position, word AS keyword, score, coalesce(list_contains(c.keywords, word), false) AS listed
FROM k JOIN categories c USING (category) WHERE position <= 10
"""

_WS_CLASS_SQL = r"\t-\r\x1c-\x1f\x{85}\pZ"

LEMMATIZE_SQL = f"""
WITH toks AS (
  SELECT row_id, transcription,
         list_filter(regexp_split_to_array(regexp_replace(lower(transcription), '[^a-z{_WS_CLASS_SQL}]', '', 'g'),
                                           '[{_WS_CLASS_SQL}]+'), lambda t: t <> '') AS tokens
  FROM transcripts),
flat AS (SELECT row_id, unnest(tokens) AS tok, unnest(range(1, len(tokens) + 1)) AS pos FROM toks),
mapped AS (SELECT f.row_id, f.pos, coalesce(w.lemma, f.tok) AS lemma FROM flat f LEFT JOIN word_forms w ON w.form = f.tok),
grouped AS (SELECT row_id, list(lemma ORDER BY pos) AS lemmas FROM mapped GROUP BY row_id)
SELECT t.row_id, CASE WHEN t.transcription IS NULL THEN NULL ELSE coalesce(g.lemmas, []::VARCHAR[]) END AS lemmas
FROM toks t LEFT JOIN grouped g USING (row_id)
"""

CLEAN_TEXT_SQL = f"""
WITH toks AS (
  SELECT row_id, transcription,
         list_filter(regexp_split_to_array(regexp_replace(lower(transcription), '[^a-z{_WS_CLASS_SQL}]', '', 'g'),
                                           '[{_WS_CLASS_SQL}]+'), lambda t: t <> '') AS tokens
  FROM transcripts),
flat AS (SELECT row_id, unnest(tokens) AS tok, unnest(range(1, len(tokens) + 1)) AS pos FROM toks),
kept AS (SELECT * FROM flat WHERE tok NOT IN (SELECT word FROM stop_words)),
mapped AS (SELECT k.row_id, k.pos, coalesce(w.lemma, k.tok) AS lemma FROM kept k LEFT JOIN word_forms w ON w.form = k.tok),
grouped AS (SELECT row_id, string_agg(lemma, ' ' ORDER BY pos) AS clean_text FROM mapped GROUP BY row_id)
SELECT t.row_id, CASE WHEN t.transcription IS NULL THEN NULL ELSE coalesce(g.clean_text, '') END AS clean_text
FROM toks t LEFT JOIN grouped g USING (row_id)
"""
