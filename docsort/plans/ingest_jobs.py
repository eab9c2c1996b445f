"""Named jobs over uploaded files and pasted texts: admission, safe names, extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsort.functions.files import safe_filename
from docsort.functions.text import file_name
from docsort.operators import ingest
from docsort.operators.classify import admit_text as admit_text_rows
from docsort.session import new_output_dir
from docsort.sources.tables import read_table


def admit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each distinct uploaded file version by name, extension and size."""
    uploads = read_table(spark, tables_dir, "uploads").select("path", "modification_time", "length")
    versions = uploads.dropDuplicates(["path", "modification_time"])
    return ingest.admit_files(versions).select(
        "path", "modification_time", "name", "extension", "size_mib", "accepted", "reject_reason"
    )


def admit_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept pasted texts of at least ten characters after stripping."""
    pastes = read_table(spark, tables_dir, "pastes").select("paste_id", "text").dropDuplicates(["paste_id"])
    return admit_text_rows(pastes, "text", 10).select("paste_id", "text", "accepted", "reject_reason")


def safe_filenames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A safe stored name for each distinct uploaded path."""
    paths = read_table(spark, tables_dir, "uploads").select("path").distinct()
    named = paths.withColumn("name", file_name("path"))
    return named.withColumn("safe_name", safe_filename("name"))


def extract_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text or error for each distinct PDF or image version; errors also go to a quarantine table."""
    uploads = read_table(spark, tables_dir, "uploads")
    admitted = ingest.admit_files(uploads).where(F.col("extension").isin(list(ingest.ALLOWED_EXTENSIONS)))
    extracted = ingest.extract_documents(admitted.select("path", "modification_time", "content"))
    # Repeated deliveries are identical, so their results are too: deduplicate the
    # (small) results rather than shuffling file contents.
    results = extracted.dropDuplicates(["path", "modification_time"])
    folder = new_output_dir(spark, "extracted")
    results.write.parquet(f"{folder}/extracted")
    stored = spark.read.parquet(f"{folder}/extracted")
    stored.where(F.col("error").isNotNull()).write.parquet(f"{folder}/quarantine")
    return stored


# Reference SQL (DuckDB dialect) for the jobs above, over views named after the tables.
ADMIT_TEXT_SQL = r"""
WITH p AS (
  SELECT DISTINCT paste_id,
         regexp_replace(text, '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') AS text
  FROM pastes)
SELECT paste_id, text, coalesce(length(text) >= 10, false) AS accepted,
       CASE WHEN coalesce(length(text) >= 10, false) THEN NULL ELSE 'too_short' END AS reject_reason
FROM p
"""

ADMIT_FILES_SQL = r"""
WITH v AS (SELECT DISTINCT path, modification_time, length FROM uploads),
n AS (SELECT *, regexp_extract(path, '[^/]*$') AS name FROM v),
e AS (SELECT *, CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '\.([^.]*)$', 1)) END AS extension FROM n),
r AS (
  SELECT *, CASE WHEN name = '' THEN 'no_file'
                 WHEN extension IS NULL OR extension NOT IN ('pdf', 'png', 'jpg', 'jpeg') THEN 'bad_extension'
                 WHEN length > 16777216 THEN 'too_large' END AS reject_reason
  FROM e)
SELECT path, modification_time, name, extension, round(length / 1048576, 2) AS size_mib,
       reject_reason IS NULL AS accepted, reject_reason
FROM r
"""
