"""Named jobs over accounts and the report log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsort.functions.text import minute_number
from docsort.operators import reports
from docsort.operators.report_audit import audit_reports
from docsort.operators.sampling import assign_ids
from docsort.session import new_output_dir
from docsort.sources import report_log
from docsort.sources.tables import read_table


def register_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads incoming signups as new accounts; writes the grown accounts table and the rejects."""
    users = read_table(spark, tables_dir, "app_users")
    new, rejected = reports.register_users(users, read_table(spark, tables_dir, "signups"))
    folder = new_output_dir(spark, "accounts")
    new.write.parquet(f"{folder}/new_accounts")
    stored = spark.read.parquet(f"{folder}/new_accounts")
    users.unionByName(stored.drop("signup_id")).write.parquet(f"{folder}/app_users")
    rejected.write.parquet(f"{folder}/rejected_signups")
    return stored


def find_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts found for every signup's stripped email."""
    return reports.find_users(read_table(spark, tables_dir, "app_users"), read_table(spark, tables_dir, "signups"))


def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's reports newest first, with previews."""
    return reports.report_history(read_table(spark, tables_dir, "reports"))


def parse_report_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keyword JSON of each report as an array."""
    return reports.parse_report_keywords(read_table(spark, tables_dir, "reports"))


def assign_report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ids for newly arrived pastes above the saved high-water mark, in arrival order."""
    last_id = read_table(spark, tables_dir, "reports").agg(F.max("id")).first()[0] or 0
    pastes = read_table(spark, tables_dir, "pastes")
    first_arrival = pastes.groupBy("paste_id").agg(F.min("received_at").alias("received_at"))
    ids = assign_ids(first_arrival, last_id, [F.col("received_at"), F.col("paste_id")], [minute_number("received_at")])
    folder = new_output_dir(spark, "report_ids")
    ids.select("paste_id", "id").write.parquet(f"{folder}/ids")
    stored = spark.read.parquet(f"{folder}/ids")
    top = stored.agg(F.max("id")).first()[0]
    report_log.reserve_ids(spark, folder, max(last_id, top or last_id))
    return stored


def audit_report_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of every stored report: unknown owners and categories, impossible confidences, texts and keywords."""
    stored, users, categories = (read_table(spark, tables_dir, name) for name in ("reports", "app_users", "categories"))
    return audit_reports(stored, users, categories)


# Reference SQL (DuckDB dialect) for the jobs above, over views named after the tables.
_STRIP = r"regexp_replace({}, '^[\t-\r\x1c-\x1f\x{{85}}\pZ]+|[\t-\r\x1c-\x1f\x{{85}}\pZ]+$', '', 'g')"

REGISTER_USERS_SQL = f"""
WITH s AS (
  SELECT signup_id, {_STRIP.format('name')} AS name, {_STRIP.format('email')} AS email, submitted_at FROM signups),
firsts AS (
  SELECT * FROM s WHERE email NOT IN (SELECT email FROM app_users)
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY submitted_at, signup_id) = 1)
SELECT signup_id, (SELECT max(id) FROM app_users) + row_number() OVER (ORDER BY submitted_at, signup_id) AS id,
       name, email, date_trunc('second', submitted_at) AS created_at
FROM firsts
"""

FIND_USERS_SQL = f"""
SELECT s.signup_id, u.id, u.name, u.email FROM signups s JOIN app_users u ON u.email = {_STRIP.format('s.email')}
"""

REPORT_HISTORY_SQL = """
SELECT user_id, id, (row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC))::INTEGER AS position,
       filename, category, confidence, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_text,
       substring(extracted_text, 1, 120) || '...' AS preview
FROM reports
"""

PARSE_REPORT_KEYWORDS_SQL = """
SELECT id, CASE WHEN keywords IS NULL OR trim(keywords) = '' THEN []::VARCHAR[]
                ELSE coalesce(from_json(keywords, '["VARCHAR"]'), []::VARCHAR[]) END AS keywords
FROM reports
"""

ASSIGN_REPORT_IDS_SQL = """
WITH p AS (SELECT paste_id, min(received_at) AS received_at FROM pastes GROUP BY paste_id)
SELECT paste_id, (SELECT max(id) FROM reports) + row_number() OVER (ORDER BY received_at, paste_id) AS id FROM p
"""

AUDIT_REPORT_LOG_SQL = r"""
WITH j AS (
  SELECT r.*, c.category AS known, coalesce(c.keywords, []::VARCHAR[]) AS words,
         CASE WHEN r.keywords IS NULL OR r.keywords = '' THEN []::VARCHAR[]
              WHEN regexp_full_match(r.keywords, '\s*\[\s*("([^"\\]|\\.)*"\s*(,\s*"([^"\\]|\\.)*"\s*)*)?\]\s*')
              THEN from_json(r.keywords, '["VARCHAR"]') END AS found
  FROM reports r LEFT JOIN categories c ON c.category = r.category)
SELECT id, 'owner' AS problem FROM j WHERE user_id NOT IN (SELECT id FROM app_users)
UNION ALL SELECT id, 'category' FROM j WHERE known IS NULL
UNION ALL SELECT id, 'confidence' FROM j
  WHERE confidence IS NULL OR isnan(confidence) OR confidence > 100
     OR confidence < (SELECT round(100 / count(*), 1) FROM categories)
UNION ALL SELECT id, 'text' FROM j WHERE length(extracted_text) > 2000
UNION ALL SELECT id, 'keywords' FROM j
  WHERE found IS NULL OR found <> list_filter(words, lambda k: list_contains(found, k))
     OR len(list_filter(words, lambda k: contains(lower(coalesce(extracted_text, '')), k) AND NOT list_contains(found, k))) > 0
"""
