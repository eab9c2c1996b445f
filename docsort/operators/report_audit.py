"""An audit of the report log: stored reports that break what accounts, categories and the classifier guarantee."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsort.operators.classify import CATEGORY_MAX_ROWS, STORED_TEXT_CHARS
from docsort.operators.ranking import bounded_broadcast

_STRING = r'"(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
#: JSON text that is an array of strings and nothing else. Possessive repeats keep long texts off the matcher's stack.
STRING_ARRAY_PATTERN = rf"\A[ \t\n\r]*\[[ \t\n\r]*(?:{_STRING}[ \t\n\r]*(?:,[ \t\n\r]*{_STRING}[ \t\n\r]*)*+)?\][ \t\n\r]*\z"


def _possible_matches(found: Column, keywords: Column, text: Column) -> Column:
    """Whether a keyword list can come from matching a text that begins with ``text``: in list order, each once, none left out that occurs."""
    in_order = found == F.filter(keywords, lambda word: F.coalesce(F.array_contains(found, word), F.lit(False)))
    missed = F.exists(
        keywords, lambda word: (F.instr(F.lower(text), word) > 0) & ~F.coalesce(F.array_contains(found, word), F.lit(False))
    )
    return in_order & ~F.coalesce(missed, F.lit(False))


def audit_reports(reports: DataFrame, users: DataFrame, categories: DataFrame) -> DataFrame:
    """One (id, problem) row for each problem of a stored report; a sound report has none.

    - ``owner``: no account has the report's user id.
    - ``category``: null or not a known category.
    - ``confidence``: null, not a number, above 100, or below what a softmax over the categories gives at least.
    - ``text``: longer than the log stores.
    - ``keywords``: neither null nor empty nor a JSON array of strings, or an array that matching the category's keywords in the report's
      text cannot give. The stored text may be cut, so keywords that it does not hold are allowed.

    Only the distinct owners are compared with the accounts, so an owner of many reports costs no more than others.
    """
    unknown = reports.select("user_id").distinct().join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    unknown = unknown.select(F.col("user_id").alias("_owner"))
    known = bounded_broadcast(categories.select(F.col("category").alias("_cat"), F.col("keywords").alias("_words")), CATEGORY_MAX_ROWS)
    least = F.round(F.try_divide(F.lit(100.0), F.lit(categories.select("category").distinct().count())), 1)
    none = F.array().cast("array<string>")
    is_array = F.col("keywords").rlike(STRING_ARRAY_PATTERN)
    no_text = F.coalesce(F.col("keywords") == "", F.lit(True))
    found = F.when(no_text, none).when(is_array, F.from_json("keywords", "array<string>"))
    possible = _possible_matches(found, F.coalesce("_words", none), F.col("extracted_text"))
    confidence = F.col("confidence")
    problems = {
        "owner": F.col("_owner").isNotNull(),
        "category": F.col("_cat").isNull(),
        "confidence": confidence.isNull() | F.isnan(confidence) | (confidence > 100) | (confidence < least),
        "text": F.length("extracted_text") > STORED_TEXT_CHARS,
        "keywords": ~F.coalesce(possible, F.lit(False)),
    }
    joined = reports.join(unknown, F.col("user_id") == F.col("_owner"), "left").join(known, F.col("category") == F.col("_cat"), "left")
    named = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in problems.items()]))
    return joined.select("id", F.explode(named).alias("problem"))
