"""Accounts and the per-user report log as tables: loads, lookups, history and deletes.

Lookups and deletes take many requests at once and match them with joins on
(id, owner), so a request naming another user's report neither sees nor
removes it. Ids grow from a saved high-water mark and are never reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsort.functions.text import (
    minute_number,
    format_created_at,
    keywords_from_json,
    snippet,
    strip_text,
    truncate_to_second,
)
from docsort.operators.classify import attach_category_info
from docsort.operators.ranking import bucketed_rank
from docsort.operators.sampling import assign_ids


def register_users(users: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loads signups into accounts; returns (new accounts, rejected signups).

    Name and email are stripped; emails compare exactly (case matters). The
    earliest signup of an email by (submitted_at, signup_id) wins, unless the
    email is already registered. New ids continue from max(users.id) in
    (submitted_at, signup_id) order; created_at is submitted_at to the second.
    Rejected rows carry ``reason``: 'email_registered' or 'duplicate_signup'.
    """
    clean = signups.select(
        "signup_id", strip_text("name").alias("name"), strip_text("email").alias("email"), "submitted_at"
    )
    order = F.struct("submitted_at", "signup_id")
    first = clean.groupBy("email").agg(F.min_by("signup_id", order).alias("_first_id"))
    known = users.select(F.col("email").alias("_known"))
    flagged = (
        clean.join(first, "email")
        .join(known, F.col("email") == F.col("_known"), "left")
        .withColumn(
            "reason",
            F.when(F.col("_known").isNotNull(), F.lit("email_registered")).when(
                F.col("signup_id") != F.col("_first_id"), F.lit("duplicate_signup")
            ),
        )
        .drop("_known", "_first_id")
    )
    last_id = users.agg(F.max("id")).first()[0] or 0
    accepted = flagged.where(F.col("reason").isNull()).drop("reason")
    new = assign_ids(accepted, last_id, [F.col("submitted_at"), F.col("signup_id")], [minute_number("submitted_at")])
    new = new.select("signup_id", "id", "name", "email", truncate_to_second("submitted_at").alias("created_at"))
    rejected = flagged.where(F.col("reason").isNotNull()).select("signup_id", "name", "email", "submitted_at", "reason")
    return new, rejected


def find_users(users: DataFrame, lookups: DataFrame, key: str = "signup_id", email: str = "email") -> DataFrame:
    """(key, id, name, email) of the account whose email equals each lookup's
    stripped email exactly; lookups without a match give no row."""
    keyed = lookups.select(key, strip_text(email).alias("_email"))
    found = keyed.join(users, F.col("_email") == users["email"])
    return found.select(key, users["id"], users["name"], users["email"])


def get_reports(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Reports matching a request on both id and owner (user_id); a miss returns nothing."""
    return reports.join(requests.select("id", "user_id").distinct(), ["id", "user_id"], "left_semi")


def show_reports(reports: DataFrame, requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Requested reports of their owners with category metadata, parsed keywords and
    ``text_view`` (the text, cut to 1,000 characters plus '...' when longer)."""
    found = get_reports(reports, requests)
    with_info = attach_category_info(found, categories, "category")
    return with_info.select(
        "id",
        "user_id",
        "filename",
        "category",
        "confidence",
        keywords_from_json("keywords").alias("keywords"),
        snippet("extracted_text", 1000, "...").alias("text_view"),
        "icon",
        "color",
        "bg",
        "description",
    )


def report_history(reports: DataFrame) -> DataFrame:
    """Every user's reports newest first: position per user by (created_at, id) descending,
    the time as text and a 120-character preview followed by '...'.

    Ranks come from (user, day) cells, so one user owning many reports is spread
    over many tasks.
    """
    ranked = bucketed_rank(
        reports,
        ["user_id"],
        [F.desc("created_at"), F.desc("id")],
        [-minute_number("created_at")],
        "position",
    )
    return ranked.select(
        "user_id",
        "id",
        F.col("position").cast("int"),
        "filename",
        "category",
        "confidence",
        format_created_at("created_at").alias("created_text"),
        snippet("extracted_text", 120, "...", always=True).alias("preview"),
    )


def delete_reports(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """The log without reports matched on both id and owner by a request."""
    return reports.join(requests.select("id", "user_id").distinct(), ["id", "user_id"], "left_anti")


def parse_report_keywords(reports: DataFrame) -> DataFrame:
    """(id, keywords array) from the stored JSON text; null or empty text gives []."""
    return reports.select("id", keywords_from_json("keywords").alias("keywords"))
