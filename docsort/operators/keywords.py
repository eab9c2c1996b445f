"""Keywords that set the texts of one category apart from those of all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsort.functions.text import tokenize


def distinctive_words(rows: DataFrame, text: str, label: str, stop_words: DataFrame, top: int = 10) -> DataFrame:
    """(label, position, keyword, score): the ``top`` words of each label by how much more often its texts contain them.

    The score is the share of the label's texts with the word minus the share of all other texts with it, rounded to 6 decimals; only
    scores above 0 count, and ties go to the first word. A text counts once however often it has a word.

    Texts are reduced to counts for each label and word where they lie. The cut to ``top`` also starts before its shuffle, so that no task
    gets the whole vocabulary of a label.
    """
    words = rows.select(F.col(label).alias("label"), F.explode(F.array_distinct(tokenize(text))).alias("keyword"))
    counts = words.groupBy("label", "keyword").agg(F.count(F.lit(1)).alias("with_word"))
    counts = counts.join(stop_words.select(F.col("word").alias("keyword")), "keyword", "left_anti")
    counts = counts.withColumn("all_with_word", F.sum("with_word").over(Window.partitionBy("keyword")))
    sizes = rows.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("texts"))
    sizes = sizes.withColumn("all_texts", F.sum("texts").over(Window.partitionBy()))  # one row a label
    others = F.coalesce(F.try_divide(F.col("all_with_word") - F.col("with_word"), F.col("all_texts") - F.col("texts")), F.lit(0.0))
    scored = counts.join(sizes, "label").withColumn("score", F.round(F.col("with_word") / F.col("texts") - others, 6))
    best = Window.partitionBy("label").orderBy(F.desc("score"), "keyword")
    ranked = scored.where("score > 0").withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    return ranked.select("label", "position", "keyword", "score")
