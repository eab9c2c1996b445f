"""Corpus preparation: filters, label decoding, merging and text cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsort.functions.text import letters_only, remove_words, split_words, strip_text
from docsort.operators.ranking import bounded_broadcast
from docsort.operators.profile import top_labels

# Dimension tables (label codes, lexicons, label lists) are broadcast only up to this size.
DIMENSION_MAX_ROWS = 2_000_000


def to_examples(df: DataFrame, text: str, label: str) -> DataFrame:
    """Projects a corpus to (text, label), keeping ``row_id`` when present."""
    keep = ["row_id"] if "row_id" in df.columns else []
    return df.select(*keep, F.col(text).alias("text"), F.col(label).alias("label"))


def seed_examples(spark, by_label: dict[str, list[str]]) -> DataFrame:
    """Flattens hand-written examples (label -> texts) into (row_id, text, label) rows,
    numbered in label order, then list order."""
    from docsort.sources.tables import literal_frame

    rows = [(text, label) for label in sorted(by_label) for text in by_label[label]]
    return literal_frame(spark, [(i + 1, t, lab) for i, (t, lab) in enumerate(rows)], "row_id bigint, text string, label string")


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drops rows with a null in any of ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def keep_labels(df: DataFrame, labels: Sequence[str], label: str = "label", invert: bool = False) -> DataFrame:
    """Keeps rows whose label is in ``labels``; inverted, keeps the others, null labels included."""
    member = F.col(label).isin(list(labels))
    return df.where(~F.coalesce(member, F.lit(False))) if invert else df.where(member)


def drop_short(df: DataFrame, text: str = "text", n: int = 50) -> DataFrame:
    """Keeps rows whose stripped text is strictly longer than n characters; the text stays unstripped."""
    return df.where(F.length(strip_text(text)) > n)


def drop_blank(df: DataFrame, text: str = "text") -> DataFrame:
    """Drops rows whose text is empty or white space only."""
    return df.where(F.length(strip_text(text)) > 0)


def parse_label_code(c) -> F.Column:
    """The integer value of a stripped all-digit code (leading zeros parse), else null.

    '3.0', '-3', 'x', '1O' and '' give null; values are exact decimals, so a long
    run of digits cannot overflow into a wrong code.
    """
    s = strip_text(c)
    digits = F.regexp_replace(s, "^0+(?=[0-9])", "")
    return F.when(s.rlike("^[0-9]+$"), digits.try_cast("decimal(38,0)"))


def decode_label_codes(df: DataFrame, codes: DataFrame, label: str = "label", text: str = "text") -> DataFrame:
    """Replaces all-digit label codes by names from ``codes(code, label)``.

    Rows with a null label or text, a non-numeric code or an unknown code are dropped.
    """
    code = parse_label_code(F.col(label))
    named = codes.select(F.col("code").cast("decimal(38,0)").alias("_code"), F.col("label").alias("_name"))
    kept = df.where(F.col(label).isNotNull() & F.col(text).isNotNull()).withColumn("_code", code)
    joined = kept.join(bounded_broadcast(named, DIMENSION_MAX_ROWS), "_code")
    return joined.withColumn(label, F.col("_name")).drop("_code", "_name")


def keep_top_labels(df: DataFrame, k: int = 8, label: str = "label") -> DataFrame:
    """Keeps rows whose raw label is among the k commonest (counted over all rows, ties by label)."""
    top = top_labels(df, k, label).select(F.col("label").alias(label))
    return df.join(F.broadcast(top), label, "left_semi")


def union_corpora(*inputs: tuple[str, DataFrame]) -> DataFrame:
    """Stacks ``(name, df)`` corpora of (source_id, text, label) by column name.

    Every row is kept; ``row_id = source_id * n_inputs + input_index`` is unique
    when each input's source ids are, and ``source`` names the input.
    """
    n = len(inputs)
    parts = [
        df.select(
            (F.col("source_id") * n + i).alias("row_id"),
            F.lit(name).alias("source"),
            "source_id",
            "text",
            "label",
        )
        for i, (name, df) in enumerate(inputs)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lemmatize(
    df: DataFrame, tokens: str, lexicon: DataFrame, key: str = "row_id", out: str = "lemmas", partitioned: bool = False
) -> DataFrame:
    """Replaces each token by ``lexicon.lemma`` where ``lexicon.form`` equals it; unknown tokens stay.

    Tokens are exploded with their positions, looked up with a broadcast join
    (size-checked) and gathered back in order. Rows are first hash-partitioned by
    ``key`` so the gathering aggregate needs no second shuffle; a null token
    array stays null and an empty one stays empty.
    """
    lex = bounded_broadcast(lexicon.select(F.col("form").alias("_tok"), F.col("lemma").alias("_lemma")), DIMENSION_MAX_ROWS)
    base = df if partitioned else df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    exploded = base.select(key, F.posexplode_outer(tokens).alias("_pos", "_tok")).where(F.col("_pos").isNotNull())
    looked = exploded.join(lex, "_tok", "left").select(
        key, F.struct("_pos", F.coalesce("_lemma", "_tok").alias("w")).alias("_pw")
    )
    gathered = looked.groupBy(key).agg(F.array_sort(F.collect_list("_pw")).alias("_pws"))
    lemmas = gathered.select(key, F.transform("_pws", lambda s: s["w"]).alias(out))
    joined = base.join(lemmas, key, "left")
    empty = F.array().cast("array<string>")
    return joined.withColumn(out, F.when(F.col(tokens).isNull(), F.lit(None)).otherwise(F.coalesce(out, empty)))


def clean_tokens(text, stop_words: list[str]) -> F.Column:
    """Letters-only, lower-case tokens of ``text`` without the stop words (before lemmas)."""
    return remove_words(split_words(letters_only(text)), stop_words)


def _clean_token_column(df: DataFrame, text: str, stop_words: list[str], out: str) -> DataFrame:
    from docsort.operators.features import remove_stop_words

    staged = df.withColumn("_letters", split_words(letters_only(text)))
    if not stop_words:
        return staged.withColumnRenamed("_letters", out)
    removed = remove_stop_words(staged, "_letters", out, stop_words)
    return removed.withColumn(out, F.when(F.col(text).isNull(), F.lit(None)).otherwise(F.col(out))).drop("_letters")


def clean_text(
    df: DataFrame, text: str, stop_words: list[str], lexicon: DataFrame, key: str = "row_id", out: str = "clean_text"
) -> DataFrame:
    """Lower-case, letters-only, stop-word-free, lemmatised tokens joined by one space.

    Stop words go before lemmas, so a lemma may equal a stop word. A null text
    gives null; text without letters gives ''.
    """
    # Partitioned by key first, so the token expressions run on every core and the
    # lemma lookup needs no second shuffle.
    base = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    with_tokens = _clean_token_column(base, text, stop_words, "_clean_tokens")
    lemmatized = lemmatize(with_tokens, "_clean_tokens", lexicon, key=key, out="_clean_lemmas", partitioned=True)
    return lemmatized.withColumn(out, F.array_join("_clean_lemmas", " ")).drop("_clean_tokens", "_clean_lemmas")
