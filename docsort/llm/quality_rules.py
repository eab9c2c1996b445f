"""Quality rules with a bitmask ledger.

Every rule is evaluated once for each document. The ledger keeps the measurements and one bit for each failed rule,
so a new policy, or the effect of leaving a rule out, is read from the bits without touching a text again.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from docsort.llm.frames import let

SPACE = r"[ \t-\r]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")


@dataclass(frozen=True)
class Rule:
    """A named failure condition over the measurements; its place in the rule list is its bit."""

    name: str
    fails: str


#: Rules are only ever appended, so that the bits of stored ledgers keep their meaning.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("odd_word_length", "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 15 * n_words)"),
    Rule("capitals", "100 * n_upper > 30 * word_chars"),
)

#: Which rules each version of the policy applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines"),
    "v2": tuple(rule.name for rule in RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    names = [rule.name for rule in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more in the array, first ones included."""

    def covered(windows: Column) -> Column:
        numbered = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("h"), at.alias("at"))))
        again = let(
            numbered,
            lambda rows: F.filter(
                F.transform(
                    rows,
                    lambda row, i: F.when(
                        ((i > 0) & (F.get(rows, i - 1)["h"] == row["h"]))
                        | F.coalesce(F.get(rows, i + 1)["h"] == row["h"], F.lit(False)),
                        row["at"],
                    ),
                ),
                lambda at: at.isNotNull(),
            ),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda at: F.array(at, at + 1, at + 2)))))

    windows = F.zip_with(
        F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)),
        F.slice(words, 3, F.size(words)),
        lambda pair, c: F.when(c.isNotNull(), F.xxhash64(pair, c)),
    )
    whole = let(
        F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda rows: F.when(F.size(F.array_distinct(rows)) == F.size(rows), 0).otherwise(covered(rows)),
    )
    return F.when(F.size(words) < 4, 0).otherwise(whole)


def ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Returns for each row its key, the measurements (long) and ``fail_bits``: one bit for each failed rule.

    Words end at ASCII white space, lines at ``\\n``. A null text measures like an empty one, which fails
    ``few_words`` alone. Rows that repeat stay apart.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = documents.select(
        F.col(key),
        F.filter(F.split(whole, SPACE), lambda word: word != "").alias("words"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        (F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        F.length(F.regexp_replace(whole, r"\P{Lu}+", "")).alias("n_upper"),
    )
    measured = split.select(
        F.col(key),
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        "n_upper",
    ).select(F.col(key), *[F.col(name).cast("long").alias(name) for name in MEASURES])
    bits = sum((F.when(F.expr(rule.fails), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES)), F.lit(0))
    return measured.withColumn("fail_bits", bits.cast("long"))


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("fail_bits").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and documents kept only if this rule is left out.

    Documents with the same bits are counted first, so at most 2**rules rows go further.
    """
    mask = policy_mask(policy)
    counts = rows.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    applied = [(bit, rule.name) for bit, rule in enumerate(RULES) if mask >> bit & 1]
    entries = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit")) for bit, name in applied])
    each = counts.select("bits", "count", F.inline(entries))
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_failed_alone"),
    )
