"""URL filtering: host and path rules, and a naive Bayes verdict on the words inside host names.

Hosts run words together, so each host label is split by unigram Viterbi search into the likeliest words. Words of host and
path then feed a multinomial naive Bayes model that learns from the URLs which the rules decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONGEST_WORD = 24


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, below a path; ``place`` reads like ``example.com/en/``."""

    verdict: str
    place: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z lower-cased, and the path; both empty for a null or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def match_rules(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct with ``rule`` and ``verdict``; null if none fits."""
    found = []
    for rule in rules:
        domain, _, folder = rule.place.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{folder}")
        entry = F.struct(
            F.lit(len(rule.place)).alias("length"), F.lit(rule.place).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        found.append(F.when(fits, entry))
    return F.array_max(F.array(*found))


def count_words(texts: DataFrame, column: str, max_words: int = 50_000) -> dict[str, int]:
    """The commonest ``max_words`` lower-case words of two or more letters in a column, with their counts."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower(column), F.lit(r"[a-z]{2,24}"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(max_words)
    return {row["word"]: row["count"] for row in top.collect()}


class Segmenter:
    """Splits concatenated names into words by the product of unigram probabilities."""

    def __init__(self, counts: dict[str, int]) -> None:
        self.total = log(sum(counts.values()) + 1)
        self.costs = {word: self.total - log(count) for word, count in counts.items()}

    def split(self, name: str) -> list[str]:
        """The likeliest words of a name; an unknown piece costs more the longer it is."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(
                min(
                    (best[start][0] + self.costs.get(name[start:end], self.total + 4.0 * (end - start)), start)
                    for start in range(max(0, end - LONGEST_WORD), end)
                )
            )
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]


def tokens(rows: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Adds ``tokens``: the words of ``host`` (its last label apart) and of ``path``, marked by where they stand."""

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = lru_cache(1 << 16)(segmenter.split)
        for batch in batches:
            found = []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True):
                names = [name for name in re.split(r"[^a-z0-9]+", host) if name]
                words = [f"host:{word}" for name in names[:-1] for word in split(name)]
                words += [f"zone:{name}" for name in names[-1:]]
                found.append(words + [f"path:{word}" for word in re.findall(r"[^\W\d_]+", path.lower())])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.list_(pa.string()))], [*batch.schema.names, "tokens"]
            )

    return rows.mapInArrow(segment, T.StructType([*rows.schema.fields, T.StructField("tokens", T.ArrayType(T.StringType()))]))


def train_bayes(labelled: DataFrame, max_tokens: int = 100_000) -> tuple[dict[str, float], float]:
    """Log-odds for ``allow`` of the commonest tokens and of the prior, from rows with ``tokens`` and ``verdict``."""
    allow = F.sum((F.col("verdict") == "allow").cast("long")).alias("allow")
    block = F.sum((F.col("verdict") == "block").cast("long")).alias("block")
    prior = labelled.agg(allow, block).first()
    words = labelled.select("verdict", F.explode("tokens").alias("token"))
    total = words.agg(allow, block, F.countDistinct("token").alias("n")).first()
    top = words.groupBy("token").agg(allow, block).orderBy(F.desc(F.col("allow") + F.col("block")), "token").limit(max_tokens)
    shift = log((total["block"] or 0) + total["n"] + 1) - log((total["allow"] or 0) + total["n"] + 1)
    odds = {r["token"]: log(r["allow"] + 1) - log(r["block"] + 1) + shift for r in top.collect()}
    return odds, log((prior["allow"] or 0) + 1) - log((prior["block"] or 0) + 1)


def judge(pages: DataFrame, rules: Sequence[UrlRule], words: dict[str, int], key: str = "page_id", url: str = "url") -> DataFrame:
    """Returns ``key, host, path, rule, verdict, score`` for each row; ``score`` is the model's log-odds for ``allow``.

    A rule decides where one fits, else the model; it allows at even odds, and where the rules have taught it nothing.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("matched", match_rules(F.col("host"), F.col("path"), rules))
    parsed = parsed.select("key", "host", "path", F.col("matched.rule").alias("rule"), F.col("matched.verdict").alias("verdict"))
    segmented = tokens(parsed, Segmenter(words))
    odds, prior = train_bayes(segmented.where("verdict IS NOT NULL"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                prior + sum(odds.get(token, 0.0) * n for token, n in Counter(found).items())
                for found in batch.column("tokens").to_pylist()
            ]
            ruled = batch.column("verdict").to_pylist()
            verdicts = [v or ("allow" if score >= 0 else "block") for v, score in zip(ruled, scores, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(verdicts, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names[:4], "verdict", "score"],
            )

    schema = T.StructType([*parsed.schema.fields, T.StructField("score", T.DoubleType())])
    return segmented.mapInArrow(decide, schema).withColumnRenamed("key", key)
