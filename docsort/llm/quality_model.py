"""A document classifier with supervised subword embeddings.

Words and character n-grams are hashed into one table of learned vectors. A document is the average of its vectors,
followed by a softmax; both are trained together by stochastic gradient descent in numpy. Because the output is
linear in the average, a trained model keeps one logit difference for each bucket, which makes scoring one lookup a feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from docsort.llm.frames import text_bytes

BUCKETS = 1 << 18
GRAMS = (3, 4)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_TABLE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
_PIECE = 1 << 17


def _buckets(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashes >> np.uint64(46)).astype(np.int32)


def features(flat: np.ndarray, seams: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte n-grams and words of some text, and the byte at which each begins.

    Several texts can follow each other; ``seams`` are the bytes at which one begins right after another. No feature crosses them.
    """
    seams = np.empty(0, np.int64) if seams is None else seams[(seams > 0) & (seams < len(flat))]
    codes = _TABLE[flat]
    found, places = [], []
    for size in GRAMS:
        if len(flat) >= size:
            hashes = codes[: len(flat) - size + 1] * _POWERS[size + 8]
            for i in range(1, size):
                hashes = hashes + codes[i : len(flat) - size + 1 + i] * _POWERS[i]
            within = np.ones(len(flat), bool)
            for i in range(1, size):
                within[np.maximum(seams - i, 0)] &= seams < i
            kept = np.flatnonzero(within[: len(hashes)])
            found.append(_buckets(hashes[kept])), places.append(kept)
    inside = ~_SPACE[flat]
    first = np.r_[True, ~inside[:-1]][: len(flat)]
    first[seams] = True
    starts = np.flatnonzero(inside & first)
    if len(starts):
        word = np.cumsum(np.bincount(starts, minlength=len(flat))) - 1
        depth = np.minimum(np.arange(len(flat)) - starts[np.maximum(word, 0)], 63)
        hashes = np.add.reduceat(np.where(inside, codes * _POWERS[depth], np.uint64(0)), starts)
        found.append(_buckets(hashes)), places.append(starts)
    if not found:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    return np.concatenate(found), np.concatenate(places)


@dataclass(frozen=True)
class QualityModel:
    """The trained logit difference of each bucket, and the bias."""

    weights: np.ndarray
    bias: float


def train(
    texts: list[str], labels: list[int], dims: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 0
) -> QualityModel:
    """Trains vectors and softmax on texts labelled 0 or 1, both classes weighing the same.

    With no text, or one class alone, the model gives every text the share of label 1 (a half if there is none).
    """
    target = np.array(labels, np.int64)
    share = (target.sum() + 1) / (len(target) + 2)
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    output, bias = random.normal(0, 0.3, (dims, 2)).astype(np.float32), np.zeros(2, np.float32)
    weight = len(target) / (2 * np.bincount(target, minlength=2))
    bags = []
    for text in texts:
        found, _ = features(np.frombuffer((text or "").encode(), np.uint8))
        ids, counts = np.unique(found, return_counts=True)
        bags.append((ids, (counts / max(1, len(found))).astype(np.float32)))
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            ids, shares = bags[i]
            pace, done = rate * (1 - done / steps), done + 1
            average = shares @ vectors[ids]
            logits = average @ output + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[target[i]] -= 1
            error *= weight[target[i]] * pace
            back = output @ error
            output -= np.outer(average, error)
            bias -= 0.1 * error
            # a vector moves as far as its share, scaled up so that rare n-grams learn too
            vectors[ids] -= np.outer(shares * min(len(ids), 50), back)
    difference = output[:, 1] - output[:, 0]
    return QualityModel((vectors @ difference).astype(np.float32), float(bias[1] - bias[0]))


def train_on(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    max_rows: int = 4_000,
) -> QualityModel:
    """Trains on at most ``max_rows`` labelled documents, as many of each label as there are, chosen by hash.

    Rows without key, text or label, and keys whose labels differ, teach nothing.
    """
    agreed = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.min(label).alias("low"), F.max(label).alias("high"))
    agreed = agreed.where("low = high").select(F.col(key).alias("label_key"), F.col("low").alias("label"))
    rows = documents.where(F.col(text).isNotNull()).select(F.col(key).alias("k"), F.col(text).alias("t"))
    labelled = rows.select("k").join(agreed, F.col("k") == F.col("label_key")).select("k", "label")
    chosen = [
        labelled.where(F.col("label") == value).select("k", "label").orderBy(F.xxhash64("k"), "k").limit(max_rows // 2)
        for value in (0, 1)
    ]
    sample = rows.join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "k").select("k", "label", "t")
    found = sorted({(r.k, r.t): r.label for r in sample.limit(2 * max_rows).collect()}.items())
    return train([t for (_, t), _ in found], [value for _, value in found])


def _next_break(flat: np.ndarray, offsets: np.ndarray, place: int) -> int:
    """The first place from here on where a text ends or white space stands, so that no word is cut."""
    if place >= len(flat):
        return len(flat)
    text_end = int(offsets[np.searchsorted(offsets, place)])
    spaces = _SPACE[flat[place:text_end]]
    return place + int(spaces.argmax()) if spaces.any() else text_end


def score(documents: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Adds the probability of label 1. All columns stay; null and empty texts get the score of no features."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = text_bytes(batch.column(text))
            totals, counts = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
            start = 0
            while start < len(flat):
                end = _next_break(flat, offsets, start + _PIECE)
                seams = offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, end, "right")]
                buckets, places = features(flat[start : end + max(GRAMS) - 1], seams - start)
                inside = places < end - start  # n-grams may reach into the next piece, which begins no word
                owner = np.searchsorted(offsets, places[inside] + start, "right") - 1
                totals += np.bincount(owner, model.weights[buckets[inside]], len(batch))
                counts += np.bincount(owner, minlength=len(batch))
                start = end
            scores = 1 / (1 + np.exp(-(totals / np.maximum(counts, 1) + model.bias)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    return documents.mapInArrow(predict, T.StructType([*documents.schema.fields, T.StructField(name, T.DoubleType())]))
