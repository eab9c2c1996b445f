"""Inputs and heads for neural classifiers: fixed-length encodings, a softmax head
over given embeddings, batched inference and loss logs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from docsort.functions.text import tokenize
from docsort.operators.sampling import assign_batches
from docsort.session import checkpoint_root
from docsort.sources.tables import literal_frame

PAD, UNK, CLS, SEP = "[PAD]", "[UNK]", "[CLS]", "[SEP]"
SPECIAL_TOKENS = [PAD, UNK, CLS, SEP]
# Texts that a task tokenizes at a time: the tokenizer keeps far more than the ids of each until they are taken.
TEXTS_AT_A_TIME = 64
# Batches that one task walks through in an epoch of head training.
BATCHES_PER_TASK = 5_000


def fit_wordpiece_vocabulary(docs: DataFrame, text: str, max_words: int = 30_000) -> DataFrame:
    """A WordPiece vocabulary (token, token_id) built by Spark from a corpus: the special
    tokens, every character seen (alone and as a '##' continuation), then the
    ``max_words`` commonest words (ties by word). Any word can be encoded with it."""
    words = docs.select(F.explode(tokenize(text)).alias("w"))
    counts = words.groupBy("w").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("w")).limit(max_words).select(F.col("w").alias("token"), F.lit(2).alias("grp"), F.col("n"))
    chars = counts.select(F.explode(F.split("w", "")).alias("c")).distinct()
    singles = chars.select(F.col("c").alias("token"), F.lit(0).alias("grp"), F.lit(0).cast("bigint").alias("n"))
    cont = chars.select(F.concat(F.lit("##"), "c").alias("token"), F.lit(1).alias("grp"), F.lit(0).cast("bigint").alias("n"))
    body = top.unionByName(singles).unionByName(cont).groupBy("token").agg(F.min("grp").alias("grp"), F.max("n").alias("n"))
    order = Window.orderBy("grp", F.desc("n"), "token")
    numbered = body.select("token", (F.row_number().over(order) + len(SPECIAL_TOKENS) - 1).cast("int").alias("token_id"))
    specials = literal_frame(docs.sparkSession, list(zip(SPECIAL_TOKENS, range(len(SPECIAL_TOKENS)))), "token string, token_id int")
    return specials.unionByName(numbered)


def encode_fixed_length(df: DataFrame, text: str, vocab: dict[str, int], n: int = 256) -> DataFrame:
    """Adds ``input_ids`` ([CLS] subwords [SEP], cut or padded to n) and ``attention_mask``.

    The WordPiece tokenizer is built once per task from ``vocab`` and applied to
    Arrow batches of lower-cased text.
    """

    @pandas_udf("array<int>")
    def ids_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from tokenizers import Tokenizer
        from tokenizers.models import WordPiece
        from tokenizers.normalizers import Lowercase
        from tokenizers.pre_tokenizers import BertPreTokenizer

        tok = Tokenizer(WordPiece(vocab, unk_token=UNK, max_input_chars_per_word=100))
        tok.normalizer = Lowercase()
        tok.pre_tokenizer = BertPreTokenizer()
        cls, sep, pad = vocab[CLS], vocab[SEP], vocab[PAD]
        for texts in batches:
            out = []
            for found in _subword_ids(tok, texts, n - 2):
                ids = [cls] + found + [sep]
                out.append(np.asarray(ids + [pad] * (n - len(ids)), dtype=np.int32))
            yield pd.Series(out)

    with_ids = df.withColumn("input_ids", ids_udf(F.col(text)))
    mask = F.transform("input_ids", lambda i: F.when(i == vocab[PAD], F.lit(0)).otherwise(F.lit(1)))
    return with_ids.withColumn("attention_mask", mask)


def _subword_ids(tokenizer, texts: pd.Series, n: int) -> Iterator[list[int]]:
    """The first ``n`` ids of each text; a null text has none."""
    for start in range(0, len(texts), TEXTS_AT_A_TIME):
        some = [t if isinstance(t, str) else "" for t in texts.iloc[start : start + TEXTS_AT_A_TIME]]
        yield from [encoded.ids[:n] for encoded in tokenizer.encode_batch(some, add_special_tokens=False)]


@dataclass(frozen=True)
class SoftmaxHead:
    """A linear classifier over vectors: weights by class and dimension, and a bias for each class."""

    W: np.ndarray
    b: np.ndarray


def train_softmax_head(
    train: DataFrame, n_classes: int, log_path: str, epochs: Sequence[int] = (1, 2, 3), batch_size: int = 16, rate: float = 2.0, seed: int = 42
) -> SoftmaxHead:
    """Trains a head on ``train(row_id, features, label_id)`` by mini-batch descent and logs the loss of every batch.

    Each epoch puts the rows into new batches. A task walks through consecutive batches, and each one's mean cross-entropy is taken before
    it changes the head. Where an epoch has more batches than one task takes, the tasks start from the same head and their results are
    averaged by the number of batches. ``log_path/epoch=N`` holds ``(batch, loss)`` rows; the returned head is that of the same run.
    """
    checkpoint_root(train.sparkSession)
    rows = train.select("row_id", F.col("features").cast("array<double>").alias("features"), "label_id").checkpoint()
    first = rows.select(F.size("features")).first()
    if first is None:
        raise ValueError("no rows to train on")
    size, total = (first[0] + 1) * n_classes, rows.count()
    head = np.zeros((n_classes, first[0] + 1))
    tasks = -(-total // (batch_size * BATCHES_PER_TASK))
    for epoch in epochs:
        member = F.struct("row_id", "features", "label_id")
        batches = rows.join(assign_batches(rows.select("row_id"), batch_size, (epoch,), seed), "row_id")
        batches = batches.groupBy("batch").agg(F.array_sort(F.collect_list(member)).alias("rows"))
        batches = batches.select("batch", F.col("rows.features").alias("x"), F.col("rows.label_id").alias("y"))
        pace = rate / epoch
        walked = batches.repartitionByRange(tasks, "batch").sortWithinPartitions("batch").mapInArrow(
            _descend(head, pace), "batch long, loss double, walked long, head array<double>"
        )
        walked.write.parquet(f"{log_path}/walked/epoch={epoch}")
        walked = train.sparkSession.read.parquet(f"{log_path}/walked/epoch={epoch}")
        walked.where("batch is not null").select("batch", "loss").write.parquet(f"{log_path}/losses/epoch={epoch}")
        ends = walked.where("batch is null").select("walked", F.posexplode("head").alias("place", "value"))
        mean = ends.groupBy("place").agg((F.sum(F.col("value") * F.col("walked")) / F.sum("walked")).alias("value"))
        head = np.array([row.value for row in mean.orderBy("place").limit(size).collect()]).reshape(head.shape)
    return SoftmaxHead(head[:, :-1], head[:, -1])


def _descend(start: np.ndarray, rate: float):
    def walk(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, numbers, losses = start.copy(), [], []
        for table in tables:
            for number, x, y in zip(*(column.to_pylist() for column in table.columns)):
                X, labels = np.c_[np.array(x), np.ones(len(x))], np.array(y)
                logits = X @ head.T
                logits -= logits.max(axis=1, keepdims=True)
                error = np.exp(logits)
                error /= error.sum(axis=1, keepdims=True)
                own = np.arange(len(labels)), labels
                losses.append(float(np.mean(np.log(np.exp(logits).sum(axis=1)) - logits[own])))
                numbers.append(number)
                error[own] -= 1
                head -= rate / len(labels) * error.T @ X
        if numbers:
            ends = [None] * len(numbers)
            yield pa.RecordBatch.from_pydict(
                {"batch": [*numbers, None], "loss": [*losses, None], "walked": [*ends, len(numbers)], "head": [*ends, head.ravel().tolist()]},
                schema=pa.schema([("batch", pa.int64()), ("loss", pa.float64()), ("walked", pa.int64()), ("head", pa.list_(pa.float64()))]),
            )

    return walk


def batch_logits(df: DataFrame, W: np.ndarray, b: np.ndarray, features: str = "embedding", batch_size: int = 16) -> DataFrame:
    """Adds ``logits = W . x + b`` and ``prediction`` (first largest logit), computed on
    batches of ``batch_size`` rows inside each Arrow batch; a null or wrong-length
    vector gives nulls. Batching never changes a row's result."""
    W = np.asarray(W, dtype=np.float64)
    b = np.asarray(b, dtype=np.float64)
    dim = W.shape[1]

    @pandas_udf(ArrayType(DoubleType()))
    def infer(vectors: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in vectors:
            X = np.stack(s.to_numpy()).astype(np.float64) if len(s) else np.zeros((0, dim))
            parts = [X[i : i + batch_size] @ W.T + b for i in range(0, len(X), batch_size)]
            logits = np.vstack(parts) if parts else np.zeros((0, W.shape[0]))
            yield pd.Series(list(logits))

    valid = F.col(features).isNotNull() & (F.size(features) == dim) & ~F.exists(features, lambda v: v.isNull())
    good = df.where(valid).withColumn("logits", infer(F.col(features).cast("array<double>")))
    bad = df.where(~F.coalesce(valid, F.lit(False))).withColumn("logits", F.lit(None).cast("array<double>"))
    both = good.unionByName(bad)
    pred = (F.array_position("logits", F.array_max("logits")) - 1).cast("int")
    return both.withColumn("prediction", F.when(F.col("logits").isNotNull(), pred))
