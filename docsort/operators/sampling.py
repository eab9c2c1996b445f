"""Exact, seeded sampling, splitting and numbering.

Every choice comes from a seeded hash of the row key, so results depend only on
the seed and the keys, never on partitioning or arrival order. Ranks come from
``bucketed_rank``, so a label holding a third of the corpus is still spread over
many tasks. Per-label quotas are computed from per-label counts, a table with
one row per label.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsort.functions.hashing import hash_bucket, seeded_hash
from docsort.operators.ranking import bucketed_rank
from docsort.sources.tables import literal_frame

log = logging.getLogger(__name__)

# Labels per corpus are few; their per-label tables are collected and broadcast up to this size.
MAX_LABELS = 100_000


def rank_by_hash(
    df: DataFrame, seed: int, purpose: str, key: str = "row_id", by: Sequence[str] = ("label",), rank_col: str = "rank"
) -> DataFrame:
    """Adds ``rank_col``: 1..n_group in a seeded random order within each ``by`` group."""
    keyed = df.withColumn("_h", seeded_hash(seed, purpose, key))
    ranked = bucketed_rank(keyed, list(by), [F.col("_h"), F.col(key)], [hash_bucket("_h")], rank_col)
    return ranked.drop("_h")


def _label_counts(df: DataFrame, label: str) -> list[tuple[str, int]]:
    rows = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError("too many labels")
    return sorted((r[0], int(r[1])) for r in rows)


def split_quotas(counts: Sequence[tuple[str, int]], test_size: float = 0.2) -> dict[str, int]:
    """Training rows per label: n_test = ceil(test_size * N), n_train = N - n_test, label k
    gets floor(n_train * n_k / N) and leftover places go to the largest remainders, ties
    by label. A label with one row, or a side with fewer rows than labels, is an error."""
    total = sum(n for _, n in counts)
    k = len(counts)
    num, den = _fraction(test_size)
    n_test = -((-num * total) // den)
    n_train = total - n_test
    if any(n < 2 for _, n in counts):
        raise ValueError("a label has fewer than two rows; it cannot be split")
    if n_train < k or n_test < k:
        raise ValueError("each side needs at least one row per label")
    base = {lab: n_train * n // total for lab, n in counts}
    remainders = sorted(counts, key=lambda c: (-(n_train * c[1] % total), c[0]))
    left = n_train - sum(base.values())
    for lab, _ in remainders[:left]:
        base[lab] += 1
    return base


def _fraction(x: float) -> tuple[int, int]:
    den = 10**9
    return round(x * den), den


def stratified_split(
    df: DataFrame, label: str = "label", key: str = "row_id", test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Adds ``split`` ('train' or 'test') with exact per-label quotas (see ``split_quotas``)."""
    quotas = split_quotas(_label_counts(df, label), test_size)
    spark = df.sparkSession
    quota_df = literal_frame(spark, list(quotas.items()), f"{label} string, _quota long")
    ranked = rank_by_hash(df, seed, "split", key, [label], "_rank")
    joined = ranked.join(F.broadcast(quota_df), label)
    return joined.withColumn("split", F.when(F.col("_rank") <= F.col("_quota"), "train").otherwise("test")).drop(
        "_rank", "_quota"
    )


def grouped_folds(
    df: DataFrame, same: Sequence[str], folds: int = 5, label: str = "label", key: str = "row_id", seed: int = 42
) -> DataFrame:
    """(key, fold) for each row: folds 0, 1, ... with about equal shares of every label.

    Rows that are equal in the columns ``same`` share a fold, so that no model is judged on a copy of what it learnt from. Each group of
    equal rows is dealt out once, by its least label, in a seeded order.
    """
    keyed = df.select(key, label, F.sha2(F.to_json(F.struct(*same)), 256).alias("_group"))
    groups = keyed.groupBy("_group").agg(F.min(label).alias(label))
    ranked = rank_by_hash(groups, seed, "folds", "_group", [label], "_rank")
    return keyed.join(ranked.select("_group", ((F.col("_rank") - 1) % folds).cast("int").alias("fold")), "_group").select(key, "fold")


def downsample(
    df: DataFrame, n: int, labels: Sequence[str], label: str = "label", key: str = "row_id", seed: int = 42
) -> DataFrame:
    """Keeps min(n, size) rows, drawn without replacement, of each label in ``labels``; other labels stay whole."""
    ranked = rank_by_hash(df, seed, "downsample", key, [label], "_rank")
    capped = F.col(label).isin(list(labels))
    return ranked.where(~capped | (F.col("_rank") <= n)).drop("_rank")


def oversample(
    df: DataFrame,
    n: int,
    label: str = "label",
    key: str = "row_id",
    seed: int = 42,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Exactly n draws with replacement from each label (of ``labels``, if given) that has rows.

    Draw j of label k picks the source row of rank ``pmod(h(k, j), n_k) + 1``;
    draws are generated by ``spark.range`` over all labels at once and joined to
    the ranked rows on (label, rank), so no label's draws sit in one task. Output:
    new unique ``row_id``, ``source_row_id`` and every source column.
    """
    spark = df.sparkSession
    src = df if labels is None else df.where(F.col(label).isin(list(labels)))
    counts = [c for c in _label_counts(src, label) if c[1] > 0]
    if not counts:
        return src.limit(0).withColumn("source_row_id", F.col(key))
    draws = _draws(spark, counts, n, seed, label)
    ranked = rank_by_hash(src, seed, "oversample-order", key, [label], "_rank")
    joined = draws.join(ranked, [label, "_rank"])
    out = joined.withColumn("source_row_id", F.col(key)).withColumn(key, F.col("_draw_id")).drop("_rank", "_draw_id")
    return out.select(key, "source_row_id", *[c for c in df.columns if c != key])


def _draws(spark: SparkSession, counts: Sequence[tuple[str, int]], n: int, seed: int, label: str) -> DataFrame:
    """n draws per label: (label, _rank, _draw_id), with _draw_id = label_index * n + j."""
    labels = literal_frame(
        spark,
        [(i, lab, cnt) for i, (lab, cnt) in enumerate(counts)], f"_label_index long, {label} string, _n long"
    )
    ids = spark.range(0, len(counts) * n).select(
        F.col("id").alias("_draw_id"), (F.col("id") / n).cast("long").alias("_label_index")
    )
    joined = ids.join(F.broadcast(labels), "_label_index")
    h = seeded_hash(seed, "oversample-draw", F.col(label), F.col("_draw_id"))
    return joined.select(label, (F.pmod(h, F.col("_n")) + 1).alias("_rank"), "_draw_id")


def balance_classes(
    df: DataFrame,
    labels: Sequence[str],
    n: int,
    label: str = "label",
    key: str = "row_id",
    seed: int = 42,
) -> DataFrame:
    """Brings each of ``labels`` to exactly n rows: draws with replacement below n,
    distinct rows without replacement at n or above. A label with no rows is
    skipped with a warning. Output: new unique ``row_id`` (label_index * n + j),
    ``source_row_id`` and the source columns."""
    spark = df.sparkSession
    src = df.where(F.col(label).isin(list(labels)))
    counts = dict(_label_counts(src, label))
    for lab in labels:
        if counts.get(lab, 0) == 0:
            log.warning("label %r has no rows; it is skipped", lab)
    present = sorted((lab, cnt) for lab, cnt in counts.items() if cnt > 0)
    if not present:
        return src.limit(0).withColumn("source_row_id", F.col(key))
    small = [lab for lab, cnt in present if cnt < n]
    index = {lab: i for i, (lab, _) in enumerate(present)}
    ranked = rank_by_hash(src, seed, "balance", key, [label], "_rank")
    parts = []
    large = [lab for lab, cnt in present if cnt >= n]
    if large:
        idx = literal_frame(spark, [(lab, index[lab]) for lab in large], f"{label} string, _label_index long")
        kept = ranked.where(F.col(label).isin(large) & (F.col("_rank") <= n)).join(F.broadcast(idx), label)
        parts.append(
            kept.withColumn("source_row_id", F.col(key))
            .withColumn(key, F.col("_label_index") * n + F.col("_rank") - 1)
            .drop("_rank", "_label_index")
        )
    if small:
        small_counts = [(lab, cnt) for lab, cnt in present if lab in small]
        draws = _draws(spark, small_counts, n, seed, label)
        idx = literal_frame(
            spark,
            [(i, index[lab]) for i, (lab, _) in enumerate(small_counts)], "_small_index long, _label_index long"
        )
        draws = draws.withColumn("_small_index", (F.col("_draw_id") / n).cast("long")).join(F.broadcast(idx), "_small_index")
        draws = draws.withColumn("_new_id", F.col("_label_index") * n + F.col("_draw_id") % n)
        drawn = draws.select(label, "_rank", "_new_id").join(ranked.where(F.col(label).isin(small)), [label, "_rank"])
        parts.append(
            drawn.withColumn("source_row_id", F.col(key)).withColumn(key, F.col("_new_id")).drop("_rank", "_new_id")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(key, "source_row_id", *[c for c in df.columns if c != key])


def shuffle_rows(df: DataFrame, seed: int = 42, key: str = "row_id", position: str = "position") -> DataFrame:
    """Adds ``position``: a seeded permutation 1..N that depends only on the seed and the keys."""
    return rank_by_hash(df, seed, "shuffle", key, [], position)


def assign_batches(
    df: DataFrame, size: int = 16, epochs: Sequence[int] = (1, 2, 3), seed: int = 42, key: str = "row_id"
) -> DataFrame:
    """One row per (epoch, row): ``batch = (rank - 1) div size`` in an order reshuffled per epoch."""
    per_epoch = df.select(key, F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("epoch"))
    keyed = per_epoch.withColumn("_h", seeded_hash(seed, "batches", F.col("epoch"), F.col(key)))
    ranked = bucketed_rank(keyed, ["epoch"], [F.col("_h"), F.col(key)], [hash_bucket("_h")], "_rank")
    return ranked.select("epoch", key, ((F.col("_rank") - 1) / size).cast("long").alias("batch"))


def assign_ids(df: DataFrame, last_id: int, order_cols: Sequence, bucket_exprs: Sequence, id_col: str = "id") -> DataFrame:
    """New ids ``last_id + 1, + 2, ...`` in ``order_cols`` order (a global, exact rank).

    ``last_id`` is the saved high-water mark, so ids of deleted rows are never reused.
    ``bucket_exprs`` must never decrease along the order (for example the hour of arrival).
    """
    ranked = bucketed_rank(df, [], list(order_cols), list(bucket_exprs), "_rank")
    return ranked.withColumn(id_col, F.lit(int(last_id)) + F.col("_rank")).drop("_rank")


def encode_labels(train: DataFrame, label: str = "label") -> DataFrame:
    """(label, label_id) with ids 0..K-1 in ascending (code point) label order, fitted on ``train``."""
    distinct = train.where(F.col(label).isNotNull()).select(F.col(label).alias("label")).distinct()
    return distinct.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("label_id"))


def apply_label_ids(df: DataFrame, classes: DataFrame, label: str = "label") -> DataFrame:
    """Adds ``label_id`` from a fitted (label, label_id) table; an unknown label is an error."""
    joined = df.join(F.broadcast(classes.select(F.col("label").alias(label), "label_id")), label, "left")
    return joined.withColumn(
        "label_id",
        F.when(F.col("label_id").isNull(), F.raise_error(F.concat(F.lit("unseen label: "), F.col(label).cast("string")))).otherwise(
            F.col("label_id")
        ),
    )


def decode_label_ids(df: DataFrame, classes: DataFrame, label_id: str = "label_id", out: str = "label") -> DataFrame:
    """Adds ``out``: the label of each id of a fitted (label, label_id) table."""
    names = classes.select(F.col("label_id").alias(label_id), F.col("label").alias(out))
    return df.join(F.broadcast(names), label_id, "left")
