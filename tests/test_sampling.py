import pytest
from pyspark.sql import functions as F

from docsort.operators import sampling
from docsort.operators.ranking import bucketed_rank


def _rows(spark, sizes):
    data, rid = [], 0
    for label, n in sizes.items():
        for _ in range(n):
            rid += 1
            data.append((rid, label))
    return spark.createDataFrame(data, "row_id long, label string")


def test_split_quota_goldens():
    assert sampling.split_quotas([("a", 7), ("b", 4), ("c", 2)]) == {"a": 5, "b": 3, "c": 2}
    q = sampling.split_quotas([("en", 620), ("fr", 145), ("de", 129), ("es", 106)])
    assert q == {"en": 496, "fr": 116, "de": 103, "es": 85}


def test_split_quota_errors():
    with pytest.raises(ValueError):
        sampling.split_quotas([("a", 5), ("b", 1)])
    with pytest.raises(ValueError):
        sampling.split_quotas([("a", 2), ("b", 2), ("c", 2), ("d", 2), ("e", 2), ("f", 2)])


def test_stratified_split_exact_and_partition_independent(spark):
    df = _rows(spark, {"a": 7, "b": 4, "c": 2})
    one = {r.row_id: r.split for r in sampling.stratified_split(df.coalesce(1)).collect()}
    many = {r.row_id: r.split for r in sampling.stratified_split(df.repartition(5)).collect()}
    assert one == many and len(one) == 13
    per = {}
    for r in sampling.stratified_split(df).collect():
        per[(r.label, r.split)] = per.get((r.label, r.split), 0) + 1
    assert per == {("a", "train"): 5, ("a", "test"): 2, ("b", "train"): 3, ("b", "test"): 1, ("c", "train"): 2}


def test_bucketed_rank_equals_row_number(spark):
    import random

    rnd = random.Random(1)
    data = [(i, rnd.choice(["x", "y", "z"]), rnd.randint(0, 40)) for i in range(500)]
    df = spark.createDataFrame(data, "row_id long, g string, v long")
    ranked = bucketed_rank(df, ["g"], [F.col("v"), F.col("row_id")], [(F.col("v") / 7).cast("long")], "r")
    got = {r.row_id: r.r for r in ranked.collect()}
    expected = {}
    for g in "xyz":
        rows = sorted((v, i) for i, gg, v in data if gg == g)
        for pos, (_, i) in enumerate(rows, 1):
            expected[i] = pos
    assert got == expected


def test_balance_classes_edge_sizes(spark, caplog):
    df = _rows(spark, {"b": 3, "c": 5, "d": 9})
    out = sampling.balance_classes(df, ["a", "b", "c", "d"], 5).collect()
    by = {}
    for r in out:
        by.setdefault(r.label, []).append(r.source_row_id)
    assert sorted(by) == ["b", "c", "d"]
    assert all(len(v) == 5 for v in by.values())
    assert sorted(by["c"]) == [4, 5, 6, 7, 8]
    assert len(set(by["d"])) == 5
    assert set(by["b"]) <= {1, 2, 3}
    assert len({r.row_id for r in out}) == 15
    assert any("no rows" in m for m in caplog.messages)


def test_oversample_and_downsample(spark):
    df = _rows(spark, {"a": 3, "b": 50})
    over = sampling.oversample(df, 20).collect()
    assert sorted({r.label for r in over}) == ["a", "b"] and len(over) == 40
    assert len({r.row_id for r in over}) == 40
    down = sampling.downsample(df, 10, ["b"]).collect()
    assert sum(r.label == "b" for r in down) == 10 and sum(r.label == "a" for r in down) == 3
    again = sampling.downsample(df.repartition(4), 10, ["b"]).collect()
    assert sorted(r.row_id for r in again) == sorted(r.row_id for r in down)


def test_shuffle_rows_is_a_seeded_permutation(spark):
    df = _rows(spark, {"a": 30})
    pos = {r.row_id: r.position for r in sampling.shuffle_rows(df, 42).collect()}
    assert sorted(pos.values()) == list(range(1, 31))
    other = {r.row_id: r.position for r in sampling.shuffle_rows(df.repartition(3), 42).collect()}
    assert other == pos
    assert {r.row_id: r.position for r in sampling.shuffle_rows(df, 7).collect()} != pos


def test_assign_batches(spark):
    df = _rows(spark, {"a": 40})
    out = sampling.assign_batches(df, 16, (1, 2, 3), 42).collect()
    for e in (1, 2, 3):
        rows = [r for r in out if r.epoch == e]
        assert len(rows) == 40 and len({r.row_id for r in rows}) == 40
        sizes = sorted(sum(r.batch == b for r in rows) for b in range(3))
        assert sizes == [8, 16, 16] and {r.batch for r in rows} == {0, 1, 2}
    e1 = {r.row_id: r.batch for r in out if r.epoch == 1}
    e2 = {r.row_id: r.batch for r in out if r.epoch == 2}
    assert e1 != e2


def test_encode_labels_and_unknown_label(spark):
    df = _rows(spark, {"b": 1, "a": 1, "B": 1})
    ids = {r.label: r.label_id for r in sampling.encode_labels(df).collect()}
    assert ids == {"B": 0, "a": 1, "b": 2}
    classes = sampling.encode_labels(df)
    unknown = spark.createDataFrame([("zz",)], "label string")
    with pytest.raises(Exception):
        sampling.apply_label_ids(unknown, classes).collect()


def test_assign_ids_continue_from_mark(spark):
    df = spark.createDataFrame([(3, 10), (1, 10), (2, 5)], "k long, t long")
    out = sampling.assign_ids(df, 100, [F.col("t"), F.col("k")], [F.col("t")]).collect()
    assert {r.k: r.id for r in out} == {2: 101, 1: 102, 3: 103}
