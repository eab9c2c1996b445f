"""CSV records against Python's own reader, with files cut into blocks at every kind of place (made-up rows)."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.types import StructType

from docsort.sources.csv import read_corpus_csv
from docsort.sources.csv_records import read_records

PIECES = ["a", "\n", ",", '"', "\n\n", "é", " ", "x" * 40, '",\n"', ""]


@pytest.fixture
def text():
    chance = random.Random(4)
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(["row_id", "text", "more"])
    for i in range(300):
        value = "".join(chance.choices(PIECES, k=chance.randrange(12)))
        writer.writerow([i, value if i != 150 else "long\n" * 300, "z"])
    return out.getvalue()


def test_small_blocks_give_the_same_records(spark, text, tmp_path):
    (tmp_path / "a.csv").write_text(text)
    (tmp_path / "b.csv").write_text("row_id,text,more\r\n1,x,y\r\n")
    expected = sorted((int(i), value or None) for i, value, _ in list(csv.reader(io.StringIO(text, newline="")))[1:])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        assert read_records(spark, str(tmp_path)).where("first").count() == 2
        rows, bad = read_corpus_csv(spark, str(tmp_path), StructType.fromDDL("row_id long, text string"))
        assert bad.count() == 0
        assert sorted(map(tuple, rows.collect()), key=str) == sorted([*expected, (1, "x")], key=str)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_gzipped_files(spark, text, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(text.encode()))
    rows, _ = read_corpus_csv(spark, str(tmp_path), StructType.fromDDL("more string, row_id long"))
    assert sorted(row.row_id for row in rows.collect()) == list(range(300))
