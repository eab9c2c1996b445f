import os

from pyspark.sql.types import StructType

from docsort.operators import corpus, sampling
from docsort.sources.csv import read_corpus_csv, read_labeled_tsv, write_corpus_csv
from docsort.operators.textmodel import TextModel, VectorizerSettings, load_model, predict, save_model


def test_csv_round_trip_keeps_values(spark, tmp_path):
    # Made-up rows with quotes, commas, newlines, padding and missing-value markers.
    rows = [(1, ' padded "quoted" ', "a,b\nc"), (2, "NA", ""), (3, None, "  ")]
    df = spark.createDataFrame(rows, "row_id long, label string, text string")
    write_corpus_csv(df, str(tmp_path / "csv"))
    from pyspark.sql.types import _parse_datatype_string

    back, bad = read_corpus_csv(spark, str(tmp_path / "csv"), _parse_datatype_string("row_id long, label string, text string"))
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, ' padded "quoted" ', "a,b\nc"), (2, None, None), (3, None, "  ")]
    assert bad.count() == 0


def test_labeled_tsv_reports_unreadable_paths(spark, tmp_path):
    good = tmp_path / "train_a.dat"
    good.write_text('3\tfirst note\n" 2 "\t"tab\there"\nNA\t\n', encoding="utf-8")
    rows, failed = read_labeled_tsv(spark, [str(good), str(tmp_path / "missing.dat")])
    got = sorted((r.file_name, str(r.label), str(r.text)) for r in rows.collect())
    assert got == sorted([("train_a.dat", "3", "first note"), ("train_a.dat", " 2 ", "tab\there"), ("train_a.dat", "None", "None")])
    assert [r.path for r in failed.collect()] == [str(tmp_path / "missing.dat")]


def test_seed_examples_and_label_decoding(spark):
    seeds = corpus.seed_examples(spark, {"B": ["b one"], "A": ["a one", "a two"]})
    assert [(r.row_id, r.label) for r in seeds.orderBy("row_id").collect()] == [(1, "A"), (2, "A"), (3, "B")]
    classes = sampling.encode_labels(seeds)
    ids = sampling.apply_label_ids(seeds, classes)
    back = sampling.decode_label_ids(ids.select("row_id", "label_id"), classes, out="decoded")
    assert all(r.decoded == lab for r, lab in zip(back.orderBy("row_id").collect(), ["A", "A", "B"]))


def test_saved_model_scores_the_same(spark, tmp_path):
    from docsort.operators.svm import SvmSettings
    from docsort.operators.textmodel import fit_text_classifier

    texts = [(i, t, lab) for i, (t, lab) in enumerate(
        [("scan contrast film", "R"), ("scan axial view", "R"), ("incision suture drain", "S"), ("suture closure mesh", "S")] * 3
    )]
    df = spark.createDataFrame(texts, "row_id long, text string, label string")
    model = fit_text_classifier(df, VectorizerSettings(1, 2, 1, None, True, ()), SvmSettings(C=1.0, max_iter=20, tol=1e-6))
    save_model(model, str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    probe = spark.createDataFrame([(1, "contrast scan"), (2, "drain suture"), (3, "nothing known")], "id long, text string")
    a = {r.id: (r.prediction, round(r.confidence, 6)) for r in predict(model, probe, "id", "text").collect()}
    b = {r.id: (r.prediction, round(r.confidence, 6)) for r in predict(loaded, probe, "id", "text").collect()}
    assert a == b and a[1][0] == "R" and a[2][0] == "S"
    assert isinstance(loaded, TextModel)


def test_csv_columns_are_found_by_name(spark, tmp_path):
    # Made-up files: another column order, an extra column, and ids that are blank or no integers.
    (tmp_path / "a.csv").write_text('"note","row_id","text"\n"x","1","one"\n"x","","blank id"\n"x","NA","two, or ""more"""\n')
    (tmp_path / "b.csv").write_text('row_id,text\n2,NA\n,no id\n')
    rows, bad = read_corpus_csv(spark, str(tmp_path), StructType.fromDDL("row_id long, text string"))
    assert sorted(map(tuple, rows.collect())) == [(1, "one"), (2, None)]
    assert sorted(r.raw_record.strip() for r in bad.collect()) == sorted(
        ['"x","","blank id"', '"x","NA","two, or ""more"""', ",no id"]
    )
