"""The audit on reports that are made up to break one guarantee each."""

from docsort.operators.report_audit import audit_reports

REPORT = "id long, user_id long, extracted_text string, category string, confidence double, keywords string"


def test_each_broken_guarantee_is_named(spark):
    users = spark.createDataFrame([(1,), (2,)], "id long")
    words = ["heart", "heart rate", "valve"]
    categories = spark.createDataFrame([("Heart", words), ("Bone", []), ("Skin", None)], "category string, keywords array<string>")
    text = "The HEART is well"
    rows = [
        (1, 1, text, "Heart", 90.0, '["heart"]'),
        (2, 9, text, "Heart", 90.0, '["heart", "valve"]'),
        (3, 1, text, "heart", 33.3, ""),
        (4, 1, text, None, 33.2, None),
        (5, 1, text, "Heart", float("nan"), '["valve", "heart"]'),
        (6, 1, text, "Heart", None, '["heart", "heart"]'),
        (7, 1, "x" * 2001, "Bone", 100.1, "[]"),
        (8, 2, None, "Heart", 100.0, " [ ] "),
        (9, 2, text, "Heart", 50.0, "[]"),
        (10, 2, None, "Heart", 50.0, '["heart", 1]'),
        (11, 2, None, "Heart", 50.0, '["heart"] ["valve"]'),
        (12, 2, None, "Heart", 50.0, '["heart", null]'),
        (13, 2, None, "Skin", 50.0, '["' + "a" * 100_000 + '"]'),
        (14, 2, None, "Heart", 50.0, '["he\\u0061rt"]'),
        (15, 2, None, "Heart", 50.0, '{"heart": 1}'),
    ]
    found = audit_reports(spark.createDataFrame(rows, REPORT), users, categories).collect()
    assert sorted(map(tuple, found)) == sorted([
        (2, "owner"), (3, "category"), (4, "category"), (4, "confidence"), (5, "confidence"), (5, "keywords"), (6, "confidence"),
        (6, "keywords"), (7, "confidence"), (7, "text"), (9, "keywords"), (10, "keywords"), (11, "keywords"), (12, "keywords"),
        (13, "keywords"), (15, "keywords"),
    ])
