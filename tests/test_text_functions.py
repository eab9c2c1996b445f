from docsort.functions import text as T

# Every character Python's str.strip() removes.
PY_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()[0]


def test_whitespace_set_matches_python():
    assert "".join(c for c in map(chr, range(0x3001)) if c.isspace()) == PY_WHITESPACE


def test_strip_text_matches_python(spark):
    samples = [PY_WHITESPACE + "a b\tc" + PY_WHITESPACE, "  x  ", "​zero width​", "", PY_WHITESPACE, None, "a\n"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r[0] for r in df.select(T.strip_text("v")).collect()]
    assert got == [None if s is None else s.strip() for s in samples]


def test_combine_text_keeps_separators(spark):
    df = spark.createDataFrame([("a", None, "b"), (None, "a", None)], "x string, y string, z string")
    assert [r[0] for r in df.select(T.combine_text("x", "y", "z")).collect()] == ["a  b", " a "]


def test_letters_only_and_split(spark):
    assert _one(spark, T.split_words(T.letters_only("v")), "X-ray T2, 38.9") == ["xray", "t"]
    assert _one(spark, T.split_words(T.letters_only("v")), "  　 ") == []


def test_tokenize(spark):
    assert _one(spark, T.tokenize("v"), "X-ray T2, 38.9") == ["ray", "t2", "38"]
    assert _one(spark, T.tokenize("v"), "Für Ärzte_1 a") == ["für", "ärzte_1"]
    assert _one(spark, T.tokenize("v"), None) is None


def test_word_ngrams_after_stop_words(spark):
    toks = T.remove_words(T.tokenize("v"), ["of"])
    assert _one(spark, T.word_ngrams(toks, 1, 3), "cup of tea") == ["cup", "tea", "cup tea"]
    assert _one(spark, T.word_ngrams(toks, 1, 3), "one") == ["one"]


def test_snippet(spark):
    df = spark.createDataFrame([("a" * 1000,), ("a" * 1001,), (None,)], "v string")
    got = [r[0] for r in df.select(T.snippet("v", 1000, "...")).collect()]
    assert got == ["a" * 1000, "a" * 1000 + "...", None]
    always = [r[0] for r in df.select(T.snippet("v", 120, "...", always=True)).collect()]
    assert always[0] == "a" * 120 + "..." and always[2] is None


def test_file_extension(spark):
    names = ["a.PDF", "a.tar.jpg", "a.pdf.exe", "pdf", ""]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    assert [r[0] for r in df.select(T.file_extension("v")).collect()] == ["pdf", "jpg", "exe", None, None]


def test_keywords_json_round_trip(spark):
    df = spark.createDataFrame([('["a", "é"]',), ("",), (None,), ("  ",), ('["x","y"]',)], "v string")
    parsed = [r[0] for r in df.select(T.keywords_from_json("v")).collect()]
    assert parsed == [["a", "é"], [], [], [], ["x", "y"]]
    again = df.select(T.keywords_from_json(T.keywords_to_json(T.keywords_from_json("v"))).alias("k"))
    assert [r[0] for r in again.collect()] == parsed


def test_truncate_to_second(spark):
    df = spark.sql("select timestamp_ntz'2025-03-04 05:06:07.891' as t")
    assert str(df.select(T.truncate_to_second("t")).first()[0]) == "2025-03-04 05:06:07"
    assert df.select(T.format_created_at("t")).first()[0] == "2025-03-04 05:06:07"


def test_no_python_in_text_plan(spark):
    df = spark.createDataFrame([("a b",)], "v string").select(T.tokenize("v"), T.strip_text("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
