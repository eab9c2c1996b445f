"""Delimited text corpora: headered CSV and headerless label-and-text files."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsort.sources.csv_records import read_records
from docsort.sources.tables import literal_frame

# Different headers that the files of one corpus may have.
MAX_LAYOUTS = 1_000

# Values that stand for a missing field in CSV corpora (besides the empty field).
CSV_NA_VALUES = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA", "-NaN", "-nan",
)
# Values that stand for a missing field in headerless label files.
TSV_NA_VALUES = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None")


def _nullify(c: str, markers: Sequence[str]):
    v = F.col(c)
    return F.when((v == "") | v.isin(list(markers)), F.lit(None)).otherwise(v)


def _csv_fields(record: str, schema: T.StructType):
    """One record parsed by a schema that ends with a column for what does not parse."""
    options = {
        "quote": '"', "escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "nullValue": "\u0000never\u0000", "emptyValue": "", "maxCharsPerColumn": "-1", "columnNameOfCorruptRecord": schema.names[-1],
    }
    return F.from_csv(record, schema.simpleString(), options)


def read_corpus_csv(
    spark: SparkSession, path: str, schema: T.StructType, na_values: Sequence[str] = CSV_NA_VALUES
) -> tuple[DataFrame, DataFrame]:
    """Reads headered, quoted CSV with an explicit schema; returns (rows, quarantine).

    Large files are read by many tasks, compressed ones by one each. Quoted fields keep
    commas, doubled quotes and newlines; string values are kept byte for byte (no
    trimming) except that empty fields and missing-value markers become null. Columns
    are found by name in each file's own header, so files may carry extra columns and
    any order. A record goes to the quarantine, with its raw text, if a field of another
    type is missing or does not parse.
    """
    records = read_records(spark, path)
    # a blank first line is no header, but nor is it usual: such a file has none and is an error below
    headers = records.where("first").select("file", F.regexp_replace("record", "^\ufeff", "").alias("header"))
    layouts = [row.header for row in headers.select("header").distinct().limit(MAX_LAYOUTS + 1).collect()]
    if len(layouts) > MAX_LAYOUTS:
        raise ValueError(f"more than {MAX_LAYOUTS} different headers under {path}")
    if len(layouts) > 1:
        records = records.join(headers, "file")
    typed = [f.name for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    good, bad = [], []
    for layout in layouts:
        names = next(csv.reader(io.StringIO(layout)), [])
        missing = [f.name for f in schema.fields if f.name not in names]
        if missing:
            raise ValueError(f"a file under {path} has no column {', '.join(missing)}")
        fields = [
            T.StructField(f"_{i}", schema[name].dataType if name in schema.names and names.index(name) == i else T.StringType())
            for i, name in enumerate(names)
        ]
        own = records.where(~F.col("first") & (F.col("header") == layout if len(layouts) > 1 else F.lit(True)))
        parsed = own.withColumn("_row", _csv_fields("record", T.StructType([*fields, T.StructField("_corrupt", T.StringType())])))
        columns = {name: F.col(f"_row._{names.index(name)}") for name in schema.names}
        sound = F.col("_row._corrupt").isNull()
        for name in typed:
            sound = sound & columns[name].isNotNull()
        flat = parsed.where(sound).select(*[column.alias(name) for name, column in columns.items()])
        good.append(flat.select(*[F.col(n) if n in typed else _nullify(n, na_values).alias(n) for n in schema.names]))
        bad.append(parsed.where(~sound).select(F.col("file").alias("_file"), F.col("record").alias("raw_record")))
    if not good:
        return spark.createDataFrame([], schema), spark.createDataFrame([], "_file string, raw_record string")
    return reduce(DataFrame.unionByName, good), reduce(DataFrame.unionByName, bad)


def write_corpus_csv(df: DataFrame, path: str) -> None:
    """Writes CSV with a header and no index column; values keep their outer white
    space, every field is quoted and inner quotes are doubled."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_labeled_tsv(
    spark: SparkSession, paths: Sequence[str], na_values: Sequence[str] = TSV_NA_VALUES
) -> tuple[DataFrame, DataFrame]:
    """Reads headerless ``label<TAB>text`` files (or folders of them); returns (rows, failed paths).

    Every path is checked before reading; a path that cannot be read is listed
    in the second result with its error and the others still load. Each row
    keeps its source ``file_path`` and ``file_name``; empty fields and
    missing-value markers are null.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    readable, failed = [], []
    for p in paths:
        try:
            hp = jvm.org.apache.hadoop.fs.Path(p)
            fs = hp.getFileSystem(conf)
            status = fs.getFileStatus(hp)
            if status.isDirectory():
                fs.listStatus(hp)
            else:
                fs.open(hp).close()
            readable.append(p)
        except Exception as exc:  # any failure to open the file is reported, not raised
            failed.append((p, str(exc).splitlines()[0][:500] if str(exc) else type(exc).__name__))
    schema = "label string, text string"
    if readable:
        raw = (
            spark.read.option("sep", "\t")
            .option("header", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "\u0000never\u0000")
            .option("emptyValue", "")
            .schema(schema)
            .csv(list(readable))
        )
        rows = raw.select(
            F.col("_metadata.file_path").alias("file_path"),
            F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
            _nullify("label", na_values).alias("label"),
            _nullify("text", na_values).alias("text"),
        )
    else:
        rows = literal_frame(spark, [], "file_path string, file_name string, label string, text string")
    failures = literal_frame(spark, failed, "path string, error string")
    return rows, failures
