"""Data checks on raw corpora: shape, nulls, label counts, first rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsort.functions.text import strip_text


def table_shape(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: row count (every row), column count and column names in schema order."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("n_rows").cast("bigint"),
                F.lit(len(cols)).cast("int").alias("n_columns"),
                F.array(*[F.lit(c) for c in cols]).cast("array<string>").alias("column_names"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): the number of null values. One pass per table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_null"))
                        for c in cols
                    ]
                )
            ).alias("x")
        )
        parts.append(long.select(F.lit(name).alias("table_name"), "x.column_name", "x.n_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_counts(df: DataFrame, label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Rows per non-null label (per ``by`` group), largest first.

    ``position`` numbers labels by count descending, ties by label ascending. The
    window runs over the aggregated counts, one row per distinct label.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*by) if by else Window.partitionBy()
    order = order.orderBy(F.desc("n"), F.asc(label))
    return counts.select(*by, F.col(label).alias("label"), "n", F.row_number().over(order).cast("int").alias("position"))


def top_labels(df: DataFrame, k: int = 8, label: str = "label") -> DataFrame:
    """The k commonest non-null labels: label, n and position 1..k (ties by label)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(label)).limit(k)
    pos = Window.orderBy(F.desc("n"), F.asc(label))
    return top.select(F.col(label).alias("label"), "n", F.row_number().over(pos).cast("int").alias("position"))


def distinct_labels(df: DataFrame, label: str = "medical_specialty", key: str = "row_id") -> DataFrame:
    """Distinct stripped labels with the smallest row id carrying each."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(strip_text(label).alias("label"))
        .agg(F.min(key).alias("first_row_id"))
    )


def preview_rows(df: DataFrame, n: int = 5, width: int = 100, key: str = "row_id") -> DataFrame:
    """The n rows with the smallest key; string columns cut to ``width`` characters."""
    first = df.orderBy(key).limit(n)
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.substring(F.col(f.name), 1, width).alias(f.name))
        else:
            cols.append(F.col(f.name))
    pos = F.row_number().over(Window.orderBy(key)).cast("int").alias("position")
    return first.select(pos, *cols)
