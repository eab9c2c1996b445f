"""Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_list(df: DataFrame, column: str, max_rows: int = 1_000_000) -> list:
    """Collects one column of a small dimension table, failing if it is larger than ``max_rows``."""
    rows = df.select(column).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"table too large to collect: more than {max_rows} rows")
    return [r[0] for r in rows]


def literal_frame(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small DataFrame of literal rows, built inside the JVM.

    ``spark.createDataFrame`` on a Python list ships the rows through Python
    workers; for the handful of rows of a parameter table (labels, quotas, marks)
    an inline array of literal structs is cheaper and stays in the plan.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(ddl)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
