"""Records of quoted CSV files, read by many tasks although quoted fields may hold line breaks.

A line break ends a record only where the quotes before it, counted from the start of the file, are even in number. One pass over the files
counts the quotes of each block, so that a task knows whether its block begins inside a quoted field. A second pass joins lines to records.
Only records that cross a border between blocks are put together from pieces; all others never leave their task. Quotes within quoted
fields must be doubled, as is usual. A compressed file is one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCHEMA = "file string, block long, part int, first boolean, record string"
# parts of a block's output: the end of a record begun before, whole records, the start of one that goes on
HEAD, WHOLE, TAIL = 0, 1, 2


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(file, first, record) for each record that is not blank; ``first`` marks a file's first record, its header if it has one."""
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    lines = spark.read.option("lineSep", "\n").text(path).select(*place, "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside")
    # One row for each block, thus about a millionth of the files' size. A broadcast also keeps the lines in order.
    starts = F.broadcast(blocks.select("file", "block", inside))
    parts = lines.join(starts, ["file", "block"]).select("file", "block", "inside", "value").mapInArrow(_join_lines, SCHEMA)
    # Pieces of a record that crosses borders: the start of one, then the heads of the blocks behind it.
    order = Window.partitionBy("file").orderBy("block", "part")
    pieces = parts.where(F.col("part") != WHOLE).withColumn("chain", F.sum((F.col("part") == TAIL).cast("int")).over(order))
    piece = F.struct("block", "record")
    joined = pieces.groupBy("file", "chain").agg(F.max("first").alias("first"), F.array_sort(F.collect_list(piece)).alias("pieces"))
    joined = joined.select("file", "first", F.array_join("pieces.record", "\n").alias("record"))
    records = parts.where(F.col("part") == WHOLE).select("file", "first", "record").unionByName(joined)
    return records.withColumn("record", F.regexp_replace("record", "\r$", "")).where(F.col("record") != "")


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    here, lines, part, first, is_open = None, [], WHOLE, False, False
    for batch in batches:
        done = []
        for file, block, inside, line in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, block) != here:
                if lines:
                    done.append((*here, part if part == HEAD else TAIL, first, "\n".join(lines)))
                here, lines, is_open = (file, block), [], inside
                part, first = (HEAD, False) if inside else (WHOLE, block == 0)
            lines.append(line)
            is_open ^= line.count('"') % 2 == 1
            if not is_open:
                done.append((*here, part, first, "\n".join(lines)))
                lines, part, first = [], WHOLE, False
        yield _table(done)
    if lines:
        yield _table([(*here, part if part == HEAD else TAIL, first, "\n".join(lines))])


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string()
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["file", "block", "part", "first", "record"])
