"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

A 64-bit fingerprint is cut into a ring of segments. If two fingerprints differ in at most ``max_distance`` bits,
then from some segment on, every chain of consecutive segments stays within its proportional share of that budget.
The first two links of the chain form a join key (one segment equal, the next within its budget), which is far
rarer than one equal segment; the longer chains and the whole distance are checked inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from docsort.llm.components import connected_components
from docsort.llm.frames import free_names
from docsort.session import checkpoint_root

BITS = 64
SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's word shingles, repeats included; zero if it has no word.

    Only A-Z is lower-cased, and words end at ASCII white space. A text with fewer words is one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    size = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=False)),
        np.uint64,
        len(found) - size + 1,
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Returns ``key, fp`` for each row, fp as a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(value, words) for value in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["key", "fp"])

    schema = T.StructType([T.StructField("key", documents.schema[key].dataType), T.StructField("fp", T.LongType())])
    return documents.select(key, text).mapInArrow(compute, schema)


def near_links(prints: DataFrame, max_distance: int, segments: int = 4) -> DataFrame:
    """Pairs ``a, b`` of the distinct fingerprints in column ``fp`` that differ in at most ``max_distance`` bits.

    ``segments`` must divide 64 and exceed ``max_distance``, so that the first segment of a chain has to be equal.
    """
    if BITS % segments or segments <= max_distance:
        raise ValueError("segments must divide 64 and exceed max_distance")
    width = BITS // segments
    budget = [length * max_distance // segments for length in range(1, segments + 1)]
    mask = (1 << width) - 1
    flips = [sum(1 << bit for bit in bits) for n in range(budget[1] + 1) for bits in combinations(range(width), n)]

    def segment(fp: Column, at: int) -> Column:
        return F.shiftrightunsigned(fp, width * (at % segments)).bitwiseAND(mask)

    def key(fp: Column, at: int) -> Column:
        return F.struct(F.lit(at).alias("at"), segment(fp, at).alias("one"), segment(fp, at + 1).alias("two"))

    distinct = prints.select("fp").distinct()
    fp = F.col("fp")
    exact = distinct.select(fp.alias("b"), F.explode(F.array(*[key(fp, at) for at in range(segments)])).alias("k"))
    probes = (
        distinct.select(fp.alias("a"), F.explode(F.array(*[key(fp, at) for at in range(segments)])).alias("k"))
        .select("a", "k", F.explode(F.array(*[F.lit(flip).cast("long") for flip in flips])).alias("flip"))
        .select("a", "k.at", "k.one", F.col("k.two").bitwiseXOR(F.col("flip")).alias("two"))
    )
    apart = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(True)
    for length in range(3, segments):
        for at in range(segments):
            differing = sum((F.bit_count(segment(apart, at + i)) for i in range(length)), F.lit(0))
            chains &= (F.col("at") != at) | (differing <= budget[length - 1])
    near = (F.col("a") < F.col("b")) & chains & (F.bit_count(apart) <= max_distance)
    return probes.join(exact.select("b", "k.*").hint("merge"), ["at", "one", "two"]).where(near).select("a", "b")


def near_duplicate_groups(
    documents: DataFrame, max_distance: int, words: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Returns for each row its ``key``, ``fp`` and ``component_id``: the least key among all rows reachable by links.

    Null, empty and blank texts have fingerprint zero and link like any other. Rows that repeat a key count as one
    document; a component without any key has a null id. Copies meet as one fingerprint, so they cost no links.
    No join is a broadcast: what is joined grows with the documents and must not pass through the driver.
    """
    checkpoint_root(documents.sparkSession)
    prints = fingerprints(documents, key, text, words).checkpoint()
    roots = connected_components(near_links(prints, max_distance))
    least = prints.groupBy("fp").agg(F.min("key").alias("least"))
    rooted = least.join(roots.hint("merge"), least.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(smallest.hint("merge"), "root").select("fp", "component_id")
    return prints.join(classes.hint("merge"), "fp").select(F.col("key").alias(key), "fp", "component_id")


def keep_representatives(
    documents: DataFrame, max_distance: int, words: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the least key.

    Rows without key come last. Rows that share the least key are told apart by a hash of the whole row, and of
    rows that are equal in every column one stays.
    """
    mark, copies = free_names(documents, "row_mark", "row_copies")
    marked = documents.withColumn(mark, F.struct(F.col(key).isNull(), F.col(key), F.xxhash64(*documents.columns)))
    rows = marked.select(F.col(mark).alias("row"), F.col(text).alias("text"))
    groups = near_duplicate_groups(rows, max_distance, words, "row", "text")
    kept = groups.where(F.col("row") == F.col("component_id")).groupBy(F.col("row").alias("kept"))
    kept = marked.join(kept.agg(F.count("*").alias(copies)).checkpoint().hint("merge"), F.col(mark) == F.col("kept"))
    once, often = kept.where(F.col(copies) == 1), kept.where(F.col(copies) > 1).dropDuplicates([mark])
    return once.union(often).select(*documents.columns)
