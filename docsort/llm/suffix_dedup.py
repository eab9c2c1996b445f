"""Removal of long byte strings that occur more than once, found with suffix arrays.

A suffix array of a whole corpus fits no machine, so the text is cut into shards by content: each string of the sought length
belongs to the shard of its least k-gram hash, so equal strings always meet. Only stretches whose least hash occurs at
two places or more can hold a repeat and go to a shard, each distinct stretch once. There, external induced sorting
orders all suffixes, and neighbours that share enough bytes are repeats. A phrase that very many texts share makes a shard that is
too large for one task; its strings are dealt out again, by a hash of the whole string.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from docsort.llm.frames import merge_ranges, text_bytes
from docsort.llm.suffix_sort import Scratch, sort_suffixes
from docsort.session import checkpoint_root

GRAM = 40
_TABLE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_PIECE = 1 << 20
SORTED_BYTES = 2 << 20
#: A sort takes many times the bytes of its shard in memory, so larger shards are not sorted.
LARGE_BYTES = 4 << 20
_RANGES = "array<struct<start:long,end:long>>"
_RANGE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _gram_hashes(flat: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes, put together from runs of powers of two."""
    level, width, whole, done = _TABLE[flat], 1, None, 0
    while True:
        if size & width:
            part = level[done : done + len(flat) - size + 1] if done else level[: len(flat) - size + 1]
            whole = part if whole is None else (whole * np.uint64(0x9E3779B97F4A7C15)) ^ (whole >> np.uint64(29)) ^ part
            done += width
        if width * 2 > size:
            return whole
        level = level[:-width] * np.uint64(0xD6E8FEB86659FD93) + (level[width:] ^ (level[width:] >> np.uint64(32)))
        width *= 2


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(flat: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, least hash, and first and last start (exclusive) of strings of ``length`` bytes with that hash in common.

    Last comes whether the k-gram with that hash occurs more than once there, as only then a stretch can repeat itself.
    """
    if len(flat) < length:
        return (np.empty(0, np.int64),) * 5
    gram = min(GRAM, length)
    hashes = _gram_hashes(flat, gram)
    # the place of a k-gram in the low bits tells its occurrences apart
    numbered = (hashes & ~np.uint64(0xFFFFF)) | (np.arange(len(hashes), dtype=np.uint64) & np.uint64(0xFFFFF))
    least = _least(numbered, length - gram + 1)
    moves = np.cumsum(np.r_[0, least[1:] != least[:-1]])
    least = (least >> np.uint64(20)).view(np.int64)
    places = np.arange(len(least))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = places + length <= offsets[row + 1]
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])])
    ends = np.r_[new[1:], len(least)]
    new, ends = new[inside[new]], ends[inside[new]]
    return row[new], least[new], new - offsets[row[new]], ends - offsets[row[new]], moves[ends - 1] > moves[new]


def _cut(documents: DataFrame, length: int) -> DataFrame:
    """``key1, key2, shard, start, end`` of each stretch of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = text_bytes(batch.column(2))
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _PIECE, "right")) - 1)
                here = offsets[first : last + 1]
                row, shard, start, end, again = stretches(flat[here[0] : here[-1]], here - here[0], length)
                keys = [column.take(pa.array(row + first)) for column in batch.columns[:2]]
                numbers = [pa.array(shard), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(again, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*keys, *numbers], ["key1", "key2", "shard", "start", "end", "again"])
                first = last

    return documents.select("key1", "key2", "text").mapInArrow(cut, "key1 long, key2 long, shard long, start int, end int, again boolean")


def _take(rows: DataFrame, length: int) -> DataFrame:
    """The bytes of each stretch in ``found`` of a text: ``key1, key2, shard, start, bytes``."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in range(len(batch)):
                key1, key2, text, found = (column[one].as_py() for column in batch.columns)
                data = text.encode()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([key1] * len(found), pa.int64()),
                        pa.array([key2] * len(found), pa.int64()),
                        pa.array([s["shard"] for s in found], pa.int64()),
                        pa.array([s["start"] for s in found], pa.int32()),
                        pa.array([data[s["start"] : s["end"] + length - 1] for s in found], pa.binary()),
                    ],
                    ["key1", "key2", "shard", "start", "bytes"],
                )

    return rows.select("key1", "key2", "text", "found").mapInArrow(take, "key1 long, key2 long, shard long, start int, bytes binary")


def repeated_ranges(parts: list[bytes], length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each part, the byte ranges covered by strings of ``length`` bytes that start anywhere else in the parts."""
    ends = np.cumsum([len(part) + 1 for part in parts])
    with Scratch() as scratch:
        text = scratch.full(int(ends[-1]) + 1, 0, np.int32)
        for part, end in zip(parts, ends.tolist(), strict=True):
            text[end - 1 - len(part) : end - 1] = np.frombuffer(part, np.uint8)
            text[end - 1] = 256  # ends a part; no byte has this value
        text[:-1] += 1
        order, shared = sort_suffixes(text, scratch, length)
        same = shared >= length
        found = np.sort(order[same | np.r_[same[1:], False]])
    starts = np.r_[0, ends[:-1]]
    owner = np.searchsorted(ends, found, "right")
    fits = found + length < ends[owner]  # a string that runs over the end of its part is none
    found, owner = found[fits], owner[fits]
    cuts = np.searchsorted(owner, np.arange(len(parts) + 1))
    local = found - starts[owner]
    return [merge_ranges(local[a:b], local[a:b] + length) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _sort_shards(stretched: DataFrame, length: int) -> DataFrame:
    """``shard, hash1, hash2, ranges`` for each distinct stretch, from rows sorted by shard.

    Small shards share a suffix array of some megabytes; a larger shard has one of its own.
    """

    def found(rows: list[tuple]) -> pa.RecordBatch:
        parts = [row[4] for row in rows]
        ranges = [
            [{"start": 0, "end": len(part)}] if row[3] else [{"start": int(a), "end": int(b)} for a, b in zip(*pair, strict=True)]
            for row, part, pair in zip(rows, parts, repeated_ranges(parts, length), strict=True)
        ]
        keys = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
        return pa.RecordBatch.from_arrays([*keys, pa.array(ranges, _RANGE)], ["shard", "hash1", "hash2", "ranges"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size > SORTED_BYTES and row[0] != rows[-1][0]:
                    yield found(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield found(rows)

    ordered = stretched.select("shard", "hash1", "hash2", "often", "bytes").sortWithinPartitions("shard")
    return ordered.mapInArrow(sort, f"shard long, hash1 long, hash2 long, ranges {_RANGES}")


def _match_strings(stretched: DataFrame, length: int) -> DataFrame:
    """What ``_sort_shards`` returns, for shards of any size: equal strings meet by their hashes."""
    string = F.expr(f"substring(bytes, at + 1, {length})")
    each = stretched.select("*", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias("at"))
    each = each.select("shard", "hash1", "hash2", "often", "at", F.xxhash64(string).alias("s1"), F.xxhash64(F.lit(1), string).alias("s2"))
    repeated = each.groupBy("s1", "s2").count().where("count > 1").select("s1", "s2")
    found = each.where("NOT often").join(repeated, ["s1", "s2"], "left_semi").groupBy("shard", "hash1", "hash2")
    ranges = F.transform(F.collect_list("at"), lambda at: F.struct(at.cast("long").alias("start"), (at + length).cast("long").alias("end")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.octet_length("bytes").cast("long").alias("end")))
    return found.agg(ranges.alias("ranges")).union(stretched.where("often").select("shard", "hash1", "hash2", whole.alias("ranges")))


def _place() -> Column:
    return F.xxhash64("key1", "key2", "start")


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Removes every byte covered by a string of ``length`` UTF-8 bytes that also starts anywhere else in the texts.

    Returns a row for each row: its key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``. Strings never cross texts and are judged on
    the input, so all copies go. Null texts are empty; rows that repeat count as copies. ``length`` is at most 255.
    """
    checkpoint_root(documents.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(key).alias("key"), F.xxhash64(whole).alias("key1"), F.xxhash64(F.lit(1), whole).alias("key2"), whole.alias("text"))
    cut = _cut(rows, length)
    shards = cut.groupBy("shard").agg(F.min(_place()).alias("low"), F.max(_place()).alias("high"), F.max("again").alias("again"))
    shards = shards.where("again OR low != high")
    wanted = cut.join(shards.select("shard"), "shard", "left_semi").groupBy("key1", "key2")
    wanted = wanted.agg(F.collect_set(F.struct("shard", "start", "end")).alias("found"))
    taken = _take(rows.join(wanted, ["key1", "key2"]), length)
    hashed = taken.select("*", F.xxhash64("bytes").alias("hash1"), F.xxhash64(F.lit(1), "bytes").alias("hash2"))
    hashed = hashed.checkpoint()  # a small part of the text, read twice below
    distinct = hashed.groupBy("shard", "hash1", "hash2").agg(
        F.first("bytes").alias("bytes"), (F.min(_place()) != F.max(_place())).alias("often")
    )
    sizes = hashed.groupBy("shard").agg(F.sum(F.octet_length("bytes")).alias("size"))  # copies too, which spares a shuffle
    large = sizes.where(F.col("size") > LARGE_BYTES).select("shard").checkpoint()
    if large.isEmpty():
        ranges = _sort_shards(distinct.repartition("shard"), length)
    else:
        ranges = _sort_shards(distinct.join(large, "shard", "left_anti").repartition("shard"), length)
        ranges = ranges.union(_match_strings(distinct.join(large, "shard", "left_semi"), length))
    ranges = ranges.where(F.size("ranges") > 0)
    places = hashed.select("key1", "key2", "shard", "start", "hash1", "hash2").distinct().join(ranges, ["shard", "hash1", "hash2"])
    moved = F.transform("ranges", lambda r: F.struct((r["start"] + F.col("start")).alias("start"), (r["end"] + F.col("start")).alias("end")))
    marks = places.groupBy("key1", "key2").agg(F.flatten(F.collect_list(moved)).alias("ranges"))
    copies = rows.groupBy("key1", "key2").agg((F.count("*") > 1).alias("copied"))
    marked = rows.join(copies.join(marks, ["key1", "key2"], "left"), ["key1", "key2"])
    return _remove(marked.select("key", "text", "copied", "ranges"), length).withColumnRenamed("key", key)


def _remove(marked: DataFrame, length: int) -> DataFrame:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, copied, ranges in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True):
                data = text.encode()
                if copied and len(data) >= length:
                    starts, ends = np.array([0]), np.array([len(data)])
                else:
                    pairs = np.array([(r["start"], r["end"]) for r in ranges or ()], np.int64).reshape(-1, 2)
                    starts, ends = merge_ranges(pairs[:, 0], pairs[:, 1])
                kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)], strict=True))
                out.append((len(data), len(data) - len(kept), len(starts), sha256(kept).hexdigest()))
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, pa.int64()) for column in columns[:3]), pa.array(columns[3], pa.string())],
                ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    kind = marked.schema["key"].dataType.simpleString()
    return marked.mapInArrow(remove, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
