"""WARC archives: writing, normalising and reading.

Crawlers often leave an archive as one gzip stream, which can only be read from its start. The normaliser inflates such a
file once, as a stream, rewrites every record as a gzip member of its own and writes an index of offsets beside it, so that
any record can be read alone. Files lie in a folder that all executors share; a task writes under a name of its own
and moves the finished file into place, so that a lost or repeated task leaves no half file.
"""

from __future__ import annotations

import base64
import gzip
import json
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

CHUNK = 1 << 20
RECORD = pa.schema(
    [("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
     ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and "://" not in path else path)


def _move_in(store: fs.FileSystem, name: str, write) -> None:
    """Writes a file under a temporary name and moves it to its own."""
    part = f"{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        write(out)
    store.move(part, name)


def with_record_types(pages: DataFrame, key: str = "page_id", payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Adds ``record_type`` and ``refers_to``: of equal payloads, the one with the least key is the response.

    The others revisit it; payloads under ``least_bytes`` are all responses. Null payloads equal empty ones. Rows that repeat the least
    key with the same payload are all responses, and so are payloads whose rows have no key.
    """
    sha = F.sha1(F.coalesce(F.col(payload), F.lit("")).cast("binary"))
    first = pages.groupBy(sha.alias("first_sha")).agg(F.min(key).alias("first_key"))
    joined = pages.join(first, sha == F.col("first_sha"))
    again = (F.octet_length(F.coalesce(F.col(payload), F.lit(""))) >= least_bytes) & ~F.col(key).eqNullSafe(F.col("first_key"))
    again &= F.col("first_key").isNotNull()
    return joined.select(
        pages["*"],
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first_key")).alias("refers_to"),
    )


def record(key: int | None, url: str | None, payload: bytes, kind: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps digest and length of the payload but not the payload."""
    body = payload if kind == "response" else b""
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:record:{'' if key is None else key}>",
        "WARC-Target-URI": "".join(c for c in url or "" if c >= " "),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1(payload).digest()).decode()}",
        "X-Payload-Length": len(payload),
        "Content-Length": len(body),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:record:{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def write_monolithic(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Writes the rows of each partition as one gzip stream; returns the ``path`` of each file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if len(batch))
        first = next(batches, None)
        if first is None:
            return
        store, top = _store(folder)
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"

        def records(out) -> None:
            with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as stream:
                for batch in chain((first,), batches):
                    for k, u, text, kind, refers in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                        stream.write(record(k, u, (text or "").encode(), kind, refers))

        store.create_dir(top)
        _move_in(store, f"{top}/{name}", records)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return pages.select(key, url, payload, "record_type", "refers_to").mapInArrow(write, "path string")


def read_stream(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Yields fields, body and raw bytes of each record of a gzip stream, of one member or many."""
    inflater, data = zlib.decompressobj(31), bytearray()

    def more() -> bool:
        nonlocal inflater
        for chunk in chunks:
            while chunk:
                data.extend(inflater.decompress(chunk))
                chunk = inflater.unused_data
                if inflater.eof:
                    inflater = zlib.decompressobj(31)
            return True
        return False

    while True:
        searched = 0
        while (end := data.find(b"\r\n\r\n", max(0, searched - 3))) < 0:
            searched = len(data)
            if not more():
                if data.strip():
                    raise ValueError("the archive ends within a record")
                return
        lines = bytes(data[:end]).decode().split("\r\n")
        fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
        stop = end + 4 + int(fields["Content-Length"])
        while len(data) < stop + 4:
            if not more():
                raise ValueError("the archive ends within a record")
        yield fields, bytes(data[end + 4 : stop]), bytes(data[: stop + 4])
        del data[: stop + 4]


def _chunks(store: fs.FileSystem, path: str) -> Iterator[bytes]:
    with store.open_input_stream(path, compression=None) as source:
        while chunk := source.read(CHUNK):
            yield chunk


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites each archive in ``path`` with a gzip member for every record, and an index ``.offsets.jsonl`` beside it.

    Returns ``path, offset, length`` of each record, where path is the new file. File names must differ.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                source, old = _store(path)
                store, top = _store(folder)
                store.create_dir(top)
                name, index = path.rsplit("/", 1)[1], []

                def members(out, source=source, old=old, index=index) -> None:
                    offset = 0
                    for fields, _, raw in read_stream(_chunks(source, old)):
                        member = gzip.compress(raw, 4, mtime=0)
                        out.write(member)
                        index.append((offset, len(member), fields["WARC-Record-ID"]))
                        offset += len(member)

                def lines(out, index=index) -> None:
                    for offset, length, name in index:
                        out.write(json.dumps({"offset": offset, "length": length, "id": name}).encode() + b"\n")

                _move_in(store, f"{top}/{name}", members)
                _move_in(store, f"{top}/{name}.offsets.jsonl", lines)
                yield pa.RecordBatch.from_pydict(
                    {
                        "path": [f"{folder}/{name}"] * len(index),
                        "offset": pa.array([row[0] for row in index], pa.int64()),
                        "length": pa.array([row[1] for row in index], pa.int64()),
                    }
                )

    return archives.select("path").mapInArrow(rewrite, "path string, offset long, length long")


def read_records(index: DataFrame) -> DataFrame:
    """Reads single records by ``path, offset, length``: key, url, type, payload (null for a revisit) and what the record says of it."""

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:record:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, opened = [], {}
            for path, offset, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if path not in opened:
                    store, name = _store(path)
                    opened = {path: store.open_input_file(name)}
                opened[path].seek(offset)
                fields, body, _ = next(read_stream(iter([opened[path].read(length)])))
                kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and base64.b32encode(sha1(body).digest()).decode() != digest:
                    raise ValueError(f"a payload in {path} differs from its digest")
                rows.append(
                    {"key": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": kind,
                     "refers_to": number(fields.get("WARC-Refers-To")), "payload": body if kind == "response" else None,
                     "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": digest}
                )
            yield pa.RecordBatch.from_pylist(rows, schema=RECORD)

    return index.select("path", "offset", "length").mapInArrow(read, from_arrow_schema(RECORD))
