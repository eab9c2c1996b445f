"""Personal data: base patterns with checks, and spans that a character tagger adds.

The tagger learns from labelled spans, here those of the base patterns and copies of them in looser writing, such as a
phone number without its plus sign. It decodes overlapping windows of a text; each character takes the tag of
the window in which it stands most centrally, and the tags of the whole text are then joined into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from docsort.llm.char_tagger import PAD, CharTagger, encode
from docsort.llm.frames import free_names

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
Span = tuple[int, int, int]  # start, kind, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a match never begins within a run of digits, which keeps long runs linear
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Every kind holds one of these characters, so windows without any need no tagger.
_TRACE = re.compile(r"[0-9@]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether a number passes the Luhn check."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plausible(kind: int, text: str) -> bool:
    """The checks that a match of each kind has to pass."""
    if kind == 0:
        return "." in text.partition("@")[2]
    if kind == 1:
        parts = [part.lstrip("0") or "0" for part in text.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def base_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind's pattern that pass its checks, by start and kind."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(end, at + 1))
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return sorted(found)


def _windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an at sign."""
    starts = {m.start() // STRIDE for m in _TRACE.finditer(text)}
    return sorted({max(0, place - back) * STRIDE for place in starts for back in (0, 1)})


def _symbols(text: str, starts: list[int]) -> np.ndarray:
    rows = np.full((len(starts), WINDOW), PAD)
    for row, start in zip(rows, starts, strict=True):
        part = encode(text[start : start + WINDOW])
        row[: len(part)] = part
    return rows


def _loosened(text: str, spans: list[Span], random: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with its phone and card numbers written in other ways."""
    parts, moved, last, length = [], [], 0, 0
    for start, kind, end in spans:
        if start < last:
            continue
        value = text[start:end]
        if kind == 3:
            value = value.removeprefix("+") if random.random() < 0.5 else re.sub(r"[^0-9]+", random.choice([" ", ".", "-"]), value[1:])
        elif kind == 2:
            value = random.choice([".", "/", " ", "-"]).join(re.findall("....?", _digits(value)))
        parts += [text[last:start], value]
        length += start - last
        moved.append((length, kind, length + len(value)))
        length, last = length + len(value), end
    return "".join([*parts, text[last:]]), moved


def train_tagger(texts: list[tuple[str, list[Span]]], max_windows: int = 6_000, epochs: int = 6) -> CharTagger:
    """Trains on texts with labelled spans, and on a copy of each in looser writing; at most ``max_windows`` windows."""
    random, symbols, tags = np.random.default_rng(0), [], []
    for text, spans in (pair for text, spans in texts for pair in ((text, spans), _loosened(text, spans, random))):
        labels = np.zeros(len(text) + WINDOW, np.int64)
        for start, kind, end in spans:
            labels[start:end] = kind + 1
        starts = _windows(text)
        symbols.append(_symbols(text, starts))
        tags += [labels[start : start + WINDOW] for start in starts]
    tagger = CharTagger.create(len(KINDS) + 1)
    if tags:
        chosen = random.permutation(len(tags))[:max_windows]
        tagger.fit(np.concatenate(symbols)[chosen], np.array(tags)[chosen], epochs)
    return tagger


def learn(documents: DataFrame, text: str = "text", max_rows: int = 1_500, max_chars: int = 20_000) -> CharTagger:
    """Trains on the base spans of at most ``max_rows`` texts of up to ``max_chars`` characters, chosen by hash."""
    rows = documents.where(F.col(text).rlike("[0-9@]") & (F.length(text) <= max_chars)).select(F.col(text).alias("t"))
    chosen = [row.t for row in rows.orderBy(F.xxhash64("t"), "t").limit(max_rows).collect()]
    return train_tagger([(value, base_spans(value)) for value in dict.fromkeys(chosen)])


def added_spans(texts: list[str], base: list[list[Span]], tagger: CharTagger) -> list[list[Span]]:
    """Spans the tagger finds beside the base ones: whole words that pass the checks and touch no base span."""
    starts = [_windows(text) for text in texts]
    tags = [np.zeros(len(text) + WINDOW, np.int64) for text in texts]
    depth = [np.zeros(len(text) + WINDOW, np.int64) for text in texts]
    central = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))
    jobs = [(row, start) for row, found in enumerate(starts) for start in found]
    for first in range(0, len(jobs), 4096):
        part = jobs[first : first + 4096]
        symbols = np.concatenate([_symbols(texts[row], [start]) for row, start in part])
        for (row, start), decoded in zip(part, tagger.decode(symbols), strict=True):
            here = slice(start, start + WINDOW)
            better = central > depth[row][here]
            tags[row][here][better] = decoded[better]
            depth[row][here][better] = central[better]
    found = []
    for text, known, labels in zip(texts, base, tags, strict=True):
        labels = labels[: len(text)]
        edges = np.flatnonzero(np.diff(np.r_[0, labels, 0]))
        new = []
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            kind = int(labels[start]) - 1
            if kind < 0:
                continue
            value = text[start:end]
            start, end = start + len(value) - len(value.lstrip(" \n\t.,;:")), end - len(value) + len(value.rstrip(" \n\t.,;:"))
            whole = start < end and not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
            free = all(end <= other[0] or start >= other[2] for other in known)
            if whole and free and _fits(kind, text[start:end]):
                new.append((start, kind, end))
        found.append(new)
    return found


def _fits(kind: int, text: str) -> bool:
    if kind == 0:
        return re.fullmatch(r"[^\s@]+@[^\s@]+", text) is not None and plausible(0, text)
    if kind == 1:
        return _IP.fullmatch(text) is not None and plausible(1, text)
    return re.fullmatch(r"[0-9(][0-9 ()./-]*[0-9]", text) is not None and plausible(kind, text)


def find_spans(documents: DataFrame, tagger: CharTagger, text: str = "text", name: str = "spans", base: str = "base") -> DataFrame:
    """Adds the arrays ``base`` and ``spans`` (all spans) of ``start, kind, end``: code points, end exclusive.

    All columns stay; both names must be new. Null and empty texts have no spans. Spans come by start, then by kind as listed.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))

    def rows(found: list[list[Span]]) -> pa.Array:
        return pa.array([[{"start": s, "kind": k, "end": e} for s, k, e in spans] for spans in found], kind)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value or "" for value in batch.column(text).to_pylist()]
            known: list[list[Span]] = [[] for _ in texts]
            traced = [i for i, value in enumerate(texts) if _TRACE.search(value)]
            for i in traced:
                known[i] = base_spans(texts[i])
            every = list(known)
            new = added_spans([texts[i] for i in traced], [known[i] for i in traced], tagger)
            for i, more in zip(traced, new, strict=True):
                every[i] = sorted(known[i] + more)
            yield pa.RecordBatch.from_arrays([*batch.columns, rows(known), rows(every)], [*batch.schema.names, base, name])

    spans = T._parse_datatype_string("array<struct<start:bigint,kind:int,end:bigint>>")
    return documents.mapInArrow(find, T.StructType([*documents.schema.fields, T.StructField(base, spans), T.StructField(name, spans)]))


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span, or each group of overlapping spans, replaced by its kind in brackets."""
    parts, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            parts += [text[last:start], f"[{KINDS[kind]}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def redact_texts(documents: DataFrame, tagger: CharTagger, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """The same rows with personal data redacted; null texts stay null, and the column of lengths, if any, is brought up to date."""
    base, spans = free_names(documents, "base_spans", "all_spans")
    found, names = find_spans(documents, tagger, text, spans, base), documents.columns

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                redact(value, [(s["start"], s["kind"], s["end"]) for s in found]) if found else value
                for value, found in zip(batch.column(text).to_pylist(), batch.column(spans).to_pylist(), strict=True)
            ]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns[text] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    redacted = found.drop(base).mapInArrow(rewrite, documents.schema)
    if length and length in documents.columns:
        redacted = redacted.withColumn(length, F.length(text).cast(documents.schema[length].dataType))
    return redacted
