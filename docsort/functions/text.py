"""Column functions for labels and texts.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation (or, for array lambdas, in the JVM) and never leave for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and str.split() treat as white space:
# tab, LF, VT, FF, CR, U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
_WS = f"[{WHITESPACE_CLASS}]"

# A word for the vectoriser: a run of two or more Unicode letters, numeric
# characters or underscores (Python's \w\w+ on Unicode text).
TOKEN_PATTERN = "[\\p{L}\\p{N}_]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Removes outer white space (the str.strip set); inner characters stay."""
    return F.regexp_replace(_col(c), f"\\A{_WS}+|{_WS}+\\z", "")


def is_blank(c) -> Column:
    """True when the value is empty or white space only (null stays null)."""
    return F.length(strip_text(c)) == 0


def combine_text(*cols) -> Column:
    """Joins fields with one space; a null field becomes '' and keeps its separator."""
    return F.concat_ws(" ", *[F.coalesce(_col(c), F.lit("")) for c in cols])


def letters_only(c) -> Column:
    """Lower-cases, then deletes every character that is not a-z or white space."""
    return F.regexp_replace(F.lower(_col(c)), f"[^a-z{WHITESPACE_CLASS}]", "")


def split_words(c) -> Column:
    """Splits on white-space runs with no empty tokens (str.split())."""
    return F.array_remove(F.split(_col(c), f"{_WS}+"), "")


def tokenize(c) -> Column:
    """Lower-cased word tokens of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def remove_words(tokens, words: list[str]) -> Column:
    """Drops tokens found in ``words`` (exact match), keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in sorted(set(words))]) if words else F.array().cast("array<string>")
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stop, t))


def ngrams(tokens, n: int) -> Column:
    """Contiguous n-grams of a token array, words joined by one space."""
    t = _col(tokens)
    if n == 1:
        return t
    grams = F.transform(
        F.sequence(F.lit(1), F.size(t) - n + 1),
        lambda i: F.array_join(F.slice(t, i, n), " "),
    )
    return F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>"))


def word_ngrams(tokens, lo: int, hi: int) -> Column:
    """All lo..hi-grams: every 1-gram in order, then every 2-gram, and so on."""
    t = _col(tokens)
    return F.when(t.isNull(), F.lit(None)).otherwise(F.concat(*[ngrams(t, n) for n in range(lo, hi + 1)]))


def snippet(c, n: int, ellipsis: str = "...", always: bool = False) -> Column:
    """The first n characters; ``ellipsis`` follows when the text was longer (or always)."""
    v = _col(c)
    head = F.substring(v, 1, n)
    if always:
        return F.concat(head, F.lit(ellipsis))
    return F.when(F.length(v) > n, F.concat(head, F.lit(ellipsis))).otherwise(v)


def file_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def file_extension(name) -> Column:
    """Lower-cased text after the last dot, or null when the name has no dot."""
    v = _col(name)
    return F.when(F.instr(v, ".") > 0, F.lower(F.substring_index(v, ".", -1)))


def size_mib(length) -> Column:
    """Bytes as MiB to two decimals."""
    return F.round(_col(length) / F.lit(1048576.0), 2)


def format_created_at(c) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def keywords_to_json(c) -> Column:
    """Keyword array as JSON text."""
    return F.to_json(_col(c))


def keywords_from_json(c) -> Column:
    """JSON array text as an array; null or empty text reads as []."""
    v = _col(c)
    parsed = F.from_json(v, "array<string>")
    return F.when(v.isNull() | is_blank(v), F.array().cast("array<string>")).otherwise(
        F.coalesce(parsed, F.array().cast("array<string>"))
    )


def truncate_to_second(c) -> Column:
    """Drops the fraction of a second of a timestamp_ntz."""
    return F.date_trunc("second", _col(c)).cast("timestamp_ntz")


def minute_number(ts) -> Column:
    """Minutes since 1970 of a zone-free timestamp: a coarse key that grows with time,
    for ranking by time (computed from its date and clock fields, so no time zone or
    daylight-saving shift can make it go backwards)."""
    t = _col(ts)
    return F.unix_date(F.to_date(t)).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)
