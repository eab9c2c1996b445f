"""Language identification by compression.

A lower-cased text is compressed with a raw-content dictionary for each language; the language whose dictionary leaves the fewest
bytes is the one it is written in. A narrow margin between the two smallest marks the answer as uncertain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, functions as F, types as T

DICTIONARY_BYTES = 48_000
#: Texts are compressed in blocks, so that a long text keeps leaning on the dictionary and not on itself.
BLOCK_BYTES = 4_096
#: The fast strategies overlook most short matches with a dictionary; this one finds them at little cost.
PARAMETERS = {
    "window_log": 17, "chain_log": 16, "hash_log": 16, "search_log": 3, "min_match": 4, "target_length": 32,
    "strategy": zstandard.STRATEGY_LAZY, "write_content_size": False, "write_dict_id": False,
}
NARROW_MARGIN = 0.01
UNKNOWN = "und"


def learn_dictionaries(
    documents: DataFrame, lang: str = "lang", text: str = "text", max_rows: int = 4_000, max_languages: int = 200
) -> dict[str, bytes]:
    """Samples raw text of every language: pieces of up to 400 bytes from at most ``max_rows`` texts in all.

    Texts are picked by hash, an equal number for each language, and pieces come from the middle of a text. Rows without
    language or text teach nothing. More than ``max_languages`` languages raise an error.
    """
    labelled = documents.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    # copies are picked together, so only distinct texts count
    distinct = labelled.groupBy(lang).agg(F.approx_count_distinct(text))
    counts = {r[0]: r[1] for r in distinct.limit(max_languages + 1).collect()}
    if len(counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    if not counts:
        return {}
    share = max_rows // len(counts)
    picked = F.lit(False)
    for language, count in counts.items():
        # twice the share, so that the sample rarely falls short; what is over is cut below
        step = max(1, count // (2 * share))
        picked |= (F.col(lang) == language) & (F.pmod(F.xxhash64(text), F.lit(step)) == 0)
    piece = F.substring(text, (F.length(text) / 2).cast("int") - 100, 400)
    rows = labelled.where(picked).select(F.col(lang).alias("lang"), piece.alias("piece"), F.xxhash64(text).alias("at"))
    per_language: dict[str, list[str]] = {language: [] for language in counts}
    for row in rows.distinct().orderBy("at").limit(4 * max_rows).collect():
        if len(per_language[row.lang]) < share:
            per_language[row.lang].append(row.piece)
    return {k: "\n".join(pieces).lower().encode()[-DICTIONARY_BYTES:] for k, pieces in per_language.items() if pieces}


def identify(documents: DataFrame, dictionaries: dict[str, bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Returns ``key, lang_pred, score, certain`` for each row.

    ``score`` is the share of the best language in a softmax over bytes saved, ``certain`` is false if the margin
    between the best two is narrow. A null text or one without a letter is ``und`` with score 0. Ties go to the first language by name.
    """
    names = sorted(dictionaries)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter = regex.compile(r"\p{L}").search
        packers = [_compressor(dictionaries[name]).compress for name in names]
        for batch in batches:
            best, scores, certain = [], [], []
            for value in batch.column(1).to_pylist():
                if not names or not value or not letter(value):
                    best.append(UNKNOWN), scores.append(0.0), certain.append(False)
                    continue
                data = value.lower().encode()
                blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
                sizes = np.array([sum(len(pack(block)) for block in blocks) for pack in packers], float)
                order = np.argsort(sizes, kind="stable")
                odds = np.exp(-np.clip((sizes - sizes[order[0]]) / 4, 0, 50))
                best.append(names[order[0]]), scores.append(float(1 / odds.sum()))
                margin = (sizes[order[1]] - sizes[order[0]]) / sizes[order[0]] if len(names) > 1 else 1.0
                certain.append(bool(margin >= NARROW_MARGIN))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64()), pa.array(certain, pa.bool_())],
                ["key", "lang_pred", "score", "certain"],
            )

    schema = T.StructType(
        [T.StructField("key", documents.schema[key].dataType), T.StructField("lang_pred", T.StringType()),
         T.StructField("score", T.DoubleType()), T.StructField("certain", T.BooleanType())]
    )
    return documents.select(key, text).mapInArrow(compress, schema).withColumnRenamed("key", key)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**PARAMETERS)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def held_out(key: str) -> Column:
    """A stable quarter of the keys, for measuring; a null key is never held out."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2, F.lit(False))
