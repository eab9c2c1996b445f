"""Byte-level BPE encoding and decoding.

Encoding folds ranked merges over the bytes of distinct words, in each word the pair of least rank first. Each task
numbers the words of its documents as they first appear, so a word is merged once for all its occurrences and nothing
is shuffled. New words of one length are merged together as the rows of a matrix.
After a bounded number of words a task forgets those that it met last and goes on: the words met first are mostly the common ones.
Decoding concatenates the binary pieces of the token ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, types as T

from docsort.llm.frames import small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Merging in a matrix takes time with the square of a word's length; longer words keep their pairs in a heap.
LONGEST_ROW = 64
CELLS = 1 << 19
#: Distinct words that a task remembers.
MOST_WORDS = 100_000
NO_RANK = 1 << 16


def load_ranks(path: str) -> dict[bytes, int]:
    """Reads a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankMap:
    """The rank of every pair of tokens that merge, in arrays that look up many pairs at once.

    The followers of a left token lie at its own shift in one shared array, and a cell holds
    ``left * 65536 + rank``, so one lookup tells whether a pair merges and into what.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if len(ranks) > NO_RANK:
            raise ValueError("ranks must be below 65536")
        followers: dict[int, list[tuple[int, int]]] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    followers.setdefault(left, []).append((right, rank))
        self.ranks = ranks
        self.cells, self.shifts = np.full(CELLS + NO_RANK, -1), np.zeros(NO_RANK, np.int64)
        random = np.random.default_rng(0)
        for left, pairs in sorted(followers.items(), key=lambda item: -len(item[1])):
            right, rank = np.array(pairs).T
            while (self.cells[right + (shift := int(random.integers(CELLS)))] >= 0).any():
                pass
            self.shifts[left], self.cells[right + shift] = shift, left * NO_RANK + rank
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``NO_RANK`` if it does not merge."""
        # another left token's cell gives a negative number, which is a huge one without its sign, or one above every rank
        ranks = self.cells[self.shifts[left] + right] - left * NO_RANK
        return np.minimum(ranks.view(np.uint64), np.uint64(NO_RANK)).view(np.int64)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian unsigned 32-bit integers."""
        out, by_length = [b""] * len(words), {}
        for place, word in enumerate(words):
            if word in self.ranks:
                out[place] = self.ranks[word].to_bytes(4, "little")
            elif len(word) > LONGEST_ROW:
                out[place] = np.array(self.merge_long(word), "<u4").tobytes()
            else:
                by_length.setdefault(len(word), []).append(place)
        for length, places in by_length.items():
            joined = b"".join([words[place] for place in places])
            for rows, tokens in self.merge(self.bytes[np.frombuffer(joined, np.uint8)].reshape(-1, length)):
                ids = tokens.astype("<u4").view(f"V{4 * tokens.shape[1]}").ravel().tolist()
                for row, value in zip(rows.tolist(), ids, strict=True):
                    out[places[row]] = value
        return out

    def merge(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merges each row's pair of least rank until none is left; gives the rows that are done and their tokens."""
        rows, near = np.arange(len(tokens)), self.of_pairs(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            merges = near.min(axis=1, initial=NO_RANK) < NO_RANK
            yield rows[~merges], tokens[~merges]
            rows, tokens, near = rows[merges], tokens[merges], near[merges]
            if not len(rows):
                return
            each, at, width = np.arange(len(rows)), near.argmin(axis=1), tokens.shape[1] - 1
            tokens[each, at] = near[each, at]
            kept = np.arange(width + 1) != at[:, None] + 1
            tokens, near = tokens[kept].reshape(-1, width), near[kept[:, 1:]].reshape(-1, width - 1)
            for pair in (at - 1, at):  # the merged token has new neighbours
                row = np.flatnonzero((pair >= 0) & (pair < width - 1))
                left = pair[row]
                near[row, left] = self.of_pairs(tokens[row, left], tokens[row, left + 1])

    def merge_long(self, word: bytes) -> list[int]:
        """Merges the pairs of one word in the same order, the next one taken from a heap."""
        size, rank = len(word), self.ranks.get
        ends, before = list(range(1, size + 1)), list(range(-1, size))  # of the token that starts at each byte
        heap = [(found, at, at + 1, at + 2) for at in range(size - 1) if (found := rank(word[at : at + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:  # one of the two has merged otherwise
                continue
            ends[start], ends[middle], before[end] = end, 0, start
            for left, right in ((before[start], start), (start, end)):
                if left >= 0 and right < size and (found := rank(word[left : ends[right]])) is not None:
                    heappush(heap, (found, left, right, ends[right]))
        tokens, at = [], 0
        while at < size:
            tokens.append(self.ranks[word[at : ends[at]]])
            at = ends[at]
        return tokens


class _Numbers(dict):
    """Numbers words as they first appear and keeps the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        return self.setdefault(word, len(self))

    def forget(self, kept: int) -> None:
        """Forgets all words but the first ones."""
        while len(self) > kept:
            self.popitem()


def encode(
    documents: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids", decoded: str | None = None,
    keep_text: bool = True, most_words: int = MOST_WORDS,
) -> DataFrame:
    """Adds the token ids of each text, as little-endian unsigned 32-bit integers in one binary value.

    With ``decoded``, a column of that name holds the bytes that the ids decode to. All other columns stay, but the text only with
    ``keep_text``. Both names must be new. A task that remembers more than ``most_words`` distinct words forgets all but the
    first three quarters. A null or empty text has no ids, equal texts have equal ids.
    """
    added = [ids, decoded] if decoded else [ids]
    kept = [name for name in documents.columns if keep_text or name != text]
    rank_map = RankMap(ranks)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, numbers = regex.compile(SPLIT_PATTERN).findall, _Numbers()
        table: list[bytes] = []  # the ids of each numbered word
        pieces = token_pieces(ranks) if decoded else []
        for batch in small_batches(batches):
            coded, out = [], []

            def look_up() -> None:
                table.extend(rank_map.encode([word.encode() for word in numbers.new]))
                numbers.new.clear()
                out.extend(b"".join(map(table.__getitem__, codes.tolist())) for codes in coded)
                coded.clear()

            for value in batch.column(text):
                found = split(value.as_py() or "")
                coded.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                if len(numbers) > most_words:
                    look_up()
                    numbers.forget(most_words * 3 // 4)
                    del table[len(numbers) :]
            look_up()
            columns = [*map(batch.column, kept), pa.array(out, pa.binary())]
            if decoded:
                columns.append(pa.array([decode(value, pieces) for value in out], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, [*kept, *added])
        pa.default_memory_pool().release_unused()  # the worker lives on for other tasks

    fields = [documents.schema[name] for name in kept]
    return documents.mapInArrow(encode_texts, T.StructType([*fields, *(T.StructField(name, T.BinaryType()) for name in added)]))


def token_pieces(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each token id."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return pieces


def decode(ids: bytes, pieces: list[bytes]) -> bytes:
    """Concatenates the pieces of the ids."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
