"""External suffix sorting by recursive induction, with common-prefix lengths.

Suffixes are ordered by induction from those at local minima, whose own order comes from a recursion on a shorter text.
The queue of an induction is a monotone priority queue with a bucket for each first character: its slots lie in
a file, and as the size of every bucket is known beforehand, a pushed suffix goes straight to its final slot. Suffixes are popped in
blocks up to the first slot that is still open. Each slot carries the suffix, the slot it was induced from and the length of
the prefix it shares with its neighbour, which follows from the least such length between the two sources.
"""

from __future__ import annotations

import tempfile
from types import TracebackType

import numpy as np

BLOCK = 1 << 18
#: The recursion ends at texts of this many characters, which are sorted directly.
SHORT = 1 << 20


class Scratch:
    """Arrays for one sort: small ones in memory, large ones in files that go with the object."""

    def __init__(self, memory_items: int = 1 << 22) -> None:
        self.memory_items, self.folder = memory_items, tempfile.TemporaryDirectory(prefix="suffixes-")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, kind: type | None, error: BaseException | None, trace: TracebackType | None) -> None:
        self.folder.cleanup()

    def full(self, size: int, value: int, dtype: type) -> np.ndarray:
        if size <= self.memory_items:
            return np.full(size, value, dtype)
        with tempfile.NamedTemporaryFile(dir=self.folder.name, delete=False) as file:
            array = np.memmap(file, dtype, "w+", shape=(size,))
        for start in range(0, size, BLOCK):
            array[start : start + BLOCK] = value
        return array


def _next_change(text: np.ndarray) -> np.ndarray:
    """For each place, the first later one with another character; the last character is unique."""
    ends = np.flatnonzero(text[1:] != text[:-1]) + 1
    return np.repeat(np.r_[ends, len(text)], np.diff(np.r_[0, ends, len(text)]))


def _shared(text: np.ndarray, left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many characters two suffixes share, up to a limit for each pair.

    As many characters as fit into one number are compared at a time, and the last few one by one.
    """
    dense = np.cumsum(np.bincount(text) > 0)  # numbers only the characters that occur, so that more fit
    bits, width, packed = int(dense[-1]).bit_length(), 1, dense[text]
    while width * 2 * bits < 64:
        packed = packed[:-width] | packed[width:] << (width * bits) if len(packed) > width else packed[:0]
        width *= 2
    shared = np.zeros(len(left), np.int64)
    for step, values in ((width, packed), (1, text)):
        active = np.flatnonzero(shared + step <= most)
        while len(active):
            at = shared[active]
            active = active[values[left[active] + at] == values[right[active] + at]]
            shared[active] += step
            active = active[shared[active] + step <= most[active]]
    return shared


def _sort_directly(text: np.ndarray) -> np.ndarray:
    """The suffixes of a short text in order, by ranks of prefixes that double in length."""
    size, width = len(text), 1
    ranks = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        order = np.argsort(ranks, kind="stable")
        ordered = ranks[order]
        new = np.r_[0, ordered[1:] != ordered[:-1]]
        ranks[order] = np.cumsum(new)
        if new.sum() == size - 1:
            return order
        following = np.zeros(size, np.int64)
        following[:-width] = ranks[width:] + 1
        ranks, width = ranks * (size + 1) + following, width * 2


class _Queue:
    """Pops seeds and induced suffixes in order, and pushes the one before each if it is wanted."""

    def __init__(self, text, wanted, seeds, scratch: Scratch, shared=None, runs=None, cap: int = 0) -> None:
        letters = int(text.max()) + 1
        induced = np.bincount(text[wanted], minlength=letters)
        given = np.bincount(text[seeds], minlength=letters)
        starts = np.cumsum(np.r_[0, (induced + given)[:-1]])
        size = len(seeds) + int(induced.sum())
        self.slots = scratch.full(size, -1, np.int64)
        own = starts[text[seeds]] + induced[text[seeds]] + np.arange(len(seeds)) - (np.cumsum(given) - given)[text[seeds]]
        self.slots[own] = seeds
        self.seeded = scratch.full(size, 0, np.bool_)
        self.seeded[own] = True
        self.shared = None
        if cap:
            self.shared, sources = scratch.full(size + 1, 0, np.uint8), scratch.full(size, 0, np.int64)
            self.shared[own] = shared
        following, now, ahead = starts.copy(), 0, 1024
        while now < size:
            block = np.array(self.slots[now : now + ahead])
            open_ = block < 0
            if open_.any():
                block = block[: int(open_.argmax())]
            here = slice(now, now + len(block))
            if cap:
                self._carry(text, block, now, sources, runs, cap)
            before = block - 1
            source = np.flatnonzero((before >= 0) & wanted[before])
            first = text[before[source]]
            order = np.argsort(first, kind="stable")
            source, first = source[order], first[order]
            if len(first):
                new = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
                counts = np.diff(np.r_[new, len(first)])
                target = following[first] + np.arange(len(first)) - np.repeat(new, counts)
                self.slots[target] = before[source]
                following[first[new]] += counts
                if cap:
                    sources[target] = now + source
            now, ahead = here.stop, min(BLOCK, 2 * len(block) + 256)

    def _carry(self, text, block, now, sources, runs, cap) -> None:
        """Prefix lengths that the suffixes of a block share with the ones just before them."""
        places = np.arange(now, now + len(block))
        previous = np.r_[self.slots[now - 1] if now else block[0], block[:-1]]
        level = text[previous] == text[block]
        level[0] &= now > 0
        seeded = self.seeded[now : now + len(block)]
        seeded_before = np.r_[self.seeded[now - 1] if now else False, seeded[:-1]]
        values = np.where(level, self.shared[now : now + len(block)], 0)
        seam = np.flatnonzero(level & seeded & ~seeded_before)
        values[seam] = np.minimum(np.minimum(runs[previous[seam]], runs[block[seam]]), cap)
        inner = np.flatnonzero(level & ~seeded)
        if len(inner):
            at = places[inner]
            ranges = np.stack([sources[at - 1] + 1, sources[at] + 1], 1).ravel()
            least = np.minimum.reduceat(self.shared[: now + 1], ranges)[::2].astype(np.int64)
            values[inner] = np.minimum(least + 1, cap)
        self.shared[now : now + len(block)] = values


def sort_suffixes(text: np.ndarray, scratch: Scratch, cap: int = 0) -> tuple[np.ndarray, np.ndarray | None]:
    """The suffixes of a text in order and, if ``cap`` (at most 255) is given, what each shares with the one before it.

    The text ends with a 0 that stands nowhere else. Its own suffix comes first.
    """
    size = len(text)
    if size == 1:
        return np.zeros(1, np.int64), np.zeros(1, np.uint8)
    change = _next_change(text)
    rising = scratch.full(size, 1, np.bool_)
    rising[:-1] = text[np.minimum(change[:-1], size - 1)] > text[:-1]
    falling = ~rising
    minima = np.flatnonzero(rising[1:] & falling[:-1]) + 1
    wanted = rising.copy()
    wanted[-1] = False
    flipped = text.max() - text

    def both_ways(seeds, shared=None):
        runs = np.minimum(change - np.arange(size), cap) if cap and shared is not None else None
        up = _Queue(text, falling, seeds, scratch, shared, runs, cap if runs is not None else 0)
        chosen = np.flatnonzero(~up.seeded)[::-1]
        back = None
        if runs is not None:  # what a suffix shares with the next larger one
            back = np.r_[0, up.shared[chosen[:-1]]] if len(chosen) else np.empty(0, np.uint8)
        return _Queue(flipped, wanted, up.slots[chosen], scratch, back, runs, cap if runs is not None else 0)

    found = both_ways(minima[np.argsort(text[minima], kind="stable")]).slots[::-1]
    is_minimum = np.zeros(size, bool)
    is_minimum[minima] = True
    ordered = np.r_[size - 1, found[is_minimum[found]]]
    lengths = np.zeros(size, np.int64)
    lengths[minima] = np.diff(np.r_[minima, size]) + 1
    lengths[minima[-1:]] = 1
    left, right = ordered[:-1], ordered[1:]
    alike = lengths[left] == lengths[right]
    alike[alike] = _shared(text, left[alike], right[alike], lengths[left[alike]]) == lengths[left[alike]]
    names = np.zeros(size, np.int64)
    names[ordered] = np.cumsum(np.r_[0, ~alike])
    if alike.any():
        inner = names[minima]
        ordered = minima[_sort_directly(inner) if len(inner) <= SHORT else sort_suffixes(inner, scratch)[0]]
    if not cap:
        return np.r_[size - 1, both_ways(ordered).slots[::-1]], None
    limits = np.minimum(cap, size - np.maximum(ordered[:-1], ordered[1:]))
    shared = np.r_[0, _shared(text, ordered[:-1], ordered[1:], limits)]
    queue = both_ways(ordered, shared)
    return np.r_[size - 1, queue.slots[::-1]], np.r_[0, 0, queue.shared[: len(queue.slots)][:0:-1]]
