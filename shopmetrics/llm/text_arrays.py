"""Words, lines and word n-grams of many texts at once, as numpy arrays.

The bytes of a batch of texts are scanned together. A run of bytes is hashed from prefix sums of
``code[byte] * base**position`` modulo 2**64, so the hash of any run costs one subtraction and one
product, whatever its length, and equal runs have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1
MIX = np.uint64(0xBF58476D1CE4E5B9)
STEP = np.uint64(0x94D049BB133111EB)

ASCII_SPACE = np.zeros(256, dtype=bool)
ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LINE_FEED = np.zeros(256, dtype=bool)
LINE_FEED[0x0A] = True
BYTE_CODES = np.random.default_rng(20240226).integers(1, 2**63, 256, dtype=np.uint64)

_powers = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i below n."""
    if n > len(_powers.get("up", ())):
        size = max(n, PIECE_BYTES + 1)
        for name, factor in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            column = np.full(size, factor, dtype=np.uint64)
            column[0] = 1
            _powers[name] = np.multiply.accumulate(column)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX
    return values ^ (values >> np.uint64(31))


def pieces(texts: pa.Array | pa.ChunkedArray,
           size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into ranges of rows of about ``size`` bytes.

    Yields first row, last row (exclusive), the UTF-8 bytes and the offset at which each text
    starts, with the end of the last. A text is never cut, so a long one makes a range of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Runs:
    """Runs of bytes between separators, none crossing from one text to the next."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = ASCII_SPACE,
                 codes: np.ndarray = BYTE_CODES):
        inside = ~separator[data]
        before = np.empty(len(data) + 1, dtype=bool)
        before[0] = False
        before[1:] = inside
        before[offsets] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        before[1:] = inside
        after = before[1:].copy()
        after[:-1] = inside[1:]
        if len(data):
            after[-1] = False
            ends = offsets[1:]
            after[ends[ends > 0] - 1] = False
        self.starts = starts
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.inside = inside
        #: Index of the first run of each text, with the number of runs at the end.
        self.first = np.searchsorted(starts, offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)
        up, self._down = powers(len(data) + 1)
        sums = codes[data]
        sums *= up[:-1]
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(sums, out=self._sums[1:])

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A 64-bit hash of each run, or of its first ``length`` bytes."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return self.span_hashes(self.starts, ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes between the given positions."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])


def ngrams(words: np.ndarray, runs: Runs, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of n words within a text.

    With ``short``, a text of fewer than n words gives one n-gram of all its words.
    """
    total = len(words)
    last = np.repeat(runs.first[1:], runs.counts)
    at = np.arange(total)
    keep = at + n <= last
    if short:
        keep |= at == np.repeat(runs.first[:-1], runs.counts)
    at = at[keep]
    last = last[keep]
    padded = np.concatenate([words, np.zeros(n, dtype=np.uint64)])
    value = np.zeros(len(at), dtype=np.uint64)
    for k in range(n):
        word = padded[at + k]
        if short:
            word = np.where(at + k < last, word, np.uint64(0))
        value = value * STEP + word
    return at, mixed(value)


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum the values of each text; ``first`` has the index of each text's first value and the end."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]
