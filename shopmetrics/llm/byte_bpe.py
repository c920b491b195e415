"""Byte-level BPE encoding and decoding with a given vocabulary of merge ranks.

A segment tree over the byte positions of a word holds the rank of the pair that starts at each
position; its root is the lowest rank, leftmost first. Merging that pair changes the pairs of its two
neighbours only, so each merge costs three walks from a leaf to the root. Words of similar
length are merged side by side, one step of each at a time, as rows of numpy arrays.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shopmetrics.llm.chunk_encoding import REMEMBERED, ChunkEncoder
from shopmetrics.llm.text_arrays import pieces

#: Split pattern of the vocabulary: contractions, letters, digits, other marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, where no match of SPLIT goes on from one word to the next.
SPACES = "\t-\r \x85\xa0  -     　"
WORD = f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
SIDE_BY_SIDE = 64
#: Text encoded at once; new words of that much text are merged together.
GROUP_BYTES = 2 << 20
NONE = np.int32(2**31 - 1)
ID_TYPE = np.dtype("<u4")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class BytePairEncoder:
    """Token ids of words, merged pair by pair in order of rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.values = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int32)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.values[at], NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            whole = self.ranks.get(word)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(word) > SIDE_BY_SIDE:
                out[i] = np.array(self.merge_one(word), dtype=ID_TYPE).tobytes()
            elif word:
                by_width.setdefault(1 << (len(word) - 1).bit_length(), []).append(i)
        for width, rows in by_width.items():
            for start in range(0, len(rows), 20_000):
                part = rows[start:start + 20_000]
                for i, ids in zip(part, self.merge_many([words[i] for i in part], width)):
                    out[i] = ids
        return out

    def merge_many(self, words: list[bytes], width: int) -> list[bytes]:
        """Merge words of at most ``width`` bytes, a power of two, side by side."""
        n, shift = len(words), width.bit_length() - 1
        sizes = np.array([len(w) for w in words])
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(n, width)
        places = np.arange(width)
        # One more column than bytes: what lies beyond either end of a word.
        ids = np.zeros((n, width + 1), dtype=np.int64)
        ids[:, :width] = self.byte_ids[text]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        after[np.arange(n), sizes - 1] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width
        alive = places < sizes[:, None]

        tree = np.full((n, 2 * width), NONE, dtype=np.int32)
        if width > 1:
            ranks = self.pair_ranks(ids[:, :width - 1], ids[:, 1:width])
            ranks[places[1:] >= sizes[:, None]] = NONE
            tree[:, width:-1] = np.where(ranks == NONE, NONE, ranks << shift | places[:-1])
        for level in range(shift - 1, -1, -1):
            lo = 1 << level
            tree[:, lo:2 * lo] = np.minimum(tree[:, 2 * lo:4 * lo:2], tree[:, 2 * lo + 1:4 * lo:2])

        tree, ids, after, before, live = (x.reshape(-1) for x in (tree, ids, after, before, alive))
        rows = np.arange(n)
        while True:
            top = tree[rows * (2 * width) + 1]
            open_ = top != NONE
            rows, top = rows[open_], top[open_]
            if not len(rows):
                break
            row = rows * (width + 1)
            place, merged = top & (width - 1), (top >> shift).astype(np.int64)
            gone = after[row + place]
            right, left = after[row + gone], before[row + place]
            ids[row + place] = merged
            after[row + place] = right
            before[row + right] = place
            live[rows * width + gone] = False
            with_right, with_left = self.pair_ranks(
                np.stack([merged, ids[row + left]]), np.stack([ids[row + right], merged]))
            with_right = np.where((with_right == NONE) | (right == width), NONE, with_right << shift | place)
            with_left = np.where(with_left == NONE, NONE, with_left << shift | left)
            first = left == width  # nothing to the left: its update repeats that of the merged pair
            nodes = np.stack([gone, place, np.where(first, place, left)]) + width
            leaves = np.stack([np.full(len(rows), NONE), with_right, np.where(first, with_right, with_left)])
            row = rows * (2 * width)
            tree[row + nodes] = leaves
            for _ in range(shift):
                nodes >>= 1
                children = row + 2 * nodes
                tree[row + nodes] = np.minimum(tree[children], tree[children + 1])
        ids = ids.reshape(n, width + 1)
        flat = ids[:, :width][alive].astype(ID_TYPE).tobytes()
        ends = (np.cumsum(alive.sum(axis=1)) * 4).tolist()
        return [flat[i:j] for i, j in zip([0, *ends], ends)]

    def merge_one(self, word: bytes) -> list[int]:
        """Merge one long word; each step touches one path of the tree for each changed pair."""
        n = len(word)
        width = 1 << (n - 1).bit_length()
        ids = self.byte_ids[np.frombuffer(word, dtype=np.uint8)]
        none = (int(NONE), 0)
        ranks = self.pair_ranks(ids[:-1], ids[1:]).tolist()
        ids = ids.tolist()
        tree = [none] * width + [(r, i) if r != NONE else none for i, r in enumerate(ranks)]
        tree += [none] * (2 * width - len(tree))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def update(place: int, right: int) -> None:
            rank = self.pairs.get(ids[place] << 32 | ids[right]) if right < n else None
            node = place + width
            tree[node] = none if rank is None else (rank, place)
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] is not none and tree[1] != none:
            merged, place = tree[1]
            gone = after[place]
            right = after[gone]
            ids[place] = merged
            after[place] = right
            if right < n:
                before[right] = place
            update(gone, n)
            update(place, right)
            if before[place] >= 0:
                update(before[place], place)
        out, place = [], 0
        while place < n:
            out.append(ids[place])
            place = after[place]
        return out


@functools.lru_cache(maxsize=1)
def text_encoder(vocabulary: bytes) -> ChunkEncoder:
    """One encoder for each Python worker, kept between tasks."""
    encoder = BytePairEncoder(read_ranks(vocabulary))
    matches = regex.compile(SPLIT).findall

    known: dict[str, bytes] = {}

    def encode(words: list[str]) -> list[bytes]:
        # Most words are letters only, which the pattern matches as a whole.
        parts = [(word,) if word.removeprefix(" ").isalpha() else matches(word) for word in words]
        if len(known) > REMEMBERED:
            known.clear()
        new = list({part for own in parts for part in own}.difference(known))
        known.update(zip(new, encoder.encode([part.encode() for part in new])))
        return [known[own[0]] if len(own) == 1 else b"".join(map(known.__getitem__, own)) for own in parts]

    return ChunkEncoder(re.compile(WORD).findall, encode)


@functools.lru_cache(maxsize=1)
def token_bytes(vocabulary: bytes) -> list[bytes]:
    ranks = read_ranks(vocabulary)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode_texts(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_tokens`` and ``token_ids``: the ids as little-endian 32-bit integers.

    ``vocabulary`` is the content of a rank file. Every match of the split pattern is encoded by
    itself, without special tokens. A null or empty text has no tokens. Other columns of the
    results' names are replaced.
    """
    results = ("n_tokens", "token_ids")
    kept = [f for f in docs.schema.fields if f.name != text and f.name.lower() not in results]
    schema = T.StructType([*kept, T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        for batch in batches:
            column = batch.column(text_at)
            for first, last, _, _ in pieces(column, GROUP_BYTES):
                part = batch.slice(first, last - first)
                ids = encoder(t or "" for t in part.column(text_at).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept_at]
                    + [pa.array([len(i) // 4 for i in ids], type=pa.int64()), pa.array(ids, type=pa.binary())],
                    names=schema.names)

    text_at = docs.columns.index(text)
    kept_at = [docs.columns.index(f.name) for f in kept]
    return docs.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, vocabulary: bytes, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that the ids in ``token_ids`` stand for; null ids give no bytes."""
    kept = [f for f in encoded.schema.fields if f.name.lower() != "decoded"]
    schema = T.StructType([*kept, T.StructField("decoded", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = token_bytes(vocabulary).__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [b"".join(map(token, np.frombuffer(ids or b"", dtype=ID_TYPE).tolist()))
                         for ids in part.column(ids_at).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept_at] + [pa.array(texts, type=pa.binary())], names=schema.names)

    ids_at = encoded.columns.index(token_ids)
    kept_at = [encoded.columns.index(f.name) for f in kept]
    return encoded.mapInArrow(decode, schema)
