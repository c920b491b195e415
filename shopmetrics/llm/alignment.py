"""Which tokens of two tokenizers cover the same bytes of a text.

All documents of a batch are merged in lockstep: one vector holds a pointer to a first and one to a
second token for every document. Each step links the tokens that the pointers are at, moves past the
one that ends first, and cuts the text where both end; documents that are through leave the vectors. Long
documents take several places in the vectors, as a text can be entered at any blank.

How often two tokens are linked across the corpus is counted in documents. The most frequent pairs,
whose number has a fixed bound, are looked up in a table that every task gets; the others, each
of which few documents hold, are joined by key.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shopmetrics.llm.components import stored
from shopmetrics.llm.text_arrays import pieces
from shopmetrics.session import new_work_dir

#: Texts are cut at blanks after another character; no token reaches from before such a blank into it.
BLANK = re.compile(r" (?<=\S )")
BATCH_BYTES = 2 << 20
#: Words that a place in the vectors advances through.
LANE_WORDS = 64
#: Different words whose tokens a Python worker remembers, and pairs that it counts before passing them on.
REMEMBERED = 400_000
COUNTED = 1_000_000
TOGETHER = 500
#: Most pairs that every task looks up in a table of its own, 17 bytes each.
FREQUENT = 1 << 19
B_SPACE = "▁"


class Tokens(NamedTuple):
    """Ids and byte lengths of the tokens of many words; word i has those from ``first[i]`` on, ``count[i]`` of them."""
    ids: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, sizes: np.ndarray, count: np.ndarray) -> Tokens:
        return cls(ids, sizes, np.cumsum(count) - count, count)

    @classmethod
    def joined(cls, parts: list[Tokens]) -> Tokens:
        return cls.of(*(np.concatenate([getattr(part, name) for part in parts]) for name in ("ids", "sizes", "count")))

    def take(self, words: np.ndarray) -> Tokens:
        """The tokens of the given words, in sequence."""
        count = self.count[words]
        first = np.cumsum(count) - count
        at = np.arange(count.sum()) + np.repeat(self.first[words] - first, count)
        return Tokens(self.ids[at], self.sizes[at], first, count)


NO_TOKENS = Tokens(*(np.zeros(0, dtype=np.int64),) * 4)


def byte_level_vocabulary(model: Tokenizer) -> list[bytes]:
    """Bytes of every token: printable characters stand for themselves, those from U+0100 on for the other bytes in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    found = [b""] * model.get_vocab_size()
    for token, i in model.get_vocab().items():
        found[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return found


def piece_vocabulary(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of every piece: U+2581 is a space, and pieces such as <0x0A> are single bytes."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace(B_SPACE, " ").encode() for i in range(model.get_piece_size())]


class PairEncoder:
    """Encode texts by both tokenizers, each different word once."""

    def __init__(self, byte_level: str, piece_model: bytes):
        self.a_model = Tokenizer.from_str(byte_level)
        self.a_model.encode_special_tokens = True
        self.b_model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes, self.b_bytes = byte_level_vocabulary(self.a_model), piece_vocabulary(self.b_model)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in v]) for v in (self.a_bytes, self.b_bytes))
        self.lone_space = self.b_model.piece_to_id(B_SPACE)
        self.cut = BLANK.split if not any(re.search(b"[^ ] ", t) for t in self.b_bytes) else lambda text: [text]
        #: Ids with the signs that follow them in the text of the groups.
        self.signed = np.array([b"%d%s" % (i, sign) for ids, signs in ((self.a_bytes, b",|"), (self.b_bytes, b",;"))
                                for i in range(len(ids)) for sign in (signs[:1], signs[1:])], dtype=object)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.a, self.b, self.whole = NO_TOKENS, NO_TOKENS, np.zeros(0, dtype=bool)
        self.learnt: list[tuple[Tokens, Tokens, np.ndarray]] = []

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts, as positions in the tables of tokens, and their number in each text."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split = [self.cut(t) if t else [] for t in texts]
        missing = list(set().union(*split).difference(self.known))
        inner = [w for w in missing if w and not w[-1].isspace()]
        for i in range(0, len(inner), TOGETHER):
            if not self.learn(inner[i:i + TOGETHER]):
                for word in inner[i:i + TOGETHER]:
                    self.learn([word], alone=True)
        for word in missing:
            if not word or word[-1].isspace():
                self.learn([word], alone=True)
        if self.learnt:
            a, b, whole = zip((self.a, self.b, self.whole), *self.learnt)
            self.a, self.b, self.whole = Tokens.joined(a), Tokens.joined(b), np.concatenate(whole)
            self.learnt = []
        n_words = np.array(list(map(len, split)), dtype=np.int64)
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=n_words.sum()), n_words

    def learn(self, words: list[str], alone: bool = False) -> bool:
        """Encode words as one text and cut it into their tokens, unless its tokens don't spell it out.

        A single word is learnt all the same, marked as not whole.
        """
        text = " ".join(words)
        a = np.array(self.a_model.encode(" " + text, add_special_tokens=False).ids, dtype=np.int64)
        b = np.array(self.b_model.encode(text) if text else [self.lone_space], dtype=np.int64)
        expected = b" " + text.encode()
        whole = all(b"".join(map(spelled.__getitem__, ids)) == expected for spelled, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        if not whole and not alone:
            return False
        found = []
        for ids, sizes in ((a, self.a_sizes[a]), (b, self.b_sizes[b])):
            last = np.searchsorted(np.cumsum(sizes), ends, side="right") if whole else np.array([len(ids)])
            found.append(Tokens.of(ids, sizes, np.diff(last, prepend=0)))
        self.learnt.append((*found, np.full(len(words), whole)))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        return True


@functools.lru_cache(maxsize=1)
def pair_encoder(byte_level: str, piece_model: bytes) -> PairEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return PairEncoder(byte_level, piece_model)


def merge(a_ends: np.ndarray, b_ends: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray):
    """Link the tokens of two tokenizers whose bytes overlap, for all texts in lockstep.

    ``a_ends`` and ``b_ends`` are the byte positions at which tokens end. Text i has the first tokenizer's tokens
    from ``a[i]`` to ``stop[i]`` and the second's from ``b[i]`` on. Returns the linked tokens and those before cuts, where both end.
    """
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        both = a_end == b_end
        cuts.append((a[both], b[both]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return [np.concatenate([part[k] for part in parts] or [np.zeros(0, dtype=np.int64)]) for parts in (links, cuts) for k in (0, 1)]


def align(encoder: PairEncoder, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Align the tokens of all texts of a batch.

    Returns for each text the numbers of first tokens, second tokens, groups and links and the digest of its groups; then,
    for each different pair of ids of a text, the text, the pair and how often it is linked there.
    """
    words, n_words = encoder.words(texts)
    word_text = np.repeat(np.arange(len(texts)), n_words)
    broken = np.bincount(word_text[~encoder.whole[words]], minlength=len(texts)) > 0
    if broken.any():
        words, word_text = words[~broken[word_text]], word_text[~broken[word_text]]
        n_words = np.where(broken, 0, n_words)
    a, b = encoder.a.take(words), encoder.b.take(words)
    a_text, b_text = np.repeat(word_text, a.count), np.repeat(word_text, b.count)

    place = np.arange(len(words)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    lanes = np.flatnonzero(place % LANE_WORDS == 0)
    a_link, b_link, a_cut, b_cut = merge(np.cumsum(a.sizes), np.cumsum(b.sizes), a.first[lanes], b.first[lanes],
                                         np.append(a.first[lanes[1:]], len(a.ids)))
    link_text = a_text[a_link]
    counts = np.stack([np.bincount(t, minlength=len(texts)) for t in (a_text, b_text, a_text[a_cut], link_text)], axis=1)

    # The groups as text: each group's first tokens, then its second ones.
    a_cut, b_cut = np.sort(a_cut), np.sort(b_cut)
    a_last, b_last = np.zeros(len(a.ids), dtype=np.int64), np.zeros(len(b.ids), dtype=np.int64)
    a_last[a_cut] = b_last[b_cut] = 1
    signed = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
    b_before = np.concatenate([[0], b_cut + 1])
    signed[np.arange(len(a.ids)) + b_before[np.cumsum(a_last) - a_last]] = 2 * a.ids + a_last
    signed[np.arange(len(b.ids)) + (a_cut + 1)[np.cumsum(b_last) - b_last]] = 2 * (len(encoder.a_bytes) + b.ids) + b_last
    spelled = encoder.signed[signed].tolist()
    ends = np.cumsum(counts[:, 0] + counts[:, 1]).tolist()
    digests = [hashlib.sha256(b"".join(spelled[i:j])[:-1]).hexdigest() if i < j else "" for i, j in zip([0, *ends], ends)]

    n_pairs = len(encoder.a_bytes) * len(encoder.b_bytes)
    keys, times = different(link_text * n_pairs + a.ids[a_link] * len(encoder.b_bytes) + b.ids[b_link])
    return counts, digests, keys // n_pairs, keys % n_pairs, times


def different(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
    return values[first], np.diff(first, append=len(values))


class Tally:
    """In how many texts each pair occurs."""

    def __init__(self):
        self.parts, self.size = [], 0

    def add(self, pairs: np.ndarray) -> None:
        self.parts.append(different(pairs))
        self.size += len(self.parts[-1][0])

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        pairs, times = (np.concatenate(column) for column in zip(*self.parts))
        order = np.argsort(pairs, kind="stable")
        found, n = different(pairs)
        self.parts = [(found, np.add.reduceat(times[order], np.cumsum(n) - n) if len(n) else n)]
        self.size = len(found)
        return self.parts[0]


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ROW = T.StructType([*(T.StructField(name, T.LongType()) for name in COUNTS), T.StructField("groups_sha256", T.StringType()),
                    T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))])


def aligned_rows(docs: DataFrame, byte_level: str, piece_model: bytes) -> DataFrame:
    """Replace ``text`` by the results of :func:`align`.

    Rows without ``row`` hold no text but pairs with the number of texts that have them, each text counted in one such row.
    """
    schema = T.StructType([T.StructField("row", T.LongType()), docs.schema["id"], *ROW])

    def tallied(tally: Tally, id_type: pa.DataType) -> pa.RecordBatch:
        found = [pa.array([list(column)], type=pa.list_(pa.int64())) for column in tally.merged()]
        empty = [pa.nulls(1, type=kind) for kind in (pa.int64(), id_type, *(pa.int64(),) * 4, pa.string())]
        tally.__init__()
        return pa.RecordBatch.from_arrays([*empty, *found], names=schema.names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tally = pair_encoder(byte_level, piece_model), Tally()
        for batch in batches:
            id_type = batch.column("id").type
            for first, last, _, _ in pieces(batch.column("text"), BATCH_BYTES):
                part = batch.slice(first, last - first)
                counts, digests, text, pairs, times = align(encoder, part.column("text").to_pylist())
                cuts = pa.array(np.searchsorted(text, np.arange(len(part) + 1)), type=pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("id"), *map(pa.array, counts.T.copy()), pa.array(digests, type=pa.string()),
                     pa.ListArray.from_arrays(cuts, pa.array(pairs)), pa.ListArray.from_arrays(cuts, pa.array(times))],
                    names=schema.names)
                tally.add(pairs)
                if tally.size > COUNTED:
                    tally.merged()
                    if tally.size > COUNTED // 2:
                        yield tallied(tally, id_type)
        if tally.size:
            yield tallied(tally, id_type)

    return docs.mapInArrow(scan, schema)


def look_up(rows: DataFrame, frequent: pa.Table) -> DataFrame:
    """``(row, n_best, count_sum, pairs, times)``: sums over the links of frequent pairs, and the pairs that aren't frequent.

    ``frequent`` has the columns ``pair``, ``n`` and ``best`` in the order of ``pair``.
    """
    pairs, n, best = (frequent.column(c).to_numpy() for c in ("pair", "n", "best"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pairs")
            own, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            hit = pairs[at] == own if len(pairs) else np.zeros(len(own), dtype=bool)
            at = at[hit]
            sums = [np.zeros(batch.num_rows, dtype=np.int64) for _ in range(2)]
            np.add.at(sums[0], row[hit], times[hit] * best[at])
            np.add.at(sums[1], row[hit], times[hit] * n[at])
            cuts = pa.array(np.searchsorted(row[~hit], np.arange(batch.num_rows + 1)), type=pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *map(pa.array, sums), *(pa.ListArray.from_arrays(cuts, pa.array(v[~hit])) for v in (own, times))],
                names=["row", "n_best", "count_sum", "pairs", "times"])

    return rows.select("row", "pairs", "times").mapInArrow(
        scan, "row long, n_best long, count_sum long, pairs array<long>, times array<long>")


def align_tokens(docs: DataFrame, byte_level: str, piece_model: bytes, id_col: str = "doc_id", text: str = "text",
                 frequent: int = FREQUENT) -> DataFrame:
    """How the tokens of two tokenizers cover each text: ``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``.

    ``byte_level`` is the JSON definition of a byte-level BPE tokenizer with the usual split pattern, which
    encodes the text after a space; ``piece_model`` is a sentencepiece model that adds that space itself. Special
    tokens that a text spells out are ordinary text. Tokens are linked when their bytes overlap, and
    the places where tokens of both end cut them into groups. ``n_best`` counts the links to the second token that
    most documents link to the first, ties included; ``count_sum`` sums over the links how many documents have one of
    the same two ids. ``groups_sha256`` is the digest of the groups as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text has no tokens, as has one that the tokens of either don't spell out: its numbers are 0 and
    its digest is empty. Ids may be null or repeat; each row is a document of its own.
    """
    folder = new_work_dir(docs.sparkSession, "alignment")
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text).alias("text"))
    path = f"{folder}/aligned"
    (aligned_rows(source, byte_level, piece_model).write.option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "false").option("compression", "zstd").parquet(path))
    aligned = docs.sparkSession.read.parquet(path)
    rows = aligned.where("row IS NOT NULL")

    n_b = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    counts = (aligned.where("row IS NULL").select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
              .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n")).withColumn("a", F.expr(f"pair DIV {n_b}")))
    counts = stored(counts, f"{folder}/counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # one row for each id of the vocabulary at most
    counts = counts.join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    # A pair that is counted more than total / frequent times is one of fewer than that many.
    least = (counts.agg(F.sum("n")).first()[0] or 0) // frequent + 1
    table = counts.where(F.col("n") >= least).toArrow().sort_by("pair")

    sums = stored(look_up(rows, table), f"{folder}/frequent")
    rare = (sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
            .select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
            .join(counts.where(F.col("n") < least), "pair")
            .select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")))
    totals = sums.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(totals, "row").select("id", *COUNTS, "n_best", "count_sum", "groups_sha256")
