"""Near duplicates by 64-bit SimHash fingerprints, brought together through the Golay code.

Fingerprints that differ in few bits are found by fuzzy hashing. A fingerprint is cut into three
segments; with three differing bits at most, two of the segments differ in no more than one bit each.
The (23, 12) Golay code assigns a segment to the codewords around it so that segments one bit apart
have a codeword in common, and the codewords of two segments together make a key. Fingerprints
that share a key are compared.

Many fingerprints can share a key, as those of a large group of near copies do. They are not
compared in pairs but meet in the points between them: fingerprints three bits apart have a point
one bit from the one and two bits from the other. Each is linked to one fingerprint next to every
such point, which connects the same fingerprints at a fixed cost for each of them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from shopmetrics.llm.components import connected_components, stored
from shopmetrics.session import new_work_dir

SHINGLE = 3
SEED = 42
#: Differing bits up to which fingerprints are linked; the keys below are made for this number.
MAX_BITS = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints of a key up to which all are compared with each other.
SMALL_BUCKET = 256
HASHES_AT_ONCE = 1 << 16
KEYS_AT_ONCE = 4096
POINTS_AT_ONCE = 256

CODE_BITS, DATA_BITS = 23, 12
CHECK_BITS = CODE_BITS - DATA_BITS
CODEWORDS = 1 << DATA_BITS
#: Generator polynomial of the code.
GENERATOR = 0b110001110101


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of the word shingles of a text, which count as often as they occur.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words has all its words as
    its only shingle; one without words has the fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    joined = b" ".join(words)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(ends), HASHES_AT_ONCE):
        part = slice(first, first + HASHES_AT_ONCE)
        spans = [joined[i:j] for i, j in zip(starts[part], ends[part])]
        hashes = np.fromiter(map(xxh64_intdigest, spans, repeat(SEED)), dtype="<u8", count=len(spans))
        ones += bit_counts(hashes)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set.

    Every eighth bit is summed at once: one byte holds the count of 255 hashes.
    """
    lowest = np.uint64(0x0101010101010101)
    counts = np.zeros((8, 8), dtype=np.int64)
    starts = np.arange(0, len(hashes), 255)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lowest, starts)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed integer."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text).cast("binary").alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("fingerprint", T.LongType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))], names=schema.names)

    return source.mapInArrow(scan, schema)


@functools.cache
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits of all data bits; by syndrome, the error that leads to the nearest codeword and the errors of four bits.

    Every word is within three bits of one codeword. If it is three bits away, five others are four away.
    """
    checks = np.zeros(CODEWORDS, dtype=np.int64)
    for data in range(1, CODEWORDS):
        rest = data << CHECK_BITS
        for shift in range(DATA_BITS - 1, -1, -1):
            if rest >> (shift + CHECK_BITS) & 1:
                rest ^= GENERATOR << shift
        checks[data] = rest
    nearest = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    further = np.full((1 << CHECK_BITS, 5), -1, dtype=np.int64)
    filled = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    for errors in range(1, 5):
        for places in combinations(range(CODE_BITS), errors):
            word = sum(1 << p for p in places)
            syndrome = word & ((1 << CHECK_BITS) - 1) ^ checks[word >> CHECK_BITS]
            if errors < 4:
                nearest[syndrome] = word
            else:
                further[syndrome, filled[syndrome]] = word
                filled[syndrome] += 1
    return checks, nearest, further


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of up to six codewords for each word, -1 for none; words one bit apart have one in common.

    If such words have different nearest codewords, each is four bits from the other's. Of the two
    codewords one comes first in a circular order, and the word it isn't nearest to takes it too.
    """
    checks, nearest, further = golay_tables()
    syndromes = words & ((1 << CHECK_BITS) - 1) ^ checks[words >> CHECK_BITS]
    own = ((words ^ nearest[syndromes]) >> CHECK_BITS)[:, None]
    errors = further[syndromes]
    others = (words[:, None] ^ errors) >> CHECK_BITS
    ahead = (others - own) % CODEWORDS
    first = (ahead < CODEWORDS // 2) | ((ahead == CODEWORDS // 2) & (others < own))
    return np.hstack([own, np.where((errors >= 0) & first, others, -1)])


def fuzzy_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every key of the fingerprints."""
    near = [nearby_codewords(((values >> np.uint64(start)) & np.uint64((1 << width) - 1)).astype(np.int64))
            for start, width in SEGMENTS]
    rows, keys = [], []
    for number, (i, j) in enumerate(combinations(near, 2)):
        left, right = i[:, :, None], j[:, None, :]
        found = np.nonzero((left >= 0) & (right >= 0))
        rows.append(found[0])
        keys.append((((number * CODEWORDS) + left) * CODEWORDS + right)[found])
    return np.concatenate(rows), np.concatenate(keys)


def points_within(bits: int) -> np.ndarray:
    """What to flip in a fingerprint to reach every point at most so many bits away."""
    return np.array([sum(1 << p for p in places) for n in range(bits + 1) for places in combinations(range(64), n)],
                    dtype=np.uint64)


def expanded(nodes: DataFrame, expand, name: str, at_once: int) -> DataFrame:
    """``(name, node)`` for every value that ``expand`` gives for the fingerprints in ``node``."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("node").to_numpy(zero_copy_only=False).view(np.uint64)
            for first in range(0, len(values), at_once):
                part = values[first:first + at_once]
                rows, found = expand(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(part[rows].view(np.int64))], names=[name, "node"])

    return nodes.mapInArrow(spread, f"{name} long, node long")


def flipped(masks: np.ndarray):
    """A function that gives row and value of every point around the fingerprints."""
    return lambda values: (np.repeat(np.arange(len(values)), len(masks)), (values[:, None] ^ masks).ravel())


def similar_fingerprints(nodes: DataFrame, small_bucket: int = SMALL_BUCKET) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most three bits apart, directly or through others.

    ``nodes`` has distinct fingerprints in the column ``node``.
    """
    folder = new_work_dir(nodes.sparkSession, "fingerprint-links")
    keys = stored(expanded(nodes, fuzzy_keys, "key", KEYS_AT_ONCE), f"{folder}/keys")
    full = stored(keys.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > small_bucket), f"{folder}/full")
    small = keys.join(full, "key", "left_anti")
    compared = small.alias("l").hint("merge").join(small.alias("r"), F.expr(
        f"l.key = r.key AND l.node < r.node AND bit_count(l.node ^ r.node) <= {MAX_BITS}"))
    links = compared.select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))

    crowded = stored(keys.join(full, "key", "left_semi").select("node").distinct(), f"{folder}/crowded")
    beside = expanded(crowded, flipped(points_within(1)), "point", POINTS_AT_ONCE).groupBy("point").agg(F.min("node").alias("b"))
    around = expanded(crowded, flipped(points_within(2)), "point", POINTS_AT_ONCE)
    met = around.hint("merge").join(beside, "point").where("node <> b").select(F.col("node").alias("a"), "b")
    return stored(links.union(met).distinct(), f"{folder}/links")


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row: its fingerprint and the smallest id it is linked to.

    Rows are linked when their fingerprints differ in three bits at most, directly or through other
    rows. A null or empty text has the fingerprint 0 and is linked like any other. Ids may repeat; a null
    id is never the smallest, unless no row of the group has one.
    """
    folder = new_work_dir(docs.sparkSession, "fingerprints")
    rows = stored(fingerprints(docs, id_col, text, shingle), f"{folder}/rows")
    nodes = stored(rows.groupBy(F.col("fingerprint").alias("node")).agg(F.min("id").alias("id")), f"{folder}/nodes")
    linked = connected_components(similar_fingerprints(nodes.select("node")))
    members = nodes.join(linked, "node", "left").select("node", "id", F.coalesce("component", "node").alias("component"))
    least = members.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = stored(members.join(least, "component").select(F.col("node").alias("fingerprint"), "component_id"), f"{folder}/groups")
    return rows.join(groups, "fingerprint").select("id", "fingerprint", "component_id")
