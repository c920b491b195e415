"""Similarity join of texts on their word n-grams, and the groups of near duplicates it makes.

Two texts are linked when the Jaccard similarity of their sets of word n-grams reaches a threshold.
MinHash signatures cut into bands bring candidates together; every candidate is then verified on
the full n-gram sets. Equal texts are joined once and counted as often as they occur.

Verification never lists the pairs of a group. Texts that share a band with each other, directly
or through others, form a cluster; its n-gram sets are cut into blocks, and each pair of blocks is
one unit of work that returns a row for each text: how many links it has there, and one smaller text
that it is connected to. A cluster of any size thus spreads over many tasks.

Pages with the same boilerplate also chain into clusters, though few of them are similar. Clusters
larger than a block are therefore cut first, by a rule that parts no similar texts: of two such texts, the
rarest fifth of the one's n-grams (at a threshold of 0.8) has one in common with that of the other.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.llm.components import connected_components, stored
from shopmetrics.llm.grouping import keep_one_each
from shopmetrics.llm.text_arrays import Runs, mixed, ngrams, pieces
from shopmetrics.session import new_work_dir

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.9999
#: More bands allow more rows in each, which keeps texts apart that are only loosely similar.
MAX_BANDS = 32
BLOCK_TEXTS = 256
BLOCK_NGRAMS = 500_000
DENSE_CELLS = 4_000_000


def text_node(text: Column) -> Column:
    """Digest by which equal texts are one; a null text is an empty one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def bands_for(threshold: float, recall: float, rows: int) -> int:
    """Bands needed for a pair at the threshold to share at least one with the given probability."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)))


def banding(threshold: float, recall: float, most: int = MAX_BANDS) -> tuple[int, int]:
    """Bands and rows per band: as many rows as reach the recall at the threshold with no more than ``most`` bands."""
    rows = 1
    while bands_for(threshold, recall, rows + 1) <= most:
        rows += 1
    return bands_for(threshold, recall, rows), rows


def band_hashes(data: np.ndarray, offsets: np.ndarray, n: int, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of n-grams and the band hashes of every text; texts without words have hashes of 0."""
    words = Runs(data, offsets)
    at, keys = ngrams(words.hashes(), words, n, short=True)
    first = np.searchsorted(at, words.first)
    full = np.flatnonzero(np.diff(first))
    out = np.zeros((len(offsets) - 1, bands), dtype=np.uint64)
    factors = np.random.default_rng(97).integers(1, 2**63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if len(full):
        starts = first[full]
        for band in range(bands):
            value = np.full(len(full), band + 1, dtype=np.uint64)
            for factor in factors[band]:
                value = mixed(value + np.minimum.reduceat(keys * factor, starts))
            out[full, band] = value
    return np.diff(first), out


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``n_ngrams`` and ``bands`` for the rows ``(id, node, text)``, without the text."""
    schema = T.StructType([docs.schema["id"], docs.schema["node"], T.StructField("n_ngrams", T.LongType()),
                           T.StructField("bands", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column("text")):
                counts, hashes = band_hashes(data, offsets, n, bands, rows)
                flat = pa.array(hashes.view(np.int64).ravel())
                lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, bands, dtype=np.int32), flat)
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("node"), pa.array(counts, type=pa.int64()), lists],
                    names=schema.names)

    return docs.select("id", "node", "text").mapInArrow(sign, schema)


def ngram_sets(docs: DataFrame, n: int) -> DataFrame:
    """Replace ``text`` by ``ngrams``: the sorted distinct 64-bit n-gram hashes, as bytes."""
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = T.StructType([*kept, T.StructField("ngrams", T.BinaryType())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column("text")):
                words = Runs(data, offsets)
                at, keys = ngrams(words.hashes(), words, n, short=True)
                cuts = np.searchsorted(at, words.first)
                sets = [np.unique(keys[i:j]).tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in kept] + [pa.array(sets, type=pa.binary())], names=schema.names)

    return docs.mapInArrow(gather, schema)


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix telling which of the sets reach the threshold with each other."""
    k = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    owners = np.repeat(np.arange(k), sizes.astype(np.int64))
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owners, column = owners[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    common = np.zeros((k, k))
    width = max(1, DENSE_CELLS // k)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, [start, start + width])
        dense = np.zeros((k, width), dtype=np.float32)
        dense[owners[i:j], column[i:j] - start] = 1
        common += dense @ dense.T
    union = sizes[:, None] + sizes[None, :] - common
    return common / np.maximum(union, 1) >= threshold


def verify(unit: pa.Table, threshold: float) -> pa.Table:
    """Links of the texts of one unit: two blocks of a cluster, or one block with itself."""
    nodes = unit.column("node").to_pylist()
    first_of = {node: i for i, node in reversed(list(enumerate(nodes)))}
    rows = sorted(first_of.values())
    nodes = [nodes[i] for i in rows]
    unit = unit.take(rows)
    block = unit.column("block").to_numpy()
    copies = unit.column("copies").to_numpy()
    linked = similar([np.frombuffer(s, dtype=np.uint64) for s in unit.column("ngrams").to_pylist()], threshold)
    np.fill_diagonal(linked, False)
    root = np.arange(len(nodes))
    while True:  # every text takes the smallest label among those it is linked to
        least = np.where(linked, root[None, :], len(nodes)).min(axis=1)
        moved = np.minimum(root, least)
        if (moved == root).all():
            break
        root = moved
    if unit.column("low")[0] != unit.column("high")[0]:  # links within a block are counted where it meets itself
        linked &= block[:, None] != block[None, :]
    links = linked @ copies
    keep = np.flatnonzero((links > 0) | (root != np.arange(len(nodes))))
    return pa.table({"node": pa.array([nodes[i] for i in keep], type=pa.binary()),
                     "other": pa.array([nodes[root[i]] for i in keep], type=pa.binary()),
                     "links": pa.array(links[keep], type=pa.int64())})


def rarest(unit: pa.Table, threshold: float) -> pa.Table:
    """The rarest n-grams of each text of one block; similar texts of a cluster have at least one of theirs in common.

    How rare an n-gram is tells the cluster's first block, which comes with every other. Any order that
    is the same for all texts keeps similar ones together; this one leaves common passages out.
    """
    block = unit.column("block").to_numpy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in unit.column("ngrams").to_pylist()]
    sample = [s for s, b in zip(sets, block) if b == 0]
    known, times = np.unique(np.concatenate([np.zeros(1, dtype=np.uint64), *sample]), return_counts=True)
    cluster = np.array(unit.column("component")[0].as_py()).astype(np.int64).view(np.uint64)
    own = np.flatnonzero(block == unit.column("meets")[0].as_py())
    chosen = [np.zeros(0, dtype=np.uint64)]
    for i in own:
        at = np.minimum(np.searchsorted(known, sets[i]), len(known) - 1)
        seen = np.where(known[at] == sets[i], times[at], 0)
        # The small number keeps a product that is whole from being rounded up.
        needed = math.ceil(threshold * len(seen) - 1e-6)
        chosen.append(mixed(sets[i][np.lexsort((sets[i], seen))[:len(seen) - needed + 1]] ^ cluster))
    keys = np.repeat(unit.column("key").to_numpy()[own], [len(c) for c in chosen[1:]])
    return pa.table({"key": pa.array(keys, type=pa.int64()), "ngram": np.concatenate(chosen).view(np.int64)})


def linked_by(rows: DataFrame, value: str) -> DataFrame:
    """``(key, component)`` of the keys in ``rows`` that have a value in common with others, directly or through others."""
    least = rows.groupBy(value).agg(F.min("key").alias("b"), F.max("key").alias("most")).where("b <> most")
    return connected_components(rows.join(least, value).select(F.col("key").alias("a"), "b")).withColumnRenamed("node", "key")


def with_sets(texts: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """The members of clusters with the n-gram sets of their texts."""
    return ngram_sets(members.join(texts, "node"), n)


def blocks_of_clusters(texts: DataFrame, nodes: DataFrame, clusters: DataFrame, n: int, threshold: float, folder: str) -> DataFrame:
    """The ``nodes`` of all clusters, each with its ``component``, the number of its ``blocks`` and its own ``block``.

    Clusters of more texts than a block has are cut into what their rarest n-grams link, again and again until the
    largest part has more than half of the texts, as a group of near copies does.
    """
    clusters = clusters.withColumn("cut_from", F.lit(None).cast("long"))
    ready = []
    while True:
        linked = nodes.join(clusters, "key")
        n_texts = F.count("*")
        sizes = stored(linked.groupBy("component").agg(
            n_texts.alias("texts"),
            F.greatest(F.ceil(n_texts / BLOCK_TEXTS), F.ceil(F.sum("n_ngrams") / BLOCK_NGRAMS)).cast("int").alias("blocks"),
            ((n_texts > BLOCK_TEXTS) & (n_texts * 2 <= F.coalesce(F.max("cut_from"), n_texts * 2))).alias("loose")),
            f"{folder}/sizes-{len(ready)}")
        members = linked.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        ready.append(members.where("NOT loose").select("node", "component", "copies", "blocks", "block"))
        if sizes.where("loose").isEmpty():
            return functools.reduce(DataFrame.union, ready)
        loose = members.where("loose")
        meets = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
        units = with_sets(texts, loose.select("key", "node", "component", "blocks", "block"), n).select(
            "key", "component", "block", "ngrams", F.explode(meets).alias("meets"))
        rare = stored(units.groupBy("component", "meets").applyInArrow(
            lambda unit: rarest(unit, threshold), "key long, ngram long"), f"{folder}/rare-{len(ready)}")
        clusters = linked_by(rare, "ngram").join(loose.select("key", F.col("texts").alias("cut_from")).distinct(), "key")


def similarity_join(docs: DataFrame, id_col: str = "doc_id", text: str = "text", n: int = NGRAM,
                    threshold: float = THRESHOLD, recall: float = RECALL, max_bands: int = MAX_BANDS) -> DataFrame:
    """Links and near-duplicate group of every row, as ``(id, node, class_node, class_id, copy_id, n_copies, n_links)``.

    ``n_links`` counts the other rows whose text is similar, equal ones included. ``class_id`` is
    the smallest id among all rows reached over links, ``copy_id`` the smallest among equal texts,
    ``n_copies`` their number; ``node`` is the digest of the text and ``class_node`` that of one text
    of the group, null for a row that stands alone. A text of fewer than n words has
    all its words as its only n-gram. A text without words is similar to nothing: its row stands alone. Rows with a
    null id take part like others; ids that repeat are rows of their own. A pair at the threshold is
    found with probability ``recall``, a more similar one with a higher probability.
    """
    folder = new_work_dir(docs.sparkSession, "ngram-join")
    source = docs.select(F.col(id_col).alias("id"), text_node(F.col(text)).alias("node"), F.col(text).alias("text"))
    signed = stored(signatures(source, n, *banding(threshold, recall, max_bands)), f"{folder}/signatures")

    # One node for each distinct text. Clusters only say what to verify, so short keys do for them: texts whose keys
    # are equal by chance are in one cluster.
    key = F.xxhash64("node").alias("key")
    nodes = signed.where("n_ngrams > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n_ngrams").alias("n_ngrams"))
    nodes = stored(nodes.select("*", key), f"{folder}/nodes")
    clusters = linked_by(signed.where("n_ngrams > 0").select(key, F.explode("bands").alias("band")), "band")

    # All documents are shuffled here at most; what follows reads the texts of clusters only.
    wanted = nodes.join(clusters, "key").select(F.col("node").alias("of_node"), F.col("id").alias("of_id"))
    texts = stored(source.join(wanted, F.expr("node = of_node AND id <=> of_id")).select("node", "text"), f"{folder}/texts")
    members = blocks_of_clusters(texts, nodes, clusters, n, threshold, folder)
    units = with_sets(texts, members, n).withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "meets").alias("low"), F.greatest("block", "meets").alias("high"),
        "block", "node", "copies", "ngrams")
    links = stored(units.groupBy("component", "low", "high").applyInArrow(
        lambda unit: verify(unit, threshold), "node binary, other binary, links long"), f"{folder}/links")

    groups = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    least_id = groups.join(nodes, "node").groupBy("component").agg(F.min("id").alias("class_id"))
    known = (nodes.select("node", F.col("id").alias("copy_id"), F.col("copies").alias("n_copies"))
             .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups.join(least_id, "component").select("node", F.col("component").alias("class_node"), "class_id"), "node", "left")
             .withColumn("class_node", F.coalesce("class_node", "node"))
             .where("n_copies > 1 OR links > 0"))
    known = stored(known, f"{folder}/groups")
    return signed.select("id", "node", "n_ngrams").join(known, "node", "left").select(
        "id", "node", "class_node",
        F.when(F.col("n_copies").isNull(), F.col("id")).otherwise(F.coalesce("class_id", "copy_id")).alias("class_id"),
        F.when(F.col("n_copies").isNull(), F.col("id")).otherwise(F.col("copy_id")).alias("copy_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        (F.coalesce("n_copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of each near-duplicate group, with the columns of ``docs``: the one with the smallest id."""
    joined = similarity_join(docs, id_col, text, **options)
    rows = joined.select("id", F.col("node").alias("content"), F.col("class_node").alias("group"),
                         F.lit(False).alias("seen"))
    return keep_one_each(docs, text_node(F.col(text)), rows, id_col)
