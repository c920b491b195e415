"""The best documents for each of many search items, scored together.

Search items share terms. Terms that several items have in common are mined once and make a graph of
partial sums: its first nodes are the terms, every other node adds two nodes, and each item sums a
few nodes. For a block of documents the weight of every term is worked out once, each shared sum
is added up once for all documents of the block, and the items' scores are read off the graph.

The documents are read once for their counts of searched terms. From those come the statistics of the
corpus, then the scores. Every task keeps the best documents of each item only.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.llm.components import stored
from shopmetrics.llm.text_arrays import BYTE_CODES, Runs, pieces
from shopmetrics.session import new_work_dir

TOP = 10
#: Different terms of the items that are searched for together; more items make further blocks.
BLOCK_TERMS = 20_000
#: Partial sums held at once, 8 bytes each.
CELLS = 4_000_000

#: Terms consist of the ASCII digits and letters and all characters beyond ASCII.
BETWEEN_TERMS = np.ones(256, dtype=bool)
BETWEEN_TERMS[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False
#: A-Z hash like a-z.
CASELESS_CODES = BYTE_CODES.copy()
CASELESS_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]


class SumGraph(NamedTuple):
    """Sums over terms that items have in common.

    Node i is term i while i is below the number of terms; ``steps`` holds, level by level, new nodes
    and the two nodes that each adds. ``parts`` and ``first`` list the nodes that each item sums.
    """
    size: int
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    parts: np.ndarray
    first: np.ndarray


def shared_sums(items: list[set[int]], n_terms: int) -> SumGraph:
    """Mine the pairs of nodes that most items sum and make each a node, until no two items share a pair."""
    items = [set(item) for item in items]
    holders = defaultdict(set)
    for number, item in enumerate(items):
        for node in item:
            holders[node].add(number)
    shared = Counter(pair for item in items for pair in combinations(sorted(n for n in item if len(holders[n]) > 1), 2))
    queue = [(-n, pair) for pair, n in shared.items() if n > 1]
    heapq.heapify(queue)
    level = dict.fromkeys(range(n_terms), 0)
    added = defaultdict(list)
    new_node = count(n_terms)
    while queue:
        expected, (a, b) = heapq.heappop(queue)
        both = holders[a] & holders[b]
        if len(both) < 2:
            continue
        if len(both) < -expected:
            heapq.heappush(queue, (-len(both), (a, b)))
            continue
        node = next(new_node)
        level[node] = max(level[a], level[b]) + 1
        added[level[node]].append((node, a, b))
        beside = Counter()
        for number in both:
            items[number] -= {a, b}
            beside.update(items[number])
            items[number].add(node)
        holders[a] -= both
        holders[b] -= both
        holders[node] = both
        for other, n in beside.items():
            if n > 1:
                heapq.heappush(queue, (-n, (other, node)))
    steps = [tuple(np.array(column) for column in zip(*added[k])) for k in sorted(added)]
    return SumGraph(len(level), steps, np.array([n for item in items for n in sorted(item)], dtype=np.int64),
                    np.cumsum([0, *map(len, items)]))


def term_runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    return Runs(data, offsets, BETWEEN_TERMS, CASELESS_CODES)


def searched_terms(texts: list[str | None]) -> tuple[np.ndarray, list[set[int]]]:
    """Sorted hashes of all terms of the items, and the positions of each item's terms among them."""
    found = []
    for _, _, data, offsets in pieces(pa.array(texts, type=pa.large_string())):
        runs = term_runs(data, offsets)
        found += np.split(runs.hashes(), runs.first[1:-1])
    terms = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *found]))
    return terms, [set(np.searchsorted(terms, own).tolist()) for own in found]


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``(id, n_terms, terms, times)``: length of each document, and its searched terms with their counts."""
    schema = T.StructType([docs.schema["id"], T.StructField("n_terms", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("times", T.ArrayType(T.IntegerType()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column("text")):
                runs = term_runs(data, offsets)
                hashes = runs.hashes()
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                hit = terms[at] == hashes
                pairs, times = np.unique(runs.text[hit] * len(terms) + at[hit], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(last - first + 1) * len(terms)), type=pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(v, type=pa.int32())) for v in (pairs % len(terms), times)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, last - first), pa.array(runs.counts, type=pa.int64()), *lists],
                    names=schema.names)

    return docs.mapInArrow(scan, schema)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Best:
    """The best rows of every item among those added so far; equal scores go by ascending id, a null id last."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.least = np.ones(items, dtype=np.int64)
        self.rows = np.zeros((4, 0), dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, no_id: np.ndarray) -> None:
        """``scores`` has a row for each item and a column for each document."""
        item, doc = np.nonzero(scores >= self.least[:, None])
        if not len(item):
            return
        rows = np.hstack([self.rows, [item, -scores[item, doc], no_id[doc], ids[doc]]])
        rows = rows[:, np.lexsort(rows[::-1])]
        first = np.searchsorted(rows[0], np.arange(len(self.least) + 1))
        rank = np.arange(rows.shape[1]) - first[rows[0]]
        last = first[:-1] + self.top - 1
        full = np.flatnonzero(last < first[1:])
        self.least[full] = -rows[1, last[full]]
        self.rows = rows[:, rank < self.top]


def score_documents(counted: DataFrame, graph: SumGraph, weights: np.ndarray, documents: int, length: int, top: int) -> DataFrame:
    """``(item, id, score)`` of the best documents that each task finds for every item."""
    at_once = max(16, CELLS // graph.size)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(graph.first) - 1, top)
        filled = np.flatnonzero(np.diff(graph.first))
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                n = part.column("n_terms").to_numpy()
                lists, times = part.column("terms"), part.column("times").flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(n)), np.diff(lists.offsets.to_numpy()))
                terms = lists.flatten().to_numpy()
                damping = 10 + 90 * n * documents // length
                sums = np.zeros((graph.size, len(n)), dtype=np.int64)
                sums[terms, doc] = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * damping[doc]))
                for node, a, b in graph.steps:
                    sums[node] = sums[a] + sums[b]
                scores = np.zeros((len(graph.first) - 1, len(n)), dtype=np.int64)
                scores[filled] = np.add.reduceat(sums[graph.parts], graph.first[filled], axis=0)
                ids = part.column("id")
                best.add(scores, ids.fill_null(0).to_numpy(), np.asarray(ids.is_null()))
        item, score, no_id, ids = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=no_id.astype(bool)), pa.array(-score)],
                                         names=["item", "id", "score"])

    return counted.mapInArrow(scan, "item long, id long, score long")


def blocks_of(items: Iterable, terms: int) -> Iterator[list]:
    """Cut the items ``(id, text)`` into lists whose texts have about so many terms at most together."""
    block, size = [], 0
    for item in items:
        own = len((item[1] or "").split())
        if block and size + own > terms:
            yield block
            block, size = [], 0
        block.append(item)
        size += own
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The best ``top`` documents of every item with a score above 0, as ``(item_id, rank, doc_id, score)``.

    A term is a run of ASCII letters, digits and characters beyond ASCII, without regard to the case
    of A-Z. A document scores for each different term of the item that it holds: rare terms, frequent
    use and short documents count more. Equal scores are ranked by ascending document id, an integer; a null
    id comes last, and rows that repeat an id are documents of their own, as are items that repeat
    one. Documents and items without terms are never found. The items are searched for in blocks of bounded
    size, each in one pass over all documents.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lexical-search")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    kind = items.schema[item_id].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for number, block in enumerate(blocks_of(items.select(item_id, item_text).toLocalIterator(), block_terms)):
        terms, wanted = searched_terms([row[1] for row in block])
        if not len(terms):
            continue
        counted = stored(count_terms(source, terms), f"{folder}/counts-{number}")
        documents, length = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        if not length:
            continue
        holding = np.zeros(len(terms), dtype=np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([term_weight(documents, int(n)) for n in holding])
        best = score_documents(counted, shared_sums(wanted, len(terms)), weights, documents, length, top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"item long, item_id {kind}")
        found = found.union(stored(ranked.join(names, "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score"),
                                   f"{folder}/found-{number}"))
    return found
