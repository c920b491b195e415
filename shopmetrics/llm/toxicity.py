"""Toxicity of texts, learnt from document labels and located in sentences.

A document is toxic if any of its sentences is. Each sentence gets a probability from its terms, and
the document's is their noisy-or: one less the chance that every sentence is clean. Only that value
meets a label in training, so the sentence scores are learnt without sentence labels.

Even a clean sentence keeps a small chance, and tens of thousands of those would make any long text toxic.
A text's score therefore bounds what its doubtful sentences add up to; clear ones count in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.llm.text_arrays import BYTE_CODES, Runs, pieces

#: Labelled documents of each label that train the model, at most (about; chosen by hash of the id).
SAMPLE_DOCS = 3_000
WEIGHT_BITS = 18
#: A term is known by all its bytes and by its first bytes, which word forms share.
STEMS = (None, 4, 5, 6)
#: Features take part if at least so many toxic documents have them, and so many standard deviations
#: more than their share of all documents.
MIN_DOCS = 5
MIN_DEVIATIONS = 4.0
#: With fewer, each plain sentence keeps a chance that adds up to toxic in long clean texts.
ROUNDS = 500
DECAY = 1e-5
#: Sentences less likely than this to be toxic count, all together, as no more than one of this chance.
DOUBTFUL = 0.1

TERM_BREAK = np.ones(256, dtype=bool)
TERM_BREAK[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[0x41:0x5B] = BYTE_CODES[0x61:0x7B]
SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[list(b".!?\n")] = True


class Sentences(NamedTuple):
    """Terms of a piece of texts, grouped into sentences that are grouped into texts."""

    terms: np.ndarray  # a row of feature numbers for each term
    first_term: np.ndarray  # for each sentence, and the number of terms at the end
    text: np.ndarray  # for each sentence
    start: np.ndarray  # byte at which a sentence's first term starts
    end: np.ndarray  # byte after its last term


def sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    runs = Runs(data, offsets, separator=TERM_BREAK, codes=LOWER_CODES)
    terms = np.stack([(runs.hashes(length) * np.uint64(2 * i + 1) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32)
                      for i, length in enumerate(STEMS)], axis=1)
    ended = np.cumsum(SENTENCE_END[data])[runs.starts] if len(runs.starts) else np.zeros(0, dtype=np.int64)
    new = np.ones(len(ended), dtype=bool)
    new[1:] = (ended[1:] != ended[:-1]) | (runs.text[1:] != runs.text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(ended)) - 1
    return Sentences(terms, np.append(first, len(ended)), runs.text[first], runs.starts[first],
                     runs.ends[last] if len(first) else first)


def sentence_logits(found: Sentences, weights: np.ndarray) -> np.ndarray:
    """``weights`` has the bias at its end."""
    if not len(found.text):
        return np.zeros(0)
    of_terms = weights[found.terms].sum(axis=1, dtype=np.float64)
    return np.add.reduceat(of_terms, found.first_term[:-1]) + weights[-1]


def chance(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def noisy_or(logits: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Minus the logarithm of the chance that all sentences of each text are clean."""
    return np.bincount(text, weights=np.logaddexp(0, logits), minlength=n_texts)


def text_scores(logits: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Chance that each text is toxic: noisy-or of its sentences, with a bound on the sum of doubtful ones."""
    doubtful = chance(logits) < DOUBTFUL
    clear = noisy_or(logits[~doubtful], text[~doubtful], n_texts)
    doubts = noisy_or(logits[doubtful], text[doubtful], n_texts)
    return -np.expm1(-clear + DOUBTFUL * np.expm1(-doubts / DOUBTFUL))


def train(texts: pa.Array, toxic: np.ndarray, counts_as: np.ndarray | None = None) -> np.ndarray:
    """Weights of the features and the bias, fitted to labels of whole texts.

    Each text stands for ``counts_as`` texts of its label, one if not given.
    """
    weights = np.zeros((1 << WEIGHT_BITS) + 1, dtype=np.float32)
    if not toxic.any() or toxic.all():
        weights[-1] = 20.0 if len(toxic) and toxic.all() else -20.0
        return weights
    share = np.ones(len(toxic)) if counts_as is None else counts_as
    share = share / share.sum()
    n_docs = np.zeros((2, 1 << WEIGHT_BITS))
    for first, last, data, offsets in pieces(texts):
        found = sentences(data, offsets)
        owner = np.repeat(found.text + first, np.diff(found.first_term)).astype(np.int64)
        for column in found.terms.T:
            seen = np.unique(owner << WEIGHT_BITS | column)
            for label in (0, 1):
                own = seen[toxic[seen >> WEIGHT_BITS] == label]
                n_docs[label] += np.bincount(own & ((1 << WEIGHT_BITS) - 1), minlength=1 << WEIGHT_BITS)
    expected = n_docs.sum(axis=0) * toxic.mean()
    telling = (n_docs[1] >= MIN_DOCS) & (n_docs[1] - expected >= MIN_DEVIATIONS * np.sqrt(expected))
    # One entry for each sentence and telling feature in it; sentences without any are only counted.
    sentence, feature, text, plain, before = [], [], [], np.zeros(len(toxic)), 0
    for first, last, data, offsets in pieces(texts):
        found = sentences(data, offsets)
        owner = np.repeat(np.arange(len(found.text)), np.diff(found.first_term))
        at, column = np.nonzero(telling[found.terms])
        own, number = np.unique(owner[at], return_inverse=True)
        sentence.append((number + before).astype(np.int32))
        feature.append(found.terms[at, column])
        text.append(found.text[own] + first)
        plain[first:last] = np.bincount(np.delete(found.text, own), minlength=last - first)
        before += len(own)
    sentence, feature, text = np.concatenate(sentence), np.concatenate(feature), np.concatenate(text)

    weights[-1] = -5.0
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    gradient = np.zeros_like(weights)
    for step in range(1, ROUNDS + 1):
        logits = np.bincount(sentence, weights=weights[feature], minlength=before) + weights[-1]
        clean = noisy_or(logits, text, len(toxic)) + plain * np.logaddexp(0, weights[-1])
        pull = np.where(toxic, -1 / np.expm1(np.clip(clean, 1e-6, 500)), 1.0) * share
        of_sentence = pull[text] * chance(logits)
        gradient[:-1] = np.bincount(feature, weights=of_sentence[sentence], minlength=1 << WEIGHT_BITS)
        gradient[:-1] += DECAY * weights[:-1]
        gradient[-1] = of_sentence.sum() + (pull * plain).sum() * chance(weights[-1])
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return weights


def sample_labelled(docs: DataFrame, labels: DataFrame, id_col: str, text: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts and labels of at most about ``SAMPLE_DOCS`` documents of each label, and how many each stands for."""
    labels = labels.select(F.col("id"), (F.col("toxic") == 1).alias("toxic")).where("id IS NOT NULL AND toxic IS NOT NULL")
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    each = {label: max(sizes.get(label, 0) / SAMPLE_DOCS, 1.0) for label in (True, False)}
    share = F.when(F.col("toxic"), 1 / each[True]).otherwise(1 / each[False])
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id").select("text", "toxic").toArrow())
    toxic = rows.column("toxic").to_numpy()
    return rows.column("text").cast(pa.large_string()).combine_chunks(), toxic, np.where(toxic, each[True], each[False])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``worst_sentence`` and ``worst_score`` to every row.

    ``labels`` has the rows ``(id, toxic)`` to learn from; only texts and these labels are used.
    ``worst_sentence`` is the text from the first to the last term of the sentence with the highest
    score. A text without terms scores 0 and has no sentence. Without labels of both kinds the
    score is the same for every text with a term. The columns replace others of their names.
    """
    results = ("score", "worst_sentence", "worst_score")
    docs = docs.drop(*(c for c in docs.columns if c.lower() in results and c not in (id_col, text)))
    weights = train(*sample_labelled(docs, labels, id_col, text))
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()),
                           T.StructField("worst_sentence", T.StringType()), T.StructField("worst_score", T.DoubleType())])
    text_at = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(text_at)):
                n = last - first
                found = sentences(data, offsets)
                logits = sentence_logits(found, weights)
                scores = text_scores(logits, found.text, n)
                likely = chance(logits)
                order = np.lexsort((-logits, found.text))
                texts, at = np.unique(found.text[order], return_index=True)
                worst: list[str | None] = [None] * n
                worst_score: list[float | None] = [None] * n
                for i, j in zip(texts.tolist(), order[at].tolist()):
                    worst[i] = data[found.start[j]:found.end[j]].tobytes().decode("utf-8", "replace")
                    worst_score[i] = float(likely[j])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, n).columns, pa.array(scores), pa.array(worst, type=pa.string()),
                     pa.array(worst_score, type=pa.float64())], names=schema.names)

    return docs.mapInArrow(score, schema)
