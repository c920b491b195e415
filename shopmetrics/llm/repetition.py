"""Quality rules: how much of a text repeats itself.

Rolling hashes of several n-gram lengths find every run of words that stands in a text more than
once; the rules look at the share of the text's characters inside such runs, and inside repeated
lines. Texts that are short, full of symbols or made of repeated words are rejected too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.llm.grouping import numbered_columns
from shopmetrics.llm.text_arrays import LINE_FEED, Runs, mixed, ngrams, per_text, pieces

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 5
FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars")


@dataclass(frozen=True)
class RepetitionRules:
    """Limits beyond which a text is rejected.

    ``ngram_shares`` has, for each n-gram length, the highest allowed share of characters inside
    n-grams that occur more than once. ``line_share`` is the same for repeated lines, first
    occurrences not counted. ``symbol_share`` is the highest number of symbols for each word.
    """

    min_words: int = 10
    repeat_percent: int = 20
    ngram_shares: tuple[tuple[int, float], ...] = ((5, 0.30), (7, 0.28), (10, 0.25))
    line_share: float = 0.30
    symbol_share: float = 0.10

    def columns(self) -> list[str]:
        return [f"dup_{n}gram_chars" for n, _ in self.ngram_shares]


def repeated(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys stand in the same text more than once, and which stand there earlier."""
    own = mixed(keys + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = same
    any_twice = again.copy()
    any_twice[order[:-1]] |= same
    return any_twice, again


def covered(at: np.ndarray, n: int, total: int) -> np.ndarray:
    """Words inside the n-grams that start at the given words."""
    edges = np.bincount(at, minlength=total + n + 1) - np.bincount(at + n, minlength=total + n + 1)
    return np.cumsum(edges)[:total] > 0


def measure(data: np.ndarray, offsets: np.ndarray, lengths: Iterable[int]) -> dict[str, np.ndarray]:
    """The facts of every text of a piece."""
    words = Runs(data, offsets)
    hashes = words.hashes()
    total = len(hashes)
    letters = np.concatenate([[0], np.cumsum(words.inside & ((data & 0xC0) != 0x80))])
    chars = letters[words.ends] - letters[words.starts]

    lines = Runs(data, offsets, separator=LINE_FEED)
    line_letters = letters[lines.ends] - letters[lines.starts]
    _, earlier = repeated(lines.hashes(), lines.text)
    earlier &= line_letters > 0
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    facts = {
        "n_words": words.counts,
        "word_chars": per_text(chars, words.first),
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": per_text(earlier, lines.first),
        "dup_line_chars": per_text(line_letters * earlier, lines.first),
    }
    for n in sorted({WINDOW, *lengths}):
        at, keys = ngrams(hashes, words, n)
        twice, _ = repeated(keys, words.text[at])
        inside = covered(at[twice], n, total)
        if n == WINDOW:
            facts["n_repeat_words"] = per_text(inside, words.first)
        facts[f"dup_{n}gram_chars"] = per_text(chars * inside, words.first)
    return facts


def judge_quality(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text") -> DataFrame:
    """Add the facts of each text, ``base_failed`` and ``kept`` to every row.

    Rows keep their number and their columns; a column of the same name as a result is replaced.
    ``base_failed``: fewer than ``min_words`` words, or more than ``repeat_percent`` percent of the
    words inside five-word windows found twice or more. ``kept``: neither that nor any limit of
    ``rules`` is exceeded. A null or empty text has no words and is not kept.
    """
    names = [*FACTS, *(c for c in rules.columns())]
    added = names + ["base_failed", "kept"]
    docs = docs.drop(*(c for c in docs.columns if c.lower() in added and c != text))
    lengths = [n for n, _ in rules.ngram_shares]

    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(text_at)):
                found = measure(data, offsets, lengths)
                columns = batch.slice(first, last - first).columns
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(found[c], type=pa.int64()) for c in names],
                    names=[*batch.schema.names, *names])

    text_at = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(c, T.LongType()) for c in names)])
    measured = docs.mapInArrow(facts, schema)
    base = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.repeat_percent * F.col("n_words"))
    good = ~base & (F.col("n_symbols") <= rules.symbol_share * F.col("n_words")) & (
        F.col("dup_line_chars") <= rules.line_share * F.col("word_chars"))
    for column, (_, share) in zip(rules.columns(), rules.ngram_shares):
        good &= F.col(column) <= share * F.col("word_chars")
    return measured.withColumns({"base_failed": base, "kept": good})


def keep_good(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text") -> DataFrame:
    """The rows that pass the rules, with the columns of ``docs``."""
    plain, (text,) = numbered_columns(docs, text)
    return judge_quality(plain, rules, text).where("kept").select(*plain.columns).toDF(*docs.columns)
