"""URL filter: host and path rules, and a character language model where no rule fits.

The URLs that rules decide teach the model. Two variable-order Markov models, one of allowed and
one of blocked URLs, give each character a probability that is smoothed from short contexts to
long ones; the difference of the log-likelihoods per character, compared with a threshold
calibrated on URLs left out of the counts, decides all other URLs. The counts are exact and lie in
a table with a row for each context, which grows with the URLs that teach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.llm.components import stored
from shopmetrics.llm.grouping import numbered_columns, restored_columns
from shopmetrics.llm.text_arrays import pieces
from shopmetrics.session import new_work_dir

ORDER = 5
LENGTH_BIT = 48
WINDOW_BYTES = 1 << 18
GAIN_UNITS = float(1 << 32)
HELD_OUT = 5
BINS = 400
RANGE = 8.0
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """A rule for a host with its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_rest(url: Column) -> Column:
    """All that follows the host: path, query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*(.*)$", 1)


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...], value: str) -> Column:
    """``value`` (an attribute) of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def windows(names: DataFrame) -> DataFrame:
    """A row ``(id, verdict, n, held_out, window)`` for each byte of ``name``.

    ``window`` holds the byte with up to ORDER bytes before it, exactly: its length above bit 48, its bytes below.
    """
    kept = ["id", "verdict", "n", "held_out"]
    schema = T.StructType([*(names.schema[c] for c in kept), T.StructField("window", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column("name"), WINDOW_BYTES):
                lengths = np.diff(offsets)
                depth = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
                window = (np.minimum(depth, ORDER) + 1) << LENGTH_BIT
                for back in range(ORDER + 1):
                    at = np.flatnonzero(depth >= back)
                    window[at] |= data[at - back].astype(np.int64) << (8 * back)
                rows = pa.array(np.repeat(np.arange(first, last), lengths))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(rows) for c in kept), pa.array(window)], names=schema.names)

    return names.select("name", *kept).mapInArrow(cut, schema)


def with_contexts(rows: DataFrame) -> DataFrame:
    """Repeat each row for every ``context`` of its window, of ``length`` 0 and up, with the byte ``next`` after it."""
    length = F.explode(F.sequence(F.lit(0), (F.shiftright("window", LENGTH_BIT) - 1).cast("int")))
    return rows.withColumn("length", length).withColumns({
        "context": F.expr(f"shiftleft(CAST(length AS BIGINT), {LENGTH_BIT})"
                          " | (shiftright(window, 8) & (shiftleft(1L, 8 * length) - 1))"),
        "next": F.expr("CAST(window & 255 AS INT)")})


def count_contexts(taught: DataFrame) -> DataFrame:
    """How often each context was seen in allowed and blocked URLs, and each byte after it: a row for each context."""
    def total(verdict: str) -> Column:
        return F.sum(F.when(F.col("verdict") == verdict, F.col("n")).otherwise(0))

    seen = taught.groupBy("window").agg(total("allow").alias("allow"), total("block").alias("block"))
    grams = with_contexts(seen).groupBy("length", "context", "next").agg(
        F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    return grams.groupBy("length", "context").agg(
        F.sum("allow").alias("allow"), F.sum("block").alias("block"),
        F.map_from_entries(F.collect_list(F.struct("next", F.struct("allow", "block")))).alias("after"))


def window_gains(asked: DataFrame, contexts: DataFrame) -> DataFrame:
    """``(window, gain)``: log-likelihood of the last byte of each window if blocked, less that if allowed.

    A context seen n times trusts its own counts n times as much as the shorter context. Contexts
    that were never seen change nothing, so they have no row.
    """
    pairs = with_contexts(asked.select("window").distinct())
    # All windows share the few short contexts, which are sent to them.
    short = F.col("length") < 2
    met = pairs.where(short).join(F.broadcast(contexts.where(short)), ["length", "context"]).unionByName(
        pairs.where(~short).join(contexts.where(~short), ["length", "context"]))
    own = F.col("after")[F.col("next")]
    steps = met.groupBy("window").agg(F.sort_array(F.collect_list(F.struct(
        "length", "allow", "block", F.coalesce(own["allow"], F.lit(0)).alias("own_allow"),
        F.coalesce(own["block"], F.lit(0)).alias("own_block")))).alias("steps"))

    def likely(verdict: str) -> Column:
        return F.aggregate("steps", F.lit(1 / 256), lambda p, s: (s["own_" + verdict] + 2 * p) / (s[verdict] + 2))

    return steps.select("window", (F.log(likely("block")) - F.log(likely("allow"))).alias("gain"))


def score_names(names: DataFrame, folder: str) -> DataFrame:
    """Add ``score`` to the rows ``(id, name, verdict, n, held_out)``: the mean gain of the bytes of ``name``.

    Names with a verdict that are not held out teach the model. An empty name scores 0.
    """
    cut = stored(windows(names), f"{folder}/windows")
    contexts = stored(count_contexts(cut.where("verdict IS NOT NULL AND NOT held_out")), f"{folder}/contexts")
    gains = stored(window_gains(cut, contexts), f"{folder}/gains")
    # Whole numbers add up to the same sum in any order.
    total = F.sum(F.round(F.col("gain") * GAIN_UNITS).cast("long")) / GAIN_UNITS
    scores = cut.select("id", "window").join(gains, "window").groupBy("id").agg((total / F.count("*")).alias("score"))
    return names.join(scores, "id", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))


def calibrate(scored: DataFrame) -> float:
    """The score that best separates the rows ``(verdict, n, score)``, both verdicts weighing the same.

    Without rows of both verdicts it is 0, where both models find a URL equally likely.
    """
    bin_ = F.floor((F.greatest(F.lit(-RANGE), F.least(F.lit(RANGE), "score")) + RANGE) * (BINS / (2 * RANGE)))
    rows = scored.groupBy((F.col("verdict") == "block").alias("blocked"), bin_.alias("bin")).agg(F.sum("n").alias("n")).collect()
    share = np.zeros((2, BINS + 1))
    for row in rows:
        share[int(row["blocked"]), row["bin"]] += row["n"]
    if not share.sum(axis=1).all():
        return 0.0
    share /= share.sum(axis=1, keepdims=True)
    below = np.concatenate([np.zeros((2, 1)), np.cumsum(share, axis=1)], axis=1)
    right = below[0] + 1 - below[1]
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float((best[0] + best[-1]) / 2 * (2 * RANGE / BINS) - RANGE)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score`` to every row.

    The longest rule that fits decides; else the model does, which blocks scores above its
    threshold. A null URL, or one without ``://``, has an empty host and path and scores 0.
    The model reads all that follows ``://``, with query string and fragment.
    The columns replace others of their names. All URLs that a rule decides take part in training:
    one in five, by hash of the URL, calibrates the threshold, the others are counted.
    """
    plain, (url,) = numbered_columns(pages, url)
    parts = plain.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    ruled = parts.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules, "name"),
                               "verdict": matching_rule(F.col("host"), F.col("path"), rules, "verdict"),
                               "name": F.concat("host", url_rest(F.col(url)))})
    folder = new_work_dir(pages.sparkSession, "url-model")
    names = stored(ruled.groupBy("name").agg(F.min("verdict").alias("verdict"), F.count("*").alias("n")).select(
        F.monotonically_increasing_id().alias("id"), "name", "verdict", "n",
        (F.pmod(F.xxhash64("name"), F.lit(HELD_OUT)) == 0).alias("held_out")), f"{folder}/names")
    scored = stored(score_names(names, folder).select("name", "verdict", "n", "held_out", "score"), f"{folder}/scores")
    threshold = calibrate(scored.where("verdict IS NOT NULL AND held_out"))
    model = F.when(F.col("score") > threshold, "block").otherwise("allow")
    judged = ruled.join(scored.select("name", "score"), "name").withColumn("verdict", F.coalesce("verdict", model))
    return restored_columns(judged, pages, ("host", "path", "rule", "verdict", "score"))
