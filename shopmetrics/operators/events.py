"""Filters and masks over the live event table.

Quality flags are 0/1 integers in the table; a null flag never counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopmetrics.functions.time import epoch_seconds

# The event type of a sale. Compared exactly: 'ItemBuyEvent' or a trailing
# space is not a sale.
BUY_EVENT = "itemBuyEvent"


def is_clean() -> Column:
    """Neither flagged duplicate nor corrupt (null flags are not clean)."""
    return F.coalesce((F.col("detectedDuplicate") == 0) & (F.col("detectedCorruption") == 0), F.lit(False))


def is_purchase() -> Column:
    return F.coalesce(F.col("eventType") == BUY_EVENT, F.lit(False))


def is_live() -> Column:
    return F.coalesce(F.col("isDeleted") == 0, F.lit(False))


def before(cutoff_s: int | None) -> Column:
    """``timestamp`` strictly before a cutoff in epoch seconds.

    The cutoff is turned into a timestamp literal so the comparison reaches
    the Parquet scan as a pushed filter. No cutoff matches nothing.
    """
    if cutoff_s is None:
        return F.lit(False)
    return F.col("timestamp") < F.timestamp_seconds(F.lit(int(cutoff_s)))


def filter_clean_events(events: DataFrame) -> DataFrame:
    return events.filter(is_clean())


def filter_pending_events(events: DataFrame, cutoff_s: int | None) -> DataFrame:
    """Rows not yet retired and strictly before the cutoff; flags are ignored."""
    return events.filter(is_live() & before(cutoff_s))


def filter_purchases(events: DataFrame) -> DataFrame:
    return events.filter(is_purchase())


def pending_clean(events: DataFrame, cutoff_s: int | None) -> DataFrame:
    """What a rollup cycle aggregates: live, clean and before the cutoff."""
    return events.filter(is_live() & is_clean() & before(cutoff_s))


def mask_purchase_columns(events: DataFrame) -> DataFrame:
    """Price, visitor and session kept only on clean purchases, null elsewhere."""
    buy = is_clean() & is_purchase()
    return events.select(
        "timestamp", "partyId", "isDeleted",
        F.when(buy, F.col("item_price")).alias("buy_price"),
        F.when(buy, F.col("partyId")).alias("buy_party"),
        F.when(buy, F.col("sessionId")).alias("buy_session"),
    )


def latest_hour_cutoff_frame(events: DataFrame) -> DataFrame:
    """One row: the newest event time over all rows, floored to the hour (epoch seconds)."""
    newest = F.max(epoch_seconds("timestamp"))
    return events.agg((newest - F.pmod(newest, F.lit(3600))).alias("cutoff"))


def latest_hour_cutoff(events: DataFrame) -> int | None:
    """The rollup cutoff as a number; only this scalar reaches the driver."""
    return latest_hour_cutoff_frame(events).first()["cutoff"]


def retire_events(events: DataFrame, cutoff_s: int | None) -> DataFrame:
    """Every row, with ``isDeleted`` set to 1 where the row is older than the cutoff."""
    old = F.coalesce(before(cutoff_s), F.lit(False))
    cols = [F.when(old, F.lit(1).cast("tinyint")).otherwise(F.col("isDeleted")).alias("isDeleted")
            if c == "isDeleted" else F.col(c) for c in events.columns]
    return events.select(*cols)

