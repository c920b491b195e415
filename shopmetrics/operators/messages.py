"""Decoding and cleaning of click messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopmetrics.functions.binding import with_bound
from shopmetrics.functions.json import (REPEATED_KEYS_CONF, as_int_or_int_text, decode_click_event, field, parse_object,
                                        value_text)
from shopmetrics.functions.time import millis_to_timestamp
from shopmetrics.schemas import CLICK_EVENT_FIELDS

CLEAN_EVENT_COLUMNS = ["event_time", "eventType", "item_price", "partyId", "sessionId"]


def parse_messages(messages: DataFrame, keep=("msg_offset",)) -> DataFrame:
    """``keep`` columns and ``payload``, the message parsed once (null unless a JSON object)."""
    messages.sparkSession.conf.set(REPEATED_KEYS_CONF, "true")
    return with_bound(messages, list(keep), payload=parse_object("value"))


def decode_messages(messages: DataFrame, keep=("msg_offset",)) -> DataFrame:
    """The 16 typed event fields of each message; non-object payloads give nulls."""
    parsed = parse_messages(messages, {*keep, "value"})
    return parsed.select(*keep, decode_click_event(F.col("payload"), F.col("value")).alias("e")).select(
        *keep, *[F.col(f"e.{n}").alias(n) for n, _ in CLICK_EVENT_FIELDS])


def with_event_time(decoded: DataFrame, ts_unit: str = "ms") -> DataFrame:
    """``event_time`` from the message time: epoch milliseconds, or seconds with ``ts_unit='s'``."""
    if ts_unit == "ms":
        return decoded.withColumn("event_time", millis_to_timestamp("timestamp"))
    if ts_unit == "s":
        return decoded.withColumn("event_time", F.timestamp_seconds("timestamp"))
    raise ValueError("ts_unit must be 'ms' or 's'")


def is_clean_message():
    """Both quality flags decoded as false; a missing or undecodable flag drops the message."""
    return F.coalesce(~F.col("detectedDuplicate") & ~F.col("detectedCorruption"), F.lit(False))


def clean_events(messages: DataFrame, ts_unit: str = "ms") -> DataFrame:
    """Decode, keep unflagged events, and project time, type, price, visitor and session."""
    decoded = decode_messages(messages, keep=())
    return with_event_time(decoded, ts_unit).filter(is_clean_message()).select(*CLEAN_EVENT_COLUMNS)


def price_casts(messages: DataFrame) -> DataFrame:
    """Messages holding a non-null price: its JSON text and its integer value (or null)."""
    price = field(F.col("payload"), "item_price")
    return (parse_messages(messages, ("msg_offset", "value")).select("msg_offset", "value", price.alias("p"))
            .filter(F.col("p").isNotNull() & ~F.is_variant_null("p"))
            .select("msg_offset", value_text(F.col("p"), F.col("value"), "item_price").alias("price_text"),
                    as_int_or_int_text(F.col("p")).alias("item_price")))
