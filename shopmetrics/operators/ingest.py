"""Loading click messages into the live event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopmetrics.functions.time import millis_to_timestamp
from shopmetrics.functions.json import decode_click_event
from shopmetrics.operators.messages import parse_messages
from shopmetrics.schemas import CLICK_EVENT_FIELDS
from shopmetrics.schemas import FLAG_FIELDS

INGESTED_COLUMNS = ["msg_offset", "timestamp", "referer", "location", "remoteHost", "partyId", "sessionId",
                    "pageViewId", "eventType", "item_id", "item_price", "item_url", "basket_price",
                    "detectedDuplicate", "detectedCorruption", "firstInSession", "userAgentName", "isDeleted"]


def messages_to_live_rows(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(live rows of JSON-object messages, messages to quarantine).

    Unknown fields are ignored and missing ones are null; flags are stored
    as 1/0; nothing is deduplicated, so a redelivered message loads again.
    """
    parsed = parse_messages(messages, keep=messages.columns)
    rejected = parsed.filter(F.col("payload").isNull()).select(*messages.columns)
    decoded = (parsed.filter(F.col("payload").isNotNull())
               .select("msg_offset", decode_click_event(F.col("payload"), F.col("value")).alias("e"))
               .select("msg_offset", *[F.col(f"e.{n}").alias(n) for n, _ in CLICK_EVENT_FIELDS]))
    rows = decoded.select(
        "msg_offset", millis_to_timestamp("timestamp").alias("timestamp"),
        *[F.col(c).cast("tinyint").alias(c) if c in FLAG_FIELDS else F.col(c)
          for c in INGESTED_COLUMNS[2:-1]],
        F.lit(0).cast("tinyint").alias("isDeleted"))
    return rows.select(*INGESTED_COLUMNS), rejected
