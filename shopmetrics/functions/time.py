"""Time conversions.

All of them are independent of the session time zone: they work on epoch
seconds or on dates derived from epoch days.
"""

from pyspark.sql import Column, functions as F

HOUR_S = 3600
DAY_S = 86400

# A decimal number as written in logs: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Epoch milliseconds of the years 1 to 9999, which timestamps cover.
TIMESTAMP_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.unix_seconds(_col(ts))


def millis_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds; null beyond the years 1 to 9999."""
    return F.when(_col(ms).between(*TIMESTAMP_MILLIS), F.timestamp_millis(_col(ms)))


def floor_to(seconds, step: int) -> Column:
    """Floor epoch seconds to a multiple of ``step``."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(step))


def hour_start_seconds(ts) -> Column:
    """Start of the UTC hour of a timestamp, in epoch seconds."""
    return floor_to(epoch_seconds(ts), HOUR_S)


def hour_start(ts) -> Column:
    """Start of the UTC hour of a timestamp, as a timestamp."""
    return F.timestamp_seconds(hour_start_seconds(ts))


def hour_end(hour_start_ts) -> Column:
    """One hour after a bucket start."""
    return _col(hour_start_ts) + F.expr("INTERVAL 1 HOUR")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / DAY_S).cast("int"))


def year_month(ts) -> Column:
    """The ``yyyymm`` partition key of a timestamp, in UTC."""
    d = utc_date(ts)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def seconds_text_to_millis(text) -> Column:
    """Fractional epoch-second text to whole milliseconds.

    The text is read as a double, multiplied by 1000 in double precision and
    truncated toward zero, so ``1.005`` gives 1004. Text that is not a
    decimal number, not finite, or out of the 64-bit range gives null.
    """
    t = _col(text)
    ms = (t.try_cast("double") * F.lit(1000.0)).try_cast("bigint")
    return F.when(t.rlike(DECIMAL_NUMBER_RE), ms)
