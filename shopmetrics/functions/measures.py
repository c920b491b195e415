"""Money and ratio expressions."""

from pyspark.sql import Column, functions as F

INT_TEXT_RE = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_from_text(text) -> Column:
    """An optional sign and digits as a 32-bit integer; null otherwise."""
    t = _col(text)
    return F.when(t.rlike(INT_TEXT_RE), t.try_cast("int"))


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, null for a zero or null denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def ratio_or_zero(numerator, denominator) -> Column:
    """As :func:`ratio`, but 0 where the ratio is undefined."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))

