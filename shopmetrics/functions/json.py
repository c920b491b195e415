"""JSON payload decoding and encoding.

Payloads are parsed once into a VARIANT, so that every field can be typed by
the JSON token it actually holds: a boolean ``true`` and the string
``"true"`` are different things to the decoder, as are the integer ``12``
and the string ``"12"``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from shopmetrics.functions.measures import int_from_text
from shopmetrics.schemas import CLICK_EVENT_FIELDS

#: A JSON number and what comes before it since the last one: other characters and whole strings.
NUMBER_TOKEN = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'

#: Of a key that an object repeats, the last value counts.
REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_NUMERIC_PREFIXES = ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(value) -> Column:
    """Text to VARIANT; null when the text is not valid JSON."""
    return F.try_parse_json(_col(value))


def parse_object(value) -> Column:
    """Text to VARIANT when it is one well-formed JSON object, else null.

    The parser stops after the first value, so the text is parsed as the only
    element of an array and as the only field of an object: text that goes on
    after its object cannot pass as both.
    """
    v = _col(value)
    alone = F.try_parse_json(F.concat(F.lit("["), v, F.lit("]"))).isNotNull()
    parsed = F.try_parse_json(F.concat(F.lit('{"v":'), v, F.lit("}")))
    return F.when(v.rlike(r"^[ \t\r\n]*\{") & alone, F.variant_get(parsed, "$.v", "variant"))


def field(variant: Column, name: str) -> Column:
    """A top-level field of a JSON object as a VARIANT (null when absent)."""
    return F.variant_get(variant, f"$.{name}", "variant")


def json_type(variant_field: Column) -> Column:
    """The JSON type of a VARIANT value: BIGINT, STRING, BOOLEAN, DOUBLE, DECIMAL(..), OBJECT<..>, VOID..."""
    return F.schema_of_variant(variant_field)


def _is_numeric(t: Column) -> Column:
    return F.coalesce(
        t.startswith(_NUMERIC_PREFIXES[0]) | t.startswith(_NUMERIC_PREFIXES[1])
        | t.startswith(_NUMERIC_PREFIXES[2]) | t.startswith(_NUMERIC_PREFIXES[3]),
        F.lit(False))


def as_long(fv: Column) -> Column:
    """A JSON integer as a 64-bit integer, else null."""
    return F.when(json_type(fv) == "BIGINT", F.try_variant_get(fv, "$", "bigint"))


def as_int_or_int_text(fv: Column) -> Column:
    """A JSON integer, or a string of sign and digits, within 32 bits; else null."""
    t = json_type(fv)
    return (F.when(t == "BIGINT", F.try_variant_get(fv, "$", "int"))
            .when(t == "STRING", int_from_text(F.variant_get(fv, "$", "string"))))


def as_flag(fv: Column) -> Column:
    """A JSON boolean, or the integers 1/0, as a boolean; else null."""
    t = json_type(fv)
    n = F.try_variant_get(fv, "$", "bigint")
    return (F.when(t == "BOOLEAN", F.variant_get(fv, "$", "boolean"))
            .when((t == "BIGINT") & (n == 1), F.lit(True))
            .when((t == "BIGINT") & (n == 0), F.lit(False)))


def number_text(text: Column, name: str) -> Column:
    """A number field of a JSON object as it is written there, such as 12.50 or 1e3.

    Parsing a number forgets how it was written, so the object is parsed with its numbers in quotes.
    """
    return F.variant_get(F.try_parse_json(F.regexp_replace(text, NUMBER_TOKEN, '$1"$2"')), f"$.{name}", "string")


def as_text(fv: Column, text: Column, name: str) -> Column:
    """A JSON string verbatim, a JSON number as it is written in the object ``text``; else null."""
    t = json_type(fv)
    return (F.when(t == "STRING", F.variant_get(fv, "$", "string"))
            .when(_is_numeric(t), number_text(text, name)))


def value_text(fv: Column, text: Column, name: str) -> Column:
    """Any JSON value as text: strings without quotes, numbers as written, others as JSON."""
    t = json_type(fv)
    plain = (t == "BIGINT") & (F.try_variant_get(fv, "$", "bigint") != 0)
    return (F.when(t == "STRING", F.variant_get(fv, "$", "string"))
            .when(_is_numeric(t) & ~plain, number_text(text, name)).otherwise(F.to_json(fv)))


def decode_click_event(obj: Column, text: Column) -> Column:
    """The 16 typed event fields of a parsed payload (see :func:`parse_object`) and its text as a struct.

    A payload that is not a JSON object gives a struct of nulls.
    """
    out = []
    for name, dtype in CLICK_EVENT_FIELDS:
        fv = field(obj, name)
        kind = dtype.simpleString()
        if kind == "bigint":
            c = as_long(fv)
        elif kind == "int":
            c = as_int_or_int_text(fv)
        elif kind == "boolean":
            c = as_flag(fv)
        else:
            c = as_text(fv, text, name)
        out.append(c.alias(name))
    return F.struct(*out)


def encode_json(*cols: str | Column) -> Column:
    """Columns to one JSON object in the given order; null fields are left out."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))
