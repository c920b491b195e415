"""Conforming JSON lines to a flat record schema whose fields are all required."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from shopmetrics.functions.binding import with_bound
from shopmetrics.functions.json import REPEATED_KEYS_CONF, field, json_type, parse_object

# Avro primitive -> (JSON types it accepts, Spark type it becomes).
AVRO_TO_JSON = {
    "string": (("STRING",), "string"),
    "long": (("BIGINT",), "bigint"),
    "int": (("BIGINT",), "int"),
    "boolean": (("BOOLEAN",), "boolean"),
}


def filter_json_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Keep lines whose first character is '{' (headers, comments, brackets, indented lines go)."""
    return lines.filter(F.col(column).startswith("{"))


def conform_any(lines: DataFrame, versions: list[tuple[int, list[tuple[str, str]]]], column: str = "line") -> tuple[DataFrame, DataFrame]:
    """(records, rejected lines) for lines written under any of several versions of a record schema.

    ``versions`` has each version's number and fields, the newest first; a field has the same place in all of them.
    A line is read under the first version that it conforms to (see :func:`conform`) and gets the newest
    version's field names and ``read_version``.
    """
    newest = [name for name, _ in versions[0][1]]
    readings = []
    for version, fields in versions:
        if [kind for _, kind in fields] != [kind for _, kind in versions[0][1]]:
            raise ValueError(f"version {version} has other fields than version {versions[0][0]}")
        ok, values = checked_fields(F.col("_payload"), fields)
        record = F.struct(*(v.alias(name) for v, name in zip(values, newest)), F.lit(version).alias("read_version"))
        readings.append(F.when(ok, record))
    parsed = parsed_lines(lines, column).select(F.col(column), F.coalesce(*readings).alias("_record"))
    return parsed.where("_record IS NOT NULL").select("_record.*"), parsed.where("_record IS NULL").select(column)


def parsed_lines(lines: DataFrame, column: str) -> DataFrame:
    """Lines starting with '{' with ``_payload``, parsed once."""
    lines.sparkSession.conf.set(REPEATED_KEYS_CONF, "true")
    return with_bound(filter_json_lines(lines, column), [column], _payload=parse_object(column))


def checked_fields(payload: Column, fields: list[tuple[str, str]]) -> tuple[Column, list[Column]]:
    """Whether an object has all fields in the JSON type that their Avro type takes, and their values."""
    checks: list[Column] = []
    values: list[Column] = []
    for name, avro_type in fields:
        if avro_type not in AVRO_TO_JSON:
            raise ValueError(f"unsupported field type {avro_type!r} for {name!r}")
        kinds, spark_type = AVRO_TO_JSON[avro_type]
        fv = field(payload, name)
        value = F.try_variant_get(fv, "$", spark_type)
        checks.append(F.coalesce(json_type(fv).isin(*kinds) & value.isNotNull(), F.lit(False)))
        values.append(value.alias(name))
    return reduce(lambda a, b: a & b, checks), values


def conform(lines: DataFrame, fields: list[tuple[str, str]], column: str = "line") -> tuple[DataFrame, DataFrame]:
    """(records, rejected lines) for lines starting with '{' against required fields.

    A line must be one JSON object; each field must be present, non-null and
    of the JSON type its Avro type takes (a quoted number is not an integer)
    and fit that type. Extra fields are ignored.
    """
    ok, values = checked_fields(F.col("_payload"), fields)
    parsed = parsed_lines(lines, column)
    tagged = parsed.select(F.col(column), ok.alias("_ok"), *values)
    records = tagged.filter(F.col("_ok")).select(*[name for name, _ in fields])
    rejected = tagged.filter(~F.col("_ok")).select(column)
    return records, rejected
