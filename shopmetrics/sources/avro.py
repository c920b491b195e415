"""Avro records under a registered schema.

The short format name ``avro`` needs the external Avro package on the
classpath; the file format class ships with Spark itself, so it is used
directly, and the short name is tried first where it is configured.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def latest_schema(schemas: DataFrame, subject: str) -> str:
    """The schema text of the highest registered version of a subject (one small row)."""
    row = schemas.filter(F.col("subject") == subject).orderBy(F.col("version").desc()).select("schema").first()
    if row is None:
        raise ValueError(f"no schema registered for {subject!r}")
    return row["schema"]


def registered_schemas(schemas: DataFrame, subject: str) -> list[tuple[int, str]]:
    """(version, schema text) of every registered version of a subject, the newest first (a few small rows)."""
    rows = schemas.where(F.col("subject") == subject).select("version", "schema").orderBy(F.desc("version")).collect()
    if not rows:
        raise ValueError(f"no schema registered for {subject!r}")
    return [tuple(row) for row in rows]


def record_fields(schema_json: str) -> list[tuple[str, str]]:
    """(name, Avro type) of each field of a record schema."""
    record = json.loads(schema_json)
    if record.get("type") != "record":
        raise ValueError("not an Avro record schema")
    return [(f["name"], f["type"] if isinstance(f["type"], str) else json.dumps(f["type"]))
            for f in record["fields"]]


def write_avro(df: DataFrame, path: str, schema_json: str, partition_by: list[str] = ()) -> None:
    """Write rows as Avro; the columns of ``partition_by`` go into folder names instead of the records."""
    df.write.format(AVRO_FORMAT).option("avroSchema", schema_json).partitionBy(*partition_by).mode("errorifexists").save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)
