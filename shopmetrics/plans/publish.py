"""Publishing flat visit records (JSON lines) as Avro under the registered schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators.records import conform, conform_any, filter_json_lines
from shopmetrics.session import new_work_dir
from shopmetrics.sources.avro import latest_schema, read_avro, record_fields, registered_schemas, write_avro
from shopmetrics.sources.tables import AVRO_SCHEMAS, FLAT_VISIT_LINES, read_spread, read_table

SUBJECT = "flat-visits-value"


def json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the export that start with '{'."""
    return filter_json_lines(read_table(spark, data_dir, FLAT_VISIT_LINES))


def publish_avro_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform lines to the newest schema version, write Avro, quarantine the rest; read back."""
    schema = latest_schema(read_table(spark, data_dir, AVRO_SCHEMAS), SUBJECT)
    records, rejected = conform(read_spread(spark, data_dir, FLAT_VISIT_LINES), record_fields(schema))
    work = new_work_dir(spark, "avro-visits")
    write_avro(records, f"{work}/records", schema)
    rejected.write.mode("errorifexists").parquet(f"{work}/quarantine")
    return read_avro(spark, f"{work}/records")


def upgrade_visit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite lines of any registered schema version as Avro under the newest; read back with the version each had."""
    schemas = registered_schemas(read_table(spark, data_dir, AVRO_SCHEMAS), SUBJECT)
    records, rejected = conform_any(read_spread(spark, data_dir, FLAT_VISIT_LINES),
                                    [(version, record_fields(schema)) for version, schema in schemas])
    work = new_work_dir(spark, "upgraded-visits")
    write_avro(records, f"{work}/records", schemas[0][1], partition_by=["read_version"])
    rejected.write.mode("errorifexists").parquet(f"{work}/quarantine")
    return read_avro(spark, f"{work}/records")


# SQL stating the results (DuckDB) over a view named flat_visit_lines.
JSON_LINES_SQL = """
SELECT line FROM flat_visit_lines WHERE starts_with(line, '{')
"""

PUBLISHED_VISITS_SQL = """
SELECT json_extract_string(line, '$.uid') AS uid, json_extract_string(line, '$.gender_age') AS gender_age,
       CAST(json_extract(line, '$.timestamp_s') AS BIGINT) AS timestamp_s, json_extract_string(line, '$.url') AS url
FROM flat_visit_lines
WHERE starts_with(line, '{') AND json_valid(line) AND json_type(line) = 'OBJECT'
  AND json_type(line, '$.uid') = 'VARCHAR' AND json_type(line, '$.gender_age') = 'VARCHAR'
  AND json_type(line, '$.url') = 'VARCHAR' AND json_type(line, '$.timestamp_s') IN ('BIGINT', 'UBIGINT')
"""


def _version_sql(version: int, time_field: str) -> str:
    return f"""
SELECT line, json_extract_string(line, '$.uid') AS uid, json_extract_string(line, '$.gender_age') AS gender_age,
       CAST(json_extract(line, '$.{time_field}') AS BIGINT) AS timestamp_s, json_extract_string(line, '$.url') AS url,
       {version} AS read_version
FROM objects
WHERE json_type(line, '$.uid') = 'VARCHAR' AND json_type(line, '$.gender_age') = 'VARCHAR'
  AND json_type(line, '$.url') = 'VARCHAR' AND json_type(line, '$.{time_field}') IN ('BIGINT', 'UBIGINT')
"""


UPGRADED_VISITS_SQL = f"""
WITH objects AS (SELECT line FROM flat_visit_lines WHERE starts_with(line, '{{') AND json_valid(line) AND json_type(line) = 'OBJECT'),
newest AS ({_version_sql(2, 'timestamp_s')}), older AS ({_version_sql(1, 'timestamp')})
SELECT * EXCLUDE (line) FROM newest
UNION ALL
SELECT * EXCLUDE (line) FROM older WHERE line NOT IN (SELECT line FROM newest)
"""
