"""Audience profiles as JSON lines under the declared nested schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.schemas import PROFILE_SCHEMA


def read_profiles_json(spark: SparkSession, path: str) -> DataFrame:
    """Profiles ``uid, gender_age, visits``; other fields are dropped, order of visits kept."""
    return spark.read.schema(PROFILE_SCHEMA).json(path)


def write_profiles_json(profiles: DataFrame, path: str) -> None:
    """Export profiles as JSON lines (null fields are left out)."""
    profiles.select(*PROFILE_SCHEMA.fieldNames()).write.mode("errorifexists").json(path)
