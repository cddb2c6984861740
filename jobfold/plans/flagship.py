"""The flagship report: distinct listed vacancies per site and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobfold.plans.capture import vacancies_per_location


def vacancies_per_source_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cards from the captured listing pages, deduplicate, and count
    distinct links per (source, location)."""
    return vacancies_per_location(spark, data_dir)
