"""Readers for the input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshots")


def raw_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_vacancies")


def capture_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capture_runs")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")
