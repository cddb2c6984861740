"""The incremental load and the log rebuild against applying one run after the other."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from jobfold.operators.validation import raw_log_validation
from jobfold.operators.versions import current_versions
from jobfold.plans import history
from jobfold.session import fresh_dir
from jobfold.streaming import incremental as I


@pytest.fixture(scope="module")
def data(spark):
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="module")
def stored(spark, data):
    return spark.read.parquet(f"{data}/snapshots.parquet").groupBy("run_id").agg(F.count("*").alias("pages")).where("run_id IS NOT NULL").unionByName(
        spark.read.parquet(f"{data}/capture_runs.parquet").join(spark.read.parquet(f"{data}/snapshots.parquet"), "run_id", "left_anti")
        .select("run_id", F.lit(0).cast("long").alias("pages")))


def new_log(spark, data):
    path = fresh_dir(spark, "log")
    spark.read.parquet(f"{data}/raw_vacancies.parquet").write.partitionBy("source", "load_month").parquet(path)
    return path


def later_runs(spark, data, days=3):
    last = spark.read.parquet(f"{data}/raw_vacancies.parquet").agg(F.max("date_of_download")).first()[0]
    runs = spark.read.parquet(f"{data}/capture_runs.parquet")
    return runs.where((F.col("run_date") > F.lit(last)) & (F.col("run_date") <= F.date_add(F.lit(last), days)))


@pytest.fixture(scope="module")
def few_days(spark, data):
    """The tables with the runs of a few days only, so that runs can also be applied one by one."""
    folder = fresh_dir(spark, "few-days")
    later_runs(spark, data).write.parquet(f"{folder}/capture_runs.parquet")
    for name in ("snapshots", "sites", "raw_vacancies"):
        spark.read.parquet(f"{data}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def arrive(spark, data, path, late):
    """Write the pages of the applied runs that came before, or since, the time by which half of them were in."""
    pages = spark.read.parquet(f"{data}/snapshots.parquet").join(spark.read.parquet(f"{data}/capture_runs.parquet"), "run_id", "left_semi")
    half = pages.agg(F.median(F.unix_micros(F.col("received_at").cast("timestamp")))).first()[0]
    pages.where((F.unix_micros(F.col("received_at").cast("timestamp")) > half) == late).coalesce(1).write.mode("append").parquet(path)


def test_summary_compares_short_digests_of_texts(spark, few_days):
    runs = spark.read.parquet(f"{few_days}/capture_runs.parquet")
    current = current_versions(spark.read.parquet(f"{few_days}/raw_vacancies.parquet"))
    versions = history.replayed(spark, few_days, runs, current, brief=True)
    assert versions.agg(F.max(F.length("description"))).first()[0] == 32
