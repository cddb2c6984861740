"""Incremental load of the versioned raw log from a stream of captured pages.

Pages are parsed as they arrive. A run is applied once all pages that it stored
are in, and only after the earlier runs of its site, so a late page delays its
run and those after it but changes nothing. All runs that are ready are applied
together (:mod:`jobfold.operators.replay`) to the current versions that the load
before left behind, so the log itself isn't read again.

What a load keeps under ``work_dir``:

- ``pages``, ``cards``, ``details``, ``quarantine``: what each micro-batch held,
  one folder per batch, overwritten when a batch is replayed;
- ``runs/load=<n>`` and ``versions/load=<n>``: the runs of a load, and the
  versions before and after them. Load 0 is the log as it was at the start;
- ``appended/<n>``: a mark, set when all rows of a load are in the log.

A load counts once its versions are written in full. Rows carry the id of their
run into the log, so a start after a stop appends those that are missing. Only
the newest ``versions`` folder is read again; the older ones are yours to remove.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfold.operators import extract as X
from jobfold.operators import replay as R
from jobfold.operators.changes import RAW_SCHEMA, conform
from jobfold.operators.versions import current_versions, download_span
from jobfold.plans.history import run_batches
from jobfold.plans.loads import read_log
from jobfold.sources.tables import read_table
from jobfold.streaming.jobs import _run, snapshot_stream

log = logging.getLogger(__name__)

LOG_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("run_id", T.LongType())])
PAGES = "run_id long, source string, pages long, readable boolean"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, files = _path(spark, path)
    return files.exists(p)


def last_load(spark: SparkSession, work_dir: str) -> int | None:
    """Number of the newest load whose versions are written in full; None before the first start."""
    p, files = _path(spark, f"{work_dir}/versions")
    if not files.exists(p):
        return None
    numbers = [int(f.getPath().getName().split("=")[1]) for f in files.listStatus(p)]
    return max((n for n in numbers if _exists(spark, f"{work_dir}/versions/load={n}/_SUCCESS")), default=None)


def stage_pages(work_dir: str):
    """A sink that parses the pages of each micro-batch and keeps what they held."""

    def write(batch: DataFrame, batch_id: int) -> None:
        def keep(rows: DataFrame, name: str) -> str:
            rows.write.mode("overwrite").parquet(f"{work_dir}/{name}/batch_id={batch_id}")
            return f"{work_dir}/{name}/batch_id={batch_id}"

        # A run's rows lie together in each file, so that reading a few runs skips the rest.
        cards = keep(X.card_records(batch).sortWithinPartitions("run_id"), "cards")
        keep(X.quarantined(batch.sparkSession.read.parquet(cards)), "quarantine")
        keep(X.detail_records(batch).sortWithinPartitions("run_id"), "details")
        keep(batch.groupBy("run_id", "source").agg(
            F.count("*").alias("pages"), F.bool_or(F.col("html").isNotNull()).alias("readable")
        ), "pages")

    return write


def ready_runs(spark: SparkSession, data_dir: str, work_dir: str, run_pages: DataFrame, load: int) -> DataFrame:
    """Runs to apply after ``load``: ``run_id, source, run_date, complete, readable``.

    A run is ready when all of its pages and those of its site's earlier runs
    are in. One that became known after later runs were applied is applied to
    the log as it then stands.
    """
    start = spark.read.parquet(f"{work_dir}/start").first()[0]
    applied = spark.read.parquet(f"{work_dir}/runs").where(F.col("load") <= load) if load else None
    runs = read_table(spark, data_dir, "capture_runs").select("run_id", "source", "run_date", "complete")
    if start is not None:
        runs = runs.where(F.col("run_date") > F.lit(start))
    if applied is not None:
        runs = runs.join(applied.select("run_id"), "run_id", "left_anti")
    arrived = spark.read.schema(PAGES).parquet(f"{work_dir}/pages").groupBy("run_id", "source").agg(
        F.sum("pages").alias("arrived"), F.bool_or("readable").alias("readable")
    )
    runs = runs.join(arrived, ["run_id", "source"], "left").join(run_pages.select("run_id", F.col("pages").alias("stored")), "run_id", "left")
    whole = F.coalesce(F.coalesce("arrived", F.lit(0)) >= F.col("stored"), F.lit(False))
    earlier = Window.partitionBy("source").orderBy("run_date", "run_id")
    return runs.withColumn("ready", F.bool_and(whole).over(earlier)).where("ready").select(
        "run_id", "source", "run_date", "complete", F.coalesce("readable", F.lit(False)).alias("readable")
    )


def apply_runs(spark: SparkSession, data_dir: str, work_dir: str, runs: DataFrame, load: int) -> None:
    """Write the versions of load ``load``, which applies ``runs`` to what the load before left."""
    runs.write.mode("overwrite").parquet(f"{work_dir}/runs/load={load}")
    runs = spark.read.parquet(f"{work_dir}/runs/load={load}")
    first, last = runs.agg(F.min("run_id"), F.max("run_id")).first()

    def staged(name: str) -> DataFrame:
        # The range lets the scan skip what other loads read.
        rows = spark.read.parquet(f"{work_dir}/{name}").drop("batch_id").where(F.col("run_id").between(first, last))
        return rows.join(runs.select("run_id"), "run_id", "left_semi")

    batches, bad = run_batches(staged("cards"), staged("details"), runs, read_table(spark, data_dir, "sites"))
    current = R.current_after(spark.read.parquet(f"{work_dir}/versions/load={load - 1}"))
    R.vacancy_versions(batches, bad, runs, current).write.mode("overwrite").parquet(f"{work_dir}/versions/load={load}")


def append_load(spark: SparkSession, log_path: str, work_dir: str, load: int, resumed: bool) -> None:
    """Append the rows of load ``load`` to the log; after a stop, those that are not there yet."""
    mark, files = _path(spark, f"{work_dir}/appended/{load}")
    if files.exists(mark):
        return
    rows = R.log_rows(spark.read.parquet(f"{work_dir}/versions/load={load}")).drop("label")
    if resumed:
        runs = spark.read.parquet(f"{work_dir}/runs/load={load}").select("run_id")
        there = read_appended(spark, log_path).join(runs, "run_id", "left_semi")
        rows = rows.join(there, ["run_id", "source", "link", "version", "sign"], "left_anti").select(*LOG_SCHEMA.names)
    # Few files for each month, however many tasks; Spark splits a month that is large.
    rows.hint("rebalance", "source", "load_month").write.mode("append").partitionBy("source", "load_month").parquet(log_path)
    files.create(mark, True).close()


def read_appended(spark: SparkSession, log_path: str) -> DataFrame:
    """Rows of the log that capture runs appended, with their ``run_id``."""
    return spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("run_id").isNotNull())


def incremental_capture_load(spark: SparkSession, arrival_dir: str, data_dir: str, run_pages: DataFrame, log_path: str,
                             work_dir: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Apply the captured runs that are complete to the log at ``log_path``; all rows appended so far.

    Pages come from the stream over ``arrival_dir``, runs and sites from
    ``data_dir``; pages without a run are ignored. ``run_pages`` (``run_id,
    pages``) tells how many pages each finished run stored; a run without a row
    there is not finished. Runs dated up to the log's last load at the first
    start are rejected. Start it again whenever pages or runs have come in.
    """
    load = last_load(spark, work_dir)
    if load is None:
        before = read_log(spark, log_path)
        spark.createDataFrame([(download_span(before)[1],)], "start_after date").write.mode("overwrite").parquet(f"{work_dir}/start")
        none = {"run_id": "long", "label": "string", "next_run_id": "long", "next_label": "string"}
        current_versions(before).withColumns({c: F.lit(None).cast(kind) for c, kind in none.items()}) \
            .write.mode("overwrite").parquet(f"{work_dir}/versions/load=0")
        load = 0
    if load:
        append_load(spark, log_path, work_dir, load, resumed=True)

    pages = snapshot_stream(spark, arrival_dir, files_per_trigger).where(F.col("run_id").isNotNull())
    _run(pages.writeStream.foreachBatch(stage_pages(work_dir)), checkpoint)
    if _exists(spark, f"{work_dir}/pages"):
        runs = ready_runs(spark, data_dir, work_dir, run_pages, load)
        if not runs.isEmpty():
            apply_runs(spark, data_dir, work_dir, runs, load + 1)
            append_load(spark, log_path, work_dir, load + 1, resumed=False)
            log.info("load %s appended to %s", load + 1, log_path)
    return conform(read_appended(spark, log_path))
