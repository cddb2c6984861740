"""Jobs that apply many capture runs at once: log rebuild and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfold.operators import cards as C
from jobfold.operators import changes as CH
from jobfold.operators import extract as X
from jobfold.operators import replay as R
from jobfold.operators.versions import current_versions, download_span
from jobfold.plans.maintenance import replace_log
from jobfold.session import fresh_dir, materialize
from jobfold.sources.tables import read_table


def run_batches(records: DataFrame, details: DataFrame, runs: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log rows of what each run's pages showed, and the links of its bad cards.

    ``records`` and ``details`` are parsed listing and detail pages; a page
    counts for the run with its ``run_id`` and ``source``.
    """
    latest = C.latest_card_per_link(X.good_cards(records), by=("run_id",)).join(
        runs.select("run_id", "source", "run_date"), ["run_id", "source"]
    )
    batches = CH.stamp_batch(latest, details, sites, F.col("run_date"), None, by=("run_id",))
    bad = records.where(F.col("reason").isNotNull() & F.col("link").isNotNull()).select("run_id", "source", "link")
    return batches, bad


def in_brief(rows: DataFrame) -> DataFrame:
    """The same log rows with digests in the place of long texts, enough to tell whether a text changed."""
    return rows.withColumns({c: F.md5(F.col(c).cast("binary")) for c in R.KEPT})


def replayed(spark: SparkSession, data_dir: str, runs: DataFrame, current: DataFrame, brief: bool = False) -> DataFrame:
    """Every version that the stored pages of ``runs`` give, starting from ``current``; ``brief``: as :func:`in_brief`."""
    pages = read_table(spark, data_dir, "snapshots").join(runs.select("run_id", "source"), ["run_id", "source"], "left_semi")
    readable = pages.where(F.col("html").isNotNull()).select("run_id", "source", F.lit(True).alias("readable")).distinct()
    runs = runs.join(readable, ["run_id", "source"], "left").withColumn("readable", F.coalesce("readable", F.lit(False)))
    # Good and bad cards are both read from the one parse of the pages.
    records = materialize(X.card_records(pages), "run-cards")
    batches, bad = run_batches(records, X.detail_records(pages), runs, read_table(spark, data_dir, "sites"))
    if brief:
        batches, current = in_brief(batches), in_brief(current)
    return R.vacancy_versions(batches, bad, runs, current)


def capture_log_rebuild(spark: SparkSession, data_dir: str, log_root: str | None = None) -> DataFrame:
    """Build the versioned log anew from all stored capture runs and put it in the place of the one at ``log_root``.

    The old log plays no part, and its readers see it until the new one is complete.
    """
    runs = read_table(spark, data_dir, "capture_runs")
    nothing = spark.createDataFrame([], CH.RAW_SCHEMA)
    rows = R.log_rows(replayed(spark, data_dir, runs, nothing))
    return replace_log(CH.conform(rows), log_root or fresh_dir(spark, "raw-log"))


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each capture run after the log's last load adds to the log, by label."""
    raw = read_table(spark, data_dir, "raw_vacancies")
    runs = read_table(spark, data_dir, "capture_runs")
    last = download_span(raw)[1]
    if last is not None:
        runs = runs.where(F.col("run_date") > F.lit(last))
    return R.run_summary(R.log_rows(replayed(spark, data_dir, runs, current_versions(raw), brief=True)), runs)
