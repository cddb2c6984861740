"""Jobs over the versioned raw log: current state, history and log health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfold.operators import marts as M
from jobfold.operators import validation as V
from jobfold.operators import versions as R
from jobfold.operators.extract import listing_cards
from jobfold.plans.capture import written
from jobfold.session import fresh_dir, materialize
from jobfold.sources.tables import read_table


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "raw_vacancies")


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current surviving row of every vacancy."""
    return R.current_versions(_raw(spark, data_dir))


def vacancy_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vacancy version with its validity interval."""
    return R.scd2_history(_raw(spark, data_dir))


def open_vacancies_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Vacancies open on ``as_of`` (default: the log's latest load date)."""
    raw = _raw(spark, data_dir)
    if as_of is None:
        as_of = R.download_span(raw)[1]
    return R.open_as_of(raw, as_of)


def vacancy_lifetimes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """First seen, status and days open of every vacancy."""
    return R.vacancy_lifetimes(_raw(spark, data_dir), as_of)


def reopened_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every return of a closed vacancy and how long it was away."""
    return R.reopened_vacancies(vacancy_scd2_history(spark, data_dir))


def location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location changes between consecutive versions."""
    return R.location_changes(vacancy_scd2_history(spark, data_dir))


def status_counts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed, closed and reopened versions per site and load date."""
    return R.status_counts_per_run(vacancy_scd2_history(spark, data_dir))


def daily_open_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open vacancies per site for each day the log covers."""
    return R.daily_open_vacancies(_raw(spark, data_dir))


def days_open_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate days-open percentiles per site."""
    return M.days_open_quantiles(vacancy_lifetimes(spark, data_dir))


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each (source, load_month) partition of the log holds."""
    return M.partition_row_counts(_raw(spark, data_dir))


def vacancies_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-load rows and links per site and download date."""
    return M.vacancies_per_source(_raw(spark, data_dir))


def raw_log_validation(spark: SparkSession, data_dir: str, violations_root: str | None = None) -> DataFrame:
    """Write broken versioning and bad values, per vacancy version and rule, to the table at ``violations_root``."""
    return written(V.raw_log_validation(_raw(spark, data_dir)), violations_root or fresh_dir(spark, "violations"))


def stale_open_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open vacancies that their site's latest complete capture did not list.

    A complete run lists every open vacancy of its site, so an open vacancy
    missing from the latest complete run is a candidate to close. Columns:
    source, link, last_listed_at (latest card of the link in any capture, or
    NULL), last_complete_run_date, days_unlisted (from the last listing, or
    from the vacancy's last load when never listed, to that run date).
    """
    current = R.current_versions(_raw(spark, data_dir)).where(F.col("status") == "existing")
    runs = read_table(spark, data_dir, "capture_runs").where(F.col("complete"))
    last_run = runs.groupBy("source").agg(F.max(F.struct("run_date", "run_id")).alias("r")).select(
        "source", F.col("r.run_date").alias("last_complete_run_date"), F.col("r.run_id").alias("last_run_id")
    )
    cards = materialize(
        listing_cards(read_table(spark, data_dir, "snapshots")).select("source", "link", "run_id", "captured_at"),
        "listed-links",
    )
    listed = cards.groupBy("source", "link").agg(F.max("captured_at").alias("last_listed_at"))
    in_last = cards.join(last_run, (cards.source == last_run.source) & (cards.run_id == last_run.last_run_id)) \
        .select(cards.source, cards.link).distinct()
    out = (
        current.select("source", "link", "date_of_download")
        .join(last_run, "source")
        .join(in_last, ["source", "link"], "left_anti")
        .join(listed, ["source", "link"], "left")
    )
    since = F.coalesce(F.to_date("last_listed_at"), F.col("date_of_download"))
    return out.select(
        "source", "link", "last_listed_at", "last_complete_run_date",
        F.datediff("last_complete_run_date", since).alias("days_unlisted"),
    )
