"""Jobs over captured pages: cards, quarantine, details and capture reports.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the
input tables as ``<name>.parquet``, and returns a DataFrame. Quarantine and
validation tables are replaced as a whole: read them at
``current_folder(spark, root)``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfold.functions.dates import with_posting_date
from jobfold.operators import cards as C
from jobfold.operators import extract as X
from jobfold.operators import validation as V
from jobfold.session import fresh_dir, materialize
from jobfold.sinks.tables import replace_table
from jobfold.sources.inputs import read_saved_files, saved_pages, unmatched_pages
from jobfold.sources.tables import read_table

log = logging.getLogger(__name__)


def _snap(spark, data_dir):
    return read_table(spark, data_dir, "snapshots")


def written(rows: DataFrame, root: str) -> DataFrame:
    """Replace the table at ``root`` by ``rows`` and read it back."""
    return rows.sparkSession.read.parquet(replace_table(rows, root))


def listing_cards(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Every good vacancy card of the captured listing pages; bad ones go to the table at ``quarantine_root``."""
    records = materialize(X.card_records(_snap(spark, data_dir)), "listing-cards")
    replace_table(X.quarantined(records), quarantine_root or fresh_dir(spark, "quarantine"))
    return X.good_cards(records)


def extraction_quarantine(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Write bad cards and unreadable listing pages, with the reason, to the table at ``quarantine_root``."""
    return written(X.extraction_quarantine(_snap(spark, data_dir)), quarantine_root or fresh_dir(spark, "quarantine"))


def resolved_card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw href and absolute link of every card, good or bad."""
    return X.resolved_card_links(_snap(spark, data_dir))


def detail_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description text of every detail capture."""
    return X.detail_descriptions(_snap(spark, data_dir))


def yandex_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, tags and description of yandex detail captures."""
    return X.yandex_detail_fields(_snap(spark, data_dir))


def posting_dates(cards: DataFrame, capture_runs: DataFrame) -> DataFrame:
    """Sber posting dates anchored to the run date (capture date when ad hoc)."""
    runs = capture_runs.select("run_id", "run_date")
    s = cards.where(F.col("source") == "sber").join(runs, "run_id", "left")
    s = s.withColumn("_anchor", F.coalesce(F.col("run_date"), F.to_date(F.col("captured_at"))))
    return with_posting_date(s, "date_text", "_anchor", "posting_date").select(
        "page_id", "card_pos", "date_text", "posting_date"
    )


def sber_posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dates of the Russian posting-date texts on sber cards."""
    return posting_dates(X.listing_cards(_snap(spark, data_dir)), read_table(spark, data_dir, "capture_runs"))


def distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards deduplicated over their values; terms and pages play no part."""
    return C.distinct_cards(X.listing_cards(_snap(spark, data_dir)))


def latest_card_per_link(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """The last card seen per link, optionally within one run."""
    return C.latest_card_per_link(X.listing_cards(_snap(spark, data_dir)), run_id)


def cards_with_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest card per link with the description of its latest detail capture."""
    snap = _snap(spark, data_dir)
    return C.cards_with_descriptions(
        C.latest_card_per_link(X.listing_cards(snap)), X.detail_records(snap)
    )


def hits_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, good and bad cards per site, run and normalized search term."""
    snap = _snap(spark, data_dir)
    return C.hits_per_term(snap, X.card_records(snap))


def vacancies_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listed links per site and location."""
    return C.vacancies_per_location(distinct_cards(spark, data_dir))


def missing_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed links with no readable detail capture, to fetch again."""
    snap = _snap(spark, data_dir)
    return C.missing_detail_pages(C.latest_card_per_link(X.listing_cards(snap)), snap)


def detail_recapture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail pages captured several times with differing descriptions."""
    return C.detail_recapture_changes(detail_descriptions(spark, data_dir))


def cards_under_several_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links per site by the number of distinct search terms that found them."""
    return C.cards_under_several_terms(X.listing_cards(_snap(spark, data_dir)))


def new_vacancies_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards, links and first-time links of every capture run."""
    return C.new_vacancies_per_run(
        X.listing_cards(_snap(spark, data_dir)), read_table(spark, data_dir, "capture_runs")
    )


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct link counts per site and run date."""
    return C.approx_distinct_links(
        X.listing_cards(_snap(spark, data_dir)), read_table(spark, data_dir, "capture_runs")
    )


def late_capture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delays of captured pages per site and capture day."""
    return C.late_capture_report(_snap(spark, data_dir))


def capture_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, broken pages, cards and duration of every capture run."""
    snap = _snap(spark, data_dir)
    return C.capture_run_coverage(
        snap, X.card_records(snap), read_table(spark, data_dir, "capture_runs")
    )


def snapshot_validation(spark: SparkSession, data_dir: str, violations_root: str | None = None) -> DataFrame:
    """Write every (page, broken rule) of the captured pages to the table at ``violations_root``."""
    broken = V.snapshot_validation(
        _snap(spark, data_dir), read_table(spark, data_dir, "capture_runs"),
        read_table(spark, data_dir, "sites"),
    )
    return written(broken, violations_root or fresh_dir(spark, "violations"))


def saved_pages_import(spark: SparkSession, folder: str, index: DataFrame, table_root: str | None = None,
                       unmatched_root: str | None = None) -> DataFrame:
    """Load html files saved in ``folder``, or in folders right below it, into the snapshots table at ``table_root``.

    ``index`` tells each page's file name, address, term and run. Files and
    entries without a counterpart go to the table at ``unmatched_root``.
    """
    files = read_saved_files(spark, folder)
    unmatched = written(unmatched_pages(files, index), unmatched_root or fresh_dir(spark, "unmatched-pages"))
    for row in unmatched.groupBy("problem").count().collect():
        log.warning("saved pages in %s: %s with %s", folder, row["count"], row.problem)
    return written(saved_pages(files, index), table_root or fresh_dir(spark, "snapshots"))
