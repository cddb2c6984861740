"""Jobs whose result SQL can state are compared with DuckDB over the same tables."""

import os

import pytest

from tests.oracle import assert_matches_sql
from jobfold.operators import cards, core, enrich, marts, validation, versions
from jobfold.plans import capture, config, log
from jobfold.plans import core as core_plans

CASES = {
    "current_versions": (log.current_versions, versions.CURRENT_VERSIONS_SQL),
    "vacancy_scd2_history": (log.vacancy_scd2_history, versions.SCD2_HISTORY_SQL),
    "vacancy_lifetimes": (log.vacancy_lifetimes, versions.VACANCY_LIFETIMES_SQL),
    "open_vacancies_as_of": (log.open_vacancies_as_of, versions.OPEN_AT_LATEST_LOAD_SQL),
    "daily_open_vacancies": (log.daily_open_vacancies, versions.DAILY_OPEN_SQL),
    "status_counts_per_run": (log.status_counts_per_run, versions.STATUS_COUNTS_SQL),
    "reopened_vacancies": (log.reopened_vacancies, versions.REOPENED_SQL),
    "location_changes": (log.location_changes, versions.LOCATION_CHANGES_SQL),
    "partition_row_counts": (log.partition_row_counts, marts.PARTITION_ROW_COUNTS_SQL),
    "vacancies_per_source": (log.vacancies_per_source, marts.VACANCIES_PER_SOURCE_SQL),
    "raw_log_validation": (log.raw_log_validation, validation.RAW_LOG_VALIDATION_SQL),
    "core_vacancies": (core_plans.core_vacancies, core.CORE_VACANCIES_SQL),
    "remote_vacancy_share": (core_plans.remote_vacancy_share, marts.REMOTE_SHARE_SQL),
    "top_companies_by_open": (core_plans.top_companies_by_open, marts.TOP_COMPANIES_SQL),
    "unmapped_companies": (core_plans.unmapped_companies, marts.UNMAPPED_COMPANIES_SQL),
    "industry_share": (core_plans.industry_share, marts.INDUSTRY_SHARE_SQL),
    "late_capture_report": (capture.late_capture_report, cards.LATE_CAPTURE_SQL),
    "active_search_terms": (config.active_search_terms, config.ACTIVE_SEARCH_TERMS_SQL),
    "vacancy_stack": (core_plans.vacancy_stack, enrich.VACANCY_STACK_SQL),
    "classify_direction": (core_plans.classify_direction, enrich.CLASSIFY_DIRECTION_SQL),
    "classify_level": (core_plans.classify_level, enrich.CLASSIFY_LEVEL_SQL),
    "technology_demand": (core_plans.technology_demand, marts.TECHNOLOGY_DEMAND_SQL),
    "top_technologies_by_direction": (core_plans.top_technologies_by_direction,
                                      marts.TOP_TECHNOLOGIES_BY_DIRECTION_SQL),
    "days_open_by_level": (core_plans.days_open_by_level, marts.DAYS_OPEN_BY_LEVEL_SQL),
    "custom_mart": (core_plans.custom_mart, marts.CUSTOM_MART_SBER_SQL),
    "technology_cooccurrence": (core_plans.technology_cooccurrence, marts.TECHNOLOGY_COOCCURRENCE_SQL),
    "technology_trend_weekly": (core_plans.technology_trend_weekly, marts.TECHNOLOGY_TREND_WEEKLY_SQL),
    "term_matches": (core_plans.term_matches, marts.TERM_MATCHES_SQL),
    "open_closed_by_month": (core_plans.open_closed_by_month, marts.OPEN_CLOSED_BY_MONTH_SQL),
    "snapshot_validation": (capture.snapshot_validation, validation.SNAPSHOT_VALIDATION_SQL),
    "clean_description": (core_plans.clean_description, enrich.CLEAN_DESCRIPTION_SQL),
}


# The DuckDB statements for dictionary matching compile one regex per
# (text, entry) pair, which takes minutes at sf0.01; they run at sf0.001.
SMALL_ONLY = {"vacancy_stack", "classify_direction", "classify_level", "technology_demand",
              "top_technologies_by_direction", "days_open_by_level", "custom_mart",
              "technology_cooccurrence", "technology_trend_weekly", "open_closed_by_month"}
PAIRS = [(n, s) for n in sorted(CASES) for s in ("sf0.001", "sf0.01", "odd")
         if s == "sf0.001" or n not in SMALL_ONLY]


@pytest.mark.parametrize("name,scale", PAIRS)
def test_matches_sql(spark, name, scale):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    job, sql = CASES[name]
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
