"""The core layer: one current, typed, cleanly nulled row per vacancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfold.operators.versions import CURRENT_VERSIONS_SQL, vacancy_summary, version_summary

CORE_COLUMNS = (
    "vacancy_key", "source", "link", "name", "location", "level", "company", "description",
    "tags", "date_created", "first_seen", "last_version_date", "status", "date_closed",
    "version",
)
TEXT_COLUMNS = ("name", "location", "level", "company", "description", "tags")
SENTINEL_DATE = "1970-01-01"


def vacancy_key(source: Column, link: Column) -> Column:
    """Stable key: lower-case hex SHA-256 of ``source + '/' + link``."""
    return F.sha2(F.concat(source, F.lit("/"), link), 256)


def _clean_text(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)


def core_vacancies(raw: DataFrame) -> DataFrame:
    """Current version of every vacancy with '' / 'nan' / 1970-01-01 as NULL."""
    s = vacancy_summary(version_summary(raw)).where(F.col("current").isNotNull())
    cur = {c: F.col(f"current.{c}") for c in
           ("name", "location", "level", "company", "description", "tags", "date_created",
            "date_of_download", "status", "date_closed")}
    text = {c: _clean_text(cur[c]) for c in TEXT_COLUMNS}
    text["description"] = F.when(F.lower(text["description"]) != "nan", text["description"])
    created = F.when(cur["date_created"] != F.lit(SENTINEL_DATE).cast("date"), cur["date_created"])
    return s.select(
        vacancy_key(F.col("source"), F.col("link")).alias("vacancy_key"),
        "source", "link",
        *[text[c].alias(c) for c in TEXT_COLUMNS],
        created.alias("date_created"),
        "first_seen",
        cur["date_of_download"].alias("last_version_date"),
        cur["status"].alias("status"),
        cur["date_closed"].alias("date_closed"),
        F.col("current_version").alias("version"),
    )


def open_core(core: DataFrame) -> DataFrame:
    return core.where(F.col("status") == "existing")


# DuckDB SQL of the core layer, for the tests.
def _core_sql():
    text = {c: f"nullif(trim(c.{c}), '')" for c in TEXT_COLUMNS}
    text["description"] = (
        "CASE WHEN lower(nullif(trim(c.description), '')) = 'nan' THEN NULL "
        "ELSE nullif(trim(c.description), '') END"
    )
    return f"""
WITH c AS ({CURRENT_VERSIONS_SQL}),
f AS (SELECT source, link, min(date_of_download) AS first_seen
      FROM raw_vacancies WHERE sign = 1 GROUP BY source, link)
SELECT sha256(c.source || '/' || c.link) AS vacancy_key, c.source, c.link,
       {", ".join(f"{e} AS {k}" for k, e in text.items())},
       CASE WHEN c.date_created = DATE '{SENTINEL_DATE}' THEN NULL ELSE c.date_created END AS date_created,
       f.first_seen, c.date_of_download AS last_version_date, c.status, c.date_closed, c.version
FROM c JOIN f ON c.source = f.source AND c.link = f.link
"""


CORE_VACANCIES_SQL = _core_sql()
