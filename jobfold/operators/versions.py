"""The versioned raw log: current versions, history and lifetimes.

A row with ``sign = 1`` states a version of a vacancy ``(source, link)``; a
``sign = -1`` copy cancels it. A version survives while its +1 rows
outnumber its -1 rows (replayed rows count each time), and the current row
of a vacancy is a +1 row of its highest surviving version.

All of this is two aggregations with map-side combining: per
``(source, link, version)`` and then per ``(source, link)``. Neither sorts
a whole vacancy's rows in one task, so a link holding a large share of the
log costs no more than its partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RAW_COLUMNS = (
    "link", "name", "location", "level", "company", "salary", "description",
    "date_created", "date_of_download", "status", "date_closed", "version", "sign",
    "tags", "source", "load_month",
)
# Order that picks one +1 row when a version has several that differ: the
# greatest by these, in binary string order with NULL lowest. The remaining
# columns follow only to make the choice deterministic.
PICK_ORDER = ("date_of_download", "description", "name", "location", "company", "level", "tags")
_PICK_REST = tuple(c for c in RAW_COLUMNS if c not in PICK_ORDER + ("source", "link", "version"))


def _row_struct():
    return F.struct(*PICK_ORDER, *_PICK_REST)


def _unpack_row(struct_col: str) -> list:
    return [F.col(f"{struct_col}.{c}").alias(c) for c in PICK_ORDER + _PICK_REST]


def version_summary(raw: DataFrame) -> DataFrame:
    """One row per (source, link, version).

    Columns: ``plus``/``minus`` row counts, ``survives``, ``row`` (the chosen
    +1 row as a struct, NULL when the version has no +1 row), ``first_plus``
    (earliest +1 date_of_download) and ``closed_plus`` (a +1 row is closed).
    """
    is_plus = F.col("sign") == 1
    agg = raw.groupBy("source", "link", "version").agg(
        F.count_if(is_plus).alias("plus"),
        F.count_if(F.col("sign") == -1).alias("minus"),
        F.max(F.when(is_plus, _row_struct())).alias("row"),
        F.min(F.when(is_plus, F.col("date_of_download"))).alias("first_plus"),
        F.max(F.when(is_plus, F.col("status") == "closed")).alias("closed_plus"),
    )
    return agg.withColumn("survives", F.col("plus") > F.col("minus"))


def vacancy_summary(versions: DataFrame) -> DataFrame:
    """One row per (source, link) that has a +1 row.

    ``current`` is the struct of the vacancy's current row (NULL when no
    version survives), ``current_version`` its version, ``first_seen`` the
    earliest +1 date_of_download and ``times_closed`` the number of versions
    with a closed +1 row.
    """
    return (
        versions.where(F.col("plus") > 0)
        .groupBy("source", "link")
        .agg(
            F.max(F.when(F.col("survives"), F.struct("version", "row"))).alias("cur"),
            F.min("first_plus").alias("first_seen"),
            F.count_if(F.col("closed_plus")).cast("int").alias("times_closed"),
        )
        .select(
            "source", "link", F.col("cur.version").alias("current_version"),
            F.col("cur.row").alias("current"), "first_seen", "times_closed",
        )
    )


def current_rows(summary: DataFrame) -> DataFrame:
    """Raw-layout rows of the current versions from :func:`vacancy_summary`."""
    s = summary.where(F.col("current").isNotNull())
    return s.select(
        "source", "link", F.col("current_version").alias("version"), *_unpack_row("current")
    ).select(*RAW_COLUMNS)


def current_versions(raw: DataFrame) -> DataFrame:
    """The current surviving row of each vacancy, all raw columns unchanged."""
    return current_rows(vacancy_summary(version_summary(raw)))


def repaired_log(raw: DataFrame) -> DataFrame:
    """The log with one +1 row per version and one cancel row for each version but the current one.

    Replays, conflicting rows and cancel rows of unknown versions go, missing
    cancel rows are added, and ``load_month`` follows the download date.
    Current versions and history stay as they were.
    """
    v = version_summary(raw).where(F.col("plus") > 0)
    top = F.max(F.when(F.col("survives"), F.col("version"))).over(Window.partitionBy("source", "link"))
    signs = F.when(F.col("version") == top, F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(-1))).cast("array<tinyint>")
    rows = v.withColumn("signs", signs).select("source", "link", "version", *_unpack_row("row"), "signs")
    day = F.col("date_of_download")
    return (
        rows.withColumn("load_month", (F.year(day) * 100 + F.month(day)).cast("int"))
        .withColumn("sign", F.explode("signs"))
        .select(*RAW_COLUMNS)
    )


def scd2_history(raw: DataFrame) -> DataFrame:
    """One row per version with a +1 row, with validity dates.

    ``valid_to`` is the next higher version's ``valid_from``; ``is_current``
    marks the highest surviving version. Cancelled versions stay in history.
    """
    v = version_summary(raw).where(F.col("plus") > 0)
    w = Window.partitionBy("source", "link").orderBy("version")
    whole = Window.partitionBy("source", "link")
    top = F.max(F.when(F.col("survives"), F.col("version"))).over(whole)
    return v.select(
        "source", "link", "version",
        F.col("row.name").alias("name"), F.col("row.location").alias("location"),
        F.col("row.company").alias("company"), F.col("row.status").alias("status"),
        F.col("row.date_closed").alias("date_closed"),
        F.col("row.date_of_download").alias("valid_from"),
        F.lead(F.col("row.date_of_download")).over(w).alias("valid_to"),
        F.coalesce(F.col("version") == top, F.lit(False)).alias("is_current"),
    )


def open_as_of(raw: DataFrame, as_of) -> DataFrame:
    """Vacancies open on a date: the highest +1 version loaded by then is existing."""
    r = raw.where((F.col("sign") == 1) & (F.col("date_of_download") <= F.lit(as_of).cast("date")))
    state = r.groupBy("source", "link").agg(
        F.max(F.struct("version", *PICK_ORDER, *_PICK_REST)).alias("s")
    )
    return state.where(F.col("s.status") == "existing").select(
        "source", "link", F.col("s.version").alias("version"), F.col("s.name").alias("name"),
        F.col("s.location").alias("location"), F.col("s.company").alias("company"),
        F.col("s.date_of_download").alias("since"),
    )


def download_span(raw: DataFrame):
    """(earliest, latest) date_of_download of the log: one scalar aggregate."""
    row = raw.agg(F.min("date_of_download"), F.max("date_of_download")).first()
    return row[0], row[1]


def vacancy_lifetimes(raw: DataFrame, as_of=None) -> DataFrame:
    """First seen, current status and days open of every vacancy.

    ``as_of`` defaults to the log's latest date_of_download.
    """
    if as_of is None:
        as_of = download_span(raw)[1]
    s = vacancy_summary(version_summary(raw)).withColumn("as_of", F.lit(as_of).cast("date"))
    status = F.col("current.status")
    closed_on = F.col("current.date_closed")
    days = F.when(status == "closed", F.datediff(closed_on, F.col("first_seen"))).otherwise(
        F.datediff(F.col("as_of"), F.col("first_seen"))
    )
    return s.select(
        "source", "link", "first_seen", status.alias("status"), closed_on.alias("closed_on"),
        days.cast("int").alias("days_open"), "times_closed",
    )


def reopened_vacancies(history: DataFrame) -> DataFrame:
    """Each closed version followed by an existing one, with the gap in days."""
    w = Window.partitionBy("source", "link").orderBy("version")
    h = history.select(
        "source", "link", "version", "status", "date_closed",
        F.lead("status").over(w).alias("next_status"),
        F.lead("valid_from").over(w).alias("next_from"),
    )
    return h.where((F.col("status") == "closed") & (F.col("next_status") == "existing")).select(
        "source", "link", F.col("version").alias("closed_version"),
        F.col("date_closed").alias("closed_on"), F.col("next_from").alias("reopened_on"),
        F.datediff("next_from", "date_closed").cast("int").alias("gap_days"),
    )


def location_changes(history: DataFrame) -> DataFrame:
    """Consecutive versions whose location differs (NULL equals NULL)."""
    w = Window.partitionBy("source", "link").orderBy("version")
    h = history.select(
        "source", "link", "version", "location", "valid_from",
        F.lag("version").over(w).alias("prev_version"),
        F.lag("location").over(w).alias("prev_location"),
    )
    return h.where(
        F.col("prev_version").isNotNull() & ~F.col("location").eqNullSafe(F.col("prev_location"))
    ).select(
        "source", "link", F.col("prev_version").alias("from_version"),
        F.col("version").alias("to_version"), F.col("prev_location").alias("old_location"),
        F.col("location").alias("new_location"), F.col("valid_from").alias("changed_on"),
    )


def status_counts_per_run(history: DataFrame) -> DataFrame:
    """New, changed, closed and reopened versions per (source, load date)."""
    w = Window.partitionBy("source", "link").orderBy("version")
    prev = F.lag("status").over(w)
    h = history.select(
        "source", "valid_from", "status", prev.alias("prev_status"),
        F.lag("version").over(w).alias("prev_version"),
    )
    cls = (
        F.when(F.col("prev_version").isNull(), "new")
        .when(F.col("status") == "closed", "closed")
        .when((F.col("status") == "existing") & (F.col("prev_status") == "closed"), "reopened")
        .when((F.col("status") == "existing") & (F.col("prev_status") == "existing"), "changed")
    )
    h = h.withColumn("cls", cls)
    return h.groupBy("source", F.col("valid_from").alias("load_date")).agg(
        *[F.count_if(F.col("cls") == c).alias(c) for c in ("new", "changed", "closed", "reopened")]
    )


def daily_open_vacancies(raw: DataFrame) -> DataFrame:
    """Open vacancies per source for every day the log covers.

    The state of a vacancy on day T is its greatest +1 row loaded by T, so it
    changes only on load dates. Each vacancy contributes +1 on the day it
    turns open and -1 on the day it stops; a running sum over a small
    (source x day) calendar gives the counts, without expanding vacancies
    into days.
    """
    plus = raw.where(F.col("sign") == 1)
    per_day = plus.groupBy("source", "link", "date_of_download").agg(
        F.max(F.struct("version", *PICK_ORDER, *_PICK_REST)).alias("k")
    )
    w = Window.partitionBy("source", "link").orderBy("date_of_download")
    running = F.max("k").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = per_day.select(
        "source", "link", "date_of_download",
        (running.getField("status") == "existing").alias("is_open"),
    )
    changes = states.select(
        "source", "date_of_download",
        (F.col("is_open").cast("int")
         - F.coalesce(F.lag(F.col("is_open").cast("int")).over(w), F.lit(0))).alias("delta"),
    ).where(F.col("delta") != 0)
    deltas = changes.groupBy("source", F.col("date_of_download").alias("day")).agg(
        F.sum("delta").alias("delta")
    )
    lo, hi = download_span(raw)
    calendar = raw.select("source").distinct().select(
        "source", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day")
    )
    days = calendar.join(deltas, ["source", "day"], "left")
    cum = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "source", "day", F.sum(F.coalesce("delta", F.lit(0))).over(cum).cast("long").alias("open")
    )


# DuckDB SQL stating the same results over the raw_vacancies table; the
# tests compare the Spark jobs with it.
_PICK_ORDER_SQL = (
    "date_of_download DESC NULLS LAST, description DESC NULLS LAST, name DESC NULLS LAST, "
    "location DESC NULLS LAST, company DESC NULLS LAST, level DESC NULLS LAST, "
    "tags DESC NULLS LAST, salary DESC NULLS LAST, date_created DESC NULLS LAST, "
    "status DESC NULLS LAST, date_closed DESC NULLS LAST, load_month DESC NULLS LAST"
)
_RAW_COLUMNS_SQL = ", ".join(RAW_COLUMNS)

SURVIVING_TOP_VERSION_SQL = """
    SELECT source, link, max(version) AS version
    FROM (
        SELECT source, link, version,
               count(*) FILTER (WHERE sign = 1) AS plus,
               count(*) FILTER (WHERE sign = -1) AS minus
        FROM raw_vacancies GROUP BY source, link, version
    ) WHERE plus > minus GROUP BY source, link
"""

CURRENT_VERSIONS_SQL = f"""
WITH top AS ({SURVIVING_TOP_VERSION_SQL}),
ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY r.source, r.link ORDER BY {_PICK_ORDER_SQL}) AS rn
    FROM raw_vacancies r
    JOIN top t ON r.source = t.source AND r.link = t.link AND r.version = t.version
    WHERE r.sign = 1
)
SELECT {_RAW_COLUMNS_SQL} FROM ranked WHERE rn = 1
"""

VERSION_ROWS_SQL = f"""
    SELECT * FROM (
        SELECT r.*, row_number() OVER (
            PARTITION BY source, link, version ORDER BY {_PICK_ORDER_SQL}) AS rn
        FROM raw_vacancies r WHERE sign = 1
    ) WHERE rn = 1
"""

SCD2_HISTORY_SQL = f"""
WITH top AS ({SURVIVING_TOP_VERSION_SQL}), v AS ({VERSION_ROWS_SQL})
SELECT v.source, v.link, v.version, v.name, v.location, v.company, v.status, v.date_closed,
       v.date_of_download AS valid_from,
       lead(v.date_of_download) OVER (PARTITION BY v.source, v.link ORDER BY v.version) AS valid_to,
       coalesce(v.version = t.version, false) AS is_current
FROM v LEFT JOIN top t ON v.source = t.source AND v.link = t.link
"""

VACANCY_LIFETIMES_SQL = f"""
WITH cur AS ({CURRENT_VERSIONS_SQL}),
firsts AS (
    SELECT source, link, min(date_of_download) AS first_seen,
           count(DISTINCT version) FILTER (WHERE status = 'closed') AS times_closed
    FROM raw_vacancies WHERE sign = 1 GROUP BY source, link
),
latest AS (SELECT max(date_of_download) AS t FROM raw_vacancies)
SELECT f.source, f.link, f.first_seen, c.status, c.date_closed AS closed_on,
       CAST(CASE WHEN c.status = 'closed' THEN datediff('day', f.first_seen, c.date_closed)
                 ELSE datediff('day', f.first_seen, (SELECT t FROM latest)) END AS INTEGER) AS days_open,
       CAST(f.times_closed AS INTEGER) AS times_closed
FROM firsts f LEFT JOIN cur c ON f.source = c.source AND f.link = c.link
"""

OPEN_AT_LATEST_LOAD_SQL = f"""
WITH ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY source, link ORDER BY version DESC, {_PICK_ORDER_SQL}) AS rn
    FROM raw_vacancies r
    WHERE sign = 1 AND date_of_download <= (SELECT max(date_of_download) FROM raw_vacancies)
)
SELECT source, link, version, name, location, company, date_of_download AS since
FROM ranked WHERE rn = 1 AND status = 'existing'
"""

DAILY_OPEN_SQL = f"""
WITH span AS (SELECT min(date_of_download) AS lo, max(date_of_download) AS hi FROM raw_vacancies),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
srcs AS (SELECT DISTINCT source FROM raw_vacancies),
ranked AS (
    SELECT d.day, r.source, r.link, r.status, row_number() OVER (
        PARTITION BY d.day, r.source, r.link ORDER BY r.version DESC, {_PICK_ORDER_SQL}) AS rn
    FROM days d JOIN raw_vacancies r ON r.date_of_download <= d.day WHERE r.sign = 1
)
SELECT s.source, d.day, CAST(count(k.link) AS BIGINT) AS open
FROM srcs s CROSS JOIN days d
LEFT JOIN ranked k ON k.source = s.source AND k.day = d.day AND k.rn = 1 AND k.status = 'existing'
GROUP BY s.source, d.day
"""

_HISTORY_WITH_PREV_SQL = f"""
    SELECT *, lag(status) OVER w AS prev_status, lag(version) OVER w AS prev_version,
              lag(location) OVER w AS prev_location,
              lead(status) OVER w AS next_status, lead(valid_from) OVER w AS next_from
    FROM ({SCD2_HISTORY_SQL}) WINDOW w AS (PARTITION BY source, link ORDER BY version)
"""

STATUS_COUNTS_SQL = f"""
WITH h AS ({_HISTORY_WITH_PREV_SQL}),
c AS (
    SELECT source, valid_from AS load_date,
           CASE WHEN prev_version IS NULL THEN 'new'
                WHEN status = 'closed' THEN 'closed'
                WHEN status = 'existing' AND prev_status = 'closed' THEN 'reopened'
                WHEN status = 'existing' AND prev_status = 'existing' THEN 'changed' END AS cls
    FROM h
)
SELECT source, load_date,
       count(*) FILTER (WHERE cls = 'new') AS new, count(*) FILTER (WHERE cls = 'changed') AS changed,
       count(*) FILTER (WHERE cls = 'closed') AS closed,
       count(*) FILTER (WHERE cls = 'reopened') AS reopened
FROM c GROUP BY source, load_date
"""

REOPENED_SQL = f"""
SELECT source, link, version AS closed_version, date_closed AS closed_on, next_from AS reopened_on,
       CAST(datediff('day', date_closed, next_from) AS INTEGER) AS gap_days
FROM ({_HISTORY_WITH_PREV_SQL}) WHERE status = 'closed' AND next_status = 'existing'
"""

LOCATION_CHANGES_SQL = f"""
SELECT source, link, prev_version AS from_version, version AS to_version,
       prev_location AS old_location, location AS new_location, valid_from AS changed_on
FROM ({_HISTORY_WITH_PREV_SQL})
WHERE prev_version IS NOT NULL AND location IS DISTINCT FROM prev_location
"""
