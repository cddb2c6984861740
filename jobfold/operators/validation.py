"""Rule checks on captured pages and on the versioned raw log.

Each check yields one row per (record, broken rule), built by collecting the
names of the broken rules into an array and exploding it, so all rules are
evaluated in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfold.functions.dates import load_month
from jobfold.operators.cards import truncated


def _rule(name, cond):
    return F.when(cond, F.lit(name))


def snapshot_validation(snapshots: DataFrame, capture_runs: DataFrame, sites: DataFrame) -> DataFrame:
    """Pages breaking schema or capture rules; small run/site tables are joined in."""
    s = snapshots.select("page_id", "source", "kind", "term", "run_id", "captured_at",
                         "received_at", "html")
    st = sites.select(F.col("source").alias("site"), "searchable")
    runs = capture_runs.select(
        F.col("run_id").alias("r_id"), F.col("source").alias("r_source"), "run_date"
    )
    j = s.join(st, s.source == st.site, "left").join(runs, s.run_id == runs.r_id, "left")
    blank_term = F.col("term").isNull() | (F.trim("term") == "")
    day_gap = F.abs(F.datediff(F.to_date(F.col("captured_at").cast("timestamp")), F.col("run_date")))
    rules = F.array(
        _rule("unknown_source", F.col("site").isNull()),
        _rule("bad_kind", ~F.coalesce(F.col("kind").isin("listing", "detail"), F.lit(False))),
        _rule("no_html", F.col("html").isNull()),
        _rule("truncated", truncated()),
        _rule("term_on_detail", (F.col("kind") == "detail") & F.col("term").isNotNull()),
        _rule("missing_term", (F.col("kind") == "listing") & F.coalesce(F.col("searchable"), F.lit(False))
              & blank_term),
        _rule("unknown_run", F.col("run_id").isNotNull()
              & (F.col("r_id").isNull() | (F.col("r_source") != F.col("source")))),
        _rule("arrived_before_capture", F.col("received_at") < F.col("captured_at")),
        _rule("outside_run_day", F.col("r_id").isNotNull() & (day_gap > 1)),
    )
    return j.select("page_id", F.explode(F.array_compact(rules)).alias("rule"))


def raw_log_validation(raw: DataFrame) -> DataFrame:
    """Broken versioning and bad values per (source, link, version, rule).

    Identical rows are counted first (one aggregate over all columns), so
    replay detection and distinct +1 rows come from the same pass as the
    per-version counts.
    """
    cols = raw.columns
    rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    sign, status = F.col("sign"), F.col("status")
    bad = {
        "bad_sign": ~F.coalesce(sign.isin(1, -1), F.lit(False)),
        "bad_status": ~F.coalesce(status.isin("existing", "closed"), F.lit(False)),
        "closed_without_date": (status == "closed") & F.col("date_closed").isNull(),
        "open_with_close_date": (status == "existing") & F.col("date_closed").isNotNull(),
        "bad_month": ~F.coalesce(
            F.col("load_month") == load_month(F.col("date_of_download")), F.lit(False)
        ),
    }
    g = rows.groupBy("source", "link", "version").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(sign == 1, F.col("n")).otherwise(0)).alias("plus"),
        F.sum(F.when(sign == -1, F.col("n")).otherwise(0)).alias("minus"),
        F.max("n").alias("max_copies"),
        F.count_if(sign == 1).alias("distinct_plus"),
        *[F.sum(F.when(c, F.col("n")).otherwise(0)).alias(k) for k, c in bad.items()],
    )
    found = F.array(
        F.when(F.col("minus") > F.col("plus"), F.struct(F.lit("orphan_cancel").alias("rule"), F.col("total").alias("rows"))),
        F.when(F.col("max_copies") > 1, F.struct(F.lit("replayed").alias("rule"), F.col("total").alias("rows"))),
        F.when(F.col("distinct_plus") >= 2, F.struct(F.lit("version_conflict").alias("rule"), F.col("total").alias("rows"))),
        *[F.when(F.col(k) > 0, F.struct(F.lit(k).alias("rule"), F.col(k).alias("rows"))) for k in bad],
    )
    return g.select("source", "link", "version", F.explode(F.array_compact(found)).alias("v")).select(
        "source", "link", "version", "v.rule", F.col("v.rows").cast("long").alias("rows")
    )


# DuckDB SQL of the raw-log checks, for the tests.
_RAW_ALL = (
    "link, name, location, level, company, salary, description, date_created, date_of_download, "
    "status, date_closed, version, sign, tags, source, load_month"
)
RAW_LOG_VALIDATION_SQL = f"""
WITH r AS (SELECT *, count(*) OVER (PARTITION BY {_RAW_ALL}) AS copies FROM raw_vacancies),
g AS (
    SELECT source, link, version, count(*) AS total,
           count(*) FILTER (WHERE sign = 1) AS plus, count(*) FILTER (WHERE sign = -1) AS minus,
           max(copies) AS max_copies,
           count(DISTINCT ({_RAW_ALL})) FILTER (WHERE sign = 1) AS distinct_plus,
           count(*) FILTER (WHERE sign IS NULL OR sign NOT IN (1, -1)) AS bad_sign,
           count(*) FILTER (WHERE status IS NULL OR status NOT IN ('existing', 'closed')) AS bad_status,
           count(*) FILTER (WHERE status = 'closed' AND date_closed IS NULL) AS closed_without_date,
           count(*) FILTER (WHERE status = 'existing' AND date_closed IS NOT NULL) AS open_with_close_date,
           count(*) FILTER (WHERE load_month IS DISTINCT FROM
                 year(date_of_download) * 100 + month(date_of_download)
                 OR date_of_download IS NULL) AS bad_month
    FROM r GROUP BY source, link, version
)
SELECT source, link, version, 'orphan_cancel' AS rule, total AS rows FROM g WHERE minus > plus
UNION ALL SELECT source, link, version, 'replayed', total FROM g WHERE max_copies > 1
UNION ALL SELECT source, link, version, 'version_conflict', total FROM g WHERE distinct_plus >= 2
UNION ALL SELECT source, link, version, 'bad_sign', bad_sign FROM g WHERE bad_sign > 0
UNION ALL SELECT source, link, version, 'bad_status', bad_status FROM g WHERE bad_status > 0
UNION ALL SELECT source, link, version, 'closed_without_date', closed_without_date FROM g
          WHERE closed_without_date > 0
UNION ALL SELECT source, link, version, 'open_with_close_date', open_with_close_date FROM g
          WHERE open_with_close_date > 0
UNION ALL SELECT source, link, version, 'bad_month', bad_month FROM g WHERE bad_month > 0
"""


# DuckDB SQL of the snapshot rules, for the tests.
SNAPSHOT_VALIDATION_SQL = """
WITH j AS (
    SELECT s.*, st.source AS site, st.searchable, r.run_id AS r_id, r.source AS r_source, r.run_date
    FROM snapshots s
    LEFT JOIN sites st ON s.source = st.source
    LEFT JOIN capture_runs r ON s.run_id = r.run_id
),
rules AS (
    SELECT page_id, 'unknown_source' AS rule FROM j WHERE site IS NULL
    UNION ALL SELECT page_id, 'bad_kind' FROM j WHERE kind IS NULL OR kind NOT IN ('listing', 'detail')
    UNION ALL SELECT page_id, 'no_html' FROM j WHERE html IS NULL
    UNION ALL SELECT page_id, 'truncated' FROM j
        WHERE html IS NOT NULL AND lower(right(rtrim(html, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), 7)) <> '</html>'
    UNION ALL SELECT page_id, 'term_on_detail' FROM j WHERE kind = 'detail' AND term IS NOT NULL
    UNION ALL SELECT page_id, 'missing_term' FROM j
        WHERE kind = 'listing' AND coalesce(searchable, false) AND (term IS NULL OR trim(term) = '')
    UNION ALL SELECT page_id, 'unknown_run' FROM j
        WHERE run_id IS NOT NULL AND (r_id IS NULL OR r_source <> source)
    UNION ALL SELECT page_id, 'arrived_before_capture' FROM j WHERE received_at < captured_at
    UNION ALL SELECT page_id, 'outside_run_day' FROM j
        WHERE r_id IS NOT NULL AND abs(datediff('day', CAST(captured_at AS DATE), run_date)) > 1
)
SELECT page_id, rule FROM rules
"""
