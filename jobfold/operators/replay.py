"""Many capture runs applied to the versioned log in one pass.

Applying a run compares it with the current versions, and so depends on every
run before it. But a vacancy's versions depend only on what its own site's runs
showed of it, so all runs are applied at once: each vacancy's current version
and its cards are put in order of the runs, and every card is compared with the
one before it. A group holds at most one card and one bad card for each run, so
no vacancy is large, and the number of Spark jobs doesn't grow with the runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobfold.functions.dates import load_month
from jobfold.operators.changes import COMPARED, RAW_SCHEMA, conform

#: What a vacancy's row tells: the version it had, its card in a run, or that a run showed it in a card that was bad.
HAD, SHOWN, SEEN = 0, 1, 2
#: Values that a later version keeps where a run could not read them.
KEPT = ("description", "tags")


def closing_runs(runs: DataFrame) -> DataFrame:
    """``runs`` with how many runs that can close vacancies their site has before and through each.

    Only a complete run with readable pages tells that a vacancy is gone.
    """
    closes = (F.col("complete") & F.col("readable")).cast("int")
    through = F.sum(closes).over(Window.partitionBy("source").orderBy("run_date", "run_id"))
    return runs.withColumn("through", through).withColumn("before", F.col("through") - closes)


def vacancy_versions(batches: DataFrame, seen: DataFrame, runs: DataFrame, current: DataFrame) -> DataFrame:
    """All versions that ``runs`` give to the vacancies in ``current`` and in ``batches``, and the current ones.

    ``batches`` has raw-log columns and ``run_id``, one row per run and vacancy;
    ``seen`` has ``run_id, source, link`` of bad cards; ``runs`` has ``run_id,
    source, run_date, complete, readable``; ``current`` is the current version
    of each vacancy before the runs. Rows of other runs, or of another site's
    run, are ignored.

    Returns raw-log columns with ``sign`` 1, ``run_id`` and ``label`` of the run
    that made the version (NULL for those of ``current``), and ``next_run_id``
    and ``next_label`` of the run that replaced it (NULL while it is current).
    """
    runs = closing_runs(runs)
    at = runs.select("run_id", "source", "run_date", "before", "through")
    shown = conform(batches, keep=("run_id",)).join(at, ["run_id", "source"]).withColumn("kind", F.lit(SHOWN))
    bad = seen.select("run_id", "source", "link").distinct().join(at, ["run_id", "source"]).withColumn("kind", F.lit(SEEN))
    had = conform(current).withColumns({"kind": F.lit(HAD), "before": F.lit(0).cast("long"), "through": F.lit(0).cast("long")})
    rows = had.unionByName(shown, allowMissingColumns=True).unionByName(bad, allowMissingColumns=True)

    vacancy = Window.partitionBy("source", "link")
    in_order = vacancy.orderBy("run_date", "run_id", "kind")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    # A vacancy closes in the first closing run between a card and the next sign of it.
    next_sign = F.lead("before").over(in_order)
    rows = rows.withColumns({
        "card": F.count_if(F.col("kind") != SEEN).over(so_far),
        "closing": F.when(next_sign.isNull() | (next_sign > F.col("through")), F.col("through") + 1),
    }).withColumn("closing", F.min("closing").over(Window.partitionBy("source", "link", "card")))
    closers = runs.where(F.col("complete") & F.col("readable")).select(
        "source", F.col("through").alias("closing"), F.col("run_id").alias("close_run"), F.col("run_date").alias("close_date")
    )
    rows = rows.where(F.col("kind") != SEEN).join(closers, ["source", "closing"], "left")

    closed = (F.col("status") == "existing") & F.col("close_run").isNotNull()
    rows = rows.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in KEPT}).withColumn("closed", closed)
    values = F.struct(*COMPARED)
    before = F.lag(F.struct(values.alias("values"), ((F.col("status") == "closed") | F.col("closed")).alias("closed"))).over(in_order)
    rows = rows.withColumn("_before", before).withColumn(
        "label",
        F.when(F.col("kind") == HAD, F.lit(None))
        .when(F.col("_before").isNull(), "new")
        .when(F.col("_before.closed"), "reopened")
        .when(F.col("_before.values").eqNullSafe(values), "unchanged")
        .otherwise("changed"),
    )
    steps = F.when(F.col("kind") == HAD, F.col("version")).otherwise((F.col("label") != "unchanged").cast("long"))
    rows = rows.withColumns({
        "version": F.sum(steps + F.col("closed").cast("long")).over(so_far) - F.col("closed").cast("long"),
        "date_created": F.first("date_created").over(so_far),
    })

    def version(number, run, label, status, date_closed, day, month):
        return F.struct(
            number.alias("version"), run.alias("run_id"), label.alias("label"), status.alias("status"),
            date_closed.alias("date_closed"), day.alias("date_of_download"), month.alias("load_month"),
        )

    own = version(*(F.col(c) for c in ("version", "run_id", "label", "status", "date_closed", "date_of_download", "load_month")))
    end = version(F.col("version") + 1, F.col("close_run"), F.lit("closed"), F.lit("closed"),
                  F.col("close_date"), F.col("close_date"), load_month(F.col("close_date")))
    made = F.array_compact(F.array(F.when(~F.col("label").eqNullSafe("unchanged"), own), F.when(F.col("closed"), end)))
    versions = rows.select(
        "source", "link", *COMPARED, "date_created", F.lit(1).cast("byte").alias("sign"), F.inline(made)
    )
    after = F.lead(F.struct("run_id", "label")).over(vacancy.orderBy("version"))
    return conform(versions.withColumn("_after", after).withColumns(
        {"next_run_id": F.col("_after.run_id"), "next_label": F.col("_after.label")}
    ), keep=("run_id", "label", "next_run_id", "next_label"))


def log_rows(versions: DataFrame) -> DataFrame:
    """What the runs behind :func:`vacancy_versions` append to the log, with ``run_id`` and ``label``.

    Every new version, and a cancel row for every version that a later one replaced.
    """
    values = [F.col(f.name) for f in RAW_SCHEMA.fields if f.name != "sign"]

    def row(sign, run, label):
        return F.struct(*values, F.lit(sign).cast("byte").alias("sign"), run.alias("run_id"), label.alias("label"))

    rows = F.array_compact(F.array(
        F.when(F.col("run_id").isNotNull(), row(1, F.col("run_id"), F.col("label"))),
        F.when(F.col("next_run_id").isNotNull(), row(-1, F.col("next_run_id"), F.col("next_label"))),
    ))
    return conform(versions.select(F.inline(rows)), keep=("run_id", "label"))


def current_after(versions: DataFrame) -> DataFrame:
    """The current version of each vacancy after the runs behind :func:`vacancy_versions`."""
    return conform(versions.where(F.col("next_run_id").isNull()))


def run_summary(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """What each of ``runs`` appended: its new versions by label, and its cancel rows.

    ``rows`` are :func:`log_rows`. Runs that appended nothing have zeros.
    """
    added = F.col("sign") == 1
    counts = rows.groupBy("run_id").agg(
        *[F.count_if(added & (F.col("label") == label)).alias(label) for label in ("new", "changed", "closed", "reopened")],
        F.count_if(~added).alias("cancels"),
    )
    zero = F.lit(0).cast("long")
    return runs.join(counts, "run_id", "left").select(
        "run_id", "source", "run_date", "complete",
        *[F.coalesce(c, zero).alias(c) for c in ("new", "changed", "closed", "reopened", "cancels")],
    )
