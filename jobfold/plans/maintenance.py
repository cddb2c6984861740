"""Table maintenance: log compaction, core upsert, mart builds and load health."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobfold.operators import core as K
from jobfold.operators import enrich as E
from jobfold.operators import extract as X
from jobfold.operators import marts as M
from jobfold.operators import versions as R
from jobfold.plans.loads import read_log
from jobfold.session import fresh_dir, materialize
from jobfold.sinks.tables import latest_rows, replace_table
from jobfold.sources.tables import read_table

log = logging.getLogger(__name__)


def replace_log(rows: DataFrame, root: str) -> DataFrame:
    """Put ``rows`` in place of the raw log at ``root`` once it is written in full; the log as it then reads."""
    spark = rows.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = rows.repartitionByRange(parts, "source", "load_month", "link").sortWithinPartitions("source", "load_month", "link")
    return read_log(spark, replace_table(rows, root, ("source", "load_month")))


def raw_log_compaction(spark: SparkSession, data_dir: str, log_root: str | None = None) -> DataFrame:
    """Replace the raw log at ``log_root`` by one that holds only each vacancy's current row."""
    current = R.current_versions(read_table(spark, data_dir, "raw_vacancies"))
    return replace_log(current, log_root or fresh_dir(spark, "raw-log"))


def raw_log_repair(spark: SparkSession, data_dir: str, log_root: str | None = None) -> DataFrame:
    """Replace the raw log at ``log_root`` by one without replays, conflicts, orphan or missing cancel rows."""
    repaired = R.repaired_log(read_table(spark, data_dir, "raw_vacancies"))
    return replace_log(repaired, log_root or fresh_dir(spark, "raw-log"))


def with_digest(core: DataFrame, aliases: DataFrame, rules: DataFrame) -> DataFrame:
    """Core rows with ``digest``, which changes when the row or a dictionary does, and so when its enrichment may."""
    words = [d.agg(F.bit_xor(F.xxhash64(F.to_json(F.struct(*d.columns))))).first()[0] for d in (aliases, rules)]
    row = F.to_json(F.struct(*K.CORE_COLUMNS), {"ignoreNullFields": "false"})
    return core.withColumn("digest", F.md5(F.concat_ws(" ", row, F.lit(str(words)))))


def enriched_core(core: DataFrame, aliases: DataFrame, rules: DataFrame) -> DataFrame:
    """Core rows with the cleaned description, stack, level and direction; further columns stay."""
    clean = E.clean_description(core)
    return (
        core.drop("description")
        .join(clean.withColumnRenamed("description_clean", "description"), "vacancy_key")
        .join(E.vacancy_stack(core, aliases), "vacancy_key")
        .join(E.classify_level(core, rules).select("vacancy_key", "level_label"), "vacancy_key")
        .join(E.classify_direction(core, rules).select("vacancy_key", "direction"), "vacancy_key")
        .select(*K.CORE_COLUMNS, "stack", "level_label", "direction", *[c for c in core.columns if c not in K.CORE_COLUMNS])
    )


def upsert_core(spark: SparkSession, raw: DataFrame, aliases: DataFrame, rules: DataFrame, core_root: str) -> DataFrame:
    """Merge the current vacancies of the log ``raw`` into the core table at ``core_root``; the table as it then reads.

    Only rows that are new or differ are enriched and written, as a state of
    their own (:func:`latest_rows`), so untouched rows are neither read twice
    nor written again. Keys that the log no longer has stay, and a second run
    writes nothing. The first run makes the table.
    """
    core = with_digest(K.core_vacancies(raw), aliases, rules)
    try:
        core = core.join(latest_rows(spark, core_root, "vacancy_key").select("vacancy_key", "digest"), ["vacancy_key", "digest"], "left_anti")
    except FileNotFoundError:
        log.info("making the core table at %s", core_root)
    changed = materialize(core, "changed-core")
    if not changed.isEmpty():
        replace_table(enriched_core(changed, aliases, rules), core_root)
    return latest_rows(spark, core_root, "vacancy_key").drop("digest")


def core_vacancies_upsert(spark: SparkSession, data_dir: str, core_root: str) -> DataFrame:
    """Bring the core table at ``core_root`` up to the raw log, enriching only what has changed."""
    names = ("raw_vacancies", "tech_aliases", "keyword_rules")
    return upsert_core(spark, *[read_table(spark, data_dir, n) for n in names], core_root)


def standard_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = read_table(spark, data_dir, "raw_vacancies")
    core = K.core_vacancies(raw)
    rules = read_table(spark, data_dir, "keyword_rules")
    aliases = read_table(spark, data_dir, "tech_aliases")
    levels = E.classify_level(core, rules)
    return {
        "open_closed_by_month": M.open_closed_by_month(core, levels, E.classify_direction(core, rules), raw),
        "days_open_by_level": M.days_open_by_level(R.vacancy_lifetimes(raw), levels),
        "technology_demand": M.technology_demand(core, E.vacancy_stack(core, aliases)),
        "industry_share": M.industry_share(core, read_table(spark, data_dir, "company_industries")),
    }


def standard_marts_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the four standard marts, each a table of its own under ``out_dir``; one row per mart.

    A mart is replaced as a whole: ``current_folder(spark, f"{out_dir}/<mart>")``
    names the old table until the new one is complete.
    """
    out_dir = out_dir or fresh_dir(spark, "marts")
    rows = []
    for name, df in standard_marts(spark, data_dir).items():
        rows.append((name, spark.read.parquet(replace_table(df, f"{out_dir}/{name}")).count()))
    return spark.createDataFrame(rows, "mart string, rows bigint")


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing descriptions, volume change and extraction error rate per load."""
    raw = read_table(spark, data_dir, "raw_vacancies").where(F.col("sign") == 1)
    desc = F.col("description")
    missing = desc.isNull() | (desc == "") | (F.lower(desc) == "nan")
    loads = raw.groupBy("source", F.col("date_of_download").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("no_description")
    )
    w = Window.partitionBy("source").orderBy("load_date")
    loads = loads.withColumn("prev_rows", F.lag("rows").over(w)) \
        .withColumn("change", F.col("rows") - F.col("prev_rows"))
    runs = read_table(spark, data_dir, "capture_runs").select("run_id", F.col("source").alias("run_source"), "run_date")
    cards = X.card_records(read_table(spark, data_dir, "snapshots")).where(F.col("card_pos").isNotNull())
    errors = cards.join(runs, "run_id").where(F.col("run_source") == F.col("source")).groupBy(
        "source", F.col("run_date").alias("load_date")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNotNull()).alias("bad"))
    out = loads.join(errors, ["source", "load_date"], "left")
    return out.select(
        "source", "load_date", "rows", "no_description", "prev_rows", "change",
        F.when(F.col("n") > 0, F.col("bad") / F.col("n")).alias("error_rate"),
    )

