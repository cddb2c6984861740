"""Jobs over the core layer: enrichment and reporting marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfold.operators import core as K
from jobfold.operators import enrich as E
from jobfold.operators import marts as M
from jobfold.operators import salaries as S
from jobfold.operators import versions as R
from jobfold.operators.search import best_matches, word_index
from jobfold.session import fresh_dir, materialize
from jobfold.sinks.tables import replace_table
from jobfold.sources.tables import read_table


def _core(spark, data_dir):
    return K.core_vacancies(read_table(spark, data_dir, "raw_vacancies"))


def _table(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _core_staged(spark, data_dir):
    """core_vacancies written once, for plans that read it in several branches."""
    return materialize(_core(spark, data_dir), "core")


def core_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, typed row per vacancy across all sites."""
    return _core(spark, data_dir)


def clean_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions without bullets, control characters and repeated lines."""
    return E.clean_description(_core(spark, data_dir))


def vacancy_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technologies each vacancy mentions."""
    return E.vacancy_stack(_core(spark, data_dir), _table(spark, data_dir, "tech_aliases"))


def classify_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seniority of each vacancy."""
    return E.classify_level(_core(spark, data_dir), _table(spark, data_dir, "keyword_rules"))


def classify_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Professional direction of each vacancy."""
    return E.classify_direction(_core(spark, data_dir), _table(spark, data_dir, "keyword_rules"))


def unmapped_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with open vacancies that have no industry mapping."""
    return M.unmapped_companies(_core(spark, data_dir), _table(spark, data_dir, "company_industries"))


def industry_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of open vacancies per industry."""
    return M.industry_share(_core(spark, data_dir), _table(spark, data_dir, "company_industries"))


def remote_vacancy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of open vacancies per site that are remote."""
    return M.remote_vacancy_share(_core(spark, data_dir))


def top_companies_by_open(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Companies with the most open vacancies per site."""
    return M.top_companies_by_open(_core(spark, data_dir), k)


def technology_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open vacancies per technology and its share."""
    core = _core_staged(spark, data_dir)
    return M.technology_demand(core, E.vacancy_stack(core, _table(spark, data_dir, "tech_aliases")))


def technology_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technology pairs asked for together."""
    core = _core(spark, data_dir)
    return M.technology_cooccurrence(core, E.vacancy_stack(core, _table(spark, data_dir, "tech_aliases")))


def technology_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly seen vacancies per technology and week."""
    core = _core(spark, data_dir)
    return M.technology_trend_weekly(core, E.vacancy_stack(core, _table(spark, data_dir, "tech_aliases")))


def top_technologies_by_direction(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Most demanded technologies per direction."""
    core = _core_staged(spark, data_dir)
    stacks = E.vacancy_stack(core, _table(spark, data_dir, "tech_aliases"))
    directions = E.classify_direction(core, _table(spark, data_dir, "keyword_rules"))
    return M.top_technologies_by_direction(core, stacks, directions, k)


def days_open_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days open per site and seniority level."""
    raw = read_table(spark, data_dir, "raw_vacancies")
    core = K.core_vacancies(raw)
    levels = E.classify_level(core, _table(spark, data_dir, "keyword_rules"))
    return M.days_open_by_level(R.vacancy_lifetimes(raw), levels)


def open_closed_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly opened/closed/open mart with rollup subtotals."""
    raw = read_table(spark, data_dir, "raw_vacancies")
    core = materialize(K.core_vacancies(raw), "core")
    rules = _table(spark, data_dir, "keyword_rules")
    return M.open_closed_by_month(core, E.classify_level(core, rules), E.classify_direction(core, rules), raw)


def custom_mart(
    spark: SparkSession, data_dir: str, where=None, dims=("company", "level_label"),
    measures=("vacancies", "open", "closed", "avg_days_open"),
) -> DataFrame:
    """A mart on request: filter, dimensions and measures over enriched core rows.

    ``where`` is a Column over core columns; by default the sber vacancies.
    """
    raw = read_table(spark, data_dir, "raw_vacancies")
    where = F.col("source") == "sber" if where is None else where
    core = materialize(K.core_vacancies(raw).where(where), "core")
    rules = _table(spark, data_dir, "keyword_rules")
    return M.custom_mart(
        core, lambda rows: E.classify_level(rows, rules), lambda rows: E.classify_direction(rows, rules),
        R.vacancy_lifetimes(raw), where, list(dims), list(measures),
    )


def salary_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower and upper monthly pay and currency of every captured salary text."""
    captures = S.with_bounds(_table(spark, data_dir, "salary_captures"))
    return captures.select("capture_id", "salary_from", "salary_to", "currency")


def salary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """What open vacancies pay, by direction and seniority."""
    core = _core_staged(spark, data_dir).where(F.col("status") == "existing")
    rules = _table(spark, data_dir, "keyword_rules")
    return S.salary_mart(core, E.classify_level(core, rules), E.classify_direction(core, rules), _table(spark, data_dir, "salary_captures"))


def vacancy_search(spark: SparkSession, data_dir: str, k: int = 20, index_root: str | None = None) -> DataFrame:
    """The ``k`` open vacancies that match each active search term best.

    The word index is written as a table at ``index_root``, for later searches to read.
    """
    from jobfold.plans.config import active_terms

    index = word_index(K.open_core(_core(spark, data_dir)))
    folder = replace_table(index, index_root or fresh_dir(spark, "word-index"))
    return best_matches(spark.read.parquet(folder), active_terms(_table(spark, data_dir, "search_terms")), k)


def term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current open vacancies whose title holds every word of a search term."""
    from jobfold.plans.config import active_terms

    current = R.current_versions(read_table(spark, data_dir, "raw_vacancies"))
    return M.term_matches(active_terms(_table(spark, data_dir, "search_terms")), current)


def personalized_offers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k open vacancies per applicant by industry match and stack overlap."""
    core = _core_staged(spark, data_dir)
    aliases = _table(spark, data_dir, "tech_aliases")
    return M.personalized_offers(
        _table(spark, data_dir, "applicants"), core, E.vacancy_stack(core, aliases),
        _table(spark, data_dir, "company_industries"), aliases, k,
    )


def near_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vacancies whose cleaned descriptions are near copies."""
    from jobfold.operators.similarity import near_duplicate_pairs

    return near_duplicate_pairs(E.clean_description(_core(spark, data_dir)))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vacancy with a description, and the group of those whose descriptions are near copies."""
    from jobfold.operators.reposts import near_copy_groups

    return near_copy_groups(E.clean_description(_core(spark, data_dir)))


def learned_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seniority learned from vacancies with an explicit level, predicted for all."""
    from jobfold.operators.learned import learn_levels

    core = _core_staged(spark, data_dir)
    return learn_levels(core, E.classify_level(core, _table(spark, data_dir, "keyword_rules")))


def learned_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction learned from the search terms vacancies were listed under."""
    from jobfold.operators.extract import listing_cards
    from jobfold.operators.learned import learn_directions

    return learn_directions(_core(spark, data_dir), listing_cards(_table(spark, data_dir, "snapshots")))


def learned_stack_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technology tags learned from tagged yandex vacancies, applied to all."""
    from jobfold.operators.learned import learn_stack_tags

    return learn_stack_tags(_core(spark, data_dir))


def search_term_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of what a search term should find the site searches returned.

    For each active term and site: ``matching`` counts open vacancies whose
    title holds every word of the term (as in term_matches), ``found`` those
    of them that a listing captured under that term (trimmed, lower-cased)
    showed, and ``recall`` is found / matching.
    """
    from jobfold.operators.extract import listing_cards
    from jobfold.plans.config import active_terms

    current = R.current_versions(read_table(spark, data_dir, "raw_vacancies"))
    matches = M.term_matches(active_terms(_table(spark, data_dir, "search_terms")), current).select(
        "term", "source", "link", F.lower(F.trim(F.regexp_replace("term", r"(?U)\s+", " "))).alias("t")
    )
    listed = listing_cards(_table(spark, data_dir, "snapshots")).where(F.col("term").isNotNull()).select(
        "source", "link", F.lower(F.trim(F.regexp_replace("term", r"(?U)\s+", " "))).alias("t")
    ).distinct().withColumn("seen", F.lit(True))
    j = matches.join(listed, ["source", "link", "t"], "left")
    return j.groupBy("term", "source").agg(
        F.count(F.lit(1)).alias("matching"), F.count_if(F.col("seen").isNotNull()).alias("found")
    ).withColumn("recall", F.col("found") / F.col("matching"))
