"""Reporting marts over the raw log and the enriched core layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfold.functions.dates import load_month
from jobfold.operators.core import open_core, vacancy_key
from jobfold.session import materialize


def normalized_company(col):
    """Company compared loosely: trimmed, whitespace runs made one space, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")))


def partition_row_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy("source", "load_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sign") == 1).alias("plus_rows"),
        F.count_if(F.col("sign") == -1).alias("minus_rows"),
        F.count_distinct("link").alias("links"),
        F.min("date_of_download").alias("min_download"),
        F.max("date_of_download").alias("max_download"),
    )


def vacancies_per_source(raw: DataFrame) -> DataFrame:
    """First loads (sign 1, version 1) per (source, date_of_download)."""
    first = raw.where((F.col("sign") == 1) & (F.col("version") == 1))
    return first.groupBy("source", "date_of_download").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("link").alias("links")
    )


def industry_mapping(company_industries: DataFrame) -> DataFrame:
    """One industry per normalized company; the smallest company value wins."""
    m = company_industries.select(
        normalized_company(F.col("company")).alias("company_norm"), "company", "industry"
    )
    return m.groupBy("company_norm").agg(
        F.min(F.struct("company", "industry")).getField("industry").alias("industry")
    )


def unmapped_companies(core: DataFrame, company_industries: DataFrame) -> DataFrame:
    o = open_core(core).where(F.col("company").isNotNull()).select(
        "source", normalized_company(F.col("company")).alias("company_norm")
    )
    left = o.join(industry_mapping(company_industries), "company_norm", "left_anti")
    return left.groupBy("company_norm").agg(
        F.count(F.lit(1)).alias("vacancies"), F.count_distinct("source").alias("sources")
    )


def with_industry(core: DataFrame, company_industries: DataFrame) -> DataFrame:
    return core.withColumn("company_norm", normalized_company(F.col("company"))).join(
        industry_mapping(company_industries), "company_norm", "left"
    )


def industry_share(core: DataFrame, company_industries: DataFrame) -> DataFrame:
    o = with_industry(open_core(core), company_industries)
    per = o.groupBy("industry").agg(F.count(F.lit(1)).alias("vacancies"))
    total = F.sum("vacancies").over(Window.partitionBy())
    return per.select("industry", "vacancies", (F.col("vacancies") * 100.0 / total).alias("percent"))


def remote_vacancy_share(core: DataFrame) -> DataFrame:
    words = ("удалённо", "удаленно", "remote")
    loc, name = F.lower(F.col("location")), F.lower(F.col("name"))
    remote = F.lit(False)
    for w in words:
        remote = remote | F.coalesce(loc.contains(w), F.lit(False)) | F.coalesce(
            name.contains(w), F.lit(False)
        )
    per = open_core(core).groupBy("source").agg(
        F.count(F.lit(1)).alias("open"), F.count_if(remote).alias("remote")
    )
    return per.withColumn("share", F.col("remote") / F.col("open"))


def top_companies_by_open(core: DataFrame, k: int = 10) -> DataFrame:
    o = open_core(core).select("source", F.trim("company").alias("company")).where(
        F.col("company").isNotNull()
    )
    per = o.groupBy("source", "company").agg(F.count(F.lit(1)).alias("open"))
    w = Window.partitionBy("source").orderBy(F.desc("open"), F.asc("company"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "source", "rank", "company", "open"
    )


def technology_demand(core: DataFrame, stacks: DataFrame) -> DataFrame:
    o = materialize(open_core(core).select("vacancy_key", "source"), "open-vacancies")
    n_open = o.count()
    per = (
        o.join(stacks, "vacancy_key")
        .select("source", F.explode("stack").alias("technology"))
        .groupBy("technology")
        .agg(F.count(F.lit(1)).alias("open_vacancies"), F.count_distinct("source").alias("sources"))
    )
    w = Window.orderBy(F.desc("open_vacancies"), F.asc("technology"))
    return per.select(
        "technology", "open_vacancies",
        (F.col("open_vacancies") / F.lit(n_open)).alias("share"), "sources",
        F.row_number().over(w).alias("rank"),
    )


def technology_cooccurrence(core: DataFrame, stacks: DataFrame) -> DataFrame:
    """Pairs of technologies in one open vacancy's stack.

    A stack holds each technology once and is bounded by the dictionary, so
    its pairs are generated inside the row; the counts then aggregate with
    map-side combining.
    """
    s = open_core(core).select("vacancy_key").join(stacks, "vacancy_key")
    singles = s.select(F.explode("stack").alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("n"))
    pairs = s.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("stack"),
                    lambda a: F.transform(
                        F.filter(F.col("stack"), lambda b: b > a),
                        lambda b: F.struct(a.alias("tech_a"), b.alias("tech_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.*")
    together = pairs.groupBy("tech_a", "tech_b").agg(F.count(F.lit(1)).alias("together"))
    a = singles.select(F.col("t").alias("tech_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("t").alias("tech_b"), F.col("n").alias("n_b"))
    j = together.join(a, "tech_a").join(b, "tech_b")
    return j.select(
        "tech_a", "tech_b", "together",
        (F.col("together") / (F.col("n_a") + F.col("n_b") - F.col("together"))).alias("jaccard"),
    )


def technology_trend_weekly(core: DataFrame, stacks: DataFrame) -> DataFrame:
    week = F.date_sub(F.col("first_seen"), (F.dayofweek("first_seen") + 5) % 7)
    c = core.select("vacancy_key", week.alias("week_start")).join(stacks, "vacancy_key")
    totals = c.groupBy("week_start").agg(F.count(F.lit(1)).alias("week_total"))
    per = c.select("week_start", F.explode("stack").alias("technology")).groupBy(
        "week_start", "technology"
    ).agg(F.count(F.lit(1)).alias("new_vacancies"))
    return per.join(totals, "week_start")


def top_technologies_by_direction(core: DataFrame, stacks: DataFrame, directions: DataFrame, k: int = 5) -> DataFrame:
    o = (
        open_core(core).select("vacancy_key")
        .join(directions.where(F.col("direction").isNotNull()), "vacancy_key")
        .join(stacks, "vacancy_key")
    )
    per = o.select("direction", F.explode("stack").alias("technology")).groupBy(
        "direction", "technology"
    ).agg(F.count(F.lit(1)).alias("vacancies"))
    w = Window.partitionBy("direction").orderBy(F.desc("vacancies"), F.asc("technology"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "direction", "rank", "technology", "vacancies"
    )


def enriched_core(core: DataFrame, levels: DataFrame, directions: DataFrame) -> DataFrame:
    return core.join(levels.select("vacancy_key", "level_label"), "vacancy_key", "left").join(
        directions.select("vacancy_key", "direction"), "vacancy_key", "left"
    )


def days_open_by_level(lifetimes: DataFrame, levels: DataFrame) -> DataFrame:
    lt = lifetimes.withColumn("vacancy_key", vacancy_key(F.col("source"), F.col("link")))
    j = lt.join(levels.select("vacancy_key", "level_label"), "vacancy_key", "left")
    closed = F.col("status") == "closed"
    is_open = F.col("status") == "existing"
    return j.groupBy("source", "level_label").agg(
        F.count(F.lit(1)).alias("vacancies"),
        F.count_if(closed).alias("closed"),
        F.avg(F.when(closed, F.col("days_open"))).alias("avg_days_closed"),
        F.max("days_open").cast("int").alias("max_days_open"),
        F.avg(F.when(is_open, F.col("days_open"))).alias("avg_age_open"),
    )


def days_open_quantiles(lifetimes: DataFrame) -> DataFrame:
    q = F.percentile_approx("days_open", [0.5, 0.9, 0.99], 10000)
    return lifetimes.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "source", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def open_closed_by_month(core: DataFrame, levels: DataFrame, directions: DataFrame, raw: DataFrame) -> DataFrame:
    """Opened, closed and open-at-end counts per month with rollup subtotals.

    Each vacancy emits events (opened, closed, entering and leaving the open
    count); one grouping-sets aggregation counts them at all four rollup
    levels, and a running sum over months gives open_at_end without
    expanding vacancies into months. Every month is listed for every
    dimension combination that has a vacancy; ``rolled`` tells a rolled-up
    NULL from a NULL label.
    """
    e = materialize(enriched_core(core, levels, directions).select(
        "source", "level_label", "direction", "first_seen", "status", "date_closed"
    ), "monthly-mart-input")
    span = e.agg(F.min("first_seen")).first()[0], raw.agg(F.max("date_of_download")).first()[0]
    if span[0] is None or span[1] is None:
        return e.sparkSession.createDataFrame([], OPEN_CLOSED_SCHEMA)
    dims = ["source", "level_label", "direction"]
    month_seq = F.transform(
        F.sequence(F.trunc(F.lit(span[0]), "month"), F.trunc(F.lit(span[1]), "month"),
                   F.expr("interval 1 month")),
        lambda m: load_month(m),
    )
    # Events per vacancy: opened in its first month (+1 open), closed in the
    # month of date_closed, and leaving the open count in the month it is
    # closed by (never before it opened; at once when closed without a date).
    first_m = load_month(F.col("first_seen"))
    is_closed = F.col("status") == "closed"
    close_m = load_month(F.col("date_closed"))
    leave_m = F.when(close_m.isNull(), first_m).otherwise(F.greatest(first_m, close_m))
    ev = F.array(
        F.struct(first_m.alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c"), F.lit(1).alias("d")),
        F.when(is_closed & close_m.isNotNull(), F.struct(
            close_m.alias("month"), F.lit(0).alias("o"), F.lit(1).alias("c"), F.lit(0).alias("d"))),
        F.when(is_closed, F.struct(
            leave_m.alias("month"), F.lit(0).alias("o"), F.lit(0).alias("c"), F.lit(-1).alias("d"))),
    )
    events = e.select(*dims, F.explode(F.array_compact(ev)).alias("ev")).select(*dims, "ev.*")
    sets = [["month", *dims[:n]] for n in range(len(dims), -1, -1)]
    counted = events.groupingSets(sets, "month", *dims).agg(
        F.sum("o").alias("opened"), F.sum("c").alias("closed"), F.sum("d").alias("delta"),
        (F.grouping("level_label") + F.grouping("direction") + F.grouping("source")).alias("rolled"),
    )
    levels_ = F.array(*[
        F.struct(*[(F.col(d) if i < n else F.lit(None).cast("string")).alias(d) for i, d in enumerate(dims)],
                 F.lit(len(dims) - n).alias("rolled"))
        for n in range(len(dims), -1, -1)
    ])
    grid = (
        e.select(F.explode(levels_).alias("g")).select("g.*").distinct()
        .select("rolled", *dims, F.explode(month_seq).alias("month"))
    )
    keys = ["rolled", "month", *dims]
    cond = [grid[k].eqNullSafe(counted[k]) for k in keys]
    g = grid.join(counted, cond, "left").select(
        *[grid[k] for k in keys],
        F.coalesce(counted["opened"], F.lit(0)).alias("opened"),
        F.coalesce(counted["closed"], F.lit(0)).alias("closed"),
        F.coalesce(counted["delta"], F.lit(0)).alias("delta"),
    )
    w = Window.partitionBy("rolled", *dims).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return g.select(
        F.col("month").cast("int").alias("month"), *dims, F.col("rolled").cast("int").alias("rolled"),
        F.col("opened").cast("long").alias("opened"), F.col("closed").cast("long").alias("closed"),
        F.sum("delta").over(w).cast("long").alias("open_at_end"),
    )


OPEN_CLOSED_SCHEMA = T.StructType([
    T.StructField("month", T.IntegerType()), T.StructField("source", T.StringType()),
    T.StructField("level_label", T.StringType()), T.StructField("direction", T.StringType()),
    T.StructField("rolled", T.IntegerType()), T.StructField("opened", T.LongType()),
    T.StructField("closed", T.LongType()), T.StructField("open_at_end", T.LongType()),
])


CUSTOM_DIMENSIONS = ("source", "company", "location", "level_label", "direction", "first_month")
CUSTOM_MEASURES = ("vacancies", "open", "closed", "avg_days_open")


def custom_mart(core, levels, directions, lifetimes, where, dims, measures) -> DataFrame:
    """Filter, group by the chosen dimensions and compute the chosen measures.

    ``where`` is a condition on core columns; ``levels`` and ``directions``
    classify the core rows that it leaves.
    """
    unknown = [d for d in dims if d not in CUSTOM_DIMENSIONS] + [
        m for m in measures if m not in CUSTOM_MEASURES
    ]
    if unknown:
        raise ValueError(f"unsupported dimensions or measures: {unknown}")
    e = core.where(where).withColumn("first_month", load_month(F.col("first_seen")))
    # What isn't asked for isn't worked out.
    if "level_label" in dims:
        e = e.join(levels(e).select("vacancy_key", "level_label"), "vacancy_key", "left")
    if "direction" in dims:
        e = e.join(directions(e).select("vacancy_key", "direction"), "vacancy_key", "left")
    if "avg_days_open" in measures:
        e = e.join(lifetimes.select(vacancy_key(F.col("source"), F.col("link")).alias("vacancy_key"), "days_open"), "vacancy_key", "left")
    agg = {
        "vacancies": F.count(F.lit(1)),
        "open": F.count_if(F.col("status") == "existing"),
        "closed": F.count_if(F.col("status") == "closed"),
        "avg_days_open": F.avg("days_open"),
    }
    return e.groupBy(*dims).agg(*[agg[m].alias(m) for m in measures])


TERM_WORD = r"(?U)[\p{L}\p{N}+#.]+"


def term_matches(terms: DataFrame, current: DataFrame) -> DataFrame:
    """(term, vacancy) pairs where every word of the term is a word of the title.

    Words join by value: each term word meets only the titles holding it, and
    a pair matches when the count of distinct joined words equals the term's.
    """
    t = terms.select(
        "term", F.array_distinct(F.regexp_extract_all(F.lower("term"), F.lit(TERM_WORD), 0)).alias("w")
    ).where(F.size("w") > 0)
    t_words = t.select("term", F.size("w").alias("n_words"), F.explode("w").alias("word"))
    v = current.where(F.col("status") == "existing").select("source", "link", "name")
    v_words = v.select(
        "source", "link",
        F.explode(F.array_distinct(F.regexp_extract_all(F.lower("name"), F.lit(TERM_WORD), 0))).alias("word"),
    )
    hits = t_words.join(v_words, "word").groupBy("term", "n_words", "source", "link").agg(
        F.count(F.lit(1)).alias("k")
    )
    matched = hits.where(F.col("k") == F.col("n_words")).select("term", "source", "link")
    return matched.join(v, ["source", "link"]).select("term", "source", "link", "name")


def applicant_stacks(applicants: DataFrame, aliases: DataFrame) -> DataFrame:
    """Applicant technologies: entries mapped through the aliases or by name."""
    a = applicants.select(
        "applicant_id", F.explode(F.coalesce("stack", F.array().cast("array<string>"))).alias("entry")
    ).select("applicant_id", F.lower(F.trim("entry")).alias("entry"))
    by_alias = aliases.select(F.lower(F.trim("alias")).alias("entry"), "technology")
    by_name = aliases.select(F.lower(F.trim("technology")).alias("entry"), "technology")
    lookup = by_alias.unionByName(by_name).distinct()
    mapped = a.join(lookup, "entry").select("applicant_id", "technology").distinct()
    return mapped


def applicant_profiles(applicants: DataFrame, aliases: DataFrame) -> DataFrame:
    """``applicant_id, profile, a_industry, technologies``: applicants with equal industry and stack share a profile."""
    stacks = applicant_stacks(applicants, aliases).groupBy("applicant_id").agg(F.array_sort(F.collect_set("technology")).alias("technologies"))
    industry = F.lower(F.trim("industry")).alias("a_industry")
    known = applicants.select("applicant_id", industry).join(stacks, "applicant_id", "left")
    return known.withColumn("profile", F.md5(F.to_json(F.struct("a_industry", "technologies"))))


#: A stack of more technologies has too many subsets to list; it is compared pair by pair.
WIDEST_LISTED = 10


def _subsets(stack):
    """Every non-empty subset of a sorted technology list, as ``id`` and ``size``."""
    none = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(0).alias("size")))
    with_next = lambda sets, technology: F.concat(sets, F.transform(sets, lambda s: F.struct(
        F.xxhash64(s["id"], technology).alias("id"), (s["size"] + 1).alias("size"))))
    return F.filter(F.aggregate(stack, none, with_next), lambda s: s["size"] > 0)


def stack_candidates(profiles: DataFrame, vacancies: DataFrame, k: int) -> DataFrame:
    """``profile, vacancy_key``: at least the ``k`` vacancies that share most technologies with each profile.

    ``profiles`` has ``profile, scope, technologies`` and ``vacancies`` has
    ``vacancy_key, first_seen, scope, stack``, one row for each scope it is in;
    both lists are sorted. Ties go to the latest ``first_seen``, then to the
    smallest key.

    What a profile shares with a vacancy is a subset of its technologies. The ``k``
    best vacancies that have a subset are found once for all profiles. So a profile
    meets a few vacancies for each of its subsets, not all that share a technology.
    """
    listed_v, listed_p = F.size("stack") <= WIDEST_LISTED, F.size("technologies") <= WIDEST_LISTED
    sets = vacancies.where(listed_v).select("vacancy_key", "first_seen", "scope", F.inline(_subsets(F.col("stack"))))
    per_set = Window.partitionBy("scope", "id").orderBy(F.desc("first_seen"), F.asc("vacancy_key"))
    best = materialize(sets.withColumn("r", F.row_number().over(per_set)).where(F.col("r") <= k), "best-per-subset")
    wanted = materialize(profiles.where(listed_p).select("profile", "scope", F.inline(_subsets(F.col("technologies")))), "wanted-subsets")

    # A subset with k vacancies leaves no room for those that share less, or as much and were seen earlier.
    score = F.struct("size", "first_seen")
    kth = best.where(F.col("r") == k).select("scope", "id", "first_seen")
    least = wanted.join(kth, ["scope", "id"]).groupBy("profile").agg(F.max(score).alias("least"))
    open_sets = wanted.join(least, "profile", "left").where(F.col("least").isNull() | (F.col("size") >= F.col("least.size")))
    near = open_sets.join(best.drop("size"), ["scope", "id"]).where(F.col("least").isNull() | (score >= F.col("least")))

    def sharing(some_profiles, some_vacancies):
        p = some_profiles.select("profile", "scope", F.explode("technologies").alias("technology"))
        return p.join(some_vacancies.select("vacancy_key", "scope", F.explode("stack").alias("technology")), ["scope", "technology"])

    found = [near, sharing(profiles.where(~listed_p), vacancies), sharing(profiles.where(listed_p), vacancies.where(~listed_v))]
    return reduce(DataFrame.unionByName, [f.select("profile", "vacancy_key") for f in found]).distinct()


def personalized_offers(applicants, core, stacks, company_industries, aliases, k: int = 10) -> DataFrame:
    """Top-k open vacancies per applicant: industry match, then stack overlap.

    Offers are ranked once for each distinct profile of industry and stack.
    Vacancies with the same (industry, stack) score alike for every profile, so
    only the k best of such a signature by (first_seen desc, vacancy_key) can
    ever rank. Profiles meet those that share most technologies
    (:func:`stack_candidates`), and where an industry has k open vacancies, its
    profiles meet only those: no other can beat them. A vacancy that matches on
    industry alone cannot beat its industry's k best, so only those are added for
    industry matches.
    """
    o = materialize(with_industry(open_core(core), company_industries).join(stacks, "vacancy_key").select(
        "vacancy_key", "first_seen", F.lower(F.col("industry")).alias("v_industry"), "stack"
    ).withColumn("sig", F.xxhash64("v_industry", F.lit("/"), "stack")), "open-signatures")
    people = materialize(applicant_profiles(applicants, aliases), "applicant-profiles")
    profiles = people.drop("applicant_id").dropDuplicates(["profile"])
    best_first = [F.desc("first_seen"), F.asc("vacancy_key")]
    per_sig = o.withColumn("r", F.row_number().over(Window.partitionBy("sig").orderBy(*best_first))) \
        .where(F.col("r") <= k).drop("r")

    full = o.groupBy("v_industry").count().where((F.col("count") >= k) & F.col("v_industry").isNotNull()).select(F.col("v_industry").alias("scope"))
    scoped = profiles.join(full, F.col("a_industry") == F.col("scope"), "left").select(
        "profile", F.coalesce("scope", F.lit("")).alias("scope"), "technologies"
    )
    scopes = F.array_distinct(F.array(F.lit(""), F.coalesce("v_industry", F.lit(""))))
    by_stack = stack_candidates(scoped, per_sig.select("vacancy_key", "first_seen", F.explode(scopes).alias("scope"), "stack"), k)

    top_ind = o.where(F.col("v_industry").isNotNull()).withColumn(
        "r", F.row_number().over(Window.partitionBy("v_industry").orderBy(*best_first))
    ).where(F.col("r") <= k).select("vacancy_key", "v_industry")
    by_industry = profiles.join(top_ind, F.col("a_industry") == F.col("v_industry")).select("profile", "vacancy_key")
    c = by_stack.unionByName(by_industry).distinct().join(
        o.select("vacancy_key", "first_seen", "v_industry", "stack"), "vacancy_key"
    ).join(profiles, "profile")
    match = F.coalesce(F.col("a_industry") == F.col("v_industry"), F.lit(False))
    overlap = F.when(F.col("technologies").isNull(), 0).otherwise(F.size(F.array_intersect("technologies", "stack")))
    w = Window.partitionBy("profile").orderBy(
        F.desc("industry_match"), F.desc("overlap"), F.desc("first_seen"), F.asc("vacancy_key")
    )
    ranked = c.select("profile", "vacancy_key", "first_seen", match.alias("industry_match"), overlap.alias("overlap")) \
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return people.select("applicant_id", "profile").join(ranked, "profile").select(
        "applicant_id", F.col("rank").cast("int").alias("rank"), "vacancy_key", "industry_match", "overlap"
    )


# DuckDB SQL of the marts that SQL states directly, for the tests.
PARTITION_ROW_COUNTS_SQL = """
SELECT source, load_month, count(*) AS rows, count(*) FILTER (WHERE sign = 1) AS plus_rows,
       count(*) FILTER (WHERE sign = -1) AS minus_rows, count(DISTINCT link) AS links,
       min(date_of_download) AS min_download, max(date_of_download) AS max_download
FROM raw_vacancies GROUP BY source, load_month
"""

VACANCIES_PER_SOURCE_SQL = """
SELECT source, date_of_download, count(*) AS rows, count(DISTINCT link) AS links
FROM raw_vacancies WHERE sign = 1 AND version = 1 GROUP BY source, date_of_download
"""


def _open_core_sql():
    from jobfold.operators.core import CORE_VACANCIES_SQL

    return f"SELECT * FROM ({CORE_VACANCIES_SQL}) WHERE status = 'existing'"


_NORM_SQL = "lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"
_MAPPING_SQL = f"""
    SELECT company_norm, arg_min(industry, company) AS industry FROM (
        SELECT {_NORM_SQL.format(c="company")} AS company_norm, company, industry
        FROM company_industries) GROUP BY company_norm
"""

REMOTE_SHARE_SQL = f"""
SELECT source, count(*) AS open, count(*) FILTER (WHERE
           coalesce(lower(location) LIKE '%удалённо%' OR lower(location) LIKE '%удаленно%'
                    OR lower(location) LIKE '%remote%', false)
        OR coalesce(lower(name) LIKE '%удалённо%' OR lower(name) LIKE '%удаленно%'
                    OR lower(name) LIKE '%remote%', false)) AS remote,
       remote / open AS share
FROM ({_open_core_sql()}) GROUP BY source
"""

TOP_COMPANIES_SQL = f"""
SELECT source, CAST(rank AS INTEGER) AS rank, company, open FROM (
    SELECT source, company, open,
           row_number() OVER (PARTITION BY source ORDER BY open DESC, company ASC) AS rank
    FROM (SELECT source, trim(company) AS company, count(*) AS open
          FROM ({_open_core_sql()}) WHERE company IS NOT NULL GROUP BY source, trim(company))
) WHERE rank <= 10
"""

UNMAPPED_COMPANIES_SQL = f"""
SELECT o.company_norm, count(*) AS vacancies, count(DISTINCT o.source) AS sources
FROM (SELECT source, {_NORM_SQL.format(c="company")} AS company_norm
      FROM ({_open_core_sql()}) WHERE company IS NOT NULL) o
WHERE o.company_norm NOT IN (SELECT company_norm FROM ({_MAPPING_SQL}))
GROUP BY o.company_norm
"""

INDUSTRY_SHARE_SQL = f"""
SELECT industry, vacancies, vacancies * 100.0 / sum(vacancies) OVER () AS percent FROM (
    SELECT m.industry, count(*) AS vacancies
    FROM (SELECT {_NORM_SQL.format(c="company")} AS company_norm FROM ({_open_core_sql()})) o
    LEFT JOIN ({_MAPPING_SQL}) m ON o.company_norm = m.company_norm
    GROUP BY m.industry
)
"""


def _technology_sql():
    from jobfold.operators.core import CORE_VACANCIES_SQL
    from jobfold.operators.enrich import CLASSIFY_DIRECTION_SQL, VACANCY_STACK_SQL

    open_stack = f"""
        SELECT o.vacancy_key, o.source, unnest(s.stack) AS technology
        FROM ({CORE_VACANCIES_SQL}) o JOIN ({VACANCY_STACK_SQL}) s ON o.vacancy_key = s.vacancy_key
        WHERE o.status = 'existing'
    """
    demand = f"""
WITH t AS ({open_stack}),
n AS (SELECT count(*) AS n FROM ({CORE_VACANCIES_SQL}) WHERE status = 'existing'),
per AS (SELECT technology, count(*) AS open_vacancies, count(DISTINCT source) AS sources FROM t GROUP BY 1)
SELECT technology, open_vacancies, open_vacancies / (SELECT n FROM n) AS share, sources,
       CAST(row_number() OVER (ORDER BY open_vacancies DESC, technology ASC) AS INTEGER) AS rank
FROM per
"""
    by_direction = f"""
WITH t AS ({open_stack}),
d AS ({CLASSIFY_DIRECTION_SQL}),
per AS (SELECT d.direction, t.technology, count(*) AS vacancies
        FROM t JOIN d ON t.vacancy_key = d.vacancy_key WHERE d.direction IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY direction ORDER BY vacancies DESC, technology ASC) AS rank
      FROM per)
SELECT direction, CAST(rank AS INTEGER) AS rank, technology, vacancies FROM r WHERE rank <= 5
"""
    return demand, by_direction


TECHNOLOGY_DEMAND_SQL, TOP_TECHNOLOGIES_BY_DIRECTION_SQL = _technology_sql()


def _more_marts_sql():
    from jobfold.operators.core import CORE_VACANCIES_SQL
    from jobfold.operators.enrich import CLASSIFY_DIRECTION_SQL, CLASSIFY_LEVEL_SQL, VACANCY_STACK_SQL
    from jobfold.operators.versions import CURRENT_VERSIONS_SQL, VACANCY_LIFETIMES_SQL

    days_by_level = f"""
WITH lt AS ({VACANCY_LIFETIMES_SQL}), lv AS ({CLASSIFY_LEVEL_SQL}),
j AS (SELECT lt.*, lv.level_label FROM lt LEFT JOIN lv ON sha256(lt.source || '/' || lt.link) = lv.vacancy_key)
SELECT source, level_label, count(*) AS vacancies, count(*) FILTER (WHERE status = 'closed') AS closed,
       avg(days_open) FILTER (WHERE status = 'closed') AS avg_days_closed,
       CAST(max(days_open) AS INTEGER) AS max_days_open,
       avg(days_open) FILTER (WHERE status = 'existing') AS avg_age_open
FROM j GROUP BY source, level_label
"""
    custom = f"""
WITH c AS ({CORE_VACANCIES_SQL}), lv AS ({CLASSIFY_LEVEL_SQL}), lt AS ({VACANCY_LIFETIMES_SQL}),
j AS (SELECT c.*, lv.level_label, lt.days_open FROM c
      LEFT JOIN lv ON c.vacancy_key = lv.vacancy_key
      LEFT JOIN lt ON c.source = lt.source AND c.link = lt.link)
SELECT company, level_label, count(*) AS vacancies, count(*) FILTER (WHERE status = 'existing') AS open,
       count(*) FILTER (WHERE status = 'closed') AS closed, avg(days_open) AS avg_days_open
FROM j WHERE source = 'sber' GROUP BY company, level_label
"""
    open_stack = f"""
        SELECT o.vacancy_key, s.stack FROM ({CORE_VACANCIES_SQL}) o
        JOIN ({VACANCY_STACK_SQL}) s ON o.vacancy_key = s.vacancy_key WHERE o.status = 'existing'
    """
    cooccurrence = f"""
WITH s AS ({open_stack}),
t AS (SELECT vacancy_key, unnest(stack) AS tech FROM s),
single AS (SELECT tech, count(*) AS n FROM t GROUP BY tech),
pairs AS (SELECT a.tech AS tech_a, b.tech AS tech_b, count(*) AS together
          FROM t a JOIN t b ON a.vacancy_key = b.vacancy_key AND a.tech < b.tech GROUP BY 1, 2)
SELECT p.tech_a, p.tech_b, p.together, p.together / (sa.n + sb.n - p.together) AS jaccard
FROM pairs p JOIN single sa ON p.tech_a = sa.tech JOIN single sb ON p.tech_b = sb.tech
"""
    trend = f"""
WITH c AS ({CORE_VACANCIES_SQL}), s AS ({VACANCY_STACK_SQL}),
w AS (SELECT c.vacancy_key, CAST(date_trunc('week', c.first_seen) AS DATE) AS week_start, s.stack
      FROM c JOIN s ON c.vacancy_key = s.vacancy_key),
totals AS (SELECT week_start, count(*) AS week_total FROM w GROUP BY 1),
per AS (SELECT week_start, technology, count(*) AS new_vacancies
        FROM (SELECT week_start, unnest(stack) AS technology FROM w) GROUP BY 1, 2)
SELECT per.week_start, per.technology, per.new_vacancies, totals.week_total
FROM per JOIN totals ON per.week_start = totals.week_start
"""
    words = "regexp_extract_all(lower({0}), '[\\p{{L}}\\p{{N}}+#.]+')"
    matches = f"""
WITH t AS (SELECT term, list_distinct({words.format("term")}) AS w
           FROM (SELECT term_pos, trim(regexp_replace(term, '\\s+', ' ', 'g')) AS term,
                        row_number() OVER (PARTITION BY lower(trim(regexp_replace(term, '\\s+', ' ', 'g')))
                                           ORDER BY term_pos) AS rn
                 FROM search_terms WHERE active) WHERE rn = 1),
v AS (SELECT source, link, name, {words.format("name")} AS w FROM ({CURRENT_VERSIONS_SQL}) WHERE status = 'existing')
SELECT t.term, v.source, v.link, v.name FROM t, v WHERE len(t.w) > 0 AND list_has_all(v.w, t.w)
"""
    return days_by_level, custom, cooccurrence, trend, matches


(DAYS_OPEN_BY_LEVEL_SQL, CUSTOM_MART_SBER_SQL, TECHNOLOGY_COOCCURRENCE_SQL, TECHNOLOGY_TREND_WEEKLY_SQL,
 TERM_MATCHES_SQL) = _more_marts_sql()


def _monthly_sql():
    from jobfold.operators.core import CORE_VACANCIES_SQL
    from jobfold.operators.enrich import CLASSIFY_DIRECTION_SQL, CLASSIFY_LEVEL_SQL

    return f"""
WITH c AS ({CORE_VACANCIES_SQL}), lv AS ({CLASSIFY_LEVEL_SQL}), dr AS ({CLASSIFY_DIRECTION_SQL}),
e AS (SELECT c.source, lv.level_label, dr.direction, c.first_seen, c.status, c.date_closed
      FROM c LEFT JOIN lv ON c.vacancy_key = lv.vacancy_key LEFT JOIN dr ON c.vacancy_key = dr.vacancy_key),
span AS (SELECT date_trunc('month', (SELECT min(first_seen) FROM e)) AS lo,
                date_trunc('month', (SELECT max(date_of_download) FROM raw_vacancies)) AS hi),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span),
lvl AS (SELECT * FROM (VALUES (0), (1), (2), (3)) t(rolled)),
combos AS (SELECT DISTINCT l.rolled,
                  CASE WHEN l.rolled <= 2 THEN e.source END AS source,
                  CASE WHEN l.rolled <= 1 THEN e.level_label END AS level_label,
                  CASE WHEN l.rolled = 0 THEN e.direction END AS direction
           FROM e, lvl l),
grid AS (SELECT combos.*, months.m, last_day(months.m) AS m_end FROM combos, months),
hits AS (
    SELECT g.rolled, g.source, g.level_label, g.direction, g.m,
           count(e.first_seen) FILTER (WHERE date_trunc('month', e.first_seen) = g.m) AS opened,
           count(e.first_seen) FILTER (WHERE e.status = 'closed' AND date_trunc('month', e.date_closed) = g.m) AS closed,
           count(e.first_seen) FILTER (WHERE e.first_seen <= g.m_end AND NOT (e.status = 'closed'
               AND (e.date_closed IS NULL OR e.date_closed <= g.m_end))) AS open_at_end
    FROM grid g LEFT JOIN e
      ON (g.rolled > 2 OR e.source IS NOT DISTINCT FROM g.source)
     AND (g.rolled > 1 OR e.level_label IS NOT DISTINCT FROM g.level_label)
     AND (g.rolled > 0 OR e.direction IS NOT DISTINCT FROM g.direction)
    GROUP BY ALL
)
SELECT CAST(year(m) * 100 + month(m) AS INTEGER) AS month, source, level_label, direction,
       CAST(rolled AS INTEGER) AS rolled, opened, closed, open_at_end
FROM hits
"""


OPEN_CLOSED_BY_MONTH_SQL = _monthly_sql()
