"""Enrichment of core vacancies: clean text, technology stack, level, direction.

The dictionaries (technology aliases, keyword rules) are tables, not code, so
a user can replace them. Matching goes through
:func:`jobfold.functions.text.match_dictionary`, an equi-join on word n-grams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobfold.functions.text import (
    clean_description_expr, collapse_ws, dictionary_units, match_dictionary,
)

LEVEL_SENIORITY = {"junior": 1, "middle": 2, "senior": 3}


def clean_description(core: DataFrame) -> DataFrame:
    return core.select("vacancy_key", clean_description_expr(F.col("description")).alias("description_clean"))


def alias_dictionary(aliases: DataFrame) -> DataFrame:
    """tech_aliases as matcher entries: alias trimmed and lower-cased."""
    entries = aliases.select(
        F.lower(F.trim("alias")).alias("entry"), F.col("technology")
    ).where(F.col("entry") != "").distinct()
    return dictionary_units(entries)


def stack_text(core: DataFrame) -> DataFrame:
    text = F.lower(collapse_ws(F.concat_ws("\n", "name", "tags", "description")))
    return core.select("vacancy_key", text.alias("text"))


def vacancy_stack(core: DataFrame, aliases: DataFrame) -> DataFrame:
    """Sorted distinct technologies whose alias occurs in name, tags or description."""
    entries = alias_dictionary(aliases)
    found = match_dictionary(stack_text(core), ["vacancy_key"], "text", entries)
    stacks = found.groupBy("vacancy_key").agg(F.array_sort(F.collect_set("technology")).alias("stack"))
    return core.select("vacancy_key").join(stacks, "vacancy_key", "left").select(
        "vacancy_key", F.coalesce("stack", F.array().cast("array<string>")).alias("stack")
    )


def _rule_dictionary(rules: DataFrame, kind: str, fold_yo: bool) -> DataFrame:
    kw = F.lower(F.trim("keyword"))
    if fold_yo:
        kw = F.translate(kw, "ё", "е")
    entries = (
        rules.where(F.col("kind") == kind)
        .select(kw.alias("entry"), F.col("label"), F.col("weight"))
        .groupBy("entry", "label").agg(F.max("weight").alias("weight"))
    )
    return dictionary_units(entries)


def _scores(texts: DataFrame, key_cols, entries: DataFrame) -> DataFrame:
    found = match_dictionary(texts, key_cols, "text", entries)
    return found.groupBy(*key_cols, "label").agg(F.sum("weight").cast("int").alias("score"))


_EXPERIENCE = (
    r"(?U)(?:(?<![\p{L}\p{N}+#])от\s*(\d+)|(?<![\p{L}\p{N}+#.])(\d+)\s*\+)\s*(?:года?|лет|year)(?![\p{L}\p{N}+#])"
)


def classify_level(core: DataFrame, rules: DataFrame) -> DataFrame:
    """junior / middle / senior from level, else name, else years of experience."""
    entries = _rule_dictionary(rules, "level", fold_yo=True)

    def prep(c):
        return F.translate(F.lower(F.col(c)), "ё", "е")

    texts = core.select("vacancy_key", F.lit("level").alias("basis"), prep("level").alias("text")).unionByName(
        core.select("vacancy_key", F.lit("name").alias("basis"), prep("name").alias("text"))
    ).where(F.col("text").isNotNull())
    scored = _scores(texts, ["vacancy_key", "basis"], entries)
    seniority = F.create_map(*[x for k, v in LEVEL_SENIORITY.items() for x in (F.lit(k), F.lit(v))])
    best = scored.groupBy("vacancy_key").agg(
        F.max(
            F.struct(
                (F.col("basis") == "level").alias("from_level"), F.col("score"),
                F.coalesce(seniority[F.col("label")], F.lit(0)).alias("rank"),
                F.col("label"), F.col("basis"),
            )
        ).alias("b")
    )
    # The experience regex runs only for vacancies that neither level nor
    # title decided: coalesce evaluates its arguments lazily.
    d = F.translate(F.lower(collapse_ws(F.col("description"))), "ё", "е")
    years = F.coalesce(
        F.nullif(F.regexp_extract(d, _EXPERIENCE, 1), F.lit("")),
        F.nullif(F.regexp_extract(d, _EXPERIENCE, 2), F.lit("")),
    ).try_cast("bigint")
    by_years = (
        F.when(years <= 1, "junior").when(years <= 4, "middle").when(years >= 5, "senior")
    )
    out = core.select("vacancy_key", "description").join(best, "vacancy_key", "left")
    out = out.select("vacancy_key", "b", F.when(F.col("b").isNull(), by_years).alias("years_label"))
    label = F.coalesce(F.col("b.label"), F.col("years_label"))
    basis = F.coalesce(F.col("b.basis"), F.when(F.col("years_label").isNotNull(), F.lit("experience")))
    return out.select("vacancy_key", label.alias("level_label"), basis.alias("basis"))


def classify_direction(core: DataFrame, rules: DataFrame) -> DataFrame:
    """Direction with the highest keyword score; ties go to the smallest label."""
    entries = _rule_dictionary(rules, "direction", fold_yo=False)
    texts = core.select(
        "vacancy_key",
        F.lower(F.concat_ws("\n", "name", "description")).alias("text"),
    )
    scored = _scores(texts, ["vacancy_key"], entries)
    w = Window.partitionBy("vacancy_key").orderBy(F.desc("score"), F.asc("label"))
    best = scored.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
    return core.select("vacancy_key").join(best, "vacancy_key", "left").select(
        "vacancy_key", F.col("label").alias("direction"),
        F.coalesce("score", F.lit(0)).cast("int").alias("score"),
    )


# DuckDB SQL of the enrichment, for the tests. A dictionary entry occurs
# where the text, padded with a space on both sides, holds it between two
# non-word characters.
def _enrich_sql():
    from jobfold.operators.core import CORE_VACANCIES_SQL

    nonword = r"[^\p{L}\p{N}+#]"
    template = (
        "regexp_matches(' ' || @TEXT || ' ', '" + nonword + "' || regexp_escape(@ENTRY) || '"
        + nonword + "')"
    )

    def occurs(text, entry):
        return template.replace("@TEXT", text).replace("@ENTRY", entry)

    stack = f"""
WITH core AS ({CORE_VACANCIES_SQL}),
a AS (SELECT DISTINCT lower(trim(alias)) AS alias, technology FROM tech_aliases WHERE trim(alias) <> ''),
t AS (SELECT vacancy_key,
             lower(regexp_replace(concat_ws(chr(10), name, tags, description), '\\s+', ' ', 'g')) AS text
      FROM core),
hits AS (SELECT DISTINCT t.vacancy_key, a.technology FROM t, a WHERE {occurs("t.text", "a.alias")})
SELECT c.vacancy_key,
       coalesce(list_sort(list(h.technology) FILTER (WHERE h.technology IS NOT NULL)), []) AS stack
FROM core c LEFT JOIN hits h ON c.vacancy_key = h.vacancy_key GROUP BY c.vacancy_key
"""
    direction = f"""
WITH core AS ({CORE_VACANCIES_SQL}),
r AS (SELECT lower(trim(keyword)) AS kw, label, max(weight) AS weight
      FROM keyword_rules WHERE kind = 'direction' GROUP BY 1, 2),
t AS (SELECT vacancy_key, lower(concat_ws(chr(10), name, description)) AS text FROM core),
s AS (SELECT t.vacancy_key, r.label, CAST(sum(r.weight) AS INTEGER) AS score
      FROM t, r WHERE {occurs("t.text", "r.kw")} GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY vacancy_key ORDER BY score DESC, label ASC) AS rn FROM s)
SELECT c.vacancy_key, b.label AS direction, coalesce(b.score, 0) AS score
FROM core c LEFT JOIN b ON c.vacancy_key = b.vacancy_key AND b.rn = 1
"""
    experience = (
        r"(?:^|[^\p{L}\p{N}+#])от\s*(\d+)\s*(?:года?|лет|year)(?:[^\p{L}\p{N}+#]|$)"
        r"|(?:^|[^\p{L}\p{N}+#.])(\d+)\s*\+\s*(?:года?|лет|year)(?:[^\p{L}\p{N}+#]|$)"
    )
    level = f"""
WITH core AS ({CORE_VACANCIES_SQL}),
r AS (SELECT replace(lower(trim(keyword)), 'ё', 'е') AS kw, label, max(weight) AS weight
      FROM keyword_rules WHERE kind = 'level' GROUP BY 1, 2),
t AS (SELECT vacancy_key, 'level' AS basis, replace(lower(level), 'ё', 'е') AS text FROM core
      UNION ALL SELECT vacancy_key, 'name', replace(lower(name), 'ё', 'е') FROM core),
s AS (SELECT t.vacancy_key, t.basis, r.label, sum(r.weight) AS score
      FROM t, r WHERE t.text IS NOT NULL AND {occurs("t.text", "r.kw")} GROUP BY 1, 2, 3),
b AS (SELECT *, row_number() OVER (PARTITION BY vacancy_key ORDER BY basis = 'level' DESC, score DESC,
        CASE label WHEN 'senior' THEN 3 WHEN 'middle' THEN 2 WHEN 'junior' THEN 1 ELSE 0 END DESC,
        label DESC) AS rn FROM s),
e AS (SELECT vacancy_key, replace(lower(regexp_replace(description, '\\s+', ' ', 'g')), 'ё', 'е') AS d FROM core),
y AS (SELECT vacancy_key,
             TRY_CAST(coalesce(nullif(regexp_extract(d, '{experience}', 1), ''),
                               nullif(regexp_extract(d, '{experience}', 2), '')) AS INTEGER) AS years
      FROM e)
SELECT c.vacancy_key,
       coalesce(b.label, CASE WHEN y.years <= 1 THEN 'junior' WHEN y.years <= 4 THEN 'middle'
                               WHEN y.years >= 5 THEN 'senior' END) AS level_label,
       coalesce(b.basis, CASE WHEN y.years IS NOT NULL THEN 'experience' END) AS basis
FROM core c LEFT JOIN b ON c.vacancy_key = b.vacancy_key AND b.rn = 1
LEFT JOIN y ON c.vacancy_key = y.vacancy_key
"""
    return stack, direction, level


VACANCY_STACK_SQL, CLASSIFY_DIRECTION_SQL, CLASSIFY_LEVEL_SQL = _enrich_sql()


def _clean_sql():
    from jobfold.operators.core import CORE_VACANCIES_SQL

    # Unicode white space, as Java's (?U)\s matches it.
    ws = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    line = (
        "trim(regexp_replace(regexp_replace(regexp_replace(part, '[\\p{Cc}\\p{Cf}]', '', 'g'), "
        f"'^(?:{ws}*[•·\\-–—*])+{ws}*', ''), '{ws}+', ' ', 'g'))"
    )
    return f"""
WITH c AS ({CORE_VACANCIES_SQL}),
parts AS (
    SELECT vacancy_key, unnest(string_split_regex(description, '\\r\\n|\\r|\\n')) AS part,
           generate_subscripts(string_split_regex(description, '\\r\\n|\\r|\\n'), 1) AS pos
    FROM c WHERE description IS NOT NULL
),
lines AS (SELECT vacancy_key, pos, {line} AS line FROM parts),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY vacancy_key, line ORDER BY pos) AS rn
    FROM lines WHERE line <> ''
),
joined AS (SELECT vacancy_key, string_agg(line, chr(10) ORDER BY pos) AS d FROM kept WHERE rn = 1 GROUP BY 1)
SELECT c.vacancy_key, j.d AS description_clean FROM c LEFT JOIN joined j ON c.vacancy_key = j.vacancy_key
"""


CLEAN_DESCRIPTION_SQL = _clean_sql()
