"""Full-text search over vacancies: a word index and BM25 ranking.

The index has one row per word and vacancy. A search joins its words to it by
value, so it reads only the vacancies that hold one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}+#]+"


def words(text: Column) -> Column:
    """Lower-cased runs of letters, digits, ``+`` and ``#``."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def word_index(core: DataFrame) -> DataFrame:
    """``word, vacancy_key, times, length`` over name and description.

    ``length`` counts all words of the vacancy. One without words has a single
    row with a NULL word, so the index also tells how many vacancies there are.
    """
    text = F.concat(F.coalesce("name", F.lit("")), F.lit("\n"), F.coalesce("description", F.lit("")))
    found = core.select("vacancy_key", words(text).alias("words"))
    return (
        found.select("vacancy_key", F.size("words").alias("length"), F.explode_outer("words").alias("word"))
        .groupBy("word", "vacancy_key", "length").agg(F.count("*").alias("times"))
        .select("word", "vacancy_key", "times", "length")
    )


def best_matches(index: DataFrame, terms: DataFrame, k: int = 20) -> DataFrame:
    """``term_pos, rank, vacancy_key, score``: the ``k`` most relevant vacancies of each term.

    Ranks go by score to six decimals, then by key. Vacancies with none of a
    term's words are left out. ``index`` is read three times, so pass a written one.
    """
    totals = index.agg(F.count_distinct("vacancy_key").alias("n"), F.sum(F.when(F.col("word").isNotNull(), F.col("times"))).alias("words")).first()
    mean = (totals.words or 0) / totals.n if totals.n else 0.0
    asked = terms.select("term_pos", F.explode(F.array_distinct(words(F.col("term")))).alias("word"))
    holding = index.join(asked.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("holding"))
    rarity = F.log(1 + (totals.n - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    share = F.col("times") / (F.col("times") + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean or 1.0)))
    scored = (
        index.join(asked.join(holding, "word"), "word")
        .groupBy("term_pos", "vacancy_key").agg(F.sum(rarity * 2.2 * share).alias("score"))
    )
    order = Window.partitionBy("term_pos").orderBy(F.round("score", 6).desc(), "vacancy_key")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("term_pos", "rank", "vacancy_key", "score")
