"""Configuration jobs: search terms and the search requests built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfold.functions.urls import search_url
from jobfold.sources.tables import read_table


def active_terms(search_terms: DataFrame) -> DataFrame:
    """Active terms, trimmed with inner spaces collapsed, one per case-insensitive value.

    The smallest term_pos of a group of equal terms wins; case is kept.
    """
    t = search_terms.where(F.col("active")).select(
        "term_pos", F.trim(F.regexp_replace("term", r"(?U)\s+", " ")).alias("term")
    )
    first = t.groupBy(F.lower("term").alias("k")).agg(F.min(F.struct("term_pos", "term")).alias("t"))
    return first.select(F.col("t.term_pos").cast("int").alias("term_pos"), F.col("t.term").alias("term"))


def active_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ordered list of configured search terms."""
    return active_terms(read_table(spark, data_dir, "search_terms"))


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per searchable site and active term; one bare request per other site.

    Every (searchable site, term) pair is wanted by definition; both inputs
    are configuration tables, so the terms side is broadcast to the sites.
    """
    sites = read_table(spark, data_dir, "sites")
    terms = active_terms(read_table(spark, data_dir, "search_terms")).select("term")
    searchable = sites.where(F.col("searchable")).join(F.broadcast(terms), F.col("searchable"))
    with_terms = searchable.select(
        "source", "term", search_url(F.col("base_url"), F.col("term")).alias("url")
    )
    bare = sites.where(~F.col("searchable")).select(
        "source", F.lit(None).cast("string").alias("term"), F.col("base_url").alias("url")
    )
    return with_terms.unionByName(bare)


# DuckDB SQL of the active term list, for the tests.
ACTIVE_SEARCH_TERMS_SQL = """
WITH t AS (SELECT term_pos, trim(regexp_replace(term, '\\s+', ' ', 'g')) AS term
           FROM search_terms WHERE active),
r AS (SELECT *, row_number() OVER (PARTITION BY lower(term) ORDER BY term_pos) AS rn FROM t)
SELECT CAST(term_pos AS INTEGER) AS term_pos, term FROM r WHERE rn = 1
"""
