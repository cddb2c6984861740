"""Near-duplicate descriptions by MinHash with locality-sensitive banding.

Words are lower-cased runs of letters and digits; shingles are the sets of 5
consecutive words (one shingle of all words when there are fewer than 5).
Identical shingle sets are grouped first, so exact copies never go through
comparing and pair up directly. For the distinct sets, ``NUM_HASHES`` min-hashes
are computed in one aggregation over exploded shingles (plain hash columns,
no per-row Python), cut into ``BANDS`` bands of ``ROWS`` values; two sets are
candidates when any band matches, and every candidate's exact Jaccard
similarity decides. With 10 bands of 4, a pair at J = 0.9 is a candidate with
probability above 0.9999, at J = 0.8 above 0.99.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfold.session import materialize

SHINGLE_WORDS = 5
BANDS = 10
ROWS = 4
NUM_HASHES = BANDS * ROWS
MIN_JACCARD = 0.8


def words_of(text: str) -> Column:
    """The words of column ``text``."""
    return F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(?U)[\p{L}\p{N}]+"), 0)


def shingles_of(words: str) -> Column:
    """The shingles of column ``words``, distinct and sorted; there must be a word."""
    n = F.size(words)
    sh = F.when(n < SHINGLE_WORDS, F.array(F.array_join(words, " "))).otherwise(
        F.transform(F.sequence(F.lit(1), n - SHINGLE_WORDS + 1),
                    lambda i: F.array_join(F.slice(words, i, SHINGLE_WORDS), " "))
    )
    return F.array_sort(F.array_distinct(sh))


def shingle_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, shingles`` (distinct, sorted) per non-NULL text."""
    d = docs.where(F.col(text).isNotNull()).select(key, words_of(text).alias("w")).where(F.size("w") > 0)
    return d.select(key, shingles_of("w").alias("shingles"))


def near_duplicate_pairs(docs: DataFrame, key: str = "vacancy_key", text: str = "description_clean") -> DataFrame:
    """Pairs ``key_a < key_b`` of texts with Jaccard similarity >= 0.8, with J."""
    # From here on a shingle is its 64-bit hash, a tenth of its words' size.
    s = shingle_sets(docs, key, text).select(F.col(key).alias("k"), F.transform("shingles", lambda sh: F.xxhash64(sh)).alias("shingles"))
    s = materialize(s.withColumn("set_id", F.xxhash64("shingles")), "shingles")
    members = s.select("set_id", "k")

    # Each set's shingles stand together, so they are reduced to the least hashes before anything is shuffled.
    mins = s.select("set_id", F.explode("shingles").alias("sh")).groupBy("set_id").agg(
        *[F.min(F.xxhash64(F.lit(i), "sh")).alias(f"h{i}") for i in range(NUM_HASHES)]
    )
    bands = F.array(*[F.xxhash64(*[F.col(f"h{b * ROWS + r}") for r in range(ROWS)]) for b in range(BANDS)])
    keyed = materialize(mins.select("set_id", F.posexplode(bands).alias("band", "bucket")), "buckets")
    a = keyed.select(F.col("set_id").alias("a"), "band", "bucket")
    b = keyed.select(F.col("set_id").alias("b"), "band", "bucket")
    cands = a.join(b.hint("merge"), ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    # Lists are far longer than Spark reckons, so their joins must not send them to every executor.
    sets = s.select("set_id", "shingles").dropDuplicates(["set_id"])
    sa = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa")).hint("merge")
    sb = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb")).hint("merge")
    shared = F.size(F.array_intersect("sa", "sb"))
    scored = cands.join(sa, "a").join(sb, "b").withColumn(
        "jaccard", shared / (F.size("sa") + F.size("sb") - shared)
    ).where(F.col("jaccard") >= MIN_JACCARD).select("a", "b", "jaccard")

    ma = members.select(F.col("set_id").alias("a"), F.col("k").alias("ka")).hint("merge")
    mb = members.select(F.col("set_id").alias("b"), F.col("k").alias("kb")).hint("merge")
    across = scored.join(ma, "a").join(mb, "b").select(
        F.least("ka", "kb").alias(f"{key}_a"), F.greatest("ka", "kb").alias(f"{key}_b"), "jaccard"
    )
    same = ma.join(mb, F.col("a") == F.col("b")).where(F.col("ka") < F.col("kb")).select(
        F.col("ka").alias(f"{key}_a"), F.col("kb").alias(f"{key}_b"), F.lit(1.0).alias("jaccard")
    )
    return across.unionByName(same)
