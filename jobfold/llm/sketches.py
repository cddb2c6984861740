"""Fingerprints of texts: the smallest hashes of their word shingles.

The k smallest hashes are a random sample of a text's distinct shingles that
any two texts draw alike, so two fingerprints tell how much their texts have in
common. The smallest of a union are among the smallest of its parts, so parts
can be fingerprinted apart and merged. All functions are column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_HASHES = 128


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(text: Column, words: int = SHINGLE_WORDS, k: int = SKETCH_HASHES) -> Column:
    """The ``k`` smallest distinct shingle hashes of a text, in order, as ``array<bigint>``.

    Words are split at white space and compared in lower case. A text with
    fewer than ``words`` words is one shingle; a missing, empty or blank one
    has no hashes. Equal texts have equal fingerprints.
    """
    split = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " ")), " ")

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - words, F.lit(0)))
        # Places past the end of a short text are null, which a hash skips.
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + n) for n in range(words)]))

    hashes = _let(F.transform(F.filter(split, lambda w: w != ""), lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) > 0, shingles(h)))
    return F.coalesce(F.slice(F.sort_array(F.array_distinct(hashes)), 1, k), F.array().cast("array<bigint>"))


def merge(a: Column, b: Column, k: int = SKETCH_HASHES) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_parts(parts: DataFrame, key: str, fingerprint: str = "fingerprint", k: int = SKETCH_HASHES) -> DataFrame:
    """``key, fingerprint`` of all parts with one key together; a key without any hash is left out."""
    hashes = parts.select(key, F.explode(fingerprint).alias("hash")).distinct()
    # Spark keeps only the first k of a key in each task before rows move.
    first = hashes.withColumn("place", F.row_number().over(Window.partitionBy(key).orderBy("hash"))).where(F.col("place") <= k)
    return first.groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias(fingerprint))


def _limit(a: Column, k: int) -> Column:
    """The hash up to which a fingerprint holds all of its text's hashes."""
    return F.when(F.size(a) < k, F.lit((1 << 63) - 1)).otherwise(F.element_at(a, -1))


def _shared(a: Column, b: Column, k: int, whole: Callable[[Column], Column]) -> Column:
    limit = F.least(_limit(a, k), _limit(b, k))
    # Hashes are in order and distinct, so counting needs no further sort.
    common = F.size(F.array_intersect(a, b))
    within = lambda x: F.size(F.filter(x, lambda h: h <= limit))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(F.coalesce(F.try_divide(common.cast("double"), whole(within) - common), F.lit(0.0)))


def resemblance(a: Column, b: Column, k: int = SKETCH_HASHES) -> Column:
    """Estimated share of the distinct shingles of either text that both have; 1 for two empty ones."""
    return _shared(a, b, k, lambda within: within(a) + within(b))


def containment(a: Column, b: Column, k: int = SKETCH_HASHES) -> Column:
    """Estimated share of the distinct shingles of ``a`` that ``b`` has too; 1 for two empty texts, 0 for one."""
    return _shared(a, b, k, lambda within: within(a) + F.size(F.array_intersect(a, b)))


def distinct_shingles(a: Column, k: int = SKETCH_HASHES) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)
