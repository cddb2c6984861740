"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, key: str, order: list[str], name: str, salts: int = 256) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in column ``name``.

    A key may hold a large share of all rows, so each one is numbered in
    ``salts`` parts, and every part starts where the one before it ends.
    Keys must be few: the table of starts has ``salts`` rows for each of them.
    ``rows`` is read twice and must give the same rows both times.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(salts)).cast("int")
    rows = rows.withColumn("_part", part)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, "_part").count().select(
        key, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy(key, "_part").orderBy(*order)) - 1
    return (
        rows.withColumn("_within", within)
        .join(F.broadcast(starts), [key, "_part"])
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_part", "_start", "_within")
    )


def id_remainder(key: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``; 0 for a missing id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")), F.lit(0)) % divisor


def read(spark, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def some_at_a_time(texts: pa.Array, chars: int = 1 << 21) -> Iterator[list[str]]:
    """The texts of an array, in lists of about ``chars`` characters; a missing text is empty."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held
