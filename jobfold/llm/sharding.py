"""Shards of nearly equal size, with equal texts kept together.

Longest processing time first: groups in order of size go to the shard with
the least so far. Groups that hold a notable part of a shard are placed one by
one; the many small ones are first summed up in bundles by hash, so that a
bounded number of sizes is scheduled, whatever the corpus holds.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfold.llm.tables import number_rows, read
from jobfold.session import materialize

#: Bundles of small groups, and the part of a shard from which a group is placed by itself.
BUNDLES = 1 << 14
OWN_PART = 1 / 256


def schedule(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """The shard of each ``(name, size)``, largest first to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[name] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(rows: DataFrame, shards: int, group: str, size: str) -> DataFrame:
    """Add ``shard``, from 0 to ``shards - 1``, such that sums of ``size`` are nearly equal.

    ``group`` is a long; rows of one group share a shard, so a group larger than
    a fair share makes its shard larger. ``size`` is positive. ``rows`` is read
    several times. No rows give no rows.
    """
    groups = materialize(rows.groupBy(group).agg(F.sum(size).alias("bytes")), "groups")
    total = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    # At most shards / OWN_PART groups are this large.
    own = F.col("bytes") > total / shards * OWN_PART
    bundle = F.pmod(F.xxhash64(group), F.lit(BUNDLES))
    small = groups.where(~own).groupBy(bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes")).collect()
    large = groups.where(own).collect()
    # Bundles are named 0 to BUNDLES - 1, large groups by the negative of their place in the list.
    sizes = [(b.bundle, b.bytes) for b in small] + [(-1 - i, g.bytes) for i, g in enumerate(large)]
    placed = schedule(sizes, shards)
    spark = rows.sparkSession
    by_bundle = spark.createDataFrame([(b.bundle, placed[b.bundle]) for b in small], "_bundle long, _shard int")
    by_group = spark.createDataFrame([(g[group], placed[-1 - i]) for i, g in enumerate(large)], "_group long, _own int")
    return (
        rows.withColumn("_bundle", bundle)
        .join(F.broadcast(by_group), F.col(group) == F.col("_group"), "left")
        .join(F.broadcast(by_bundle), "_bundle", "left")
        .withColumn("shard", F.coalesce("_own", "_shard"))
        .drop("_bundle", "_group", "_own", "_shard")
    )


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, size, text_crc32, shard, slot`` for each document.

    ``size`` is the UTF-8 length of the text plus 1, a missing text counts as
    empty, and ``slot`` numbers the documents of a shard from 0 without gaps.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    sized = materialize(
        docs.select(key, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same")),
        "sizes",
    )
    placed = assign_shards(sized, shards, "same", "size")
    return number_rows(placed, "shard", [key, "same"], "slot").drop("same")


def document_shards(spark, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with equal texts together."""
    placed = shard_documents(read(spark, data_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
