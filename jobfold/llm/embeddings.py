"""Near-duplicate vectors by binary codes of random rotations.

Each vector is rotated several times and the signs of its coordinates are its
code. Vectors that agree on one stretch of the code and share a label meet in a
bucket. There the code and its stored correction factor give an unbiased
estimate of each pair's cosine; pairs whose upper confidence bound reaches the
threshold are computed again from the vectors themselves, in double precision.
Equal vectors take part once, with their number. A bucket returns how many
links each vector has and what hangs together, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfold.operators.components import connected_components
from jobfold.llm.tables import read
from jobfold.session import materialize

#: A pair at cosine 0.98 agrees on 24 signs one time in five, so it misses all 64 bands once in two million.
BANDS, BAND_BYTES = 64, 3
#: Standard deviations from the estimate to its confidence bound.
BOUND = 6.0
#: Vectors of a bucket that one task compares with as many others; larger buckets are split.
CHUNK = 2048


@lru_cache(maxsize=4)
def _rotations(size: int) -> np.ndarray:
    """Random rotations side by side, with a column for each bit of the code."""
    random, bits = np.random.default_rng(20240521), BANDS * BAND_BYTES * 8
    turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-bits // size))]
    return np.concatenate(turns, axis=1)[:, : max(bits, size)].astype(np.float32)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def with_codes(vectors: DataFrame) -> DataFrame:
    """Add ``code`` and its correction ``factor`` to rows with an ``embedding`` of finite numbers, not all zero."""

    @F.arrow_udf("struct<code: binary, factor: double>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codes, factors = [b""] * len(batch), np.zeros(len(batch))
            sizes = np.diff(batch.offsets.to_numpy())
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                turned = unit_vectors(np.stack(batch.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))) @ _rotations(int(size))
                # The code as a unit vector, times the vector: what the estimate is divided by.
                factors[at] = np.abs(turned[:, :size]).sum(axis=1) / np.sqrt(size)
                for i, bits in zip(at, np.packbits(turned > 0, axis=1)):
                    codes[i] = bits.tobytes()
            yield pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(factors)], ["code", "factor"])

    return vectors.withColumn("_coded", coded(F.col("embedding"))).select("*", "_coded.code", "_coded.factor").drop("_coded")


def linked(vectors: np.ndarray, codes: np.ndarray, factors: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs have at least ``threshold`` as their cosine, as a square of booleans."""
    size = vectors.shape[1]
    unit = unit_vectors(vectors)
    signs = np.unpackbits(codes, axis=1)[:, :size].astype(np.float32) * 2 - 1
    estimate = signs @ (unit @ _rotations(size)[:, :size]).T.astype(np.float32) / (np.sqrt(size) * factors[:, None])
    # The error is that of a random direction across the vector; it shrinks as the pair gets closer.
    spread = np.sqrt((1 - factors**2).clip(0) / max(size - 1, 1)) / factors * np.sqrt(1 - threshold**2)
    unsure = estimate + BOUND * spread[:, None] + 1e-5 >= threshold
    rows = np.flatnonzero(unsure.sum(axis=1) > 1)
    exact = np.zeros(unsure.shape, bool)
    for part in np.array_split(rows, -(-len(rows) // 256)) if len(rows) else []:
        exact[part] = unsure[part] & (unit[part] @ unit.T >= threshold)
    exact |= exact.T
    np.fill_diagonal(exact, False)
    return exact


def _roots(pairs: np.ndarray) -> np.ndarray:
    """For each row of a square of links, the first row that it hangs together with."""
    root = np.full(len(pairs), -1)
    for start in range(len(pairs)):
        if root[start] < 0:
            reached = np.array([start])
            while len(reached):
                root[reached] = start
                reached = np.flatnonzero(pairs[reached].any(axis=0) & (root < 0))
    return root


def bucket_links(classes: DataFrame, threshold: float) -> DataFrame:
    """``a, b, links``: per bucket and vector, its new links and the vector it hangs together with.

    ``classes`` has a row for each distinct vector: ``same`` (its id), ``space``
    (vectors of different spaces never link), ``copies``, ``embedding``,
    ``code`` and ``factor``.
    """
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.struct(band.alias("band"), F.xxhash64("space", band, F.substring("code", band * BAND_BYTES + 1, F.lit(BAND_BYTES))).alias("bucket")),
    )
    keyed = classes.select("same", F.explode(bands).alias("at")).select("same", "at.band", "at.bucket")
    met = keyed.groupBy("bucket").count().where("count > 1")
    chunks = F.ceil(F.col("count") / CHUNK).cast("int")
    mine = F.pmod(F.xxhash64("same"), chunks).cast("int")
    # Every two chunks of a bucket meet in one task, and each chunk also meets itself.
    meetings = F.transform(F.sequence(F.lit(0), chunks - 1), lambda other: F.struct(F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j")))
    placed = (
        keyed.join(met, "bucket")
        .select("same", "band", "bucket", mine.alias("chunk"), F.explode(meetings).alias("pair"))
        .join(classes.select("same", "copies", "embedding", "code", "factor"), "same")
    )

    def link(table: pa.Table) -> pa.Table:
        band, same = table["band"][0].as_py(), table["same"].to_numpy()
        vectors = np.array(table["embedding"].to_pylist(), np.float64)
        codes = np.stack([np.frombuffer(c, np.uint8) for c in table["code"].to_pylist()])
        pairs = linked(vectors, codes, table["factor"].to_numpy(), threshold)
        meeting, chunk = table["pair"][0].as_py(), table["chunk"].to_numpy()
        if meeting["i"] != meeting["j"]:
            pairs &= chunk[:, None] != chunk
        # A pair that met in an earlier band was counted there.
        i, j = np.nonzero(pairs)
        for earlier in range(band):
            part = codes[:, earlier * BAND_BYTES : (earlier + 1) * BAND_BYTES]
            apart = (part[i] != part[j]).any(axis=1)
            i, j = i[apart], j[apart]
        links = np.bincount(i, weights=table["copies"].to_numpy()[j], minlength=len(same)).astype(np.int64)
        root = _roots(pairs)
        kept = (links > 0) | (root != np.arange(len(same)))
        return pa.table({"a": same[kept], "b": same[root][kept], "links": links[kept]})

    return placed.groupBy("bucket", "pair").applyInArrow(link, "a long, b long, links long")


def near_vectors(vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: ``key, n_links, component_id, kept``.

    Vectors with equal labels link at a cosine of at least ``threshold``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest key reachable, the vector's own included, and ``kept`` marks the
    vector with that key. A missing label, a missing, empty or zero vector and
    one with a missing or infinite number link with nothing; so do vectors of
    different lengths.
    """
    number = F.col("embedding")
    sound = (
        F.col("label").isNotNull() & (F.size(number) > 0) & ~F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(number, lambda x: x != 0)
    )
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("embedding"), F.col(label).alias("label"))
    rows = rows.withColumn("same", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("label", "embedding")))
    classes = materialize(
        with_codes(
            rows.where("same is not null").groupBy("same")
            .agg(F.count("*").alias("copies"), F.min("key").alias("least"), F.first("embedding").alias("embedding"), F.first("label").alias("label"))
            .withColumn("space", F.xxhash64("label", F.size("embedding")))
        ),
        "vectors",
    )
    found = materialize(bucket_links(classes, threshold), "links")
    joined = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("same")).agg(F.sum("links").alias("links"))
    members = (
        classes.select("same", "copies", "least").join(links, "same", "left").join(joined.withColumnRenamed("node", "same"), "same", "left")
        .select("same", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "same").alias("component"))
    )
    roots = members.groupBy("component").agg(F.min("least").alias("root"))
    members = members.join(roots, "component").select("same", "n_links", "root")
    component = F.coalesce("root", "key")
    return rows.select("key", "same").join(members, "same", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("key"), F.lit(False)).alias("kept"),
    )


def embedding_components(spark, data_dir: str) -> DataFrame:
    """Near-duplicate component of every embedding at a cosine of 0.98."""
    return near_vectors(read(spark, data_dir, "embeddings"), 0.98)
