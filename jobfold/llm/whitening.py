"""Embeddings projected on their leading components, each with unit variance.

Two passes over the vectors give their sums and then their covariance around
the mean; every task adds up its own vectors, and a matrix row of all tasks is
added where it meets. The matrix is as large as a vector is long, squared, so
its leading components are found on the driver and go out to the tasks again.

Entries are taken as whole numbers, 1024 to the unit, so sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfold.llm.eigen import leading_eigenpairs
from jobfold.llm.tables import read
from jobfold.session import materialize

COMPONENTS = 8
STEPS, SHIFT = 1024, 100_000
#: Less than this part of all variance is rounding, not a component.
LEAST_EXPLAINED = 1e-12


@dataclass
class Whitening:
    """Sums of ``n`` vectors by dimension, and their components with variances, greatest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def finite(vector: str) -> F.Column:
    """Whether a vector is there and all of its entries are finite numbers."""
    # Infinity less itself is no number, and neither is a missing entry's sum.
    whole = lambda x: x.isNotNull() & ~F.isnan(x.cast("double") - x.cast("double"))
    return F.coalesce(F.forall(vector, whole), F.lit(False))


def _whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """One row for each vector; entries past its end count as 0."""
    lengths = vectors.value_lengths().to_numpy()
    found = np.zeros((len(vectors), size))
    found[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(np.clip(found * STEPS, -(2.0**52), 2.0**52)).astype(np.int64) + SHIFT


def _added(vectors: DataFrame, kind: type, add: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The matrices that ``add`` makes of all batches, added up; each row of the matrix meets in one task."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            made = add(batch.column(0))
            total = made if total is None else total + made
        if total is not None:
            yield pa.record_batch({"row": pa.array(range(len(total)), pa.int32()), "numbers": [r.tobytes() for r in total]})

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[row] = total.get(row, 0) + np.frombuffer(numbers.as_py(), kind)
        if total:
            yield pa.record_batch({"row": pa.array(total, pa.int32()), "numbers": [r.tobytes() for r in total.values()]})

    columns = "row int, numbers binary"
    rows = vectors.mapInArrow(part, columns).repartition("row").mapInArrow(whole, columns).collect()
    return np.array([np.frombuffer(r.numbers, kind) for r in sorted(rows, key=lambda r: r.row)])


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Means and leading components of all vectors that are :func:`finite`; None if there is no such vector.

    Shorter vectors count as if filled up with zeros. Directions without any
    variance are no components, so there may be fewer than asked for.
    """
    vectors = vectors.where(finite(vector)).select(vector)
    n, size = vectors.agg(F.count("*"), F.max(F.size(vector))).first()
    if not n:
        return None
    sums = _added(vectors, np.int64, lambda v: _whole_numbers(v, size).sum(0, keepdims=True))[0]

    def spread(v: pa.Array) -> np.ndarray:
        apart = (n * _whole_numbers(v, size) - sums) / n
        return apart.T @ apart

    covariance = _added(vectors, np.float64, spread) / n if size else np.empty((0, 0))
    variances, found = leading_eigenpairs(covariance, components)
    explained = variances / (np.trace(covariance) or 1)
    kept = explained > LEAST_EXPLAINED
    return Whitening(n, sums, found[kept], variances[kept], explained[kept])


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``whitened``, the vector on each component with unit variance, and ``deviation``.

    ``deviation`` is the sum over dimensions of ``(n * x - sum)**2`` for the
    whole numbers ``x`` of the vector, missing where 64 bits don't hold it.
    Both are missing for vectors that aren't :func:`finite`. Other columns stay;
    those of these names are replaced.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    vectors = vectors.drop("whitened", "deviation")
    names = [*vectors.columns, "whitened", "deviation"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        onto = m.components.T / np.sqrt(m.variances)
        for batch in batches:
            x = _whole_numbers(batch.column(vector_at), len(m.sums))
            apart = m.n * x - m.sums
            # Whole numbers wrap around, which leaves a sum right that fits in the end.
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63
            deviation = pa.array((apart * apart).sum(1), mask=~fits)
            found = apart / m.n @ onto
            whitened = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32()), pa.array(found.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], whitened, deviation], names)

    # What can't be projected is taken as an empty vector, and its results are blotted out.
    vector_at = len(vectors.columns)
    usable = vectors.withColumn("_vector", F.when(finite(vector), F.col(vector)).otherwise(F.array().cast(vectors.schema[vector].dataType)))
    kinds = T.StructType([*vectors.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])
    done = usable.mapInArrow(project, kinds)
    return done.withColumns({c: F.when(finite(vector), F.col(c)) for c in ("whitened", "deviation")})


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest difference between the covariance of whitened vectors and the identity."""
    rows = whitened.where(F.col(column).isNotNull()).select(column)

    def table(v: pa.Array) -> np.ndarray:
        return v.flatten().to_numpy().reshape(len(v), -1)

    n = rows.count()
    mean = _added(rows, np.float64, lambda v: table(v).sum(0, keepdims=True))[0] / n
    covariance = _added(rows, np.float64, lambda v: (table(v) - mean).T @ (table(v) - mean)) / n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whitened_components(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error``: a row for each vector and component.

    Vectors that aren't finite are left out. Without any variance there are no
    components and so no rows.
    """
    model = fit(vectors, vector)
    if model is None or not len(model.variances):
        kind = vectors.schema[key].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    done = materialize(whiten(vectors.where(finite(vector)).select(key, vector), model, vector).select(key, "deviation", "whitened"), "whitened")
    shares = F.array(*[F.lit(float(e)) for e in model.explained])
    return done.select(key, "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        key, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(identity_error(done)).alias("identity_error"),
    )


def embedding_components(spark, data_dir: str) -> DataFrame:
    """The embeddings on their leading components."""
    return whitened_components(read(spark, data_dir, "embeddings"))
