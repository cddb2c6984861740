"""Toxicity of whole texts: logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal learns with a rate of its own for each feature, and its L1 term
leaves weight only on features that keep telling toxic texts from others. The
weights that are left are few; they travel to the executors, which add up
those of the features a text has. Labelled texts are dealt into shards of a
fixed size; each shard learns by itself and the weights are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfold.llm.tables import id_remainder, read

#: Labelled texts to learn from (about; they are picked by hash), and for each shard.
TRAINING_TEXTS = 60_000
SHARD_TEXTS = 10_000
#: One in so many of them is kept back to set the scale of the scores.
FOLDS = 8
#: Features in fewer texts of a shard are left out.
LEAST_TEXTS = 3
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1.0, 1.0
#: Words taken at a time, which bounds memory on very long texts.
WORDS_AT_ONCE = 1 << 17
TOXIC_FROM = 0.7
#: ASCII letters and all bytes of other scripts make words.
_WORDS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass
class ToxicityModel:
    bias: float
    #: Sorted hashes of the features with a weight, and their weights.
    features: np.ndarray
    weights: np.ndarray


def text_features(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of a text's words, word pairs and pairs around one word, in parts."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_WORDS).split()
    for start in range(0, len(words), WORDS_AT_ONCE):
        part = words[start : start + WORDS_AT_ONCE + 2]
        h = np.fromiter(map(zlib.crc32, part), np.uint32, len(part))
        first = h[:-1] * np.uint32(0x9E3779B1)
        yield np.concatenate([h[:WORDS_AT_ONCE], (first + h[1:]) ^ np.uint32(0x5BD1E995), (first[:-1] + h[2:]) ^ np.uint32(0x1B873593)])


def ftrl(rows: list[np.ndarray], labels: np.ndarray, size: int) -> np.ndarray:
    """Weights learned from rows of feature numbers below ``size``; the last one is the bias."""
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0.0, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for row, label in zip(rows, labels):
            w = weights(at := np.append(row, size))
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    return weights(np.arange(size + 1))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id") -> ToxicityModel:
    """Learn from the texts of ``docs`` whose ``key`` has label 0 or 1 in ``labels``.

    Other labels, missing texts and missing keys are skipped. Without any
    toxic or any clean text, the model gives every text the same score.
    """
    marks = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("double").alias("label"))
    known = marks.count()
    share = min(1.0, TRAINING_TEXTS / max(known, 1))
    marks = marks.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))
    # At most about TRAINING_TEXTS small rows travel, so that no other text moves.
    rows = docs.select(key, F.col(text).alias("text")).where("text is not null").join(F.broadcast(marks), key)
    fold = F.pmod(F.xxhash64(F.lit("fold"), key), F.lit(FOLDS))
    shards = max(1, round(known * share / SHARD_TEXTS))

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("text", "ascending")])
        found = [np.unique(np.concatenate([*text_features(t.as_py()), np.empty(0, np.uint32)])) for t in table["text"]]
        names, texts = np.unique(np.concatenate(found), return_counts=True)
        names = np.append(names[texts >= LEAST_TEXTS], np.uint32(0xFFFFFFFF))
        places = [np.searchsorted(names, f) for f in found]
        weights = ftrl([at[names[at] == f] for at, f in zip(places, found)], table["label"].to_numpy(), len(names))
        kept = np.flatnonzero(weights[:-1])
        return pa.table({
            "feature": pa.array([-1, *names[kept].astype(np.int64)], pa.int64()),
            "weight": pa.array([weights[-1], *weights[kept]], pa.float64()),
        })

    # The order of learning is a hash of the key, so that texts kept together come apart.
    learned = (
        rows.where(fold != 0)
        .select(F.pmod(F.xxhash64(F.lit("shard"), key), F.lit(shards)).alias("shard"), F.xxhash64(F.lit("order"), key).alias("key"), "text", "label")
        .groupBy("shard").applyInArrow(learn, "feature long, weight double")
        .groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).orderBy("feature").toArrow()
    )
    features, weights = learned["feature"].to_numpy(), learned["weight"].to_numpy()
    model = ToxicityModel(float(weights[features == -1].sum()), features[features >= 0].astype(np.uint32), weights[features >= 0])
    kept_back = score(rows.where(fold == 0), model).select("toxicity", "label").toArrow()
    return _calibrated(model, kept_back["toxicity"].to_numpy(), kept_back["label"].to_numpy())


def _calibrated(model: ToxicityModel, scores: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Stretch and shift the model so that its scores are probabilities on texts it has not seen (Platt)."""
    toxic, clean = (labels == 1).sum(), (labels == 0).sum()
    if not toxic or not clean:
        return model
    x = np.stack([np.log(scores / (1 - scores)), np.ones(len(scores))], axis=1)
    target = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (clean + 2))
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -35, 35)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line = line - np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (line - [1.0, 0.0]))
    stretch, shift = max(line[0], 0.1), line[1]
    return ToxicityModel(stretch * model.bias + shift, model.features, stretch * model.weights)


def toxicity(text: str | None, model: ToxicityModel) -> float:
    found = [np.empty(0, np.uint32)]
    for part in text_features(text):
        at = np.minimum(np.searchsorted(model.features, part), max(len(model.features) - 1, 0))
        found.append(part[model.features[at] == part] if len(model.features) else found[0])
    at = np.searchsorted(model.features, np.unique(np.concatenate(found)))
    return float(1 / (1 + np.exp(-np.clip(model.bias + model.weights[at].sum(), -35, 35))))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability that a text is toxic; a column of that name is replaced.

    Missing and empty texts have no features and get the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([toxicity(t.as_py(), shared.value) for t in texts], pa.float64())

    return docs.withColumn("toxicity", scored(F.col(text)))


def held_out_for_toxicity():
    """A third of the documents, by id, that no toxicity model learns from."""
    return id_remainder("doc_id", 3) == 1


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled documents that are not held out."""
    return train(docs, labels.where(~held_out_for_toxicity()))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether the model could have seen it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, train_on_labels(docs, read(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out_for_toxicity().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
