"""From raw documents to packed training sequences, in stages.

Each stage takes what the one before it kept and is written as Parquet before
the next one reads it, so a run can be looked at, or taken up again, at any
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfold.llm import language, packing, repeats, simhash, tokens, toxicity
from jobfold.llm.tables import read
from jobfold.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without letters or with an even guess go."""
    model = language.train(docs.where(~language.held_out_for_language()))
    found = language.identify(docs, model)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= 0.5)).select(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the score from which a text counts as toxic."""
    model = toxicity.train_on_labels(docs, read(spark, data_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("toxicity") < toxicity.TOXIC_FROM).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate component: that with the smallest doc_id, one without a doc_id only if all are."""
    # Written first, so that a row keeps its number in both reads; doc_id may be missing or repeated.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"), "_row")
    found = simhash.near_duplicates(rows.select(place.alias("place"), "text"), key="place")
    kept = found.where("place = component_id").select("place._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; a text may end up empty."""
    cut = repeats.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in training sequences."""
    return packing.pack_texts(docs, tokens.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
