"""Learned jobs: held-out quality against simple baselines."""

import os

import pytest
from pyspark.sql import functions as F

from jobfold.operators import learned as L
from jobfold.plans import core


@pytest.fixture(scope="module")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def majority_share(df, label):
    known = df.where(F.col(label).isNotNull())
    top = known.groupBy(label).count().orderBy(F.desc("count")).first()
    return top["count"] / known.count()


def test_level_model_beats_majority(spark, data_dir):
    df = core.learned_level_classifier(spark, data_dir).cache()
    assert df.count() == core.core_vacancies(spark, data_dir).count()
    assert L.accuracy(df, "level_from_field", "level_label") > majority_share(df, "level_from_field")


def test_direction_model_beats_majority(spark, data_dir):
    df = core.learned_direction_classifier(spark, data_dir).cache()
    assert L.accuracy(df, "search_term", "direction") > majority_share(df, "search_term")


def test_tagger_f1(spark, data_dir):
    df = core.learned_stack_tagger(spark, data_dir).cache()
    assert df.where(F.col("held_out")).count() > 0
    assert L.tag_f1(df) > 0.5


def test_rows_are_worked_out_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        made.add(1)
        return "senior lead" if i % 2 else "junior intern"

    ids = spark.range(400)
    docs = ids.select(F.col("id").cast("string").alias("vacancy_key"), text("id").alias("text"),
                      F.when(F.col("id") < 300, F.when(F.col("id") % 2 == 1, "senior").otherwise("junior")).alias("label"))
    rows = L.train_and_predict(docs).collect()
    assert len(rows) == 400 and all(r.predicted == ("senior" if int(r.vacancy_key) % 2 else "junior") for r in rows)
    assert made.value == 400
