"""Learned enrichment: models trained on vacancies that carry their own labels.

- Seniority: vacancies whose level field names a level train a text model
  that predicts the level of the others.
- Direction: the search term a vacancy was listed under is its label.
- Technology tags: yandex pages carry tags; token-to-tag rules learned from
  them tag the other sites' descriptions.

The text models are Spark ML pipelines (tokenizer, hashed term frequencies,
IDF, multinomial logistic regression), trained and applied as distributed
jobs. The tag rules are learned with two aggregations and applied with an
equi-join on tokens, so all tags are learned in one pass. Labelled rows are
split by a hash of the key, so the held-out part is stable between runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobfold.session import materialize

TOKEN_PATTERN = r"(?U)[\p{L}\p{N}+#]+"
FEATURES = 1 << 16
HOLDOUT_BUCKETS = 5


def holdout(key_col: str = "vacancy_key"):
    """True for about one labelled row in five, fixed by the key."""
    return F.pmod(F.xxhash64(F.col(key_col), F.lit("holdout")), F.lit(HOLDOUT_BUCKETS)) == 0


def features_pipeline(text_col: str = "text") -> list:
    return [
        RegexTokenizer(inputCol=text_col, outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
    ]


def train_and_predict(docs: DataFrame, key: str = "vacancy_key") -> DataFrame:
    """Fit on labelled rows outside the hold-out; predict every row.

    ``docs`` has ``key``, ``text`` and ``label`` (NULL when unknown).
    Returns key, label, predicted, confidence and held_out.
    """
    # Fitting reads the rows several times, and what they are made from (pages, the log) is costly.
    d = materialize(docs.withColumn("held_out", F.col("label").isNotNull() & holdout(key)), "labelled-texts")
    # Every partition sends a whole gradient in each iteration, so there are no more of them than cores.
    train = d.where(F.col("label").isNotNull() & ~F.col("held_out")).coalesce(d.sparkSession.sparkContext.defaultParallelism)
    indexer = StringIndexer(inputCol="label", outputCol="label_idx").fit(train)
    labels = indexer.labels
    lr = LogisticRegression(featuresCol="features", labelCol="label_idx", maxIter=30, regParam=0.01,
                            family="multinomial")
    model = Pipeline(stages=features_pipeline() + [lr]).fit(indexer.transform(train))
    scored = model.transform(d)
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        key, "label",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "held_out",
    )


def accuracy(predictions: DataFrame, label: str, predicted: str) -> float | None:
    """Share of held-out rows whose prediction equals the label."""
    row = predictions.where("held_out").agg(
        F.avg((F.col(predicted) == F.col(label)).cast("double"))
    ).first()
    return row[0]


def learn_levels(core: DataFrame, levels: DataFrame) -> DataFrame:
    """Seniority model: labels where the level field decides (basis 'level')."""
    labelled = levels.where(F.col("basis") == "level").select("vacancy_key", F.col("level_label").alias("label"))
    docs = core.select(
        "vacancy_key", F.concat_ws("\n", "name", "description").alias("text")
    ).join(labelled, "vacancy_key", "left")
    return train_and_predict(docs).select(
        "vacancy_key", F.col("label").alias("level_from_field"), F.col("predicted").alias("level_label"),
        "confidence", "held_out",
    )


def term_labels(cards: DataFrame) -> DataFrame:
    """Each listed link's most frequent search term (ties: smallest term)."""
    t = cards.where(F.col("term").isNotNull()).select(
        "source", "link", F.lower(F.trim(F.regexp_replace("term", r"(?U)\s+", " "))).alias("term")
    )
    counts = t.groupBy("source", "link", "term").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("source", "link").orderBy(F.desc("n"), F.asc("term"))
    return counts.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1).select(
        "source", "link", F.col("term").alias("label")
    )


def learn_directions(core: DataFrame, cards: DataFrame) -> DataFrame:
    """Direction model: a vacancy's search term is its label."""
    labels = term_labels(cards)
    docs = core.join(labels, ["source", "link"], "left").select(
        "vacancy_key", F.concat_ws("\n", "name", "description").alias("text"), "label"
    )
    return train_and_predict(docs).select(
        "vacancy_key", F.col("label").alias("search_term"), F.col("predicted").alias("direction"),
        "confidence", "held_out",
    )


MIN_SUPPORT = 3
MIN_PRECISION = 0.9


def _tokens(col):
    return F.array_distinct(F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0))


def learn_tag_rules(tagged: DataFrame) -> DataFrame:
    """Token -> tag rules from tagged documents (``vacancy_key, tokens, tags``).

    A rule holds when the token appeared in at least ``MIN_SUPPORT`` tagged
    documents and at least ``MIN_PRECISION`` of the documents with the token
    carry the tag. Counting is two aggregations over (token) and
    (token, tag), joined by token.
    """
    tok = tagged.select("vacancy_key", F.explode("tokens").alias("token"), "tags")
    per_token = tok.groupBy("token").agg(F.count(F.lit(1)).alias("n_token"))
    pairs = tok.select("token", F.explode("tags").alias("tag")).groupBy("token", "tag").agg(
        F.count(F.lit(1)).alias("n_pair")
    )
    return pairs.join(per_token, "token").where(
        (F.col("n_pair") >= MIN_SUPPORT) & (F.col("n_pair") / F.col("n_token") >= MIN_PRECISION)
    ).select("token", "tag", (F.col("n_pair") / F.col("n_token")).alias("precision"))


def learn_stack_tags(core: DataFrame) -> DataFrame:
    """Tags for every vacancy, learned from yandex vacancies that carry tags."""
    docs = core.select(
        "vacancy_key", "source", _tokens(F.concat_ws("\n", "name", "description")).alias("tokens"),
        F.when(F.col("source") == "yandex", F.array_sort(F.array_distinct(F.filter(
            F.transform(F.split("tags", ","), lambda x: F.trim(x)), lambda x: x != "")))).alias("tags"),
    ).withColumn("held_out", F.col("tags").isNotNull() & holdout())
    train = docs.where(F.col("tags").isNotNull() & (F.size("tags") > 0) & ~F.col("held_out"))
    rules = learn_tag_rules(train)
    found = docs.select("vacancy_key", F.explode("tokens").alias("token")).join(rules, "token") \
        .groupBy("vacancy_key").agg(F.array_sort(F.collect_set("tag")).alias("predicted_tags"))
    return docs.join(found, "vacancy_key", "left").select(
        "vacancy_key", "source", F.col("tags").alias("known_tags"),
        F.coalesce("predicted_tags", F.array().cast("array<string>")).alias("predicted_tags"), "held_out",
    )


def tag_f1(predictions: DataFrame) -> float | None:
    """Micro F1 of predicted against known tags on held-out rows."""
    h = predictions.where("held_out").select(
        F.size(F.array_intersect("known_tags", "predicted_tags")).alias("tp"),
        F.size("predicted_tags").alias("np"), F.size("known_tags").alias("nk"),
    ).agg(F.sum("tp").alias("tp"), F.sum("np").alias("np"), F.sum("nk").alias("nk")).first()
    if not h["np"] or not h["nk"]:
        return None
    p, r = h["tp"] / h["np"], h["tp"] / h["nk"]
    return 0.0 if p + r == 0 else 2 * p * r / (p + r)
