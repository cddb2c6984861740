"""Language of whole texts: multinomial naive Bayes over hashed character n-grams.

Counts are gathered over labelled texts, up to a fixed number for each
language; the matrix of log-probabilities travels to the executors, which look
up the n-grams that a text has and add their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfold.llm.tables import id_remainder, read

SLOT_BITS = 16
LONGEST_GRAM = 3
#: Labelled texts to learn from, for each language (about; they are picked by hash).
TEXTS_PER_LANGUAGE = 20_000
#: Characters taken at a time, which bounds memory on very long texts.
CHARS_AT_ONCE = 1 << 18
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    #: A row for each hashed n-gram, a column for each language.
    log_likelihood: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter of each code point; a space for what is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def gram_slots(text: str | None) -> Iterator[np.ndarray]:
    """Slots of the n-grams of one text, in parts; none if it has no letter."""
    text = text or ""
    for start in range(0, len(text), CHARS_AT_ONCE):
        # Parts overlap, so that n-grams across a border count once.
        before = min(start, LONGEST_GRAM - 1)
        part = text[start - before : start + CHARS_AT_ONCE]
        codes = _letters()[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)]
        if not (codes[before:] != 32).any():
            continue
        found, gram = [], np.zeros(len(codes), np.uint32)
        for n in range(1, LONGEST_GRAM + 1):
            gram = (gram[: len(codes) - n + 1] * np.uint32(0x9E3779B1) + codes[n - 1 :] + np.uint32(n)) * np.uint32(0x85EBCA6B)
            new = gram[max(0, before - n + 1) :]
            # A space alone, or a gram that ends where a run of spaces goes on, says nothing.
            ends = codes[n - 1 :][max(0, before - n + 1) :]
            found.append(new[ends != 32] if n == 1 else new)
        yield np.concatenate(found) >> np.uint32(32 - SLOT_BITS)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn from ``labelled`` texts; rows without a language or text are skipped."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[lang]: r["count"] for r in rows.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((1 << SLOT_BITS, 0)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, TEXTS_PER_LANGUAGE / sizes[k]))])
    picked = rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share[F.col(lang)] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(*(c.to_pylist() for c in batch.columns)):
                total = totals.setdefault(name, np.zeros(1 << SLOT_BITS, np.int64))
                for slots in gram_slots(value):
                    total += np.bincount(slots, minlength=1 << SLOT_BITS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([name] * len(used), pa.string()), "slot": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})

    counts = (
        picked.select(lang, text).mapInArrow(count, "lang string, slot int, n long")
        .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    )
    matrix = np.full((1 << SLOT_BITS, len(languages)), 0.5)
    place = {name: i for i, name in enumerate(languages)}
    matrix[counts["slot"].to_numpy(), [place[x] for x in counts["lang"].to_pylist()]] += counts["n"].to_numpy()
    prior = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, replacing columns of those names.

    The score is the posterior probability of the predicted language. A missing
    text or one without letters is ``und`` with score 0, and so is every text
    when nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            names, scores = [], []
            for value in texts:
                total, any_letter = model.log_prior.astype(float), False
                for slots in gram_slots(value.as_py()):
                    total = total + np.take(model.log_likelihood, slots, axis=0).sum(axis=0, dtype=float)
                    any_letter = True
                if not any_letter or not model.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(total.argmax())
                names.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return (
        docs.withColumn("_found", predict(F.col(text)))
        .withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")})
        .drop("_found")
    )


def held_out_for_language():
    """A fifth of the documents, by id, that no language model learns from."""
    return id_remainder("doc_id", 5) == 0


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether the model could have seen it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out_for_language())
    model = train(docs.where("not held_out"))
    return identify(docs, model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
