"""Token ids of whole texts, and texts of token ids, through a table of distinct words.

A byte-level tokenizer cuts text before every run of white space that follows
a word, whatever stands around it, so the ids of a text are the ids of its
words (each with the white space before it) set end to end. Words are counted
over the whole corpus, each one in the word table is encoded once, and every
task joins the ids back by the word's position. The table has a fixed largest
size and travels to the executors; words too rare for it are encoded where
they stand. Decoding joins every id to its piece.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfold.llm.tables import read, some_at_a_time
from jobfold.session import materialize

WORD = re.compile(r"\s*\S+|\s+")
SPACES = re.compile(r"\s\s")
#: Most words in the table, and most characters of a word in it.
TABLE_WORDS = 1 << 17
TABLE_WORD_CHARS = 48
#: A task hands on its counts when it holds this many distinct words.
COUNTED_WORDS = 1 << 17
#: Rarer words that a task remembers beside the table.
REMEMBERED_WORDS = 1 << 16


@lru_cache(maxsize=4)
def _tokenizer(model: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def special_tokens(model: str) -> tuple[str, ...]:
    return tuple(t["content"] for t in json.loads(model)["added_tokens"])


def _packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def packed_ids(model: str, words: list[str]) -> list[bytes]:
    """The ids of each text, as little-endian unsigned 32-bit integers."""
    return [_packed(e.ids) for e in _tokenizer(model).encode_batch(words, add_special_tokens=False)]


def split_words(text: str) -> list[str]:
    """The words of a text, each with all white space before it; white space at the end stands alone."""
    if SPACES.search(text):
        return WORD.findall(text)
    words: list[str] = []
    for number, line in enumerate(text.split("\n")):
        first, *rest = line.split(" ")
        words.append("\n" + first if number else first)
        words += [" " + word for word in rest]
    return words if words[0] else words[1:]


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` over all texts; words longer than the table takes are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def rows():
            kept = [w for w in found if len(w) <= TABLE_WORD_CHARS]
            return pa.record_batch({"word": pa.array(kept, pa.string()), "n": pa.array([found[w] for w in kept], pa.int64())})

        for batch in batches:
            for value in batch.column(0):
                found.update(split_words(value.as_py() or ""))
                if len(found) > COUNTED_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_table(docs: DataFrame, model: str, text: str = "text") -> dict[str, bytes]:
    """Ids of the commonest words: at most ``TABLE_WORDS``, whatever the corpus holds.

    Rows are cut at a count, not ranked, so no task sees all words.
    """
    counts = materialize(word_counts(docs, text).where("n > 1"), "words")
    # All counts from 2^k up to the next power fall in one row, so there are at most 63 rows.
    classes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("k")).agg(F.count("*").alias("words")).orderBy(F.desc("k"))
    least, room = None, TABLE_WORDS
    for row in classes.collect():
        if row.words > room:
            break
        least, room = 1 << row.k, room - row.words
    if least is None:
        return {}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            yield pa.record_batch({"word": pa.array(words, pa.string()), "ids": pa.array(packed_ids(model, words), pa.binary())})

    table = counts.where(F.col("n") >= least).select("word").mapInArrow(encode, "word string, ids binary").toArrow()
    return dict(zip(table["word"].to_pylist(), table["ids"].to_pylist()))


def encode(docs: DataFrame, model: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``: the token ids of each whole text, as little-endian unsigned 32-bit integers.

    ``model`` is the text of a tokenizer file with byte-level words and no
    normaliser. No special tokens are added; their strings inside a text become
    their ids, as in the tokenizers library. A missing text counts as empty and
    has no ids. A column named as ``ids`` is replaced; all others stay.
    """
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs, model, text))

    def start() -> Callable[[list[str]], pa.Array]:
        special, known = special_tokens(model), dict(table.value)
        most = len(known) + REMEMBERED_WORDS

        def token_ids(texts: list[str]) -> pa.Array:
            if len(known) > most:
                known.clear()
                known.update(table.value)
            split = [None if any(s in t for s in special) else split_words(t) for t in texts]
            new = list({w for words in split if words for w in words} - known.keys())
            known.update(zip(new, packed_ids(model, new)))
            return pa.array(
                [packed_ids(model, [text])[0] if words is None else b"".join(map(known.__getitem__, words)) for text, words in zip(texts, split)],
                pa.binary(),
            )

        return token_ids

    return _with_column(docs, text, ids, T.BinaryType(), start)


def _with_column(docs: DataFrame, source: str, name: str, kind: T.DataType, start: Callable[[], Callable[[list], pa.Array]]) -> DataFrame:
    """Add column ``name`` made from ``source``, a few texts at a time; ``start`` is called once in each task."""
    docs = docs.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            at = 0
            for values in some_at_a_time(batch.column(batch.schema.get_field_index(source))):
                part = batch.slice(at, len(values))
                yield pa.RecordBatch.from_arrays([*part.columns, make(values)], [*batch.schema.names, name])
                at += len(values)

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(name, kind)]))


def _pieces(model: str) -> list[bytes]:
    """The bytes of each id; characters of the vocabulary stand for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    data = json.loads(model)
    pieces = {i: bytes(byte[c] for c in piece) for piece, i in data["model"]["vocab"].items() if all(c in byte for c in piece)}
    pieces |= {t["id"]: t["content"].encode() for t in data["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def decode(docs: DataFrame, model: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the text of packed token ids; special tokens are kept as their strings.

    Bytes that are no UTF-8 become U+FFFD. Ids outside the vocabulary give
    nothing, a missing value an empty text.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(_pieces(model))

    def start() -> Callable[[list[bytes]], pa.Array]:
        table = pa.array([*pieces.value, b""], pa.binary())

        def decoded(packed: list[bytes]) -> pa.Array:
            texts = []
            for value in packed:
                joined = table.take(pa.array(np.minimum(np.frombuffer(value or b"", "<u4"), len(table) - 1)))
                # Pieces taken in order lie end to end in one buffer.
                data = joined.buffers()[2]
                texts.append(data.to_pybytes().decode("utf-8", "replace") if data else "")
            return pa.array(texts, pa.string())

        return decoded

    return _with_column(docs, ids, text, T.StringType(), start)


def tokenizer_file(name: str) -> str:
    """The text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    model = tokenizer_file("byte_bpe_50k.json")
    # Texts need not pass through decoding, whose batches would hold them beside the ids.
    encoded = encode(read(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text")
    return decode(encoded, model).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
