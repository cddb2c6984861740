"""Token ids of documents in files from which single documents can be read.

A file is a row of independent zstandard frames, one for each document (more for
a very long one), then a frame that decoders skip with the documents' keys, and
the seek table of zstandard's seekable format: sizes and a checksum for each
frame. Any zstandard tool unpacks a file to its ids set end to end; a reader
that wants a few documents finds their frames in the table and unpacks no other.
Files and the documents in them are in order of the key.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobfold.llm.tables import read
from jobfold.llm.tokens import tokenizer_file
from jobfold.llm.words import WordIds
from jobfold.session import fresh_dir, materialize

#: Token that ends each document.
END_OF_TEXT = 1
#: Packed bytes from which a file is closed, and most ids in a frame.
FILE_BYTES = 16 << 20
FRAME_IDS = 1 << 20
#: Marks of the seekable format: a skipped frame, the seek table, and the end of the table.
KEYS_FRAME, TABLE_FRAME, TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: The table says that it holds checksums.
WITH_CHECKSUMS = 0x80
FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("key", "<i8"), ("frames", "<u4")])
#: Stands for a missing key.
NO_KEY = -(1 << 63)
SQL_NAMES = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}


class _File:
    """One file as it fills with documents."""

    def __init__(self, level: int):
        self.pack = zstandard.ZstdCompressor(level=level, write_content_size=True).compress
        self.data, self.frames, self.documents = bytearray(), [], []

    def add(self, key: int | None, ids: bytes) -> None:
        parts = range(0, len(ids), 4 * FRAME_IDS)
        for start in parts:
            part = ids[start : start + 4 * FRAME_IDS]
            packed = self.pack(part)
            self.frames.append((len(packed), len(part), xxhash.xxh64_intdigest(part) & 0xFFFFFFFF))
            self.data += packed
        self.documents.append((NO_KEY if key is None else key, len(parts)))

    def close(self) -> bytes:
        keys = np.array(self.documents, DOCUMENT).tobytes()
        self.data += struct.pack("<II", KEYS_FRAME, len(keys)) + keys
        table = np.array([*self.frames, (8 + len(keys), 0, 0)], FRAME).tobytes()
        end = struct.pack("<IBI", len(self.frames) + 1, WITH_CHECKSUMS, TABLE_END)
        self.data += struct.pack("<II", TABLE_FRAME, len(table) + len(end)) + table + end
        return bytes(self.data)


def write_token_files(docs: DataFrame, path: str, model: str, key: str = "doc_id", text: str = "text", level: int = 3) -> None:
    """Write the ids of each text and an end mark to the new folder ``path``, in ascending order of ``key``.

    ``model`` is the text of a tokenizer file that drops white space. A missing
    or empty text has the end mark alone. Rows without a key come first, rows
    that share one stay apart and lie next to each other. Other columns are not
    written. An empty table gives no files.
    """

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = WordIds(model).ids, np.array([END_OF_TEXT], "<u4").tobytes()
        file = _File(level)
        for batch in batches:
            for k, t in zip(batch.column(0), batch.column(1)):
                file.add(k.as_py(), encode(t.as_py() or "") + end)
                if len(file.data) >= FILE_BYTES:
                    yield pa.record_batch({"file": [file.close()[:-4]]})
                    file = _File(level)
        if file.documents:
            yield pa.record_batch({"file": [file.close()[:-4]]})

    # Rows with one key may be many, so their texts' hashes order them too.
    order = [F.col("key"), F.xxhash64("text")]
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    # Spark's writer ends a row with a line end, so the last mark of a file is given as that.
    mark = struct.pack("<I", TABLE_END).decode("latin-1")
    rows.mapInArrow(files, "file binary").select(F.col("file").cast("string").alias("value")).write.options(
        lineSep=mark, encoding="ISO-8859-1", maxRecordsPerFile=1
    ).text(path)


class TokenFile:
    """The documents of one file, unpacked when they are asked for."""

    def __init__(self, data: bytes):
        count, marks, end = struct.unpack_from("<IBI", data, len(data) - 9)
        if end != TABLE_END or marks != WITH_CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        frames = np.frombuffer(data, FRAME, count, len(data) - 9 - FRAME.itemsize * count)
        self.data, self.frames, self.starts = memoryview(data), frames[:-1], np.r_[0, np.cumsum(frames["packed"][:-1], dtype=np.int64)]
        self.documents = np.frombuffer(data, DOCUMENT, (int(frames["packed"][-1]) - 8) // DOCUMENT.itemsize, int(self.starts[-1]) + 8)
        self.first = np.r_[0, np.cumsum(self.documents["frames"], dtype=np.int64)]
        sizes = np.r_[0, np.cumsum(self.frames["size"], dtype=np.int64)] // 4
        #: Ids before each document of the file, and after the last.
        self.places = sizes[self.first]
        self.unpack = zstandard.ZstdDecompressor().decompress

    def ids(self, document: int) -> bytes:
        """The packed ids of the document at a place of the file; fails if a frame isn't as it was written."""
        found = []
        for frame in range(self.first[document], self.first[document + 1]):
            part = self.unpack(self.data[self.starts[frame] : self.starts[frame + 1]])
            if xxhash.xxh64_intdigest(part) & 0xFFFFFFFF != self.frames["checksum"][frame]:
                raise ValueError(f"frame {frame} has another checksum")
            found.append(part)
        return b"".join(found)


def _from_files(spark: SparkSession, path: str, kinds: dict[str, pa.DataType], rows: Callable[[TokenFile], Iterator[tuple]]) -> DataFrame:
    """``file`` and the columns ``kinds`` of the rows that each file gives."""
    schema = pa.schema({"file": pa.string()} | kinds)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(held: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), schema.types)], schema=schema)

        for batch in batches:
            for name, data in zip(batch.column(0), batch.column(1)):
                held, size = [], 0
                for row in rows(TokenFile(data.as_py())):
                    held.append((name.as_py(), *row))
                    size += 64 + sum(len(v) for v in row if isinstance(v, bytes))
                    if size >= FILE_BYTES:
                        yield batch_of(held)
                        held, size = [], 0
                if held:
                    yield batch_of(held)

    columns = ", ".join(f"{f.name} {SQL_NAMES[f.type]}" for f in schema)
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, columns)


def read_documents(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """``file, key, ids`` of the documents with ``keys``, or of all; only their frames are unpacked."""
    wanted = None if keys is None else np.array(sorted(keys), np.int64)

    def rows(file: TokenFile) -> Iterator[tuple]:
        found = range(len(file.documents)) if wanted is None else np.flatnonzero(np.isin(file.documents["key"], wanted)).tolist()
        for i in found:
            key = int(file.documents["key"][i])
            yield None if key == NO_KEY else key, file.ids(i)

    return _from_files(spark, path, {"key": pa.int64(), "ids": pa.binary()}, rows)


def document_places(spark: SparkSession, path: str) -> DataFrame:
    """``key, start, n_tokens, ids_crc32`` of every document, with each frame unpacked and checked.

    ``start`` counts the ids of all documents before it, over all files.
    """

    def rows(file: TokenFile) -> Iterator[tuple]:
        for i, key in enumerate(file.documents["key"].tolist()):
            start, end = file.places[i : i + 2].tolist()
            yield None if key == NO_KEY else key, start, end - start, zlib.crc32(file.ids(i))

    kinds = dict.fromkeys(["key", "start", "n_tokens", "ids_crc32"], pa.int64())
    found = materialize(_from_files(spark, path, kinds, rows), "token-places")
    # One row for each file, so a single ordered pass over them stays small.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("tokens")).select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return found.join(files, "file").select("key", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_places(spark, data_dir: str) -> DataFrame:
    """Every document's ids written to files, and where the files hold them."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return document_places(spark, path).withColumnRenamed("key", "doc_id")
