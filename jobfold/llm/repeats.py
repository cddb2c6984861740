"""Repeated passages across a corpus, removed wherever they start and end.

Every line is normalised and hashed; all lines with one digest are compared by
where they stand, and the earliest keeps its place. Other occurrences are cut
from their texts, alone or with repeated lines beside them, once they are long
enough to be a passage.

Passages that start or end inside a line are found by their runs of words. The
least hash of the word groups in a run is the same wherever the run stands, so
only runs whose least hash occurs again are compared, each by its own digest.
What was cut is told by its place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfold.llm.tables import read
from jobfold.session import materialize

#: Words that a repeated passage must have to be cut: a run of words, or repeated lines next to each other.
PASSAGE_WORDS = 50
#: A line or run is common if it is more than one in this many repeats, so there are never more common ones than this.
COMMON = 4096
#: Most bits of the filter for runs that may be repeated. A fuller filter lets more runs through to be compared.
FILTER_BITS = 1 << 29
#: Runs handed on at a time.
RUNS_AT_ONCE = 1 << 16
#: A hash of each byte value, and an odd number with its inverse modulo 2**64, for hashes of neighbouring words.
BYTE_HASHES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

UNITS = "unit int, start int, end int, words int, digest binary"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def text_units(text: str | None) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Number, start, end, words and digest of each line that is not blank; case and spacing don't count."""
    start = number = 0
    for line in (text or "").split("\n"):
        if words := line.lower().split():
            yield number, start, start + len(line), len(words), xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))
            number += 1
        start += len(line) + 1


def repeated_spans(units: list[dict], least_words: int) -> list[tuple[int, int]]:
    """Start and end of each run of neighbouring units with at least ``least_words`` words."""
    runs: list[list[dict]] = []
    for unit in sorted(units, key=lambda u: u["unit"]):
        if runs and runs[-1][-1]["unit"] + 1 == unit["unit"]:
            runs[-1].append(unit)
        else:
            runs.append([unit])
    return [(run[0]["start"], run[-1]["end"]) for run in runs if sum(u["words"] for u in run) >= least_words]


def word_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a normalised text starts and ends."""
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    return np.r_[0, spaces + 1], np.r_[spaces, len(data)]


def run_hashes(data: bytes, length: int) -> np.ndarray:
    """For each run of ``length`` words the least hash of the word groups in it; equal runs have equal ones."""
    group = (length + 1) // 2
    starts, ends = word_places(data)
    starts, ends = starts[: len(starts) - group + 1], ends[group - 1 :]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_HASHES[np.frombuffer(data, np.uint8)] * powers(FACTOR, len(data)), out=sums[1:])
    least = (sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts]
    # The low bits of a product say little about the high ones, so they are mixed before hashes are compared.
    least = (least ^ least >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    least ^= least >> np.uint64(32)
    groups, reach = length - group + 1, 1
    while reach < groups:
        step = min(reach, groups - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return least


def powers(factor: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``factor`` modulo 2**64, from 0 on."""
    found = np.full(count, factor, np.uint64)
    found[:1] = 1
    return np.cumprod(found, out=found)


def open_runs(text: str, spans: list[tuple[int, int]], length: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The normalised text, the first words of its runs that don't lie within ``spans``, and the runs' hashes."""
    data = " ".join(text.lower().split()).encode("utf-8", "surrogatepass")
    words = data.count(b" ") + 1
    if not data or words < length:
        return data, np.empty(0, np.int64), np.empty(0, np.uint64)
    if not spans:
        return data, np.arange(words - length + 1), run_hashes(data, length)
    kept = np.ones(words, np.int64)
    at = word = 0
    for start, end in spans:
        word += len(text[at:start].split())
        within = len(text[start:end].split())
        kept[word : word + within] = 0
        word, at = word + within, end
    before = np.r_[0, np.cumsum(kept)]
    runs = np.flatnonzero(before[length:] > before[:-length])
    return data, runs, run_hashes(data, length)[runs] if len(runs) else np.empty(0, np.uint64)


def hashes_to_count(runs: np.ndarray, hashes: np.ndarray, length: int) -> np.ndarray:
    """Each hash once for neighbouring runs that share it, and again if two of those don't overlap."""
    if not len(runs):
        return hashes
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    ends = np.r_[starts[1:], len(runs)] - 1
    return np.r_[hashes[starts], hashes[starts[runs[ends] - runs[starts] >= length]]]


def run_digests(data: bytes, runs: np.ndarray, length: int) -> list[bytes]:
    """Digest of each run of ``length`` words of a normalised text."""
    starts, ends = word_places(data)
    return [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(starts[runs].tolist(), ends[runs + length - 1].tolist())]


def passages(text: str, spans: list[tuple[int, int]], runs: list[int], length: int) -> list[tuple[int, int]]:
    """``spans`` and the places of ``runs`` of ``length`` words, joined where no word lies between them."""
    if not runs:
        return spans
    words = [word.span() for word in re.finditer(r"\S+", text)]
    joined: list[tuple[int, int]] = []
    for start, end in sorted([*spans, *((words[run][0], words[run + length - 1][1]) for run in runs)]):
        if joined and (start <= joined[-1][1] or text[joined[-1][1] : start].isspace()):
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without ``spans``; what is left of different lines stays on different lines."""
    kept, at = [], 0
    for start, end in spans:
        while start > at and text[start - 1] != "\n" and text[start - 1].isspace():
            start -= 1
        while end < len(text) and text[end] != "\n" and text[end].isspace():
            end += 1
        kept.append(text[at:start])
        if start == 0 or text[start - 1] == "\n":
            # A whole line goes with its line break.
            at = end + (text[end : end + 1] in ("\n", ""))
        else:
            if text[end : end + 1] not in ("\n", ""):
                kept.append("\n" if "\n" in text[start:end] else " ")
            at = end
    left = "".join(kept) + text[at:]
    return left.removesuffix("\n") if at > len(text) else left


def later_occurrences(found: DataFrame, name: str) -> DataFrame:
    """Rows of ``found`` whose ``digest`` has an earlier place, with that of the earliest as ``first``.

    A place is ``place, _row, unit``; rows without a ``place`` come last.
    """
    rank = F.struct(F.col("place").isNull(), "place", "_row", "unit")
    earliest = materialize(found.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1"), name)
    repeated = earliest.agg(F.sum("n")).first()[0] or 0
    common = earliest.where(F.col("n") > repeated / COMMON).select("digest", F.col("first").alias("common_first"))
    # Common digests have met their earliest place before the shuffle, so they may be dealt to any task.
    dealt = F.when(F.col("common_first").isNotNull(), F.xxhash64("place", "_row", "unit")).otherwise(F.lit(0))
    return (
        found.join(F.broadcast(common), "digest", "left").withColumn("dealt", dealt)
        .join(earliest.select("digest", "first", F.lit(0).cast("long").alias("dealt")), ["digest", "dealt"], "left")
        .withColumn("first", F.coalesce("common_first", "first"))
        .where(rank != F.col("first"))
        .drop("digest", "dealt", "common_first")
    )


def repeated_lines(docs: DataFrame, least_words: int) -> DataFrame:
    """``place, _row, _lines``: spans of repeated lines in each of ``docs(place, _row, text)`` that has any to cut."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *unit) for i, value in enumerate(batch.column(2)) for unit in text_units(value.as_py())]
            columns = list(zip(*found)) or [()] * 6
            at = pa.array(columns[0], pa.int32())
            kinds = [pa.int32()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(c, k) for c, k in zip(columns[1:], kinds))],
                ["place", "_row", "unit", "start", "end", "words", "digest"],
            )

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def spans(units: pa.Array) -> pa.Array:
        return pa.array([[{"start": a, "end": b} for a, b in repeated_spans(u.as_py(), least_words)] for u in units], SPANS)

    kind = docs.schema["place"].dataType.simpleString()
    units = docs.mapInArrow(split, f"place {kind}, _row long, {UNITS}")
    return (
        later_occurrences(units, "repeated-lines")
        .select("place", "_row", F.struct("unit", "start", "end", "words").alias("at"))
        .distinct()
        .groupBy("place", "_row").agg(F.collect_list("at").alias("units"))
        .select("place", "_row", spans("units").alias("_lines"))
        .where(F.size("_lines") > 0)
    )


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """Bytes of a bitmap, a power of two in size, with the bit of each ``hash`` set."""
    bits = 1 << 20
    while bits < min(FILTER_BITS, 32 * hashes.count()):
        bits *= 2
    place = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for part, filled in parts.toLocalIterator():
        found[part - 1] = np.frombuffer(filled, np.uint8)
    return found.reshape(-1)


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """``place, _row, _runs``: first words of repeated runs in each of ``docs(place, _row, text, _lines)`` that has any.

    Runs within ``_lines`` are passed over. Where a run overlaps its own earliest occurrence, both stay.
    """

    def texts(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
        for text, lines in zip(batch.column(2), batch.column(3)):
            yield open_runs(text.as_py(), [(s["start"], s["end"]) for s in lines.as_py() or []], length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, runs, hashes in texts(batch):
                if len(runs):
                    yield pa.record_batch({"hash": hashes_to_count(runs, hashes, length).view(np.int64)})

    hashes = docs.mapInArrow(count, "hash long").groupBy("hash").count().where("count > 1").select("hash")
    filled = hash_filter(materialize(hashes, "repeated-hashes"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, units, digests = [], [], []
            for row, (data, runs, hashes) in enumerate(texts(batch)):
                bit = hashes & np.uint64(8 * len(filled) - 1)
                runs = runs[(filled[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
                for part in np.split(runs, range(RUNS_AT_ONCE, len(runs), RUNS_AT_ONCE)):
                    if len(part):
                        rows.append(np.full(len(part), row))
                        units.append(part)
                        digests += run_digests(data, part, length)
                    if len(digests) >= RUNS_AT_ONCE:
                        yield handed_on(batch, rows, units, digests)
                        rows, units, digests = [], [], []
            if digests:
                yield handed_on(batch, rows, units, digests)

    def handed_on(batch, rows, units, digests) -> pa.RecordBatch:
        at = pa.array(np.concatenate(rows))
        columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(np.concatenate(units), pa.int32()), pa.array(digests, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["place", "_row", "unit", "digest"])

    kind = docs.schema["place"].dataType.simpleString()
    found = materialize(docs.mapInArrow(candidates, f"place {kind}, _row long, unit int, digest binary"), "runs-to-compare")
    same_text = F.col("place").eqNullSafe(F.col("first.place")) & (F.col("_row") == F.col("first._row"))
    return (
        later_occurrences(found, "repeated-runs")
        .where(~same_text | (F.col("unit") - F.col("first.unit") >= length))
        .groupBy("place", "_row").agg(F.collect_set("unit").alias("_runs"))
    )


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Cut repeated passages from ``text`` and add ``removed``, their places in the original.

    A passage is a run of at least ``least_words`` words that stands elsewhere
    too, wherever it starts and ends, or as many words of neighbouring lines
    that each do; case and spacing don't count. Places are spans of code points,
    ``array<struct<start, end>>``, empty where nothing was cut. The occurrence
    with the smallest ``key`` stays, and within a text the first; rows without a
    key come last. Rows that repeat both key and text are one document and stay
    alike. A missing text stays missing, every row and all other columns are
    kept, and a column named ``removed`` is replaced.
    """
    docs = docs.withColumn("_row", F.xxhash64(key, text))
    texts = docs.select(F.col(key).alias("place"), "_row", F.col(text).alias("text"))

    def marked(rows: DataFrame, marks: DataFrame, place: str) -> DataFrame:
        marks = marks.withColumnsRenamed({"place": "_place", "_row": "_same"})
        return rows.join(marks, (F.col("_row") == F.col("_same")) & F.col(place).eqNullSafe(F.col("_place")), "left").drop("_place", "_same")

    lines = materialize(repeated_lines(texts, least_words), "lines-to-cut")
    # Shorter texts have no passage, and of a text that goes as a whole nothing is left to compare.
    whole = F.coalesce((F.size("_lines") == 1) & (F.col("_lines")[0].end - F.col("_lines")[0].start == F.length("text")), F.lit(False))
    rest = marked(texts.where(F.length("text") >= 2 * least_words - 1), lines, "place").where(~whole)
    runs = repeated_runs(materialize(rest, "texts-to-compare"), least_words)
    marks = (
        lines.unionByName(runs, allowMissingColumns=True)
        .groupBy("place", "_row").agg(F.first("_lines", True).alias("_lines"), F.first("_runs", True).alias("_runs"))
    )

    @F.arrow_udf("struct<text: string, removed: array<struct<start: int, end: int>>>")
    def without(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lines, runs in batches:
            left, places = [], []
            for t, line, run in zip(texts, lines, runs):
                value = t.as_py()
                spans = passages(value, [(s["start"], s["end"]) for s in line.as_py() or []], run.as_py() or [], least_words)
                left.append(cut(value, spans) if spans else value)
                places.append([{"start": a, "end": b} for a, b in spans])
            yield pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(places, SPANS)], ["text", "removed"])

    return (
        marked(docs, marks, key)
        .withColumn("_left", without(F.col(text), F.col("_lines"), F.col("_runs")))
        .withColumns({text: F.col("_left.text"), "removed": F.col("_left.removed")})
        .drop("_row", "_lines", "_runs", "_left")
    )


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """Every document with its repeated passages cut, and where they were."""
    return remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
