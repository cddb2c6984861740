"""Token pieces packed into as few sequences of one length as possible.

Linear grouping: large pieces are sorted by length and cut into groups of
equal count, each rounded up to its longest, which leaves few sizes to combine
into well filled configurations. Real pieces then take the places of the
rounded ones, and small pieces go where they fit best. All of this works on
the number of pieces of each length, which is bounded by the sequence length;
the pieces themselves are numbered and look their places up in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfold.llm.tables import number_rows, read
from jobfold.llm.tokens import tokenizer_file
from jobfold.llm.words import WordIds
from jobfold.session import materialize

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
#: Settings to plan with: groups of large pieces, and the part of a sequence from which a piece is large.
#: The plan with the fewest sequences is taken.
GROUPINGS = ((192, 1 / 4), (600, 1 / 3), (600, 2 / 5))


@dataclass
class Plan:
    """Pieces of ``length`` numbered from ``first`` lie at ``offset`` in sequences from ``sequence`` on."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


class _Bins:
    """Runs of equally filled sequences, by the room they have left."""

    def __init__(self, size: int):
        self.size, self.opened, self.runs, self.rooms = size, 0, {}, 0
        self.placed: list[tuple[int, int, int, int]] = []
        self.next: dict[int, int] = {}

    def put(self, length: int, run: tuple[int, int], room: int) -> int:
        """Place a piece in each sequence of the run; the room then left."""
        sequence, count = run
        first = self.next.get(length, 0)
        self.placed.append((length, first, sequence, self.size - room))
        self.next[length] = first + count
        return room - length

    def keep(self, run: tuple[int, int], room: int) -> None:
        self.runs.setdefault(room, []).append(run)
        self.rooms |= 1 << room

    def open(self, count: int) -> tuple[int, int]:
        self.opened += count
        return self.opened - count, count

    def fit(self, length: int, count: int) -> None:
        """Put pieces where they leave least room; open new sequences when none has enough."""
        while count:
            if fitting := self.rooms >> length:
                room = length + (fitting & -fitting).bit_length() - 1
                sequence, free = self.runs[room].pop()
                if free > count:
                    self.runs[room].append((sequence + count, free - count))
                elif not self.runs[room]:
                    self.rooms ^= 1 << room
            else:
                room = self.size
                sequence, free = self.open(-(-count // (self.size // length)))
            run = (sequence, min(free, count))
            self.keep(run, self.put(length, run, room))
            count -= run[1]


def configurations(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of size numbers, with how often each is used, that use up all counts.

    Each holds the largest size that is left and the sizes that fill the rest best.
    """
    left, found = list(counts), []
    while any(left):
        largest = max((i for i, n in enumerate(left) if n), key=lambda i: sizes[i])
        room = capacity - sizes[largest]
        usable = [i for i, n in enumerate(left) if n > (i == largest)]
        # best[r]: the fullest sum within r, and the size that ends it.
        best: list[tuple[int, int]] = [(0, -1)] * (room + 1)
        for r in range(min((sizes[i] for i in usable), default=room + 1), room + 1):
            best[r] = max([best[r - 1], *((best[r - sizes[i]][0] + sizes[i], i) for i in usable if sizes[i] <= r)])
        chosen = [largest]
        while best[room][1] >= 0:
            chosen.append(best[room][1])
            room = room - sizes[best[room][1]]
        # Towards the end a size may be wanted more often than it is left.
        for i in set(chosen):
            while chosen.count(i) > left[i]:
                chosen.remove(i)
        times = min(left[i] // chosen.count(i) for i in set(chosen))
        for i in chosen:
            left[i] -= times
        found.append((chosen, times))
    return found


def plan(counts: dict[int, int], capacity: int) -> Plan:
    """Places for ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    return min((_grouped_plan(counts, capacity, *g) for g in GROUPINGS), key=lambda p: p.sequences)


def _grouped_plan(counts: dict[int, int], capacity: int, most_groups: int, large_part: float) -> Plan:
    bins = _Bins(capacity)
    large = sorted(((n, c) for n, c in counts.items() if n > capacity * large_part and c), reverse=True)
    total = sum(c for _, c in large)
    each = -(-total // most_groups) if total else 0
    groups: list[list[list[int]]] = []
    space = 0
    for length, count in large:
        while count:
            if not space:
                groups.append([])
                space = each
            taken = min(space, count)
            groups[-1].append([length, taken])
            space, count = space - taken, count - taken
    for chosen, times in configurations([g[0][0] for g in groups], [sum(c for _, c in g) for g in groups], capacity):
        while times:
            # A run is as long as each of its places finds pieces of one real length; a single sequence may mix them.
            run = min(times, *(groups[i][-1][1] // chosen.count(i) or 1 for i in chosen))
            run = bins.open(run)
            room = capacity
            for i in chosen:
                need = run[1]
                room = bins.put(groups[i][-1][0], run, room)
                groups[i][-1][1] -= need
                if not groups[i][-1][1]:
                    groups[i].pop()
            bins.keep(run, room)
            times -= run[1]
    for length in sorted((n for n, c in counts.items() if n <= capacity * large_part and c), reverse=True):
        bins.fit(length, counts[length])
    rows = np.array(sorted(bins.placed), np.int64).reshape(-1, 4)
    return Plan(*rows.T, bins.opened)


def pack(pieces: DataFrame, order: list[str], length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece; pieces fill a sequence from 0 without gaps.

    Lengths go from 1 to ``capacity``. ``pieces`` is read several times;
    ``order`` names columns that tell its rows apart.
    """
    counts = {r[length]: r["count"] for r in pieces.groupBy(length).count().collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(plan(counts, capacity))

    @F.arrow_udf("struct<sequence: long, offset: long>")
    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        p = shared.value
        starts = p.length << 48 | p.first
        for lengths, numbers in batches:
            number = numbers.to_numpy().astype(np.int64)
            at = np.searchsorted(starts, lengths.to_numpy().astype(np.int64) << 48 | number, "right") - 1
            yield pa.StructArray.from_arrays([pa.array(p.sequence[at] + number - p.first[at]), pa.array(p.offset[at])], ["sequence", "offset"])

    return (
        number_rows(pieces, length, order, "_number", salts=64)
        .withColumn("_place", place(F.col(length), F.col("_number")))
        .withColumns({"sequence_id": F.col("_place.sequence"), "offset": F.col("_place.offset")})
        .drop("_number", "_place")
    )


def token_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``key, piece, start, length, ids_crc32``: each text's ids and an end mark, cut where they pass ``size``.

    ``model`` is the text of a tokenizer file that drops white space. A missing
    text counts as empty and gives the end mark alone.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordIds(model).ids
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start : start + 4 * size]
                    rows.append((i, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            at, *rest = (pa.array(c, k) for c, k in zip(columns, kinds))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), *rest], [key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack_texts(docs: DataFrame, model: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of ``SEQUENCE_TOKENS`` tokens."""
    pieces = materialize(token_pieces(docs, model), "pieces")
    return pack(pieces, ["doc_id", "piece", "ids_crc32"])


def document_sequences(spark, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences."""
    return pack_texts(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
