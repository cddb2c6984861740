"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two fingerprints that differ in r bits have a value halfway between them, so
each fingerprint emits every value within r/2 bits of itself and linked ones
meet at a shared value. An odd r is made even first: the 64 bits fall into
blocks, and with the block that holds one of the differing bits set aside at
most r - 1 bits differ in the others. Fingerprints are few where documents are
copies: each distinct one takes part once. Where many meet at one value, the
task keeps links that connect them, not all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfold.operators.components import connected_components
from jobfold.llm.tables import read
from jobfold.session import materialize

BITS = 64
BLOCKS = 3
#: Shingles hashed at a time, which bounds memory on very long texts.
HASHED_AT_ONCE = 1 << 16


def simhash(text: str | None, width: int) -> int:
    """The 64-bit SimHash of the ``width``-word shingles of one text.

    Words are runs without ASCII white space, with A-Z in lower case. A shorter
    text is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    count, ones = len(words) - width + 1, np.zeros(BITS, np.int64)
    for start in range(0, count, HASHED_AT_ONCE):
        part = words[start : start + HASHED_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprints(docs: DataFrame, width: int, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each text as a signed long; a column of that name is replaced."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash(t.as_py(), width) for t in texts], pa.int64())

    return docs.withColumn(fingerprint, hashed(F.col(text)))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _balls(radius: int) -> list[tuple[int, list[int]]]:
    """Pairs of a mask of kept bits and the flips to apply, for each block set aside."""
    bounds = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    aside = [range(0)] if radius % 2 == 0 else [range(a, b) for a, b in zip(bounds, bounds[1:])]
    balls = []
    for number, block in enumerate(aside):
        kept = [b for b in range(BITS) if b not in block]
        # The block's number fills its own bits, so values of different blocks stay apart.
        mark = number << block.start if len(block) else 0
        flips = [sum(1 << b for b in flip) ^ mark for n in range(radius // 2 + 1) for flip in combinations(kept, n)]
        balls.append((_signed(sum(1 << b for b in kept)), [_signed(f) for f in flips]))
    return balls


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links of at most ``radius`` bits that connect whatever all such links connect."""
    links, rest, reached = [], values, []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        at = reached.pop()
        near = np.bitwise_count((rest ^ at).view(np.uint64)) <= radius
        links += [(int(at), int(x)) for x in rest[near]]
        reached += list(rest[near])
        rest = rest[~near]
    return links


def fingerprint_links(fingerprints: DataFrame, radius: int, fingerprint: str = "fingerprint") -> DataFrame:
    """``a, b``: links between distinct fingerprints that differ in at most ``radius`` bits.

    Not every such pair is returned, but each is connected through the links
    that are. ``fingerprints`` holds each value once.
    """
    value = F.col(fingerprint)

    def ball(kept: int, flips: list[int]) -> Column:
        centre = value.bitwiseAND(F.lit(kept))
        return F.transform(F.array(*map(F.lit, flips)), lambda flip: centre.bitwiseXOR(flip))

    variants = F.concat(*[ball(*b) for b in _balls(radius)])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a, b):
            return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

        meets, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                meets = np.concatenate([meets, batch.column(0).to_numpy()])
                values = np.concatenate([values, batch.column(1).to_numpy()])
            if not len(meets):
                continue
            starts = np.flatnonzero(np.r_[True, meets[1:] != meets[:-1]])
            # The last group may go on in the next batch.
            whole = starts if batch is None else starts[:-1]
            ends = np.r_[starts[1:], len(meets)][: len(whole)]
            pairs = whole[ends - whole == 2]
            near = np.bitwise_count((values[pairs] ^ values[pairs + 1]).view(np.uint64)) <= radius
            yield rows(values[pairs][near], values[pairs + 1][near])
            for start, end in zip(whole[ends - whole > 2], ends[ends - whole > 2]):
                if found := spanning_links(values[start:end], radius):
                    yield rows(*zip(*found))
            left = len(meets) if batch is None else starts[-1]
            meets, values = meets[left:], values[left:]

    return (
        fingerprints.select(F.explode(variants).alias("meets"), value.alias("value"))
        .repartition("meets")
        .sortWithinPartitions("meets")
        .mapInArrow(link, "a long, b long")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _with_end(batches):
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, its ``fingerprint`` (signed long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest key reachable through links, the
    document's own included. Missing and wordless texts have fingerprint 0 and
    link like any other. Repeated rows each keep their row. A missing key is
    never a component's id unless the component has no other.
    """
    hashed = materialize(with_fingerprints(docs.select(key, text), width, text).select(key, "fingerprint"), "fingerprints")
    classes = hashed.groupBy("fingerprint").agg(F.min(key).alias("least"))
    joined = connected_components(fingerprint_links(classes, radius))
    members = classes.join(joined, classes.fingerprint == joined.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    roots = members.groupBy("component").agg(F.min("least").alias("component_id"))
    return hashed.join(members.join(roots, "component").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )


def document_components(spark, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: 3-word shingles, at most 3 differing bits."""
    found = near_duplicates(read(spark, data_dir, "documents"), width=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
