"""How the sources of a corpus differ in their words, language by language.

Each task folds its documents into stripes: for every term the number of its
documents and how often each source uses it. Full stripes are handed on, and
those of one term are merged where they meet. A merged stripe tells all that is
needed of its term, so it gives its share of every divergence directly: between
two sources, and between a source and its language.

All numbers are whole. A source's share of a term is ``p = 1 + floor(10**9 *
(count + 1) / (N + V))`` with its ``N`` uses of the language's ``V`` terms, and
``p`` diverges from ``q`` by ``floor((p - q)**2 / q)``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobfold.llm.tables import read
from jobfold.session import materialize

#: Documents of a language that a term must be in, and terms reported for a source.
LEAST_DOCUMENTS = 3
TERMS_REPORTED = 200
#: Stripes that a task holds before it hands them on, and of those how many at a time.
STRIPES_HELD = 1 << 18
STRIPES_AT_ONCE = 1 << 15
#: Numbers in the tables that a task works on at a time.
CELLS_AT_ONCE = 1 << 20
#: Letters are kept, A to Z as a to z, and every other ASCII character parts terms.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))

STRIPE = "lang int, term binary, documents long, sources array<int>, counts array<long>"
STRIPE_KINDS = pa.schema([
    ("lang", pa.int32()), ("term", pa.binary()), ("documents", pa.int64()), ("sources", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64())),
])


def stripe_rows(lang, terms, documents, lengths, sources, counts) -> pa.RecordBatch:
    """Stripes as rows; ``lengths`` tells how many of the ``sources`` and ``counts`` each one has."""
    offsets = pa.array(np.r_[0, np.cumsum(lengths)], pa.int32())
    lists = (pa.ListArray.from_arrays(offsets, pa.array(v, k)) for v, k in ((sources, pa.int32()), (counts, pa.int64())))
    return pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(terms, pa.binary()), pa.array(documents, pa.int64()), *lists], schema=STRIPE_KINDS)


def fold(stripes: dict[bytes, dict[int, int]], text: str, source: int) -> None:
    """Count a document in the stripes of its language; a stripe has its number of documents under -1."""
    for term, n in Counter(text.encode().translate(LETTERS).split()).items():
        stripe = stripes.get(term)
        if stripe is None:
            stripes[term] = {-1: 1, source: n}
        else:
            stripe[-1] += 1
            stripe[source] = stripe.get(source, 0) + n


def handed_on(lang: int, stripes: dict[bytes, dict[int, int]]) -> Iterator[pa.RecordBatch]:
    terms = list(stripes)
    for start in range(0, len(terms), STRIPES_AT_ONCE):
        part = terms[start : start + STRIPES_AT_ONCE]
        held = [stripes[t] for t in part]
        documents = [s.pop(-1) for s in held]
        yield stripe_rows(np.full(len(part), lang), part, documents, list(map(len, held)), list(chain.from_iterable(held)), list(chain.from_iterable(s.values() for s in held)))


def merged(rows: pa.RecordBatch) -> pa.RecordBatch:
    """One stripe for each run of rows with equal language and term."""
    lang, terms = rows.column(0).to_numpy(), rows.column(1)
    new = np.r_[True, (lang[1:] != lang[:-1]) | pc.not_equal(terms[1:], terms[:-1]).to_numpy(zero_copy_only=False)]
    starts, run = np.flatnonzero(new), np.cumsum(new) - 1
    run = np.repeat(run, pc.list_value_length(rows.column(3)).to_numpy())
    sources, counts = (pc.list_flatten(rows.column(i)).to_numpy() for i in (3, 4))
    order = np.lexsort((sources, run))
    run, sources, counts = run[order], sources[order], counts[order]
    first = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (sources[1:] != sources[:-1])])
    return stripe_rows(
        lang[starts], terms.take(pa.array(starts)), np.add.reduceat(rows.column(2).to_numpy(), starts),
        np.bincount(run[first], minlength=len(starts)), sources[first], np.add.reduceat(counts, first),
    )


def term_stripes(docs: DataFrame, groups: dict[tuple[str, str], tuple[int, int]], least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Merged stripes of ``docs(text, lang, source)`` for terms in ``least_documents`` of a language's documents.

    ``groups`` numbers each language, and each source within its language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict[bytes, dict[int, int]]] = {}
        for batch in batches:
            for text, *group in zip(*batch.columns):
                lang, source = groups[tuple(g.as_py() for g in group)]
                fold(held.setdefault(lang, {}), text.as_py(), source)
                if sum(map(len, held.values())) > STRIPES_HELD:
                    for lang in list(held):
                        yield from handed_on(lang, held.pop(lang))
        for lang in list(held):
            yield from handed_on(lang, held.pop(lang))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            rows = merged(pa.concat_batches([last, batch]) if last else batch)
            # The next rows may go on with the last term.
            last = rows.slice(len(rows) - 1)
            rows = rows.slice(0, len(rows) - 1)
            yield rows.filter(pc.greater_equal(rows.column(2), least_documents))
        if last:
            yield last.filter(pc.greater_equal(last.column(2), least_documents))

    return docs.select("text", "lang", "source").mapInArrow(count, STRIPE).repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge, STRIPE)


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / total)``, three digits at a time so that nothing overflows."""
    rest, found = counts + 1, np.zeros(counts.shape, np.int64)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // total
        rest %= total
    return found + 1


class _Language:
    """Divergences of one language, as far as a task has seen its terms."""

    def __init__(self, used: np.ndarray, terms: int):
        self.totals, self.total = used + terms, used.sum() + terms
        self.pairs = np.zeros((len(used), len(used)), np.int64)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, terms: np.ndarray, counts: np.ndarray) -> None:
        """Take in ``terms`` and how often each source (column) uses them."""
        p, q = shares(counts, self.totals), shares(counts.sum(1), self.total)[:, None]
        for source in range(len(self.totals)):
            apart = p[:, source, None] - p
            self.pairs[source] += (apart * apart // p).sum(0)
        term, source = np.nonzero((counts > 0) & (p > q))
        apart = p[term, source] - q[term, 0]
        self.found.append((source, apart * apart // q[term, 0], terms[term]))
        self.held += len(source)
        if self.held > CELLS_AT_ONCE:
            self.keep_best()

    def keep_best(self) -> None:
        """Keep what is reported of each source: the terms with the greatest values, lesser terms first."""
        source, value, term = (np.concatenate(c) for c in zip(*self.found))
        order = np.argsort(term, kind="stable")
        order = order[np.lexsort((-value[order], source[order]))]
        source, value, term = source[order], value[order], term[order]
        best = np.arange(len(source)) - np.searchsorted(source, source) < TERMS_REPORTED
        self.found, self.held = [(source[best], value[best], term[best])], int(best.sum())


def divergences(stripes: DataFrame, used: list[np.ndarray], terms: list[int]) -> DataFrame:
    """``lang, source, other, term, value``: for pairs what the terms of each task add up to, and its best terms.

    ``used[lang]`` has each source's uses of all kept terms, ``terms[lang]`` their number.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, _Language] = {}
        for batch in batches:
            langs, lengths = batch.column(0).to_numpy(), pc.list_value_length(batch.column(3)).to_numpy()
            names, ends = np.array(batch.column(1).to_pylist(), object), np.cumsum(lengths)
            sources, counts = (pc.list_flatten(batch.column(i)).to_numpy() for i in (3, 4))
            for lang in np.unique(langs).tolist():
                if lang not in found:
                    found[lang] = _Language(used[lang], terms[lang])
                rows = np.flatnonzero(langs == lang)
                for part in np.array_split(rows, -(-len(rows) * len(used[lang]) // CELLS_AT_ONCE)):
                    table = np.zeros((len(part), len(used[lang])), np.int64)
                    entries = np.concatenate([np.arange(ends[r] - lengths[r], ends[r]) for r in part])
                    table[np.repeat(np.arange(len(part)), lengths[part]), sources[entries]] = counts[entries]
                    found[lang].add(names[part], table)
        for lang, state in found.items():
            state.keep_best()
            source, value, term = state.found[0]
            yield rows_of(lang, source, None, term, value)
            for source, values in enumerate(state.pairs):
                yield rows_of(lang, np.full(len(values), source), np.arange(len(values)), None, values)

    def rows_of(lang, source, other, term, value) -> pa.RecordBatch:
        n = len(source)
        return pa.record_batch({
            "lang": pa.array(np.full(n, lang), pa.int32()), "source": pa.array(source, pa.int32()),
            "other": pa.nulls(n, pa.int32()) if other is None else pa.array(other, pa.int32()),
            "term": pa.nulls(n, pa.binary()) if term is None else pa.array(term, pa.binary()), "value": pa.array(value, pa.int64()),
        })

    return stripes.mapInArrow(emit, "lang int, source int, other int, term binary, value long")


def source_divergences(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others and from its language.

    Part ``pair`` has every other source of the language, part ``term`` the
    ``TERMS_REPORTED`` terms that a source uses most beyond its language; both
    ranked by value, then by item. ``docs`` has ``text, lang, source``; missing
    values count as empty ones, and a source without terms still has its pairs.
    Repeated rows count each time. An empty table gives no rows. The result has
    a row for each two sources of a language, and each task holds as many sums.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    names: dict[str, list[str]] = {}
    for row in docs.select("lang", "source").distinct().orderBy("lang", "source").collect():
        names.setdefault(row.lang, []).append(row.source)
    langs = list(names)
    groups = {(lang, source): (i, j) for i, lang in enumerate(langs) for j, source in enumerate(names[lang])}

    stripes = materialize(term_stripes(docs, groups), "term-stripes")
    used = [np.zeros(len(names[lang]), np.int64) for lang in langs]
    for row in stripes.select("lang", F.inline(F.arrays_zip("sources", "counts"))).groupBy("lang", "sources").agg(F.sum("counts").alias("n")).collect():
        used[row.lang][row.sources] = row.n
    terms = {r.lang: r["count"] for r in stripes.groupBy("lang").count().collect()}
    found = materialize(divergences(stripes, used, [terms.get(i, 0) for i in range(len(langs))]), "divergences")

    spark = docs.sparkSession
    table = spark.createDataFrame([(i, j, lang, source) for (lang, source), (i, j) in groups.items()], "lang int, source int, lang_name string, source_name string")
    others = table.select("lang", F.col("source").alias("other"), F.col("source_name").alias("item"))
    sums = found.where("other IS NOT NULL").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = table.join(others, "lang").where("source != other").join(sums, ["lang", "source", "other"], "left").select(
        "lang_name", "source_name", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )
    single = found.where("term IS NOT NULL").join(table, ["lang", "source"]).select(
        "lang_name", "source_name", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value"
    )
    group = Window.partitionBy("lang_name", "source_name").orderBy(F.desc("value"), "item")
    single = single.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= TERMS_REPORTED)
    return pairs.withColumn("rank", F.row_number().over(group)).unionByName(single).withColumnsRenamed({"lang_name": "lang", "source_name": "source"})


def document_divergences(spark, data_dir: str) -> DataFrame:
    """How the sources of the documents differ in their words."""
    return source_divergences(read(spark, data_dir, "documents"))
