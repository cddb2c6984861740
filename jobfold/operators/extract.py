"""Page-to-record extraction: the one stage that runs Python on executors.

Each listing page is parsed once by :func:`card_records`, which emits every
card it finds (good or bad) plus one row per page-level failure. Good cards,
the quarantine and resolved links are all filters or projections of that one
DataFrame, so a plan that needs several of them can aggregate them in a
single pass. Pages are independent, so the work partitions with the scan and
needs no shuffle; ``html`` never crosses a shuffle boundary.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import jobfold
from jobfold.functions.html import CARD_FIELDS, extract_cards, extract_detail

# Ship this package's task-side code with each task instead of requiring the
# package to be installed on every executor.
cloudpickle.register_pickle_by_value(jobfold)

_PASS_LISTING = ("page_id", "source", "term", "run_id", "captured_at", "url")
_PASS_DETAIL = ("page_id", "source", "url", "run_id", "captured_at")

CARD_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("href", T.StringType()),
    ]
    + [T.StructField(f, T.StringType()) for f in CARD_FIELDS]
    + [
        T.StructField("reason", T.StringType()),
        T.StructField("field", T.StringType()),
    ]
)

DETAIL_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("header_name", T.StringType()),
    ]
)

PAGES_AT_ONCE = 64

_CARD_OUT = ("card_pos", "href") + CARD_FIELDS + ("reason", "field")


def _cards_or_failure(source, url, page):
    """Cards of a listing page, or one row that names the failure of a page that can't be read."""
    try:
        return list(extract_cards(source, url, page))
    except Exception as error:
        return [{"card_pos": None, "reason": "unreadable", "field": type(error).__name__}]


def _detail_or_nothing(source, page):
    """What a detail page tells; a page that can't be read tells nothing, as one that wasn't captured."""
    try:
        return extract_detail(source, page)
    except Exception:
        return {"description": None, "tags": None, "name": None}


def _few_pages(batches):
    """The same rows in short batches, so that only a few pages' texts and trees are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _listing_batches(batches):
    for batch in _few_pages(batches):
        sources = batch.column("source").to_pylist()
        urls = batch.column("url").to_pylist()
        pages = batch.column("html").to_pylist()
        take = []
        out = {name: [] for name in _CARD_OUT}
        for i, (source, url, page) in enumerate(zip(sources, urls, pages)):
            for row in _cards_or_failure(source, url, page):
                take.append(i)
                for name in _CARD_OUT:
                    out[name].append(row.get(name))
        idx = pa.array(take, type=pa.int64())
        arrays = [batch.column(name).take(idx) for name in _PASS_LISTING]
        arrays.append(pa.array(out["card_pos"], type=pa.int32()))
        arrays.extend(pa.array(out[name], type=pa.string()) for name in _CARD_OUT[1:])
        yield pa.RecordBatch.from_arrays(arrays, names=list(_PASS_LISTING + _CARD_OUT))


def _detail_batches(batches):
    for batch in _few_pages(batches):
        sources = batch.column("source").to_pylist()
        pages = batch.column("html").to_pylist()
        desc, tags, names = [], [], []
        for source, page in zip(sources, pages):
            found = _detail_or_nothing(source, page)
            desc.append(found["description"])
            tags.append(found["tags"])
            names.append(found["name"])
        arrays = [batch.column(name) for name in _PASS_DETAIL]
        arrays += [pa.array(v, type=pa.string()) for v in (desc, tags, names)]
        yield pa.RecordBatch.from_arrays(
            arrays, names=list(_PASS_DETAIL) + ["description", "tags", "header_name"]
        )


def spread(pages: DataFrame) -> DataFrame:
    """Spread pages over the cluster when the scan yields too few partitions.

    Parsing is CPU-bound Python, so a large single-file input would otherwise
    run as one task. With many input files the scan is already parallel and
    the pages are not shuffled.
    """
    if pages.isStreaming:
        return pages
    target = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < target:
        return pages.repartition(target, "page_id")
    return pages


def _reorder(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[f.name for f in schema.fields])


def card_records(snapshots: DataFrame) -> DataFrame:
    """Every card and page failure of the listing snapshots.

    One row per card found (``card_pos`` from 0 in document order, bad cards
    included) with ``reason``/``field`` set for bad cards, plus one row with
    ``card_pos`` NULL for a page that could not be read (``no_html``,
    ``no_container``, or ``unreadable`` with the kind of error as ``field``).
    """
    pages = spread(snapshots.where(F.col("kind") == "listing").select(*_PASS_LISTING, "html"))
    out_schema = T.StructType(
        [CARD_RECORD_SCHEMA[n] for n in _PASS_LISTING + _CARD_OUT]
    )
    return _reorder(pages.mapInArrow(_listing_batches, out_schema), CARD_RECORD_SCHEMA)


def good_cards(records: DataFrame) -> DataFrame:
    """Cards with every required field, in the listing-card column layout."""
    return records.where(F.col("reason").isNull()).select(*LISTING_CARD_COLUMNS)


LISTING_CARD_COLUMNS = (
    "page_id", "card_pos", "source", "term", "run_id", "captured_at",
) + CARD_FIELDS

QUARANTINE_COLUMNS = ("page_id", "card_pos", "source", "reason", "field")


def listing_cards(snapshots: DataFrame) -> DataFrame:
    """One row per good card of the listing pages."""
    return good_cards(card_records(snapshots))


def quarantined(records: DataFrame) -> DataFrame:
    return records.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def extraction_quarantine(snapshots: DataFrame) -> DataFrame:
    """Bad cards and unreadable listing pages, with the reason."""
    return quarantined(card_records(snapshots))


def resolved_card_links(snapshots: DataFrame) -> DataFrame:
    """Raw (entity-decoded) href of every card and its absolute link."""
    return (
        card_records(snapshots)
        .where(F.col("card_pos").isNotNull())
        .select("page_id", "card_pos", "href", "link")
    )


def detail_records(snapshots: DataFrame, source: str | None = None) -> DataFrame:
    """Description, tags and header name of every readable detail page."""
    pages = snapshots.where((F.col("kind") == "detail") & F.col("html").isNotNull())
    if source is not None:
        pages = pages.where(F.col("source") == source)
    pages = spread(pages.select(*_PASS_DETAIL, "html"))
    return pages.mapInArrow(_detail_batches, DETAIL_RECORD_SCHEMA)


def detail_descriptions(snapshots: DataFrame) -> DataFrame:
    """Description text of every detail capture, semicolons removed."""
    return detail_records(snapshots).select(
        "page_id", "source", "url", "captured_at", "description"
    )


def yandex_detail_fields(snapshots: DataFrame) -> DataFrame:
    """Name, tags and description of yandex detail pages."""
    return detail_records(snapshots, source="yandex").select(
        "page_id", "url", "captured_at", F.col("header_name").alias("name"), "tags",
        "description",
    )
