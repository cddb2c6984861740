"""Card-level operators: dedup, latest card per link, descriptions, counts.

"Latest per key" is written as ``groupBy(key).agg(max(struct(order..., cols)))``
rather than a ``row_number`` window: the aggregate combines map-side, so a
link that is captured constantly (one hot key can hold a large share of all
rows) never lands in a single task as a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfold.session import materialize

CARD_VALUE_COLUMNS = ("source", "link", "name", "location", "level", "company", "date_text")


def normalized_term(col="term"):
    """Search term as a grouping key: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def distinct_cards(cards: DataFrame) -> DataFrame:
    """One row per distinct card value combination, NULLs comparing equal."""
    return cards.select(*CARD_VALUE_COLUMNS).distinct()


def latest_card_per_link(cards: DataFrame, run_id: int | None = None, by: tuple = ()) -> DataFrame:
    """The last card seen per (source, link), by (captured_at, page_id, card_pos).

    ``by`` adds grouping columns (such as ``run_id``) to the key.
    """
    if run_id is not None:
        cards = cards.where(F.col("run_id") == F.lit(run_id))
    rest = ("name", "location", "level", "company", "date_text")
    latest = cards.groupBy(*by, "source", "link").agg(
        F.max(F.struct("captured_at", "page_id", "card_pos", *rest)).alias("c")
    )
    return latest.select(
        *by, "source", "link", "c.page_id", "c.card_pos", "c.captured_at", *[f"c.{n}" for n in rest]
    )


def latest_detail_per_url(details: DataFrame, by: tuple = ()) -> DataFrame:
    """Latest detail capture per (source, url) by (captured_at, page_id)."""
    latest = details.groupBy(*by, "source", "url").agg(
        F.max(F.struct("captured_at", "page_id", "description", "tags")).alias("d")
    )
    return latest.select(
        *by, "source", "url", F.col("d.page_id").alias("detail_page_id"),
        F.col("d.captured_at").alias("detail_captured_at"), "d.description", "d.tags",
    )


def cards_with_descriptions(latest_cards: DataFrame, details: DataFrame) -> DataFrame:
    """Each card with the description and tags of its latest detail capture.

    ``details`` has one row per detail capture with ``description`` and
    ``tags``; it is reduced to one row per url first, so the left join keeps
    exactly one row per card.
    """
    d = latest_detail_per_url(details).withColumnRenamed("source", "d_source")
    joined = latest_cards.join(
        d, (F.col("source") == F.col("d_source")) & (F.col("link") == F.col("url")), "left"
    )
    return joined.select(
        "source", "link", "name", "location", "level", "company", "date_text", "captured_at",
        "description", "tags",
    )


def hits_per_term(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Pages, good cards and bad cards per (source, run_id, term)."""

    def key(df):
        return df.withColumn(
            "term",
            F.when(F.col("source") == "tinkoff", F.lit(None).cast("string")).otherwise(
                normalized_term()
            ),
        )

    pages = (
        key(snapshots.where(F.col("kind") == "listing").select("source", "run_id", "term"))
        .groupBy("source", "run_id", "term")
        .agg(F.count(F.lit(1)).alias("pages"))
    )
    cards = (
        key(records.where(F.col("card_pos").isNotNull()).select("source", "run_id", "term", "reason"))
        .groupBy("source", "run_id", "term")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("hits"),
            F.count_if(F.col("reason").isNotNull()).alias("bad"),
        )
    )
    joined = pages.join(
        cards,
        (pages.source == cards.source)
        & pages.run_id.eqNullSafe(cards.run_id)
        & pages.term.eqNullSafe(cards.term),
        "left",
    )
    return joined.select(
        pages.source, pages.run_id, pages.term, "pages",
        F.coalesce("hits", F.lit(0)).alias("hits"), F.coalesce("bad", F.lit(0)).alias("bad"),
    )


def vacancies_per_location(distinct: DataFrame) -> DataFrame:
    """Distinct links per (source, location); a link may count in several."""
    return distinct.groupBy("source", "location").agg(
        F.count_distinct("link").alias("vacancies")
    )


def missing_detail_pages(latest_cards: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Latest cards whose link no readable detail capture covers."""
    covered = (
        snapshots.where((F.col("kind") == "detail") & F.col("html").isNotNull())
        .select("source", F.col("url").alias("link"))
        .distinct()
    )
    return latest_cards.join(covered, ["source", "link"], "left_anti").select(
        "source", "link", F.col("captured_at").alias("last_listed_at")
    )


def detail_recapture_changes(descriptions: DataFrame) -> DataFrame:
    """(source, url) whose detail captures show two or more descriptions."""
    return (
        descriptions.where(F.col("description").isNotNull())
        .groupBy("source", "url")
        .agg(
            F.count(F.lit(1)).alias("captures"),
            F.count_distinct("description").alias("versions"),
            F.min("captured_at").alias("first_at"),
            F.max("captured_at").alias("last_at"),
        )
        .where(F.col("versions") >= 2)
    )


def cards_under_several_terms(cards: DataFrame) -> DataFrame:
    """How many links were found under 1, 2, ... distinct search terms."""
    per_link = (
        cards.where(F.col("term").isNotNull())
        .groupBy("source", "link")
        .agg(F.count_distinct(normalized_term()).cast("int").alias("n_terms"))
    )
    return per_link.groupBy("source", "n_terms").agg(F.count(F.lit(1)).alias("links"))


def with_run_dates(cards: DataFrame, capture_runs: DataFrame) -> DataFrame:
    """Attach run_date and complete of each card's run (runs are a small table)."""
    runs = capture_runs.select(
        "run_id", F.col("source").alias("run_source"), "run_date", "complete"
    )
    return cards.join(runs, "run_id", "inner")


def new_vacancies_per_run(cards: DataFrame, capture_runs: DataFrame) -> DataFrame:
    """Cards, links and links never listed by an earlier run, per run."""
    c = with_run_dates(cards.where(F.col("run_id").isNotNull()), capture_runs)
    per_run_link = c.groupBy("run_source", "run_id", "run_date", "complete", "link").agg(
        F.count(F.lit(1)).alias("n")
    )
    first = per_run_link.groupBy("run_source", "link").agg(
        F.min(F.struct("run_date", "run_id")).alias("first")
    )
    marked = per_run_link.join(first, ["run_source", "link"]).withColumn(
        "is_new", F.col("first.run_id") == F.col("run_id")
    )
    return marked.groupBy("run_id", "run_source", "run_date", "complete").agg(
        F.sum("n").alias("cards"),
        F.count(F.lit(1)).alias("links"),
        F.count_if("is_new").alias("new_links"),
    ).select(
        "run_id", F.col("run_source").alias("source"), "run_date", "complete", "cards", "links",
        "new_links",
    )


SMALL_GROUP = 200


def approx_distinct_links(cards: DataFrame, capture_runs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct links per (source, run_date): a sketch, exact for small groups.

    Every group gets a HyperLogLog++ estimate, whose state has a fixed size
    however many links the group holds. Groups whose estimate is below
    ``SMALL_GROUP`` are then counted exactly, shuffling only their own links,
    so small counts are exact while large groups never move their links.
    The (source, run_date, link) projection is staged once for both passes.
    """
    c = with_run_dates(cards.where(F.col("run_id").isNotNull()), capture_runs)
    links = materialize(c.select("source", "run_date", "link"), "run-links")
    est = links.groupBy("source", "run_date").agg(
        F.approx_count_distinct("link", rsd).cast("long").alias("estimate")
    )
    small = est.where(F.col("estimate") < SMALL_GROUP).select("source", "run_date")
    exact = (
        links.join(small, ["source", "run_date"], "left_semi")
        .groupBy("source", "run_date").agg(F.count_distinct("link").alias("exact"))
    )
    return est.join(exact, ["source", "run_date"], "left").select(
        "source", "run_date", F.coalesce("exact", "estimate").cast("long").alias("links_estimate")
    )


def late_capture_report(snapshots: DataFrame) -> DataFrame:
    """Arrival delay of captured pages per (source, capture day)."""
    captured = F.col("captured_at").cast("timestamp")
    received = F.col("received_at").cast("timestamp")
    delay = F.floor((F.unix_micros(received) - F.unix_micros(captured)) / F.lit(1_000_000))
    s = snapshots.select(
        "source", F.to_date(captured).alias("day"), delay.alias("delay"),
        (received < captured).alias("is_early"),
    )
    return s.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("delay") > 3600).alias("late"),
        F.max("delay").cast("long").alias("max_delay_s"),
        F.count_if("is_early").alias("early"),
    )


def truncated(html_col="html"):
    """html that, after trailing whitespace, does not end with </html>."""
    tail = F.lower(F.right(F.rtrim(F.col(html_col), F.lit(" \t\n\r\f\u000b")), F.lit(7)))
    return F.col(html_col).isNotNull() & (tail != F.lit("</html>"))


def capture_run_coverage(snapshots: DataFrame, records: DataFrame, capture_runs: DataFrame) -> DataFrame:
    """Pages, broken pages, cards and duration of every capture run."""
    pages = (
        snapshots.where(F.col("run_id").isNotNull())
        .select("run_id", "kind", (F.col("html").isNull() | truncated()).alias("broken"))
        .groupBy("run_id")
        .agg(
            F.count_if(F.col("kind") == "listing").alias("listing_pages"),
            F.count_if(F.col("kind") == "detail").alias("detail_pages"),
            F.count_if("broken").alias("broken_pages"),
        )
    )
    cards = (
        records.where(F.col("run_id").isNotNull() & F.col("card_pos").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("cards"),
            F.count_if(F.col("reason").isNotNull()).alias("bad_cards"),
        )
    )
    start = F.unix_micros(F.col("started_at").cast("timestamp"))
    finish = F.unix_micros(F.col("finished_at").cast("timestamp"))
    runs = capture_runs.select(
        "run_id", "source", "run_date", "complete",
        F.floor((finish - start) / F.lit(1_000_000)).cast("long").alias("duration_s"),
    )
    out = runs.join(pages, "run_id", "left").join(cards, "run_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "run_id", "source", "run_date", "complete",
        *[F.coalesce(c, zero).alias(c) for c in
          ("listing_pages", "detail_pages", "broken_pages", "cards", "bad_cards")],
        "duration_s",
    )



# DuckDB SQL of the capture-delay report, for the tests.
LATE_CAPTURE_SQL = """
WITH s AS (
    SELECT source, CAST(captured_at AS DATE) AS day,
           CAST(floor((epoch_us(received_at) - epoch_us(captured_at)) / 1000000.0) AS BIGINT) AS delay,
           received_at < captured_at AS is_early
    FROM snapshots
)
SELECT source, day, count(*) AS pages, count(*) FILTER (WHERE delay > 3600) AS late,
       max(delay) AS max_delay_s, count(*) FILTER (WHERE is_early) AS early
FROM s GROUP BY source, day
"""


def union_results(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns a frame lacks are NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
