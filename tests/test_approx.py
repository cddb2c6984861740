"""Approximate jobs against exact answers, within their stated tolerances."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from jobfold.operators import cards as C
from jobfold.operators import extract as X
from jobfold.plans import capture, log


def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def test_approx_distinct_links(spark):
    d = data_dir()
    est = {(r.source, r.run_date): r.links_estimate for r in capture.approx_distinct_links(spark, d).collect()}
    cards = capture.listing_cards(spark, d).where("run_id is not null")
    runs = spark.read.parquet(f"{d}/capture_runs.parquet")
    exact = {(r.source, r.run_date): r.n for r in cards.join(runs.select("run_id", "run_date"), "run_id")
             .groupBy("source", "run_date").agg(F.count_distinct("link").alias("n")).collect()}
    assert est.keys() == exact.keys()
    within5 = 0
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n
        assert abs(est[k] - n) <= 0.10 * n
        within5 += abs(est[k] - n) <= 0.05 * n
    assert within5 >= 0.95 * len(exact)


def test_days_open_quantiles_ranks(spark):
    d = data_dir()
    lifetimes = log.vacancy_lifetimes(spark, d).collect()
    by_source = {}
    for r in lifetimes:
        by_source.setdefault(r.source, []).append(r.days_open)
    for r in log.days_open_quantiles(spark, d).collect():
        values = sorted(by_source[r.source])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.source, q, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_hits_per_term_reports_zero(spark):
    ts = dt.datetime(2023, 10, 1)
    # Made-up listing pages: one search with two cards, one with none, one unreadable.
    card = ('<a class="result-item" href="/v/{0}"><div class="title-block">T</div>'
            '<div class="result-item-place">P</div><div class="result-item-unit">U</div></a>')
    rows = [
        (1, "vk", "listing", "https://vk.example/?text=a", " Data ", 5, ts, ts,
         "<html><body>" + card.format(1) + card.format(2) + "</body></html>"),
        (2, "vk", "listing", "https://vk.example/?text=b", "ML", 5, ts, ts, "<html><body></body></html>"),
        (3, "vk", "listing", "https://vk.example/?text=b", "ml", 5, ts, ts, None),
    ]
    snap = spark.createDataFrame(rows, "page_id long, source string, kind string, url string, term string, "
                                       "run_id long, captured_at timestamp, received_at timestamp, html string")
    got = sorted(tuple(r) for r in C.hits_per_term(snap, X.card_records(snap)).collect())
    assert got == [("vk", 5, "data", 1, 2, 0), ("vk", 5, "ml", 2, 0, 0)]
