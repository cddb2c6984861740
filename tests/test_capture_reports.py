"""Capture reports against plain-Python versions over the same parsed records."""

import os
from collections import defaultdict

import pytest

from jobfold.operators import extract as X
from jobfold.plans import capture


@pytest.fixture(scope="module")
def data(spark):
    d = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    snaps = spark.read.parquet(f"{d}/snapshots.parquet")
    return {
        "dir": d,
        "records": X.card_records(snaps).collect(),
        "details": X.detail_records(snaps).collect(),
        "snaps": snaps.drop("html").collect(),
        "html_ok": {r.page_id: r.html is not None for r in snaps.select("page_id", "html").collect()},
        "runs": spark.read.parquet(f"{d}/capture_runs.parquet").collect(),
    }


def good(data):
    return [r for r in data["records"] if r.reason is None and r.card_pos is not None]


def latest_cards(data):
    best = {}
    for c in good(data):
        key = (c.source, c.link)
        if key not in best or (c.captured_at, c.page_id, c.card_pos) > (best[key].captured_at, best[key].page_id, best[key].card_pos):
            best[key] = c
    return best


def test_cards_with_descriptions(spark, data):
    det = {}
    for r in data["details"]:
        key = (r.source, r.url)
        if key not in det or (r.captured_at, r.page_id) > (det[key].captured_at, det[key].page_id):
            det[key] = r
    want = {(c.source, c.link, c.name, c.location, c.level, c.company, c.date_text, c.captured_at,
             det[(c.source, c.link)].description if (c.source, c.link) in det else None,
             det[(c.source, c.link)].tags if (c.source, c.link) in det else None)
            for c in latest_cards(data).values()}
    got = {tuple(r) for r in capture.cards_with_descriptions(spark, data["dir"]).collect()}
    assert got == want


def test_missing_detail_pages(spark, data):
    covered = {(s.source, s.url) for s in data["snaps"] if s.kind == "detail" and data["html_ok"][s.page_id]}
    want = {(k[0], k[1], c.captured_at) for k, c in latest_cards(data).items() if k not in covered}
    got = {tuple(r) for r in capture.missing_detail_pages(spark, data["dir"]).collect()}
    assert got == want


def test_new_vacancies_per_run(spark, data):
    runs = {r.run_id: r for r in data["runs"]}
    per_run = defaultdict(lambda: [0, set()])
    for c in good(data):
        if c.run_id in runs:
            per_run[c.run_id][0] += 1
            per_run[c.run_id][1].add(c.link)
    seen = defaultdict(set)
    want = set()
    for run_id in sorted(per_run, key=lambda i: (runs[i].run_date, i)):
        r = runs[run_id]
        n, links = per_run[run_id]
        new = {link for link in links if link not in seen[r.source]}
        want.add((run_id, r.source, r.run_date, r.complete, n, len(links), len(new)))
        seen[r.source] |= links
    got = {tuple(r) for r in capture.new_vacancies_per_run(spark, data["dir"]).collect()}
    assert got == want


def test_recaptures_terms_and_locations(spark, data):
    by_url = defaultdict(list)
    for r in data["details"]:
        if r.description is not None:
            by_url[(r.source, r.url)].append(r)
    want = {(k[0], k[1], len(v), len({x.description for x in v}), min(x.captured_at for x in v),
             max(x.captured_at for x in v)) for k, v in by_url.items() if len({x.description for x in v}) >= 2}
    assert {tuple(r) for r in capture.detail_recapture_changes(spark, data["dir"]).collect()} == want

    terms = defaultdict(set)
    for c in good(data):
        if c.term is not None:
            terms[(c.source, c.link)].add(c.term.strip(" ").lower())
    counts = defaultdict(int)
    for (source, _), t in terms.items():
        counts[(source, len(t))] += 1
    assert {tuple(r) for r in capture.cards_under_several_terms(spark, data["dir"]).collect()} == {
        (s, n, k) for (s, n), k in counts.items()}

    locations = defaultdict(set)
    for c in good(data):
        locations[(c.source, c.location)].add(c.link)
    assert {tuple(r) for r in capture.vacancies_per_location(spark, data["dir"]).collect()} == {
        (s, loc, len(v)) for (s, loc), v in locations.items()}


def test_run_coverage_and_hits(spark, data):
    snaps = {s.page_id: s for s in data["snaps"]}
    html = spark.read.parquet(f"{data['dir']}/snapshots.parquet").select("page_id", "html").collect()
    broken = {r.page_id for r in html if r.html is None or not r.html.rstrip(" \t\n\r\f\v").lower().endswith("</html>")}
    cov = defaultdict(lambda: [0, 0, 0, 0, 0])
    for s in data["snaps"]:
        if s.run_id is not None:
            cov[s.run_id][0 if s.kind == "listing" else 1] += s.kind in ("listing", "detail")
            cov[s.run_id][2] += s.page_id in broken
    for c in data["records"]:
        if c.run_id is not None and c.card_pos is not None:
            cov[c.run_id][3 if c.reason is None else 4] += 1
    want = set()
    for r in data["runs"]:
        lp, dp, bp, cards, bad = cov.get(r.run_id, [0, 0, 0, 0, 0])
        dur = None if r.finished_at is None else int((r.finished_at - r.started_at).total_seconds() // 1)
        want.add((r.run_id, r.source, r.run_date, r.complete, lp, dp, bp, cards, bad, dur))
    assert {tuple(x) for x in capture.capture_run_coverage(spark, data["dir"]).collect()} == want

    hits = defaultdict(lambda: [0, 0, 0])

    def key(source, run_id, term):
        return (source, run_id, None if source == "tinkoff" or term is None else term.strip(" ").lower())

    for s in data["snaps"]:
        if s.kind == "listing":
            hits[key(s.source, s.run_id, s.term)][0] += 1
    for c in data["records"]:
        if c.card_pos is not None:
            hits[key(c.source, c.run_id, c.term)][1 if c.reason is None else 2] += 1
    want = {k + tuple(v) for k, v in hits.items() if v[0] > 0}
    assert {tuple(x) for x in capture.hits_per_term(spark, data["dir"]).collect()} == want
    assert all(snaps[c.page_id].kind == "listing" for c in data["records"])
