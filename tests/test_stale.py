"""Stale open vacancies against a plain-Python version."""

import os

from jobfold.plans import log
from jobfold.plans.capture import listing_cards


def test_stale_open_vacancies_brute_force(spark):
    d = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    current = [r for r in log.current_versions(spark, d).collect() if r.status == "existing"]
    runs = [r for r in spark.read.parquet(f"{d}/capture_runs.parquet").collect() if r.complete]
    last = {}
    for r in runs:
        if r.source not in last or (r.run_date, r.run_id) > last[r.source]:
            last[r.source] = (r.run_date, r.run_id)
    cards = listing_cards(spark, d).collect()
    latest, in_last = {}, set()
    for c in cards:
        key = (c.source, c.link)
        latest[key] = max(latest.get(key, c.captured_at), c.captured_at)
        if c.source in last and c.run_id == last[c.source][1]:
            in_last.add(key)
    want = set()
    for r in current:
        key = (r.source, r.link)
        if r.source not in last or key in in_last:
            continue
        seen = latest.get(key)
        since = seen.date() if seen else r.date_of_download
        want.add((r.source, r.link, seen, last[r.source][0], (last[r.source][0] - since).days))
    got = {tuple(r) for r in log.stale_open_vacancies(spark, d).collect()}
    assert got == want
