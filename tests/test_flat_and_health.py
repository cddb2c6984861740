"""Flat raw load and load health against plain-Python versions."""

import os
from collections import defaultdict
from jobfold.operators import extract as X
from jobfold.plans.maintenance import load_health


def test_load_health(spark):
    d = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    raw = [r for r in spark.read.parquet(f"{d}/raw_vacancies.parquet").collect() if r.sign == 1]
    loads = defaultdict(lambda: [0, 0])
    for r in raw:
        k = (r.source, r.date_of_download)
        loads[k][0] += 1
        loads[k][1] += r.description is None or r.description == "" or r.description.lower() == "nan"
    runs = {r.run_id: r for r in spark.read.parquet(f"{d}/capture_runs.parquet").collect()}
    cards = defaultdict(lambda: [0, 0])
    for c in X.card_records(spark.read.parquet(f"{d}/snapshots.parquet")).collect():
        if c.card_pos is None or c.run_id not in runs or runs[c.run_id].source != c.source:
            continue
        k = (c.source, runs[c.run_id].run_date)
        cards[k][0] += 1
        cards[k][1] += c.reason is not None
    want = set()
    by_source = defaultdict(list)
    for (s, day) in loads:
        by_source[s].append(day)
    for s, days in by_source.items():
        prev = None
        for day in sorted(days):
            rows, nodesc = loads[(s, day)]
            n, bad = cards.get((s, day), [0, 0])
            want.add((s, day, rows, nodesc, prev, None if prev is None else rows - prev,
                      round(bad / n, 9) if n else None))
            prev = rows
    got = {(r.source, r.load_date, r.rows, r.no_description, r.prev_rows, r.change,
            None if r.error_rate is None else round(r.error_rate, 9)) for r in load_health(spark, d).collect()}
    assert got == want
