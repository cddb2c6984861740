"""Pay read from free text, and the salary mart against plain Python."""

import collections
import math

import pytest

from jobfold.operators.salaries import salary_mart, with_bounds
from jobfold.plans import core

# Made-up salary texts.
TEXTS = [
    ("от 180 000 ₽", (180000, None, "RUB")),
    ("150–200 тыс. руб.", (150000, 200000, "RUB")),
    ("до 250 000 рублей", (None, 250000, "RUB")),
    ("от 2 500 $", (2500, None, "USD")),
    ("  ЗАРПЛАТА: ОТ 100 000 ДО 1 200 000 РУБ. ", (100000, 1200000, "RUB")),
    ("90000 - 120000 €", (90000, 120000, "EUR")),
    ("1 000 — 2 000$", (1000, 2000, "USD")),
    ("от 1\u00a0180\u202f000\u00a0₽", (1180000, None, "RUB")),
    ("70 000 ₽", (70000, 70000, "RUB")),
    ("2147483647 ₽", (2147483647, 2147483647, "RUB")),
    ("2147483648 ₽", (None, None, None)),
    ("от 1 до 3000000 тыс. ₽", (None, None, None)),
    ("9" * 60 + " ₽", (None, None, None)),
    ("10 00 ₽", (None, None, None)),
    ("1  000 ₽", (None, None, None)),
    ("1000 000 ₽", (None, None, None)),
    ("от 100 000", (None, None, None)),
    ("По договорённости", (None, None, None)),
    ("", (None, None, None)),
    (None, (None, None, None)),
]


def test_bounds_of_each_form(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TEXTS)], "capture_id long, salary_text string")
    got = {r.capture_id: (r.salary_from, r.salary_to, r.currency) for r in with_bounds(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(TEXTS)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mart_matches_plain_python(spark, sf0001, folder):
    data = sf0001.replace("sf0.001", folder)
    captures = with_bounds(spark.read.parquet(f"{data}/salary_captures.parquet")).collect()
    last = {}
    for c in captures:
        key = (c.source, c.link)
        if key not in last or (c.captured_at, c.capture_id) > (last[key].captured_at, last[key].capture_id):
            last[key] = c
    levels = {r.vacancy_key: r.level_label for r in core.classify_level(spark, data).collect()}
    directions = {r.vacancy_key: r.direction for r in core.classify_direction(spark, data).collect()}
    groups = collections.defaultdict(list)
    for v in core.core_vacancies(spark, data).where("status = 'existing'").collect():
        c, pay = last.get((v.source, v.link)), None
        if c and c.currency == "RUB":
            ends = [e for e in (c.salary_from, c.salary_to) if e is not None]
            pay = sum(ends) / len(ends)
        groups[directions[v.vacancy_key], levels[v.vacancy_key]].append(pay)
    want = {}
    for key, pays in groups.items():
        known = sorted(p for p in pays if p is not None)
        want[key] = (len(pays), len(known), *(known[math.ceil(len(known) * q / 100) - 1] if known else None for q in (25, 50, 75)))
    got = {(r[0], r[1]): tuple(r[2:]) for r in core.salary_mart(spark, data).collect()}
    assert got == want


def test_mart_of_nothing(spark):
    vacancies = spark.createDataFrame([], "vacancy_key string, source string, link string, status string, level_label string, direction string")
    captures = spark.createDataFrame([], "capture_id long, source string, link string, captured_at timestamp, salary_text string")
    assert salary_mart(vacancies, vacancies, vacancies, captures).count() == 0
