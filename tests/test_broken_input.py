"""Pages and texts that once stopped a job. All of them are made up for these tests."""

import pytest
from pyspark.sql import functions as F
from jobfold.functions.html import inline_text, parse
from jobfold.operators.enrich import _EXPERIENCE
from jobfold.operators import extract as X


def test_deeply_nested_page_has_text():
    assert inline_text(parse("<p>a<b>" * 3000 + "end")).endswith("end")


@pytest.mark.parametrize("href, want", [
    ("?a=1&region=2", "?a=1&region=2"), ("?a=1&amp;b=2", "?a=1&b=2"), ("?a&lt;b", "?a<b"), ("?a=1&copy=2", "?a=1&copy=2"), ("x&#38;y", "x&y"),
])
def test_link_keeps_parameters_that_look_like_entities(href, want):
    link = next(el for el in parse(f'<a href="{href}">x</a>').iter() if el.tag == "a")
    assert link.attrs["href"] == want


@pytest.mark.parametrize("text, years", [("от 3 летних проектов", ""), ("от 3 лет", "3"), ("от 1 года", "1"), ("от 99999999999 лет", "99999999999")])
def test_years_of_experience(spark, text, years):
    assert spark.createDataFrame([(text,)], "t string").select(F.regexp_extract("t", _EXPERIENCE, 1)).first()[0] == years


CARD = '<a class="result-item" href="{}"><p class="title-block">n</p><p class="result-item-place">p</p><p class="result-item-unit">u</p></a>'


@pytest.fixture
def broken_pages(spark, tmp_path):
    """Made-up pages: a broken link beside a good one, a relative link on a page with a broken address, and no html."""
    rows = [(1, "https://a.example/", CARD.format("//[x") + CARD.format("/good")), (2, "http://[x/", CARD.format("rel") + CARD.format("https://b.example/")), (3, "https://a.example/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr(
        "*", "'vk' source", "'listing' kind", "'t' term", "1L run_id", "timestamp'2023-10-01' captured_at")
    pages.write.parquet(f"{tmp_path}/data/snapshots.parquet")
    return f"{tmp_path}/data"


def test_a_page_that_raises_is_one_bad_page(monkeypatch):
    monkeypatch.setattr(X, "extract_cards", lambda *page: iter([{"card_pos": 0}, {}["made-up failure"]]))
    assert X._cards_or_failure("vk", "u", "<p>") == [{"card_pos": None, "reason": "unreadable", "field": "KeyError"}]
