"""Extraction: hand-made pages with known cards, link resolution, and the
tree builder against a regex on the real-world ``pages`` table."""

import datetime as dt
import html as htmllib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobfold.functions import html as H
from jobfold.operators import extract as X

TS = dt.datetime(2023, 10, 1, 12, 0, 0)


def vk_card(href, name, place, unit, extra=""):
    parts = [f'<div class="title-block">{name}</div>' if name is not None else "",
             f'<div class="result-item-place">{place}</div>' if place is not None else "",
             f'<div class="result-item-unit">{unit}</div>' if unit is not None else ""]
    h = f' href="{href}"' if href is not None else ""
    return f'<a class="result-item js-card {extra}"{h}>{"".join(parts)}</a>'


VK_PAGE = (
    "<html><head><script>var s='<a class=\"result-item\" href=\"/x\">';</script></head><body><div>"
    + vk_card("https://jobs.vk.example/vacancy/1", "Data <b>Engineer</b>", "Москва", "VK &amp; Co")
    + vk_card("/vacancy/2?utm=a&amp;b=c", "Analyst", "Казань", None)
    + '<div class="result-item-place">not a card</div>'
    + vk_card("//jobs.vk.example/vacancy/3", "  ML   Engineer ", "Remote", "VK Tech")
    + "</div></body></html>"
)

YANDEX_NO_CONTAINER = '<html><body><div class="lc-jobs-vacancy-card">x</div></body></html>'
YANDEX_PAGE = (
    '<html><body><div class="lc-jobs-vacancies-list">'
    '<div class="lc-jobs-vacancy-card"><a class="lc-jobs-vacancy-card__link" href="/vacancies/9">'
    '<span class="lc-styled-text__text">Аналитик</span></a><span class="lc-styled-text">Поиск</span></div>'
    '<div class="lc-jobs-vacancy-card"><a class="lc-jobs-vacancy-card__link" href="/vacancies/10">'
    '<span class="lc-styled-text__text">Без компании</span></a></div>'
    "</div></body></html>"
)
SBER_PAGE = (
    '<html><body><div class="styled__Card-sc-192d1yv-1 abc"><a href="/vacancies/5">'
    '<h3 class="Text-sc-36c35j-0">Name</h3><span class="Text-sc-36c35j-0">Новая</span>'
    '<span class="Text-sc-36c35j-0">Москва</span><span class="Text-sc-36c35j-0">Сбер</span>'
    '<span class="Text-sc-36c35j-0">5 октября 2023</span></a></div>'
    '<div class="styled__Card-sc-192d1yv-1 abc"><a href="/vacancies/6">'
    '<h3 class="Text-sc-36c35j-0">Cut</h3><span class="Text-sc-36c35j-0">Новая</span>'
    '<span class="Text-sc-36c35j-0">Москва</span><span class="Text-sc-36c35j-0">Сбер</span></a></div>'
    '<div class="styled__Card-sc-192d1yv-1 abc"><a href="/vacancies/7"><h3 class="Text-sc-36c35j-0">Tr'
)


@pytest.fixture(scope="module")
def snapshots(spark):
    # Pages made up for the test, with known cards and faults.
    rows = [
        (1, "vk", "listing", "https://jobs.vk.example/vacancy/?text=data", "Data", 10, TS, TS, VK_PAGE),
        (2, "yandex", "listing", "https://jobs.yandex.example/vacancies/?text=a", "a", 11, TS, TS,
         YANDEX_NO_CONTAINER),
        (3, "yandex", "listing", "https://jobs.yandex.example/vacancies/?text=a", "a", 11, TS, TS, YANDEX_PAGE),
        (4, "vk", "listing", "https://jobs.vk.example/vacancy/", "Data", 10, TS, TS, None),
        (5, "sber", "listing", "https://career.sber.example/search?text=x", "x", 12, TS, TS, SBER_PAGE),
        (6, "vk", "detail", "https://jobs.vk.example/vacancy/1", None, 10, TS, TS,
         '<html><body><div class="section"><p>Стек; Python</p><li>one<li>two &lt;3&gt;'
         '<script>var x = "<p>hidden</p>";</script></div><div class="section">second</div></body></html>'),
    ]
    schema = ("page_id long, source string, kind string, url string, term string, run_id long, "
              "captured_at timestamp, received_at timestamp, html string")
    return spark.createDataFrame(rows, schema)


def test_listing_cards(snapshots):
    got = [(r.page_id, r.card_pos, r.link, r.name, r.location, r.company, r.date_text)
           for r in X.listing_cards(snapshots).orderBy("page_id", "card_pos").collect()]
    assert got == [
        (1, 0, "https://jobs.vk.example/vacancy/1", "Data Engineer", "Москва", "VK & Co", None),
        (1, 2, "https://jobs.vk.example/vacancy/3", "ML Engineer", "Remote", "VK Tech", None),
        (3, 0, "https://jobs.yandex.example/vacancies/9", "Аналитик", None, "Поиск", None),
        (5, 0, "https://career.sber.example/vacancies/5", "Name", "Москва", "Сбер", "5 октября 2023"),
    ]


def test_quarantine_and_totals(snapshots):
    bad = sorted((r.page_id, r.card_pos, r.reason, r.field)
                 for r in X.extraction_quarantine(snapshots).collect())
    assert bad == sorted([
        (1, 1, "missing_field", "company"),
        (2, None, "no_container", None),
        (3, 1, "missing_field", "company"),
        (4, None, "no_html", None),
        (5, 1, "missing_field", "date_text"),
        (5, 2, "missing_field", "location"),
    ], key=str)
    records = X.card_records(snapshots).where("card_pos is not null")
    assert records.count() == X.listing_cards(snapshots).count() + 4


def test_resolved_links(snapshots):
    got = {(r.page_id, r.card_pos): (r.href, r.link) for r in X.resolved_card_links(snapshots).collect()}
    assert got[(1, 1)] == ("/vacancy/2?utm=a&b=c", "https://jobs.vk.example/vacancy/2?utm=a&b=c")
    assert got[(1, 2)] == ("//jobs.vk.example/vacancy/3", "https://jobs.vk.example/vacancy/3")


@pytest.mark.parametrize("href,expected", [
    ("https://other.example/A/", "https://other.example/A/"),
    ("//host/x", "https://host/x"),
    ("/x", "https://site.example/x"),
    ("x", "https://site.example/a/b/x"),
    ("../x", "https://site.example/a/x"),
    ("?q=1", "https://site.example/a/b/c?q=1"),
    (None, None),
])
def test_resolve(href, expected):
    assert H.resolve("https://site.example/a/b/c?old=1", href) == expected


def test_detail_description(snapshots):
    d = X.detail_descriptions(snapshots).collect()
    assert [r.description for r in d] == ["Стек Python\none\ntwo <3>"]


def test_tree_builder_agrees_with_regex_on_pages():
    import os

    path = f"{os.environ['TEST_DATA_DIR']}/sf0.001/pages.parquet"
    pages = pq.read_table(path, columns=["page_id", "html"]).to_pylist()
    pattern = re.compile(r'<a\s[^>]*?href="([^"]*)"', re.I)
    for page in pages:
        if page["html"] is None:
            continue
        want = [htmllib.unescape(h) for h in pattern.findall(page["html"])]
        got = [n.attrs["href"] for n in H.parse(page["html"]).iter() if n.tag == "a" and "href" in n.attrs]
        assert got == want, page["page_id"]


def test_long_batches_are_parsed_a_few_pages_at_a_time():
    n = 3 * X.PAGES_AT_ONCE + 1
    columns = {"page_id": list(range(n)), "source": ["vk"] * n, "term": [None] * n, "run_id": [1] * n,
               "captured_at": [TS] * n, "url": ["https://jobs.vk.example/vacancy/"] * n, "html": [VK_PAGE] * n}
    batch = pa.RecordBatch.from_pydict(columns)
    for parse, rows_per_page in ((X._listing_batches, 3), (X._detail_batches, 1)):
        found = list(parse([batch]))
        assert max(b.num_rows for b in found) <= X.PAGES_AT_ONCE * rows_per_page
        assert [i for b in found for i in b.column("page_id").to_pylist()] == [i for i in range(n) for _ in range(rows_per_page)]
