"""Link resolution as a column expression against Python's urljoin."""

from urllib.parse import urljoin

from pyspark.sql import functions as F

from jobfold.functions.urls import resolve_link, search_url

BASES = [
    "https://site.example/a/b/c?old=1#top",
    "https://career.tinkoff.example/it/&page=2",
    "https://jobs.vk.example/vacancy/?text=data",
    "https://host.example",
]
HREFS = [
    "https://other.example/A/", "//host/x", "/x", "/x/../y", "x", "../x", "../../../../x", "./x",
    "?q=1", "#frag", "", "x/./y/../z?a=1#b", "a/..", ".", "..", "/vacancy/2?utm=a&b=c", None,
]


def rfc_join(base, href):
    """urljoin, except that an empty reference drops the base's fragment (RFC 3986 5.2.2)."""
    if href == "":
        return base.split("#", 1)[0]
    return urljoin(base, href)


def test_resolve_link_matches_urljoin(spark):
    rows = [(b, h) for b in BASES for h in HREFS]
    df = spark.createDataFrame(rows, "page string, href string")
    got = [r[0] for r in df.select(resolve_link(F.col("page"), F.col("href"))).collect()]
    for (b, h), g in zip(rows, got):
        want = None if h is None else rfc_join(b, h)
        assert g == want, (b, h, g, want)


def test_search_url(spark):
    df = spark.createDataFrame([("https://s.example/search", "Data engineer"),
                                ("https://s.example/search", "C++ Dev"),
                                ("https://s.example/search", "Аналитик данных")], "b string, t string")
    got = [r[0] for r in df.select(search_url(F.col("b"), F.col("t"))).collect()]
    assert got == [
        "https://s.example/search?text=data+engineer",
        "https://s.example/search?text=c%2B%2B+dev",
        "https://s.example/search?text=%D0%B0%D0%BD%D0%B0%D0%BB%D0%B8%D1%82%D0%B8%D0%BA+%D0%B4%D0%B0%D0%BD%D0%BD%D1%8B%D1%85",
    ]


def test_column_and_parser_resolution_agree(spark):
    from jobfold.functions.html import resolve

    rows = [(b, h) for b in BASES for h in HREFS]
    df = spark.createDataFrame(rows, "page string, href string")
    got = [r[0] for r in df.select(resolve_link(F.col("page"), F.col("href"))).collect()]
    assert got == [resolve(b, h) for b, h in rows]
