"""Description cleaning and dictionary matching on small hand-made rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobfold.functions.text import clean_description_expr, dictionary_units, match_dictionary


def clean(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    return [r[0] for r in df.select(clean_description_expr(F.col("d"))).collect()]


def test_clean_description_cases(spark):
    raw = "• Python\r\n- SQL;\n\n  Python  \n· Spark​\n—   \n* Airflow\rSQL;"
    assert clean(spark, [raw]) == ["Python\nSQL;\nSpark\nAirflow"]
    assert clean(spark, [None, "", " \n \r\n", "•"]) == [None, None, None, None]
    assert clean(spark, ["a\tb", "x  y"]) == ["ab", "x y"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab •·-–—*\t\r\n ​я;", max_size=30), min_size=1, max_size=5))
def test_clean_description_is_a_fixed_point(spark, texts):
    once = clean(spark, texts)
    twice = clean(spark, once)
    assert once == twice


ALIASES = [("java", "Java"), ("javascript", "JavaScript"), ("c", "C"), ("c++", "C++"),
           ("c#", "C#"), (".net", ".NET"), ("apache spark", "Spark"), ("spark", "Spark"),
           ("scikit-learn", "scikit-learn"), ("r", "R")]


def stacks(spark, texts):
    entries = dictionary_units(spark.createDataFrame(ALIASES, "entry string, technology string"))
    t = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    found = match_dictionary(t, ["k"], "text", entries)
    got = {}
    for r in found.collect():
        got.setdefault(r["k"], set()).add(r["technology"])
    return [got.get(i, set()) for i in range(len(texts))]


def test_word_boundaries(spark):
    texts = [
        "javascript only",
        "java and javascript",
        "c++ and c# but not c",
        "asp.net is not .net? yes .net",
        "apache spark, scikit-learn",
        "r&d team; r",
        "c++17",
        "",
        "нет технологий",
    ]
    assert stacks(spark, texts) == [
        {"JavaScript"},
        {"Java", "JavaScript"},
        {"C++", "C#", "C"},
        {".NET"},
        {"Spark", "scikit-learn"},
        {"R"},
        set(),
        set(),
        set(),
    ]


def is_word(ch):
    return ch.isalnum() or ch in "+#"


def brute_force(text, alias):
    start = text.find(alias)
    while start >= 0:
        end = start + len(alias)
        if (start == 0 or not is_word(text[start - 1])) and (end == len(text) or not is_word(text[end])):
            return True
        start = text.find(alias, start + 1)
    return False


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="jvascr+#.n et-kilr", max_size=25), min_size=1, max_size=6))
def test_matcher_equals_brute_force(spark, texts):
    got = stacks(spark, texts)
    for text, found in zip(texts, got):
        want = {tech for alias, tech in ALIASES if brute_force(text, alias)}
        assert found == want, text
