"""Divergences of sources against plain Python. All texts are made up for these tests."""

import re
from collections import Counter, defaultdict

import pytest

from jobfold.llm import divergence


def expected(rows):
    """The report by its definition, with Python's whole numbers."""
    rows = [tuple(v or "" for v in row) for row in rows]
    langs, documents, uses = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        langs[lang].add(source)
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        documents[lang].update(set(found))
        uses[lang, source].update(found)
    report = []
    for lang, sources in langs.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        each = {s: shares(uses[lang, s]) for s in sources}
        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s, p in each.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode(), o) for o, q in each.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in kept if uses[lang, s][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, 200)):
                report += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(sorted(found)[:most], 1)]
    return sorted(report)


def words(seed, n, size):
    """``n`` made-up words; small numbers are common."""
    return " ".join(f"w{chr(97 + (seed * k * k + 7 * k) % size % 26)}{chr(97 + (seed + k * k) % size // 26 % 26)}é" for k in range(n))


ODD = [(None, None, None), ("", "en", "empty"), ("12 34 _", "en", "signs"), ("Same same SAME", "en", None), ("Éa ÉA", "fr", "one"), ("\x00a\x7fb", "xx", "y")]


@pytest.mark.parametrize("held", [divergence.STRIPES_HELD, 50])
def test_report_equals_its_definition(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "STRIPES_HELD", held)
    rows = ODD * 3 + [(words(i, 40 + i % 50, 600), "en" if i % 3 else "de", f"s{i * i % 5}") for i in range(150)]
    rows += [("long " * 5000 + words(5, 2000, 600), "en", "s1")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, value int").repartition(5)
    assert sorted(tuple(r) for r in divergence.source_divergences(docs).select("lang", "source", "part", "item", "value", "rank").collect()) == expected(rows)


def test_empty_table_gives_no_rows(spark):
    assert divergence.source_divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
