"""Term matching and search recall against plain-Python versions."""

import os
import re

from jobfold.plans import config, core, log
from jobfold.plans.capture import listing_cards



def words(text):
    return set(re.findall(r"(?:[^\W_]|[+#.])+", (text or "").lower()))


def test_term_matches_and_recall_brute_force(spark):
    d = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    terms = [tuple(r) for r in config.active_search_terms(spark, d).collect()]
    current = [r for r in log.current_versions(spark, d).collect() if r.status == "existing"]
    want = set()
    for _, term in terms:
        tw = words(term)
        for r in current:
            if tw and tw <= words(r.name):
                want.add((term, r.source, r.link))
    got = {(r.term, r.source, r.link) for r in core.term_matches(spark, d).collect()}
    assert got == want

    def norm(t):
        return " ".join(t.split()).lower()

    listed = {(r.source, r.link, norm(r.term)) for r in listing_cards(spark, d).collect() if r.term is not None}
    expected = {}
    for term, source, link in want:
        m, f = expected.get((term, source), (0, 0))
        expected[(term, source)] = (m + 1, f + ((source, link, norm(term)) in listed))
    rec = {(r.term, r.source): (r.matching, r.found) for r in core.search_term_recall(spark, d).collect()}
    assert rec == expected
