"""Near-duplicate pairs against brute-force Jaccard on generated texts."""

import itertools
import random
import re

from jobfold.operators.similarity import near_duplicate_pairs


def shingles(text):
    w = re.findall(r"[^\W_]+", text.lower())
    if not w:
        return None
    if len(w) < 5:
        return {" ".join(w)}
    return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}


def corpus(seed=7):
    # Made-up descriptions: a few base texts, edited copies, exact copies,
    # short texts and empty ones.
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(300)] + ["данные", "опыт", "Python", "SQL"]
    docs = []
    for b in range(12):
        base = [rnd.choice(vocab) for _ in range(rnd.randint(40, 120))]
        docs.append(" ".join(base))
        for c in range(3):
            copy = list(base)
            for _ in range(c):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocab)
            docs.append(" ".join(copy))
        docs.append(" ".join(base))
    docs += ["a b c", "A b C", "", "x", None, "one two three four five six"]
    return [(f"k{i:03d}", d) for i, d in enumerate(docs)]


def test_pairs_match_brute_force(spark):
    rows = corpus()
    df = spark.createDataFrame(rows, "vacancy_key string, description_clean string")
    got = {(r[0], r[1]): r[2] for r in near_duplicate_pairs(df).collect()}
    sets = [(k, shingles(t)) for k, t in rows if t is not None and shingles(t)]
    want = {}
    for (ka, a), (kb, b) in itertools.combinations(sets, 2):
        j = len(a & b) / len(a | b)
        if j >= 0.8:
            want[(min(ka, kb), max(ka, kb))] = j
    high = [p for p, j in want.items() if j >= 0.9]
    assert len(high) > 20
    assert sum(p in got for p in high) >= 0.9 * len(high)
    for pair, j in got.items():
        assert pair[0] < pair[1]
        assert abs(want[pair] - j) < 1e-9


def test_no_text_is_sent_to_every_executor(spark):
    df = spark.createDataFrame(corpus(), "vacancy_key string, description_clean string")
    assert "Broadcast" not in near_duplicate_pairs(df)._jdf.queryExecution().sparkPlan().toString()
