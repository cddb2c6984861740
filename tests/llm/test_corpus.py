"""Corpus operators against plain Python over small tables. All texts, pages and vectors are made up for these tests."""

import hashlib
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobfold.llm import embeddings, language, packing, repeats, sharding, simhash, sketches, tokens, toxicity, warc
from jobfold.operators.components import connected_components

WORDS = [a + b for a in "ba de fi go ku la me ni po ru".split() for b in "ban del fin gor kus lam men nit pol rus".split()]


def text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def table(spark, texts, **more):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, removed string")


def groups(pairs, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chain_star_and_repeats(spark):
    links = [(i, i + 1) for i in range(1, 12)] + [(50, i) for i in range(40, 60)] + [(3, 2), (7, 7), (70, 70)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups(links[:-1], {n for link in links[:-1] for n in link})


def test_near_duplicates_equal_brute_force(spark):
    base = text(1, 200)
    texts = [None, "", " \n", base, base, base.upper(), base + " end", text(2, 90), "one two", "ONE two"] + [
        base.replace(WORDS[i], WORDS[i] + "x", 1) for i in range(20)
    ]
    prints = [simhash.simhash(t, 3) for t in texts]
    pairs = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if bin((a ^ b) & (1 << 64) - 1).count("1") <= 3]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert got == groups(pairs, range(len(texts)))


def test_one_row_of_near_duplicates_stays_whatever_the_ids(spark):
    same, other, unnamed, lone = (text(60 + i, 80) for i in range(4))
    rows = [(5, same), (5, same), (None, same), (7, same), (5, other), (None, unnamed), (None, unnamed), (None, lone), (9, lone + " end"), (9, text(70, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    components = groups(
        [(i, j) for i, a in enumerate(rows) for j, b in enumerate(rows) if bin((simhash.simhash(a[1], 3) ^ simhash.simhash(b[1], 3)) & (1 << 64) - 1).count("1") <= 3], range(len(rows))
    )
    want = [min((rows[i] for i in components if components[i] == c), key=lambda r: (r[0] is None, r[0])) for c in set(components.values())]
    kept = [tuple(r) for r in corpus_pipeline.one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(want, key=str) and (None, unnamed) in kept and {(5, same), (5, other)} <= set(kept)


@pytest.mark.parametrize("radius", [2, 3])
def test_fingerprints_within_the_radius_meet(radius):
    balls = simhash._balls(radius)
    values = lambda x: {(x & kept ^ flip) & (1 << 64) - 1 for kept, flips in balls for flip in flips}
    for seed in range(200):
        r = random.Random(seed)
        a, flips = r.getrandbits(64), r.sample(range(64), radius)
        assert values(a) & values(a ^ sum(1 << b for b in flips))
        # Values far apart don't meet.
        assert not values(a) & values(r.getrandbits(64))


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    pieces = ["a", "the", " ", "  ", "\n", "\n\n", "\t", "é", "'s", "½", " ", "　", "<|endoftext|>", "中", "😀", "!!", "\r\n"]
    r = random.Random(0)
    texts = ["", None, " ", "x" * 5000] + ["".join(r.choices(pieces, k=12)) for _ in range(300)]
    model = tokens.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(model)
    for row in tokens.decode(tokens.encode(table(spark, texts), model), model).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False) and row.removed == "clash"


def test_texts_do_not_pass_through_decoding(spark, tmp_path, monkeypatch):
    table(spark, ["ban delfin", None]).select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    decode, given = tokens.decode, []
    monkeypatch.setattr(tokens, "decode", lambda docs, model: given.append(docs.columns) or decode(docs, model))
    found = {r.doc_id: r.decoded_sha256 for r in tokens.document_tokens(spark, str(tmp_path)).collect()}
    assert found == {0: hashlib.sha256(b"ban delfin").hexdigest(), 1: hashlib.sha256(b"").hexdigest()}
    assert given == [["doc_id", "token_ids"]]


def test_repeats_leave_one_occurrence(spark):
    passage, short = text(3, 60), "see you soon"
    half = text(4, 30), text(5, 30)
    texts = [None, f"{text(6, 55)}\n{passage}\n{short}", f"{passage.upper()}\n{short}", "\n".join([*half, text(7, 9)]), "\n".join([text(8, 9), *half]), "", f"{text(9, 9)}\n{short}"]
    rows = {r.doc_id: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    # The short line goes only where it stands beside a repeated passage.
    assert [rows[i].text for i in range(7)] == [None, texts[1], "", texts[3], text(8, 9), "", texts[6]]
    (span,) = rows[4].removed
    assert texts[4][span.start : span.end] == "\n".join(half) and rows[1].removed == []


def test_repeats_inside_lines_are_cut(spark):
    passage, lines = text(10, 50), [text(11, 20), text(12, 60), text(13, 20)]
    around = [text(20 + i, 12) for i in range(12)]
    texts = [
        f"{around[0]} {passage} {around[1]}\n{around[2]}",
        f"{around[3]}\n{around[4]} {passage.upper().replace(' ', '  ', 3)} {around[5]}",
        # One word less is no passage.
        f"{around[6]} {passage.rsplit(' ', 1)[0]} {around[7]}",
        f"{around[8]} " + "\n".join(lines) + f" {around[9]}",
        f"{around[10]} " + "\n".join(lines) + f" {around[11]}",
        # The first 50 words of a text that goes round stay.
        " ".join(["round"] * 170),
    ]
    rows = {r.doc_id: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    want = [texts[0], f"{around[3]}\n{around[4]} {around[5]}", texts[2], texts[3], f"{around[10]}\n{around[11]}", " ".join(["round"] * 50)]
    assert [rows[i].text for i in range(6)] == want
    (span,) = rows[1].removed
    assert texts[1][span.start : span.end].lower().split() == passage.split()


def test_repeated_runs_equal_brute_force(spark):
    r = random.Random(5)
    parts = [text(40 + i, 35) for i in range(12)]
    texts = [" ".join(r.choice(parts) if r.random() < 0.7 else text(r.random(), 9) for _ in range(r.randint(1, 9))) for _ in range(80)]
    first, want = {}, []
    for i, words in enumerate(map(str.split, texts)):
        gone = set()
        for at in range(len(words) - 49):
            doc, start = first.setdefault(" ".join(words[at : at + 50]), (i, at))
            if doc != i or at - start >= 50:
                gone.update(range(at, at + 50))
        want.append(" ".join(w for at, w in enumerate(words) if at not in gone))
    assert {x.doc_id: x.text for x in repeats.remove_repeats(table(spark, texts)).collect()} == dict(enumerate(want))


def test_plan_fills_sequences_without_gaps():
    for seed in range(20):
        r = random.Random(seed)
        counts = {n: r.randint(1, 40) for n in r.sample(range(1, 101), 30)}
        plan = packing.plan(counts, 100)
        filled, ends = {}, [*zip(plan.length[1:], plan.first[1:]), (0, 0)]
        for length, first, sequence, offset, (after, end) in zip(plan.length, plan.first, plan.sequence, plan.offset, ends):
            end = end if after == length else counts[length]
            for i in range(end - first):
                filled.setdefault(sequence + i, []).append((offset, length))
        assert sum(map(len, filled.values())) == sum(counts.values()) and len(filled) == plan.sequences
        for places in filled.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= 100


def test_shards_keep_equal_texts_together(spark):
    texts = [None, "", "same", "same"] + [text(i % 60, 1 + i % 37) for i in range(300)]
    rows = sharding.shard_documents(table(spark, texts), 4).toPandas()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    assert rows.assign(text=[texts[i] or "" for i in rows.doc_id]).groupby("text").shard.nunique().max() == 1
    loads = rows.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() < 0.05 * loads.mean()
    assert (rows.text_crc32 == [zlib.crc32((texts[i] or "").encode()) for i in rows.doc_id]).all()


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CHUNK", 16)
    random_ = np.random.default_rng(0)
    centre = random_.standard_normal(32)
    vectors = [*(centre + 0.17 * random_.standard_normal((120, 32))), *random_.standard_normal((60, 32)), centre, centre]
    rows = [(i, [float(x) for x in np.float32(v)], i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [(len(rows) + i, v, 1) for i, v in enumerate(odd)] + [(900, rows[0][1], None)]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows[: len(vectors)]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = [(i, j) for i, j in np.argwhere(unit @ unit.T >= 0.98) if i != j and i % 2 == j % 2]
    want, links = groups(near, range(len(vectors))), np.bincount([i for i, _ in near], minlength=len(vectors))
    assert {i: got[i].component_id for i in want} == want and [got[i].n_links for i in want] == links.tolist()
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in rows[len(vectors) :])


def test_archive_round_trip(spark, tmp_path):
    long, odd = "<p>" + text(1, 300), "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc é"
    pages = [(1, "http://a/x?y", long), (2, None, long), (3, "http://b", long), (4, "http://c", odd), (5, "http://c", odd), (6, "u v", None)]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = {int(r.metadata["page_id"]): r for r in warc.assemble(warc.read_records(spark, str(tmp_path / "w"))).collect()}
    assert {i: r.type for i, r in rows.items()} == {1: "revisit", 2: "revisit", 3: "response", 4: "response", 5: "response", 6: "response"}
    assert rows[1].refers_to == rows[2].refers_to == rows[3].capture_id
    assert [bytes(rows[i].payload).decode() for i in (3, 4, 5, 6)] == [long, odd, odd, ""]
    assert rows[1].request.head.startswith("GET /x?y HTTP/1.1")


def test_fingerprints_estimate_and_merge(spark):
    a, b = text(1, 2000), text(1, 2000) + " " + text(2, 2000)
    rows = spark.createDataFrame([(a, b, None, "two words")], "a string, b string, n string, s string")
    f = rows.select(*[sketches.fingerprint(F.col(c)).alias(c) for c in "abns"])
    near = f.select(
        sketches.resemblance(F.col("a"), F.col("b")), sketches.containment(F.col("a"), F.col("b")), sketches.distinct_shingles(F.col("b")),
        F.size("n"), F.size("s"), sketches.resemblance(F.col("n"), F.col("n")), sketches.resemblance(F.col("n"), F.col("s")),
        sketches.merge(F.col("a"), F.col("b")) == F.col("b"),
    ).first()
    assert near[0] == pytest.approx(0.5, abs=0.15) and near[1] == 1.0 and near[2] == pytest.approx(3996, rel=0.3) and near[3:] == (0, 1, 1.0, 0.0, True)
    parts = spark.createDataFrame([(1, a), (1, b), (2, a)], "k int, t string").withColumn("fingerprint", sketches.fingerprint(F.col("t")))
    assert {r.k: r.fingerprint for r in sketches.merge_parts(parts, "k").collect()} == {1: f.first().b, 2: f.first().a}


def test_language_and_toxicity_on_held_out_texts(spark):
    say = lambda letters, i: "".join(random.Random(i).choices(letters + " ", k=300))
    rows = [(i, say("abcde" if i % 2 else "defgh", i), "x" if i % 2 else "y") for i in range(200)] + [(200, None, "x"), (201, "12 !", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs.where("doc_id < 100"))).collect()}
    assert all(found[i].lang_pred == found[i].lang for i in range(200)) and found[200].lang_pred == found[201].lang_pred == "und"
    assert language.identify(docs, language.train(docs.limit(0))).where("lang_pred != 'und'").count() == 0
    rows = [(i, text(i, 80) + (" vile scorn" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([*rows, (800, None, None)], "doc_id long, text string, toxic int")
    scores = toxicity.score(docs, toxicity.train(docs, docs.select("doc_id", "toxic").where("doc_id < 500"))).toPandas()
    new = scores[(scores.doc_id >= 500) & scores.toxic.notna()]
    assert ((new.toxicity >= toxicity.TOXIC_FROM) == (new.toxic == 1)).mean() > 0.97 and scores.toxicity.between(0, 1).all()
