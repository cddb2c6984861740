"""Token ids by parts, and files of them, against the tokenizers library. All texts are made up for these tests."""

import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from jobfold.llm import packing, token_files, words
from jobfold.llm.tokens import tokenizer_file

ODD = [
    None, "", " \n ", "Plain words, twice: plain words.", "İstanbul ΣΟΦΟΣ don't I'LL we'Ve é é", "a\u0085b \x1cq \x00 12½ ² ŉ ǅ ß ẞ ﬁ 漢字 it's'sx ''s _a_b-c",
    "<|endoftext|> a<|endoftext|>b <|STARTOFTEXT|>", "word " * 3000 + "<|endoftext|>", "x" * 9000, *(f"{chr(c)}a b{chr(c)}{chr(c)}1" for c in range(0x250)),
]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_ids_equal_the_library(model, library, monkeypatch):
    monkeypatch.setattr(words, "CHARS_AT_ONCE", 1000)
    monkeypatch.setattr(words, "REMEMBERED_BYTES", 5000)
    encode = words.WordIds(model).ids
    assert [t for t in ODD if encode(t or "") != library(t)] == []


def test_files_return_every_document(spark, model, library, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 4000)
    monkeypatch.setattr(token_files, "FRAME_IDS", 1000)
    rows = [(i * 3 - 50, t, "clash") for i, t in enumerate(ODD)] + [(None, "no key", "a"), (7, "same key", "b"), (7, "same key", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, model)
    end = np.array([token_files.END_OF_TEXT], "<u4").tobytes()
    want = sorted((k is not None, k or 0, library(t) + end) for k, t, _ in rows)
    assert sorted((r.key is not None, r.key or 0, r.ids) for r in token_files.read_documents(spark, path).collect()) == want

    places = sorted(token_files.document_places(spark, path).collect(), key=lambda r: r.start)
    assert [(r.key is not None, r.key or 0) for r in places] == [w[:2] for w in want]
    start = 0
    ids = {(w[1], zlib.crc32(w[2])) for w in want}
    for r in places:
        assert r.start == start and (r.key or 0, r.ids_crc32) in ids
        start += r.n_tokens

    # Any tool for zstandard reads a file as the ids end to end.
    files = sorted(f for f in (tmp_path / "ids").iterdir() if f.name.startswith("part-"))
    assert len(files) > 2
    read = b"".join(zstandard.ZstdDecompressor().stream_reader(f.read_bytes(), read_across_frames=True).read() for f in files)
    assert len(read) == 4 * start

    found = token_files.read_documents(spark, path, [7, 10, -(10**9)]).collect()
    assert sorted(r.key for r in found) == sorted(k for k, _, _ in rows if k in (7, 10))
    damaged = bytearray(files[0].read_bytes())
    damaged[12] ^= 1
    file = token_files.TokenFile(bytes(damaged))
    with pytest.raises((ValueError, zstandard.ZstdError)):
        [file.ids(i) for i in range(len(file.documents))]


def test_empty_table_gives_no_documents(spark, model, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, model)
    assert token_files.document_places(spark, path).count() == 0


def test_pieces_equal_the_library(spark, model, library):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    want = set()
    for key, text in enumerate(ODD):
        ids = library(text) + np.array([packing.END_OF_TEXT], "<u4").tobytes()
        want |= {(key, i, at // 4, len(ids[at : at + 4000]) // 4, zlib.crc32(ids[at : at + 4000])) for i, at in enumerate(range(0, len(ids), 4000))}
    assert {tuple(r) for r in packing.token_pieces(docs, model, size=1000).collect()} == want
