"""Encoding, decoding and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rosewater.llm import byte_bpe, token_files
from rosewater.llm.pieces import encode_text

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with odd characters, long words and special strings.
ODD = ["", "a  b", " a\n\n b\t c  ", "<|endoftext|>x<|endoftext|> y", "é́ \U0001f600 ह", "x" * 1000, "ab" * 700 + "'s 12a", "a\x1c\x85 b"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.load_vocabulary(PATH)


def test_ids_equal_the_library(library, vocabulary):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("ab  \n\t's1!é　 <|\U0001f600ह", k=40)) for _ in range(500)]
    texts += ["".join(chr(rng.randrange(32, 0x3000)) for _ in range(40)) for _ in range(500)]
    pieces = byte_bpe.piece_encoder(vocabulary)
    for text in texts:
        got = np.frombuffer(encode_text(text, pieces, vocabulary.special), "<i4").tolist()
        assert got == library.encode(text, add_special_tokens=False).ids, text


def test_scan_and_heap_merge_alike(vocabulary):
    rng = random.Random(4)
    for _ in range(100):
        parts = [vocabulary.byte_ids[b] for b in rng.choices(b"aabbccdeth", k=rng.randrange(1, 300))]
        assert byte_bpe.merge_by_scan(list(parts), vocabulary.merges) == byte_bpe.merge_by_heap(parts, vocabulary.merges)


def test_round_trip_keeps_rows_and_columns(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate([*ODD, None])], "doc_id long, text string, ids string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [*ODD, ""]
    once = byte_bpe.encode(docs, vocabulary, decoded="text").orderBy("doc_id").collect()
    assert [(r.ids, r.text) for r in once] == [(r.ids, r.decoded) for r in rows]
    assert byte_bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 50_000, 150_000).astype("<u4")
    assert (token_files.from_planes(token_files.to_planes(ids)) == ids).all()
    assert len(token_files.from_planes([])) == 0


def test_token_files_read_back_in_order(spark, library, tmp_path):
    texts = [*ODD, None, *ODD]
    docs = spark.createDataFrame([(i * 7 % 31, t) for i, t in enumerate(texts)], "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "tokens"), PATH, 2)
    start = 0
    got = {r.doc_id: r for r in token_files.read_tokens(spark, str(tmp_path / "tokens")).collect()}
    for doc_id, text in sorted(docs.collect()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert zlib.crc32(got[doc_id].ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
