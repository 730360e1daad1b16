"""Encoding, decoding and token files against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from galeforce.llm import bpe, tokenstore
from galeforce.llm.fragments import PieceEncoder

VOCABULARIES = ("word_bpe_49k.json", "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string"
# Made-up texts with odd white space, marks, contractions, special-token strings and long words.
ODD = [
    None,
    "",
    " ",
    "  two  spaces\n\n\tand tabs \r\n",
    "It's we'RE ''s !'s don't",
    "é ́x  　 y",
    "<|endoftext|> a<|startoftext|>b",
    "x" * 5000,
    "\U0001f600 日本語 нет a b",
    "123 4 56",
]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_pieces_encode_like_the_whole_text(name):
    whole = Tokenizer.from_file(path(name))
    encoder = PieceEncoder(open(path(name), encoding="utf-8").read())
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\r", " ", "\x1c", "a", "The", "'s", "'", ".", "12", "é", "́", "ing", "İ", "ß"]
    texts = [t for t in ODD if t] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    for text in texts:
        expected = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == expected, repr(text)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encode_and_decode_match_the_library(spark, name):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(ODD)] + [(1, "again", None)], SCHEMA)
    whole = Tokenizer.from_file(path(name))
    rows = bpe.decode(bpe.encode(docs, path(name)), path(name)).collect()
    expected = []
    for i, text in [*enumerate(ODD), (1, "again")]:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        expected.append((i, ids, whole.decode(ids, skip_special_tokens=False)))
    assert sorted((r.doc_id, r.ids, r.decoded) for r in rows) == sorted(expected)


def test_encode_of_no_rows(spark):
    assert bpe.encode(spark.createDataFrame([], SCHEMA), path(VOCABULARIES[0])).collect() == []


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, tokenstore.BLOCK_IDS + 7, dtype=np.uint32).tobytes()
    planes = tokenstore.to_planes(ids)
    assert len(planes) == 8
    assert tokenstore.from_planes(planes, len(ids) // 4) == ids
    assert tokenstore.from_planes([], 0) == b""


def test_token_files_hold_all_ids_in_order(spark, scratch):
    rows = [(90 - i, t, None) for i, t in enumerate(ODD)] + [(None, "no id", None)]
    tokenstore.write_token_files(spark.createDataFrame(rows, SCHEMA), path(VOCABULARIES[1]), f"{scratch}/t", end_id=0)
    found = {r.doc_id: (r.start, bytes(r.ids)) for r in tokenstore.read_token_files(spark, f"{scratch}/t").collect()}
    whole, start = Tokenizer.from_file(path(VOCABULARIES[1])), 0
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert found[doc_id][0] == start
        assert zlib.crc32(found[doc_id][1]) == zlib.crc32(ids)
        start += len(ids) // 4


def test_token_files_of_no_rows(spark, scratch):
    tokenstore.write_token_files(spark.createDataFrame([], SCHEMA), path(VOCABULARIES[1]), f"{scratch}/t", end_id=0)
    assert tokenstore.read_token_files(spark, f"{scratch}/t").collect() == []
