"""Token alignment against a plain version that encodes whole texts. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from galeforce.llm import alignment
from galeforce.llm.fragments import byte_letters

SCHEMA = "doc_id long, text string, groups string, id int"
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@cache
def vocabularies() -> tuple[Tokenizer, SentencePieceProcessor]:
    one = Tokenizer.from_file(FILES[0])
    one.encode_special_tokens = True
    return one, SentencePieceProcessor(model_file=FILES[1])


def tokens(text: str | None) -> tuple[list, list]:
    """(id, start, end) of the tokens of both vocabularies."""
    if not text:
        return [], []
    one, two = vocabularies()
    letters = byte_letters()
    parts = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
    names = [(i, two.id_to_piece(i)) for i in two.encode(text)]
    others = [(i, bytes([int(n[3:5], 16)]) if two.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names]
    if any(b"".join(b for _, b in some) != (" " + text).encode() for some in (parts, others)):
        return [], []
    ends = [np.cumsum([len(b) for _, b in some]).tolist() for some in (parts, others)]
    return tuple([(i, e - len(b), e) for (i, b), e in zip(some, end)] for some, end in zip((parts, others), ends))


def plain(texts: list[str | None]) -> list[tuple]:
    found, links, docs = [tokens(text) for text in texts], [], Counter()
    for one, two in found:
        links.append([(a, b) for a, s, e in one for b, t, f in two if s < f and t < e])
        docs.update(set(links[-1]))
    highest = defaultdict(int)
    for (a, _), count in docs.items():
        highest[a] = max(highest[a], count)
    rows = []
    for (one, two), pairs in zip(found, links):
        ends = sorted({e for _, _, e in one} & {e for _, _, e in two})
        cut = [[",".join(str(i) for i, _, e in some if s < e <= end) for some in (one, two)] for s, end in zip([0, *ends], ends)]
        best = sum(docs[p] == highest[p[0]] for p in pairs)
        rows.append((len(one), len(two), len(ends), len(pairs), best, sum(docs[p] for p in pairs), ";".join(map("|".join, cut))))
    return rows


def texts() -> list[str | None]:
    rng = random.Random(6)
    parts = ["The", "sea", "unbelievably", "Straße", "日本語", "\U0001f600", "12345", "don't", "<|endoftext|>", "<s>", " ", ".", ",", "\n", "\n\n", " ", "  ", "\t", "\r\n", "() {", "é"]
    odd = [None, "", " ", "\n", "▁a b", "x" * 3000, "a\u0000b", " a  b ", "é\n é"]
    return odd + [rng.choice(["", " "]).join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(250)] + ["The sea."] * 5


@pytest.mark.parametrize("limit", [alignment.BROADCAST_PAIRS, 0])
def test_alignment_matches_a_plain_version(spark, monkeypatch, limit):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", limit)
    some = texts()
    docs = spark.createDataFrame([(i // 2, text, "x", 1) for i, text in enumerate(some)], SCHEMA)
    found = sorted(tuple(row) for row in alignment.align(docs, *FILES).collect())
    assert found == sorted((i // 2, *row) for i, row in enumerate(plain(some)))


def test_no_rows(spark):
    assert alignment.align(spark.createDataFrame([], SCHEMA), *FILES).collect() == []


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).choice(1 << 32, 100_000, replace=False)
    assert sorted(alignment.PerfectHash(keys).numbers(keys).tolist()) == list(range(len(keys)))
