"""A worker process keeps what its latest operator learned, and nothing of those before."""

from __future__ import annotations

import gc
import os
import weakref
from pathlib import Path

import pytest

from galeforce.llm.fragments import piece_encoder
from galeforce.llm.shingles import word_hashes


@pytest.fixture()
def encoder():
    """A function that gives this process's encoder."""
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    return lambda: piece_encoder(vocabulary)


def test_an_encoder_serves_later_tasks(encoder):
    first = encoder()
    first.encode("some words")
    assert encoder() is first


def test_an_encoder_goes_when_words_are_hashed(encoder):
    kept = weakref.ref(encoder())
    word_hashes("some words")
    gc.collect()
    assert kept() is None
