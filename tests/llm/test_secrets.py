"""Secret scanning against a plain Python version. All keys and passwords here are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from galeforce.llm import secrets

SCHEMA = "doc_id long, text string, secrets string"
RANDOM = "q7Zk2LmX9vBt4RwYc8Np5Hd1"


def expected(text: str | None) -> list[tuple[int, int, int]]:
    text, found = text or "", []
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(assign, text, re.I | re.A):
        if len(m[1]) >= 12:
            found.append((m.start(), 0, m.end()))
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_known_formats_match_a_plain_version(spark):
    rng = random.Random(5)
    parts = ["token", "Secret", "api_key", "=", ":", " ", '"', "'", "abc", "deadbeef01234567", "AKIA", "ABCD1234", "é", "\U0001f600", "\n", "a" * 12, "x.y"]
    texts = [None, "", "token=secret:abcdefghijklmnop", "f" * 20_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)]
    rows = secrets.find_secrets(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        known = [(s.start, s.kind, s.end) for s in row.secrets if s.kind < 3]
        assert known == expected(texts[row.doc_id]), repr(texts[row.doc_id])


def test_random_strings_are_found_and_harmless_ones_are_not(spark):
    texts = [
        f"see {RANDOM} here",
        f"é\U0001f600 {RANDOM}",
        "token = " + RANDOM,  # covered by the known format
        "call 0123456789-0123456789 now",
        "id 123E4567-E89B-12D3-A456-426614174000",
        "EXAMPLE" + RANDOM,
        "usr/lib/python3/site-packages/numpy",
        "aaaaaaaaaaaaaaaaaaaaaaaaaa1",
        "Donaudampfschifffahrtsgesellschaft",
    ]
    rows = secrets.find_secrets(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    found = {r.doc_id: [(s.start, s.end) for s in r.secrets if s.kind == 3] for r in rows}
    assert found[0] == [(4, 4 + len(RANDOM))]
    assert found[1] == [(3, 3 + len(RANDOM))]
    assert not any(found[i] for i in range(2, len(texts)))


def test_sliding_entropy_equals_recounting(spark):
    rng = random.Random(7)
    strings = ["".join(rng.choices("ab1Z9/+x", k=rng.randint(20, 60))) for _ in range(50)]
    frame = spark.createDataFrame([(s,) for s in strings], "s string")
    for row in frame.select("s", secrets.most_random_window(F.col("s")).alias("bits")).collect():
        windows = [Counter(row.s[i : i + 20]) for i in range(len(row.s) - 19)]
        best = max(-sum(c / 20 * math.log2(c / 20) for c in w.values()) for w in windows)
        assert abs(row.bits - best) < 1e-9


def test_no_rows(spark):
    assert secrets.find_secrets(spark.createDataFrame([], SCHEMA)).collect() == []
