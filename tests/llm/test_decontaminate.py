"""Benchmark passages in documents against a plain Python version."""

from __future__ import annotations

import random
import re
import string

from galeforce.llm import decontaminate

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(13, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if item_id is not None and tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def test_hits_match_a_plain_version(spark, monkeypatch):
    rng = random.Random(2)
    pool = ["the", "The", "of", "Été", "été", "KELVIN", "Kelvin", "rare", "x1", "日本", "a"]
    passages = [" ".join(rng.choices(pool, k=rng.randint(14, 30))) for _ in range(12)]
    items = [*enumerate(passages), (20, "short one here"), (21, ""), (22, None), (3, passages[3]), (None, passages[1])]
    texts: list[str | None] = [None, "", "...", "Short, ONE here!", *passages]
    for _ in range(80):
        parts = rng.choices([*passages, "short one here", "the of a", "x1 rare", *pool], k=rng.randint(1, 6))
        texts.append(rng.choice([". ", "\n", " - "]).join(parts))
    docs = [(i, t, "w") for i, t in enumerate(texts)] + [(5, passages[1], "w"), (5, texts[5], "w"), (None, passages[2], "w")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, window string")
    bench = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, n_words int")
    want = sorted(((str(i), *expected(t, items)) for i, t, _ in docs))
    for rows in (decontaminate.BLOCK_ROWS, 40):
        monkeypatch.setattr(decontaminate, "BLOCK_ROWS", rows)
        found = decontaminate.find_items(frame, bench).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in found) == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_items(none, items).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in decontaminate.find_items(one, items).collect()] == [(1, 2, 0, [])]
