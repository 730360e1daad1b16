"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np

from galeforce.llm import neardup

SCHEMA = "doc_id long, text string, component_id string"


def expected(rows: list[tuple], size: int) -> dict[int, int]:
    def shingles(text: str | None) -> frozenset:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        n = min(size, len(words))
        return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if n else frozenset()

    sets = {i: shingles(t) for i, t, _ in rows if i is not None}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    pool = [f"w{i}" for i in range(60)]
    texts: list[str | None] = [None, "", " \n", "One", "one", "one two", "ONE  two"]
    for _ in range(12):
        base = rng.choices(pool, k=rng.choice([20, 60, 200]))
        for _ in range(rng.choice([1, 3, 25])):
            copy = [rng.choice(pool) if rng.random() < rng.choice([0, 0.02, 0.06]) else w for w in base]
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    for size in (2, 5):
        found = neardup.near_duplicates(spark.createDataFrame([*rows, (None, "one", None)], SCHEMA), size, 80).collect()
        assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected(rows, size)
        assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_many_separately_edited_copies(spark):
    """Each copy is near the original, but hardly any is near another copy."""
    rng = random.Random(9)
    pool = [f"w{i}" for i in range(20_000)]
    base = rng.choices(pool, k=300)
    rows = [(0, " ".join(base), None)]
    for doc_id in range(1, 1501):
        copy = list(base)
        for at in rng.sample(range(300), 14):
            copy[at] = rng.choice(pool)
        rows.append((doc_id, " ".join(copy), None))
    sets = [set(zip(t.split(), t.split()[1:], strict=False)) for _, t, _ in rows]
    near = {i for i, s in enumerate(sets) if 100 * len(s & sets[0]) >= 80 * len(s | sets[0])}
    assert len(near) > 1000
    found = neardup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 2, 80).collect()
    assert near - {r.doc_id for r in found if r.component_id == 0} == set()


def test_blocks_of_a_crowd_find_every_link(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 2000)
    rng = random.Random(3)
    base = list(range(100))
    found = [np.array(sorted({*rng.sample(base, 88), *rng.sample(range(100, 140), 3)}), np.uint64) for _ in range(60)]
    sets = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(found)], "class long, shingles binary")
    members = [(7, i, len(s), i % 3 == 0) for i, s in enumerate(found)]
    members = spark.createDataFrame(members, "crowd long, class long, n_shingles long, loose boolean")
    links = {(r.src, r.dst) for r in neardup.compared(members, sets, 80).collect()}

    def groups(pairs: set[tuple[int, int]]) -> list[int]:
        group = list(range(60))
        for i, j in pairs:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
        return group

    pairs = {(i, j) for i in range(0, 60, 3) for j in range(60) if i != j}
    near = {(i, j) for i, j in pairs if 100 * len(np.intersect1d(found[i], found[j])) >= 80 * len(np.union1d(found[i], found[j]))}
    assert 1 < len(set(groups(near))) < 60
    assert groups(links) == groups(near)


def test_no_rows(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
