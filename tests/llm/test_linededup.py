"""Line deduplication against a plain Python version."""

from __future__ import annotations

import random

from galeforce.llm import linededup


def within_one_word(a: list[str], b: list[str]) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    return any(a[:i] + a[i + (len(a) == len(b)) :] == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(rows: list[tuple[int, str | None]]) -> dict[int, str | None]:
    seen, known, found = [], set(), {}
    for doc_id, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split(" ")
            if len(words) >= 8 and len(line) >= 15:
                if not any(within_one_word(words, old) for old in seen):
                    kept.append(line)
                seen.append(words)
            elif not line.strip() or line not in known:
                kept.append(line)
            known.add(line)
        found[doc_id] = None if text is None else "\n".join(kept)
    return found


def test_lines_match_a_plain_version(spark):
    rng = random.Random(6)
    pool = ["a", "b", "été", "the", "x1", "of"]
    bases = [rng.choices(pool, k=rng.randint(7, 14)) for _ in range(30)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "\n\n"), (3, "short line")]
    for doc_id in range(4, 90):
        lines = []
        for _ in range(rng.randint(1, 6)):
            words = list(rng.choice(bases))
            at = rng.randrange(len(words))
            change = rng.choice(["none", "none", "swap", "drop", "add", "two"])
            if change in ("swap", "two"):
                words[at] = "new"
            if change == "two":
                words[at - 3] = "other"
            if change == "drop":
                del words[at]
            if change == "add":
                words.insert(at, "more")
            lines.append(" ".join(words))
        rows.append((doc_id, "\n".join(lines)))
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, line string")
    found = {r.doc_id: r.text for r in linededup.drop_repeated_lines(frame).collect()}
    assert found == expected(rows)


def test_repeated_rows_and_missing_ids(spark):
    line = "one two three four five six seven eight"
    rows = [(None, line), (1, line), (1, line), (1, "other\n" + line)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text, r.n_dropped) for r in linededup.drop_repeated_lines(frame).collect())
    assert found == [(0, line, 0), (1, "", 1), (1, "", 1), (1, "other", 1)]


def test_short_lines_go_when_equal(spark):
    rows = [(1, "Home\n\nChapter 1"), (2, "Home\n\nChapter 2\n \t"), (3, "Chapter 1\n \t\nhome\nhome")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_dropped) for r in linededup.drop_repeated_lines(frame).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("\nChapter 2\n \t", 1), 3: (" \t\nhome", 2)}


def test_no_rows(spark):
    assert linededup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_very_long_line_and_its_near_copy(spark):
    words = [f"w{i}" for i in range(30_000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:20_000] + ["new"] + words[20_001:])), (3, " ".join(words[2:]))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.n_dropped for r in linededup.drop_repeated_lines(frame).collect()}
    assert found == {1: 0, 2: 1, 3: 0}
