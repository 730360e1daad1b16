"""Personal data against a plain Python version. All addresses, numbers and names are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from galeforce.llm import personal

SCHEMA = "doc_id long, text string, findings string, key int"


def luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def plain(text: str | None) -> list[tuple[int, int, int]]:
    text, found = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((0, m.start(), m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        number = re.sub("[^0-9]", "", m[0])
        if 13 <= len(number) <= 19 and luhn(number):
            found.append((2, m.start(), m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((3, m.start(), m.end()))
    return found


def test_known_forms_match_a_plain_version(spark):
    rng = random.Random(2)
    parts = ["a", "b.c", "@", "x-1", ".", "_", "%", "+", "12", "255", "256", "007", " ", "-", "(", ")", "4111111111111111", "4111 1111-1111 1111", "+1 (555) 010-9999", "é", "\U0001f600", "\n", "9", "0"]
    texts = [None, "", "a@b.c_d@e.f.g@h.i", "1.2.3.4.5.6.7.8.9", "a" * 50_000, "1" * 50_000, "a@b" + ".c" * 20_000, "1 " * 20_000, "x@y.z " * 3000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(1500)]
    rows = personal.find_personal_data(spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(f) for f in row.findings if f.kind < 4] == plain(texts[row.doc_id]), repr(texts[row.doc_id])[:300]


def test_words_that_give_an_address_away(spark):
    rng = random.Random(3)

    def prose(count: int) -> str:
        return " ".join(rng.choices(["the", "sea", "was", "calm", "and", "grey", "all", "day", "writes", "from", "today", "asks", "something"], k=12)) + " " + " ".join(f"w{rng.randrange(300)}" for _ in range(count))

    # Vorlund is named near one address mostly, once alone. Ostrid stands near it in copies of one text only.
    texts = [f"{prose(30)} Vorlund writes from v.l@mail.test today {prose(30)}" for _ in range(5)]
    texts += [f"{prose(40)} where VORLUND lives {prose(5)}"]
    texts += [f"{prose(30)} Ostrid asks v.l@mail.test something {prose(30)}"] * 20
    texts += [prose(60) for _ in range(200)] + ["", None]
    docs = spark.createDataFrame([(i % 150, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    found = personal.find_personal_data(docs)
    assert found.count() == len(texts)
    clean = personal.sanitized(F.col("text"), F.col("findings")).alias("clean")
    rows = found.select("text", "findings", clean).collect()
    named = {row.text[f.start : f.end].lower() for row in rows for f in row.findings if f.kind > 3}
    assert named == {"vorlund"}
    for row in rows:
        assert "vorlund" not in row.clean.lower() and "@" not in row.clean
        assert ("Ostrid" in row.text) == ("Ostrid" in row.clean)
        assert row.clean == row.text or row.findings


def test_no_rows(spark):
    assert personal.find_personal_data(spark.createDataFrame([], SCHEMA)).collect() == []
