"""Conversation repair against a plain version that keeps whole audits as strings. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

from galeforce.llm import conversations
from galeforce.llm.conversations import Edits, parting, precedes

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}


def plain(rows: list[tuple]) -> tuple:
    """gaps, faults, illegal, cost, audit and digest of one conversation's (turn, role, text)."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, counts, best = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, {"": (0, "", ())}
    for _, role, text in rows:
        last = text.rstrip("\t\n\v\f\r ")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        ways: dict[str, list] = {}
        for state, (cost, audit, out) in best.items():
            ways.setdefault(state, []).append((cost + 4, audit + "D", out))
            for added in ("", *NEXT[state]):
                if added == "s":
                    continue
                now, more, letters = (added, 3, "I") if added else (state, 0, "")
                start = (*out, f"{ROLES[added]}:") if added else out
                if fault not in ("blank", "duplicate"):
                    more += 3 * (fault == "truncated")
                    if role[:1] in NEXT[now]:
                        ways.setdefault(role[:1], []).append((cost + more, audit + letters + "K", (*start, f"{role}:{text}")))
                    for to in set(NEXT[now]) - {"s"}:
                        ways.setdefault(to, []).append((cost + more + 3, audit + letters + "R", (*start, f"{ROLES[to]}:{text}")))
        best = {state: min(found) for state, found in ways.items()}
    ends = [best[s] for s in ("", "a") if s in best]
    if "u" in best:
        cost, audit, out = best["u"]
        ends.append((cost + 3, audit + "I", (*out, "assistant:")))
    cost, audit, out = min(ends)
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def compare(spark, rows: list[tuple]) -> None:
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    found = conversations.summarized(conversations.repaired(frame)).collect()
    groups = groupby(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), key=lambda r: r[0])
    expected = {conv: plain([r[1:] for r in group]) for conv, group in groups}
    assert len(found) == len(expected)
    for row in found:
        assert tuple(row)[1:] == expected[row.conv_id], row.conv_id


def odd_rows(rng: random.Random, conv: int | None, length: int) -> list[tuple]:
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", None, "é.\n", "Fine. \t"]
    return [(conv, rng.choice([None, *range(length + 3)]), rng.choice(roles), rng.choice(texts) and f"{rng.choice('abcdef')} {rng.choice(texts)}") for _ in range(length)]


def test_repairs_match_a_plain_version(spark):
    rng = random.Random(3)
    rows = [row for conv in [None, *range(300)] for row in odd_rows(rng, conv, rng.randint(1, 12))]
    rows += [(1000, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(6)]
    compare(spark, rows + rng.choices(rows, k=200))


def test_long_conversations_are_cut_into_pieces(spark, monkeypatch):
    rng = random.Random(4)
    rows = odd_rows(rng, 7, 6000) + [(7, 3, "user", "Again and again.")] * 3000 + odd_rows(rng, 8, 5)
    rows = [(c, t, r, x and f"{x} {i % 4000}{rng.choice(['.', '', '?'])}") if x != "Again and again." else (c, t, r, x) for i, (c, t, r, x) in enumerate(rows)]
    compare(spark, rows)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.summarized(conversations.repaired(empty)).collect() == []


def chain(letters: str) -> Edits:
    node = Edits()
    for letter in letters:
        node = Edits(node, letter)
    return node


def test_audits_compare_like_strings():
    rng = random.Random(5)
    for _ in range(500):
        start = "".join(rng.choices("DK", k=rng.randint(0, 40)))
        one, two = (start + "".join(rng.choices("DIKR", k=rng.randint(0, 5))) for _ in range(2))
        assert precedes(chain(one), chain(two)) == (one < two)


def test_equal_hashes_of_different_audits_are_noticed():
    one, two = chain("KKDKK"), chain("KKRKK")
    for a, b in zip([one, *one.shorter], [two, *two.shorter], strict=True):
        b.hash = a.hash
    first, second = parting(one, two)
    assert (first.letter, second.letter) == ("D", "R")
