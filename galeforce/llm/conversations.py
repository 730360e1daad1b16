"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns by turns, at least one
pair of them; a conversation without any turn is sound too. Rows are kept (K), given another role (R) or
deleted (D), and missing turns are inserted (I). The audit of a conversation is the string of these letters,
the cheapest one, and of equally cheap ones the first in ASCII order.

Audits are built row by row. Each is a chain of nodes that shares its beginning with the others, so one more
row costs a few nodes whatever the length so far. Every node knows a rolling hash of its letters and its
ancestors 1, 2, 4, ... steps back: where two audits part is found in a logarithmic number of steps.

A conversation may have any number of rows. Rows are sorted across the cluster and worked on in pieces of at
most PIECE rows, for every state in which the piece may begin; small summaries of the pieces then tell which
state it really was.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.session import shared_work_dir

PIECE = 2048  # rows
PIECE_CHARACTERS = 8_000_000
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; a truncated row that stays adds the last

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"user": USER, "assistant": ASSISTANT}
FITTING = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL = {"su", "ua", "au"}
NEVER = 1 << 60

BASE, PRIME = 911_382_323, (1 << 61) - 1
WHITE = "\t\n\v\f\r "


class Edits:
    """An audit: its last letter, and the audits 1, 2, 4, ... letters shorter."""

    __slots__ = ("letter", "length", "hash", "shorter")

    def __init__(self, before: Edits | None = None, letter: str = "") -> None:
        self.letter = letter
        if before is None:
            self.length, self.hash, self.shorter = 0, 0, []
            return
        self.length = before.length + 1
        self.hash = (before.hash * BASE + ord(letter)) % PRIME
        self.shorter = [before]
        while len(self.shorter[-1].shorter) >= len(self.shorter):
            self.shorter.append(self.shorter[-1].shorter[len(self.shorter) - 1])

    def cut(self, length: int) -> Edits:
        """The first ``length`` letters."""
        node = self
        while node.length > length:
            node = node.shorter[(node.length - length).bit_length() - 1]
        return node

    def text(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.shorter[0]
        return "".join(reversed(letters))


def parting(one: Edits, two: Edits) -> tuple[Edits, Edits]:
    """Where two audits of one length first differ; the same node or equal letters throughout if nowhere."""
    first, second = one, two
    for step in reversed(range(len(one.shorter))):
        if step < len(first.shorter) and first.shorter[step].hash != second.shorter[step].hash:
            first, second = first.shorter[step], second.shorter[step]
    # Equal hashes say that all before is equal. That is certain where it is one and the same node; else look.
    before, other = (first.shorter[0], second.shorter[0]) if first.length else (first, second)
    while before is not other and before.length:
        if before.letter != other.letter:
            first, second = before, other
        before, other = before.shorter[0], other.shorter[0]
    return first, second


def precedes(one: Edits, two: Edits) -> bool:
    """Whether the letters of ``one`` come before those of ``two`` in ASCII order."""
    length = min(one.length, two.length)
    first, second = parting(one.cut(length), two.cut(length))
    if first.letter != second.letter:
        return first.letter < second.letter
    return one.length < two.length


def moves(state: int, initial: str, fault: str | None) -> list[tuple[str, int, int]]:
    """What can be done with a row: letters, cost and state after it.

    More than one insertion before a row never pays, nor does one before a deletion.
    """
    found = [("D", DELETE, state)]
    if fault in ("blank", "duplicate"):
        return found
    extra = TRUNCATED if fault == "truncated" else 0
    for letters, cost, at in (("", extra, state), ("I", extra + INSERT, AFTER[NEXT_ROLE[state]])):
        if (at, initial) in FITTING:
            found.append((letters + "K", cost, FITTING[at, initial]))
        found.append((letters + "R", cost + REROLE, AFTER[NEXT_ROLE[at]]))
    return found


_MOVES: dict[tuple, list[tuple[str, int, int]]] = {}


def cheapest(rows: list[tuple[str, str | None]], entry: int) -> dict[int, tuple[int, Edits]]:
    """The cheapest edits of ``rows`` (initial of the role, fault) from one state, by the state they lead to."""
    best = {entry: (0, Edits())}
    for initial, fault in rows:
        after: dict[int, tuple[int, Edits]] = {}
        for state, (cost, edits) in best.items():
            key = (state, initial if initial in "sua" else "", fault)
            if key not in _MOVES:
                _MOVES[key] = moves(*key)
            for letters, more, leads in _MOVES[key]:
                known = after.get(leads)
                if known and known[0] < cost + more:
                    continue
                longer = edits
                for letter in letters:
                    longer = Edits(longer, letter)
                if not known or cost + more < known[0] or precedes(longer, known[1]):
                    after[leads] = (cost + more, longer)
        best = after
    return best


def applied(rows: list[dict], audit: str, state: int) -> list[dict]:
    """The turns that ``audit`` makes of ``rows``."""
    found, at = [], iter(rows)
    for letter in audit:
        if letter == "I":
            found.append({"role": NEXT_ROLE[state], "text": ""})
            state = AFTER[NEXT_ROLE[state]]
            continue
        row = next(at)
        if letter == "K":
            found.append({"role": row["role"], "text": row["text"]})
            state = FITTING[state, row["role"][:1]]
        elif letter == "R":
            found.append({"role": NEXT_ROLE[state], "text": row["text"]})
            state = AFTER[NEXT_ROLE[state]]
    return found


def faulty(row: dict, first: bool) -> str | None:
    """The first fault of a row, if any; ``first`` says that its role and text weren't there before."""
    text = row["text"].rstrip(WHITE)
    return "blank" if not text else "duplicate" if not first else None if text[-1] in ".!?" else "truncated"


TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
OPTIONS = pa.list_(pa.struct([("entry", pa.int32()), ("leads", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32()), ("audit", pa.string())]))
COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns", "first_turn", "last_turn")


def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Sorted rows in pieces of one conversation each, repeated rows one by one."""
    piece, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if piece and (row["conv_id"] != piece[0]["conv_id"] or size > PIECE_CHARACTERS):
                yield piece
                piece, size = [], 0
            size += len(row["text"])
            for copy in range(row["copies"]):
                if len(piece) == PIECE:
                    yield piece
                    piece, size = [], len(row["text"])
                piece.append({**row, "fault": faulty(row, row["first"] and not copy)})
    if piece:
        yield piece


def described(id_type: pa.DataType):
    """A function that turns sorted rows into one row per piece, with its edits for every state it may begin in."""
    names = [("conv_id", id_type), ("part", pa.int32()), ("piece", pa.int64()), ("first_role", pa.string()), ("last_role", pa.string())]
    schema = pa.schema([*names, *((c, pa.int64()) for c in COUNTS), ("options", OPTIONS), ("rows", TURNS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first_id, found, held = TaskContext.get().partitionId(), None, [], 0
        before = None
        for number, piece in enumerate(pieces_of(batches)):
            same = number > 0 and piece[0]["conv_id"] == before
            if number == 0:
                first_id = piece[0]["conv_id"]
            before = piece[0]["conv_id"]
            # The first conversation of a task may have begun in another one.
            entries = range(4) if same or before == first_id else (START,)
            roles = [row["role"][:1] for row in piece]
            turns = [row["turn"] for row in piece if row["turn"] is not None]
            faults = [row["fault"] for row in piece]
            options = []
            for entry in entries:
                ends = cheapest(list(zip(roles, faults, strict=True)), entry)
                texts = sorted((edits.text(), leads, cost) for leads, (cost, edits) in ends.items())
                options += [{"entry": entry, "leads": b, "cost": c, "rank": r, "audit": a} for r, (a, b, c) in enumerate(texts)]
            found.append(
                {
                    "conv_id": before, "part": part, "piece": number, "first_role": roles[0], "last_role": roles[-1],
                    **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])),
                    "turns": len(set(turns)), "first_turn": min(turns, default=None), "last_turn": max(turns, default=None),
                    "options": options, "rows": piece,
                }
            )
            held += sum(len(row["text"]) for row in piece)
            if len(found) >= 500 or held > PIECE_CHARACTERS:
                yield pa.RecordBatch.from_pylist(found, schema)
                found, held = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)

    return run


def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each piece begins and the one it leads to, from the summaries of all its conversation's pieces."""

    def rows() -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def picked() -> Iterator[dict]:
        for _, group in groupby(rows(), key=lambda row: (row["conv_id"],)):
            pieces = list(group)
            # What the rest costs from each state; a last user turn needs an answer.
            rest = [{START: 0, SYSTEM: NEVER, USER: INSERT, ASSISTANT: 0}]
            for piece in reversed(pieces):
                costs = dict.fromkeys(range(4), NEVER)
                for o in piece["options"]:
                    costs[o["entry"]] = min(costs[o["entry"]], o["cost"] + rest[-1][o["leads"]])
                rest.append(costs)
            rest.reverse()
            state, last_role, last_turn = START, None, None
            for piece, now, then in zip(pieces, rest, rest[1:]):
                ways = [o for o in piece["options"] if o["entry"] == state and o["cost"] + then[o["leads"]] == now[state]]
                way = min(ways, key=lambda o: o["rank"])
                yield {
                    "part": piece["part"], "piece": piece["piece"], "entry": state, "leads": way["leads"],
                    "is_last": piece is pieces[-1],
                    "joint": int(last_role is not None and last_role + piece["first_role"] not in LEGAL),
                    "same_turn": int(last_turn is not None and last_turn == piece["first_turn"]),
                }
                state, last_role = way["leads"], piece["last_role"]
                last_turn = last_turn if piece["last_turn"] is None else piece["last_turn"]

    schema = pa.schema(
        [("part", pa.int32()), ("piece", pa.int64()), ("entry", pa.int32()), ("leads", pa.int32())]
        + [("is_last", pa.bool_()), ("joint", pa.int64()), ("same_turn", pa.int64())]
    )
    found = []
    for row in picked():
        found.append(row)
        if len(found) == 10_000:
            yield pa.RecordBatch.from_pylist(found, schema)
            found = []
    if found:
        yield pa.RecordBatch.from_pylist(found, schema)


def repaired(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns`` (conv_id, turn, role, text), in pieces.

    Rows are taken by turn (without one first), then role and text. A missing role or text counts as one space. A row's
    first fault counts: ``blank``, ``duplicate`` (role and text stood earlier in the conversation) or ``truncated`` (the text
    doesn't end in a full stop, exclamation or question mark); the first two kinds are always deleted. Other columns
    are ignored; no rows give no rows.

    One row per piece of at most PIECE rows, ordered by ``part`` and ``piece`` inside a conversation: how many rows have
    each fault, ``illegal`` neighbours (a user turn must follow system or assistant, an assistant turn user), the number of
    distinct ``turns`` with the first and the last, ``cost``, ``audit`` and ``repaired``, array<struct<role, text>>.
    """
    shared_work_dir(turns.sparkSession)
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    key = F.sha2("text", 256)
    firsts = rows.groupBy("conv_id", "role", key.alias("key")).agg(F.min(F.struct("turn")).alias("earliest")).alias("f")
    counted = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("key", key).alias("c")
    same = F.col("c.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("c.role") == F.col("f.role")) & (F.col("c.key") == F.col("f.key"))
    is_first = F.col("turn").eqNullSafe(F.col("earliest.turn")).alias("first")
    marked = counted.join(firsts, same).select("c.conv_id", "turn", "c.role", "text", "copies", is_first)
    order = ["conv_id", "turn", "role", "text"]
    ordered = marked.repartitionByRange(*order).sortWithinPartitions(*order)

    kind = rows.schema["conv_id"].dataType.simpleString()
    struct = "struct<entry:int,leads:int,cost:long,rank:int,audit:string>"
    schema = f"conv_id {kind}, part int, piece long, first_role string, last_role string, {', '.join(f'{c} long' for c in COUNTS)}"
    arrow = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    schema = f"{schema}, options array<{struct}>, rows array<struct<role:string,text:string>>"
    pieces = ordered.mapInArrow(described(arrow), schema).checkpoint()

    options = F.transform("options", lambda o: o.dropFields("audit")).alias("options")
    small = pieces.select("conv_id", "part", "piece", "first_role", "last_role", "first_turn", "last_turn", options)
    small = small.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
    picks = small.mapInArrow(chained, "part int, piece long, entry int, leads int, is_last boolean, joint long, same_turn long")
    chosen = F.filter("options", lambda o: (o["entry"] == F.col("entry")) & (o["leads"] == F.col("leads")))[0]
    picked = pieces.join(picks, ["part", "piece"]).withColumn("way", chosen)
    ends = F.col("is_last") & (F.col("leads") == USER)
    picked = picked.select(
        "conv_id", "part", "piece", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("joint")).alias("illegal"),
        (F.col("turns") - F.col("same_turn")).alias("turns"), "first_turn", "last_turn",
        (F.col("way.cost") + F.when(ends, INSERT).otherwise(0)).alias("cost"),
        F.concat("way.audit", F.when(ends, "I").otherwise("")).alias("audit"), "entry", "rows",
    )

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("rows", "audit", "entry"))
            found = pa.array([applied(*row) for row in zip(*columns, strict=True)], TURNS)
            rest = [c for c in batch.schema.names if c not in ("rows", "entry")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), found], names=[*rest, "repaired"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in picked.schema if f.name not in ("rows", "entry"))
    return picked.mapInArrow(edited, f"{fields}, repaired array<struct<role:string,text:string>>")


def summarized(pieces: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repaired`: gaps between turn numbers, faults, cost, the whole audit, and the
    SHA-256 of the repaired turns as lines ``role:text``.

    The digest needs its text in order, so the turns of one conversation, joined beforehand, pass through one task as a
    stream; nothing but the audit is held.
    """
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    joined = pieces.withColumn("repaired", F.when(F.size("repaired") > 0, lines))
    ordered = joined.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
    sums = ("blank", "duplicate", "truncated", "illegal", "cost", "turns")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found = None, []

        def finished(now: dict) -> dict:
            first, last = now["first_turn"], now["last_turn"]
            gaps = 0 if first is None else last - first + 1 - now["turns"]
            return {**now, "gaps": gaps, "audit": "".join(now["audits"]), "repaired_sha256": now["digest"].hexdigest()}

        def batch_of(found: list[dict]) -> pa.RecordBatch:
            names = ["conv_id", "gaps", *sums[:5], "audit", "repaired_sha256"]
            kinds = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
            arrays = [pa.array([row[name] for row in found], kind) for name, kind in zip(names, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names=names)

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now["conv_id"]:
                    if now is not None:
                        found.append(finished(now))
                    now = {**row, **dict.fromkeys(sums, 0), "audits": [], "digest": hashlib.sha256(), "begun": False}
                for name in sums:
                    now[name] += row[name]
                if row["first_turn"] is not None:
                    now["first_turn"] = row["first_turn"] if now["first_turn"] is None else now["first_turn"]
                    now["last_turn"] = row["last_turn"]
                now["audits"].append(row["audit"])
                if row["repaired"] is not None:
                    now["digest"].update((b"\n" if now["begun"] else b"") + row["repaired"].encode("utf-8", "surrogatepass"))
                    now["begun"] = True
            if len(found) > 1000:
                yield batch_of(found)
                found = []
        if now is not None:
            found.append(finished(now))
        if found:
            yield batch_of(found)

    kind = pieces.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in ("gaps", *sums[:5]))
    return ordered.mapInArrow(run, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
