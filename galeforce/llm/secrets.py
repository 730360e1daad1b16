"""Secrets in whole texts: known formats, and strings too random to be words.

Known formats are matched by pattern. Other candidates are long unbroken strings with a digit; a
window slides over each, keeping the count of every character, and its Shannon entropy follows from
the counts of the two characters that enter and leave. A string is a finding when its most random
window passes the limit of its character class, unless the allow list knows it as harmless or a known
format covers it. Everything is a column expression: rows never leave the JVM and are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LENGTH = 12  # of the assigned value
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+"
# Bits a character in the most random window, by class: random hex has about 3.4, random base64 4.1.
HEX_BITS = 3.0
MIXED_BITS = 3.8
ALLOWED = (
    r"^[0-9_-]+$",  # numbers, dates and telephone numbers
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # identifiers that are no secrets
    r"(?i)example|sample|placeholder|changeme|dummy",
    r"^/?([a-z0-9_-]{1,19}/)+[a-z0-9_-]{0,19}$",  # paths of plain names
)


def matches(text: Column, pattern: str, kind: int, keep: Column | None = None) -> Column:
    """array<struct<start, kind, end, hit>> of the matches: code points, end exclusive.

    The text between the matches and the matches themselves alternate, so their lengths give the
    positions. ``keep`` flags the matches that count, in order.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    kept = F.transform(hits, lambda hit: F.lit(True)) if keep is None else keep
    none = F.array().cast("array<struct<start:int,kind:int,end:int,hit:string>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["hit"])
        found = F.array(
            F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), item["hit"].alias("hit"))
        )
        found = F.when(item["kept"], F.concat(state["found"], found)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    items = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(hits)).alias("gap"), hits.alias("hit"), kept.alias("kept"))
    first = F.struct(F.lit(0).alias("at"), none.alias("found"))
    found = F.aggregate(items, first, step, lambda state: state["found"])
    return F.when(F.size(hits) > 0, found).otherwise(none)


def most_random_window(string: Column) -> Column:
    """Shannon entropy, in bits a character, of the most random window of WINDOW characters.

    With counts c, the entropy of a window of W characters is log2 W - sum(c log2 c) / W. One step
    raises one count and lowers another, so the sum changes by two entries of a small table.
    """
    growth = [(c + 1) * math.log2(c + 1) - (c * math.log2(c) if c else 0.0) for c in range(WINDOW + 1)]
    table = F.array(*map(F.lit, growth))
    characters = F.split(string, "")
    symbols = F.array_distinct(characters)
    places = F.transform(characters, lambda c: F.array_position(symbols, c).cast("int"))

    def step(state: Column, item: Column) -> Column:
        entering, leaving = item["entering"], F.coalesce(item["leaving"], F.lit(0))
        same = entering == leaving
        up = F.element_at(table, F.element_at(state["counts"], entering) + 1)
        down = F.when(leaving > 0, F.element_at(table, F.element_at(state["counts"], F.greatest(leaving, F.lit(1)))))
        total = F.when(same, state["total"]).otherwise(state["total"] + up - F.coalesce(down, F.lit(0.0)))
        counts = F.transform(
            state["counts"],
            lambda count, at: count + (at + 1 == entering).cast("int") - (at + 1 == leaving).cast("int"),
        )
        full = item["at"] >= WINDOW - 1
        bits = F.when(full, F.lit(math.log2(WINDOW)) - total / WINDOW).otherwise(F.lit(0.0))
        return F.struct(
            counts.alias("counts"), total.alias("total"), F.greatest(state["best"], bits).alias("best")
        )

    leaving = F.concat(F.array_repeat(F.lit(0), WINDOW), places)
    items = F.transform(
        places,
        lambda place, at: F.struct(
            at.alias("at"), place.alias("entering"), F.element_at(leaving, at + 1).alias("leaving")
        ),
    )
    first = F.struct(
        F.transform(symbols, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
    )
    return F.aggregate(items, first, step, lambda state: state["best"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``secrets``, array<struct<start, kind, end>>.

    Sorted by start, then kind (an index into KINDS). A null text is empty and has none; other columns
    are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    long_values = F.transform(values, lambda value: F.length(value) >= ASSIGN_LENGTH)
    known = F.concat(
        matches(text, ASSIGN, 0, long_values),
        matches(text, ACCESS, 1),
        matches(text, HEX, 2),
    )
    found = docs.select(id_col, known.alias("known"), matches(text, CANDIDATE, 3).alias("candidates"))

    def is_random(span: Column) -> Column:
        limit = F.when(span["hit"].rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).otherwise(MIXED_BITS)
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | span["hit"].rlike(pattern)
        covered = F.exists("known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return ~allowed & ~covered & (most_random_window(span["hit"]) >= limit)

    spans = F.concat("known", F.filter("candidates", is_random))
    plain = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select(id_col, F.array_sort(plain).alias("secrets"))


def listing(spans: Column) -> Column:
    """The spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )
