"""Places of pattern matches in whole texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it, also inside its own lambdas."""
    return F.transform(F.array(value), use)[0]


def running_sums(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Appending to an array copies it, so sums are built in chunks: the work grows little faster than the array.
    """
    none = F.array().cast("array<int>")

    def sums(values: Column) -> Column:
        first = F.struct(F.lit(0).alias("sum"), none.alias("found"))

        def step(state: Column, value: Column) -> Column:
            return F.struct((state["sum"] + value).alias("sum"), F.concat(state["found"], F.array(state["sum"])).alias("found"))

        return F.aggregate(values, first, step, lambda state: state["found"])

    def by_chunks(values: Column) -> Column:
        last = F.floor((F.size(values) - 1) / CHUNK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda c: F.slice(values, c * CHUNK + 1, F.lit(CHUNK)))

    def joined(chunks: Column) -> Column:
        starts = sums(F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda a, b: a + b)))
        return F.flatten(F.zip_with(chunks, starts, lambda chunk, start: F.transform(sums(chunk), lambda s: s + start)))

    return bound(numbers, lambda n: F.when(F.size(n) <= CHUNK, sums(n)).otherwise(bound(by_chunks(n), joined)))


def matches(text: Column, pattern: str) -> Column:
    """array<struct<start, end, hit>> of the leftmost non-overlapping matches: code points, end exclusive."""
    none = F.array().cast("array<struct<start:int,end:int,hit:string>>")

    def spans(hits: Column) -> Column:
        # Texts between the matches and the matches themselves alternate.
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
        parts = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("size"), hit.alias("hit")))

        def placed(parts: Column) -> Column:
            before = running_sums(F.transform(parts, lambda p: p["gap"] + p["size"]))
            return F.zip_with(parts, before, span)

        return F.when(F.size(hits) > 0, bound(parts, placed)).otherwise(none)

    def span(part: Column, before: Column) -> Column:
        start = before + part["gap"]
        return F.struct(start.alias("start"), (start + part["size"]).alias("end"), part["hit"].alias("hit"))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)
