"""Searching a calendar-complete daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_day_at_or_below(series: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe, the first day after ``after_day`` with ``value <= threshold``, else null.

    ``series`` has one row per calendar day with columns ``day`` and ``value`` and no gaps;
    ``probes`` has ``probe``, ``after_day`` and ``threshold``. Returns ``probe`` and
    ``found_day``; a probe whose ``after_day`` precedes the series searches from its first day.
    Each probe is joined with the days after it, so this is for short lists of probes, such as storms.
    """
    span = series.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = (F.lit(span[end]).cast("date") for end in ("first", "last"))
    later = F.sequence(F.greatest(F.date_add("after_day", 1), first), last)
    days = probes.where(F.col("after_day") < last).select("probe", "threshold", F.explode(later).alias("day"))
    below = days.join(series, "day").where(F.col("value") <= F.col("threshold"))
    return probes.select("probe").join(below.groupBy("probe").agg(F.min("day").alias("found_day")), "probe", "left")
