"""Named storm windows: covered days, merged periods and marking dated rows.

A storm window is a named range of days with both ends inclusive. Windows are a short, typed-in
list, so matching dated rows against them is done by expanding each window to its days (a bounded
set) and equi-joining on the day, rather than a nested-loop range join that grows with rows times
windows. A window whose end precedes its start covers no day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def window_days(windows: DataFrame) -> DataFrame:
    """One row per (storm_name, day) covered by a window."""
    valid = windows.where(F.col("end_date") >= F.col("start_date"))
    return valid.select(
        F.col("storm_name"),
        F.explode(F.sequence(F.col("start_date"), F.col("end_date"))).alias("day"),
    )


def storm_day_marks(windows: DataFrame) -> DataFrame:
    """One row per covered day with the distinct storm names covering it, sorted by code point."""
    return window_days(windows).groupBy("day").agg(F.array_sort(F.collect_set("storm_name")).alias("storms"))


def mark_storm_days(rows: DataFrame, windows: DataFrame, day_col: str, storms_col: str = "storms") -> DataFrame:
    """``rows`` with the sorted storm names covering ``day_col`` (null when none)."""
    marks = storm_day_marks(windows).withColumnRenamed("day", "__storm_day")
    return rows.join(marks, rows[day_col] == marks["__storm_day"], "left").drop("__storm_day").withColumnRenamed(
        "storms", storms_col
    )


def flag_storm_days(rows: DataFrame, windows: DataFrame, day_col: str, flag_col: str = "storm_day") -> DataFrame:
    """``rows`` with a boolean: does any window cover ``day_col``?"""
    days = window_days(windows).select(F.col("day").alias("__storm_day")).distinct()
    joined = rows.join(days, rows[day_col] == days["__storm_day"], "left")
    return joined.withColumn(flag_col, F.col("__storm_day").isNotNull()).drop("__storm_day")


def merged_storm_periods(windows: DataFrame) -> DataFrame:
    """Merge windows that overlap or touch into continuous periods.

    Classic interval merging: order windows by start, start a new period whenever a window begins
    after the latest end seen so far plus one day, and number periods with a running sum.
    """
    valid = windows.where(F.col("end_date") >= F.col("start_date"))
    order = Window.orderBy("start_date", "end_date", "storm_name")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    marked = valid.withColumn("__reach", F.max("end_date").over(before)).withColumn(
        "__new", F.when(F.col("__reach").isNull() | (F.col("start_date") > F.date_add(F.col("__reach"), 1)), 1).otherwise(0)
    )
    numbered = marked.withColumn("__period", F.sum("__new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy("__period")
        .agg(
            F.min("start_date").alias("first_day"),
            F.max("end_date").alias("last_day"),
            F.array_sort(F.collect_set("storm_name")).alias("storms"),
        )
        .select(
            "first_day",
            "last_day",
            (F.datediff("last_day", "first_day") + 1).cast("int").alias("days"),
            "storms",
        )
        .orderBy("first_day")
    )
