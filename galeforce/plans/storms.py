"""Storm jobs: covered days, merged periods, storm impact and unusually bad weather days.

Per-day figures are aggregated from the region's kept rows first, so every storm comparison joins
small per-day tables (at most one row per calendar day) rather than the delay rows themselves.
Calendar-filled series span the earliest to the latest departure date; they are bounded by the
calendar, which is what allows their ordered windows to run in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeforce import tables
from galeforce.operators import storms
from galeforce.operators.series import first_day_at_or_below
from galeforce.plans.analysis import region_rows
from galeforce.session import shared_work_dir

WEATHER_DAY_FACTOR = 3.0
BASELINE_DAYS = 28


def _m() -> Column:
    return F.coalesce(F.col("minutes"), F.lit(0.0))


def per_day(rows: DataFrame) -> DataFrame:
    """Per departure date: rows, all minutes, weather minutes and cancelled rows."""
    return rows.groupBy(F.col("departure_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(_m()), F.lit(0.0)).alias("total_minutes"),
        F.coalesce(F.sum(F.when(F.col("is_weather_related"), _m())), F.lit(0.0)).alias("weather_minutes"),
        F.count(F.when(F.col("is_cancelled"), 1)).alias("cancelled_rows"),
    )


def calendar_filled(daily: DataFrame, value_cols: list[str]) -> DataFrame:
    """Every calendar day from the first to the last day of ``daily``, missing values as 0.

    Each present day expands to itself and the missing days up to the next present day (found with
    ``lead``), so the gaps are filled in one pass over the per-day table, which is read once.
    """
    following = F.lead("day").over(Window.orderBy("day"))
    spans = daily.select("day", *value_cols, F.coalesce(F.date_sub(following, 1), F.col("day")).alias("__until"))
    expanded = spans.select(
        "day", *value_cols, F.explode(F.sequence(F.col("day"), F.col("__until"))).alias("__d")
    )
    own = F.col("__d") == F.col("day")
    return expanded.select(
        F.col("__d").alias("day"),
        *[F.when(own, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.lit(0.0)).cast("double").alias(c) for c in value_cols],
    )


def daily_weather_series(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Weather minutes for every calendar day from the earliest to the latest departure date."""
    return calendar_filled(per_day(region_rows(spark, data_dir, rows)), ["weather_minutes"])


def rolling_7day_weather_minutes(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Daily weather minutes with a trailing seven-day total; days before the series count 0."""
    series = daily_weather_series(spark, data_dir, rows)
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return series.withColumn("rolling_7day", F.sum("weather_minutes").over(w))


def storm_day_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day covered by a storm window, with all storms covering it."""
    return storms.storm_day_marks(tables.storm_windows(spark, data_dir))


def merged_storm_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm windows that overlap or touch, merged into continuous disruption periods."""
    return storms.merged_storm_periods(tables.storm_windows(spark, data_dir))


def storm_impact_summary(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Per storm window: its days, and the rows, minutes and cancellations on those days."""
    windows = tables.storm_windows(spark, data_dir)
    daily = per_day(region_rows(spark, data_dir, rows))
    covered = storms.window_days(windows).join(daily, "day")
    per_storm = covered.groupBy("storm_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("total_minutes").alias("total_minutes"),
        F.sum("weather_minutes").alias("weather_minutes"),
        F.sum("cancelled_rows").alias("cancelled_rows"),
    )
    out = windows.join(per_storm, "storm_name", "left")
    days = F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0)).cast("int")
    return out.select(
        "storm_name",
        "start_date",
        "end_date",
        days.alias("days"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("total_minutes", F.lit(0.0)).alias("total_minutes"),
        F.coalesce("weather_minutes", F.lit(0.0)).alias("weather_minutes"),
        F.coalesce("cancelled_rows", F.lit(0)).cast("long").alias("cancelled_rows"),
    )


def baseline_days(windows: DataFrame, days: int) -> DataFrame:
    """(storm_name, day) for the ``days`` calendar days just before each window starts."""
    valid = windows.where(F.col("end_date") >= F.col("start_date"))
    return valid.select(
        "storm_name",
        F.explode(F.sequence(F.date_sub("start_date", days), F.date_sub("start_date", 1))).alias("day"),
    )


def storm_vs_baseline_delays(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Each storm's mean daily minutes against the four weeks before it (days without rows are 0)."""
    windows = tables.storm_windows(spark, data_dir)
    daily = per_day(region_rows(spark, data_dir, rows)).select("day", "total_minutes")
    storm_part = storms.window_days(windows).withColumn("part", F.lit("storm"))
    base_part = baseline_days(windows, BASELINE_DAYS).withColumn("part", F.lit("base"))
    days = storm_part.unionByName(base_part).join(daily, "day", "left")
    v = F.coalesce(F.col("total_minutes"), F.lit(0.0))
    per_storm = days.groupBy("storm_name").agg(
        F.avg(F.when(F.col("part") == "storm", v)).alias("storm_daily_mean"),
        F.avg(F.when(F.col("part") == "base", v)).alias("baseline_daily_mean"),
    )
    return per_storm.withColumn(
        "ratio", F.when(F.col("baseline_daily_mean") != 0, F.col("storm_daily_mean") / F.col("baseline_daily_mean"))
    )


def storm_cancellation_rate(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Cancellation rate on storm days against all other days."""
    daily = per_day(region_rows(spark, data_dir, rows))
    flagged = storms.flag_storm_days(daily, tables.storm_windows(spark, data_dir), "day")
    per = flagged.groupBy("storm_day").agg(
        F.sum("rows").alias("rows"),
        F.sum("cancelled_rows").alias("cancelled_rows"),
        F.count(F.lit(1)).alias("days"),
    )
    return per.select("storm_day", "rows", "cancelled_rows", (F.col("cancelled_rows") / F.col("rows")).alias("rate"), "days")


def weather_days(
    spark: SparkSession, data_dir: str, factor: float = WEATHER_DAY_FACTOR, rows: DataFrame | None = None
) -> DataFrame:
    """Days whose weather minutes exceed ``factor`` times the mean over every calendar day."""
    series = daily_weather_series(spark, data_dir, rows)
    mean = F.avg("weather_minutes").over(Window.partitionBy())
    with_mean = series.withColumn("mean", mean)
    return with_mean.where(F.col("weather_minutes") > factor * F.col("mean"))


def weather_episodes(
    spark: SparkSession, data_dir: str, factor: float = WEATHER_DAY_FACTOR, rows: DataFrame | None = None
) -> DataFrame:
    """Runs of consecutive unusually bad weather days, with the storms they overlap.

    Consecutive days share ``day - row_number`` (the gaps-and-islands rule), which numbers runs.
    """
    days = weather_days(spark, data_dir, factor, rows)
    island = F.date_sub(F.col("day"), F.row_number().over(Window.orderBy("day")))
    days = days.withColumn("island", island)
    # One row per storm day with all its storms, so the join keeps one row per weather day.
    marks = storms.storm_day_marks(tables.storm_windows(spark, data_dir)).withColumnRenamed("storms", "day_storms")
    named = days.join(marks, "day", "left")
    return named.groupBy("island").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("weather_minutes").alias("weather_minutes"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("day_storms", F.array().cast("array<string>")))))).alias("storms"),
    ).drop("island")


def unlisted_storm_day_candidates(
    spark: SparkSession, data_dir: str, factor: float = WEATHER_DAY_FACTOR, rows: DataFrame | None = None
) -> DataFrame:
    """Unusually bad weather days that no storm window covers."""
    days = weather_days(spark, data_dir, factor, rows)
    flagged = storms.flag_storm_days(days, tables.storm_windows(spark, data_dir), "day")
    return flagged.where(~F.col("storm_day")).select(
        "day", "weather_minutes", (F.col("weather_minutes") / F.col("mean")).alias("ratio_to_mean")
    )


def storm_recovery_days(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """For each storm, the first day after it ends whose delay minutes are back at its baseline.

    A day's minutes sum its rows' minutes, all flags, a calendar day without rows counting 0, as in
    ``storm_vs_baseline_delays``; the baseline is the mean over the 28 days before the storm. The
    recovery day is the first day after ``end_date``, up to the last departure date, whose minutes
    are at or below the baseline; it is null when the data ends first.
    """
    windows = tables.storm_windows(spark, data_dir)
    shared_work_dir(spark)
    daily = per_day(region_rows(spark, data_dir, rows)).select("day", "total_minutes").checkpoint()
    base = baseline_days(windows, BASELINE_DAYS).join(daily, "day", "left")
    baselines = base.groupBy("storm_name").agg(
        F.avg(F.coalesce(F.col("total_minutes"), F.lit(0.0))).alias("baseline_daily_mean")
    )
    valid = windows.where(F.col("end_date") >= F.col("start_date")).join(baselines, "storm_name")
    series = calendar_filled(daily, ["total_minutes"]).withColumnRenamed("total_minutes", "value")
    probes = valid.select(F.col("storm_name").alias("probe"), F.col("end_date").alias("after_day"), F.col("baseline_daily_mean").alias("threshold"))
    found = first_day_at_or_below(series, probes).withColumnRenamed("probe", "storm_name")
    out = valid.join(found, "storm_name")
    return out.select(
        "storm_name",
        "end_date",
        "baseline_daily_mean",
        F.col("found_day").alias("recovery_day"),
        F.datediff("found_day", "end_date").alias("days_to_recover"),
    )


def storm_station_impact(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Per storm and start station code (exact text), the rows and minutes on the storm's days.

    Rows are matched to storms through the expanded storm days (a small broadcast table), so a
    row belongs to every window covering its departure date.
    """
    kept = region_rows(spark, data_dir, rows).where(F.col("start_stanox").isNotNull())
    days = storms.window_days(tables.storm_windows(spark, data_dir))
    covered = kept.join(days, kept["departure_date"] == days["day"])
    return covered.groupBy("storm_name", "start_stanox").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(_m()), F.lit(0.0)).alias("minutes"),
        F.coalesce(F.sum(F.when(F.col("is_weather_related"), _m())), F.lit(0.0)).alias("weather_minutes"),
    )
