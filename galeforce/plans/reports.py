"""Delay reports: daily totals, zero-filled grids, the monthly chart data and the storm-month view.

All reports start from the cleaned delay rows (station-doubled rows included, as the cleaned table
holds them) and reduce them in one partial-then-final aggregation; everything after that works on
calendar-bounded tables of at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce import tables
from galeforce.functions.dates import month_label
from galeforce.operators import grids
from galeforce.operators.storms import mark_storm_days
from galeforce.plans.rail import clean_rail_delays
from galeforce.session import job_output_folder
from galeforce.sources.csv import read_typed_csv, write_csv


def _clean(spark: SparkSession, data_dir: str, clean: DataFrame | None) -> DataFrame:
    """Cleaned rows passed in (for instance a reloaded cleaned table), else cleaned from ``data_dir``."""
    return clean if clean is not None else clean_rail_delays(spark, data_dir)


def daily_delay_totals(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Minutes per departure date and weather flag present in the cleaned rows."""
    return grids.daily_totals(_clean(spark, data_dir, clean))


def monthly_delay_grid(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Zero-filled month by flag grid; null-flag cells carry 0."""
    return grids.zero_filled_grid(_clean(spark, data_dir, clean), grain="month")


def monthly_delay_grid_keeping_unflagged(
    spark: SparkSession, data_dir: str, clean: DataFrame | None = None
) -> DataFrame:
    """The monthly grid with null-flag cells carrying their minutes, so the grid total is whole."""
    return grids.zero_filled_grid(_clean(spark, data_dir, clean), grain="month", keep_unflagged=True)


def daily_delay_grid(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Zero-filled day by flag grid over the observed departure days."""
    return grids.zero_filled_grid(_clean(spark, data_dir, clean), grain="day")


def monthly_weather_delay_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clean: DataFrame | None = None
) -> DataFrame:
    """The weather rows of the monthly grid, written as one header CSV that replaces earlier output."""
    weather = monthly_delay_grid(spark, data_dir, clean=clean).where(F.col("IS_WEATHER_RELATED"))
    path = output_dir or job_output_folder(spark, "monthly_weather_delay_export", data_dir)
    write_csv(weather, path, single_file=True)
    return read_typed_csv(spark, path, weather.schema)


def monthly_delay_report(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """One row per month with weather and non-weather minutes side by side (the monthly chart)."""
    d = F.col("ORIGIN_DEPARTURE_DATE")
    split = grids.weather_split(_clean(spark, data_dir, clean), [F.year(d).alias("year"), F.month(d).alias("month")])
    return split.select(
        month_label(F.col("year"), F.col("month")).alias("label"),
        "year",
        "month",
        "non_weather_minutes",
        "weather_minutes",
    ).orderBy("year", "month")


def storm_month_daily_report(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 1, clean: DataFrame | None = None
) -> DataFrame:
    """For one month: daily weather and non-weather minutes with the storms covering each day."""
    d = F.col("ORIGIN_DEPARTURE_DATE")
    clean = _clean(spark, data_dir, clean).where((F.year(d) == year) & (F.month(d) == month))
    split = grids.weather_split(clean, [d.alias("date")])
    marked = mark_storm_days(split, tables.storm_windows(spark, data_dir), "date")
    return marked.select(
        F.dayofmonth("date").alias("day"),
        "non_weather_minutes",
        "weather_minutes",
        (F.col("non_weather_minutes") + F.col("weather_minutes")).alias("total_minutes"),
        "storms",
    ).orderBy("day")


def peak_daily_delay_in_month(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The worst day of each month by weather plus non-weather minutes (null-flag rows left out)."""
    d = F.col("ORIGIN_DEPARTURE_DATE")
    split = grids.weather_split(_clean(spark, data_dir, clean), [d.alias("day")])
    per_day = split.select("day", (F.col("non_weather_minutes") + F.col("weather_minutes")).alias("total"))
    return per_day.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.min_by(F.col("day"), F.struct(-F.col("total"), F.col("day"))).alias("peak_day"),
        F.max("total").alias("peak_total"),
    )
