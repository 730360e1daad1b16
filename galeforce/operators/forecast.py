"""Robust short-horizon forecasts of daily series.

Daily delay minutes and call counts are noisy and spiky (a storm day can be many times a normal
day), so the forecasts use medians of the recent past, which minimise absolute error and ignore
single extreme days:

* ``recent_median`` -- one level for every future day: the median of the last ``weeks`` weeks.
  Suits series without a weekly rhythm, such as weather-related delay minutes.
* ``weekday_median`` -- per ISO weekday, the median of that weekday's values over the last
  ``weeks`` weeks (the overall recent median where a weekday has no values). Suits series with a
  weekly rhythm, such as calls received.

Both take a (day, value) series, one row per day, whose size is bounded by the calendar, and run
as ordinary Spark aggregations over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 28
LATEST_WEIGHT = 1_000_000  # weights are whole numbers from this down to 1


def _iso_weekday(d: Column) -> Column:
    return (F.dayofweek(d) + 5) % 7 + 1


def _weighted(series: DataFrame) -> DataFrame:
    """The series with its last day and each day's weight."""
    with_last = series.withColumn("last_day", F.max("day").over(Window.partitionBy()))
    age = F.datediff("last_day", "day")
    weight = F.round(LATEST_WEIGHT * F.pow(F.lit(0.5), age / HALF_LIFE_DAYS)).cast("long")
    return with_last.withColumn("weight", F.greatest(weight, F.lit(1).cast("long")))


def _future(horizon: int) -> Column:
    """The ``horizon`` days after ``last_day``, one row each."""
    return F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))).alias("day")


def recent_median(series: DataFrame, value_col: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """(day, forecast) for ``horizon`` days after the series ends, at the recent median level."""
    level = _weighted(series).agg(F.max("last_day").alias("last_day"), F.percentile(value_col, 0.5, F.col("weight")).alias("forecast"))
    future = level.select(_future(horizon), "forecast")
    return future.select("day", F.greatest(F.col("forecast").cast("double"), F.lit(0.0)).alias("forecast")).orderBy("day")


def weekday_median(series: DataFrame, value_col: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """(day, forecast) for ``horizon`` days after the series ends, by weekday medians.

    The series is read once: the overall median comes from a window over it, each weekday
    row proposes the future days, and every future day takes its own weekday's median, or the
    overall one when that weekday has no values.
    """
    weighted = _weighted(series).withColumn("level", F.percentile(value_col, 0.5, F.col("weight")).over(Window.partitionBy()))
    per_weekday = weighted.groupBy(_iso_weekday(F.col("day")).alias("wd")).agg(
        F.percentile(value_col, 0.5, F.col("weight")).alias("wd_level"), F.first("level").alias("level"), F.max("last_day").alias("last_day")
    )
    proposals = per_weekday.select("wd", "wd_level", "level", _future(horizon))
    own = _iso_weekday(F.col("day")) == F.col("wd")
    per_day = proposals.groupBy("day").agg(
        F.max(F.when(own, F.col("wd_level"))).alias("wd_level"), F.first("level").alias("level")
    )
    value = F.coalesce(F.col("wd_level"), F.col("level"), F.lit(0.0)).cast("double")
    return per_day.select("day", F.greatest(value, F.lit(0.0)).alias("forecast")).orderBy("day")
