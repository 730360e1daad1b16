"""Period by weather-flag rollups of delay minutes.

Delay rows are summed per period (month or day of departure) and weather flag, then zero-filled
to a grid of every observed period times every observed flag, null flag included. Following the
established report convention, cells of the null flag carry 0 unless ``keep_unflagged`` is set.

The heavy step is the first aggregation, which Spark runs as a partial (map-side) and a final hash
aggregation, so skew in any one day or flag is absorbed before the shuffle. Everything after it
works on the aggregated periods, whose number is bounded by the calendar: departure dates come
from a two-digit-year format, so there are at most 36,525 days and 1,200 months. That bound is
what makes the single-partition window used to find the observed flags safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeforce.functions.dates import day_label, month_label

FLAG = "IS_WEATHER_RELATED"
MINUTES = "PFPI_MINUTES"
DATE = "ORIGIN_DEPARTURE_DATE"


def _minutes(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def daily_totals(clean: DataFrame, date_col: str = DATE, flag_col: str = FLAG, minutes_col: str = MINUTES) -> DataFrame:
    """Minutes per departure date and weather flag present; null minutes count 0."""
    return clean.groupBy(date_col, flag_col).agg(
        F.coalesce(F.sum(_minutes(minutes_col)), F.lit(0.0)).alias("TOTAL_DELAY_MINUTES")
    )


def _flag_split(rows: DataFrame, keys: list[Column], flag_col: str, minutes_col: str) -> DataFrame:
    """Per period: minutes and presence for each flag value (null, false, true)."""
    flag = F.col(flag_col)
    m = _minutes(minutes_col)
    return rows.groupBy(*keys).agg(
        F.sum(F.when(flag.isNull(), m).otherwise(0.0)).alias("v_null"),
        F.sum(F.when(~flag, m).otherwise(0.0)).alias("v_false"),
        F.sum(F.when(flag, m).otherwise(0.0)).alias("v_true"),
        F.max(flag.isNull()).alias("p_null"),
        F.max(F.coalesce(~flag, F.lit(False))).alias("p_false"),
        F.max(F.coalesce(flag, F.lit(False))).alias("p_true"),
    )


def zero_filled_grid(
    rows: DataFrame,
    grain: str = "month",
    keep_unflagged: bool = False,
    date_col: str = DATE,
    flag_col: str = FLAG,
    minutes_col: str = MINUTES,
) -> DataFrame:
    """Zero-filled grid of minutes per observed period and observed flag.

    ``grain`` is ``month`` (columns DATE, YEAR, MONTH, IS_WEATHER_RELATED, TOTAL_DELAY_MINUTES) or
    ``day`` (with DAY after MONTH). DATE is the unpadded label. Rows are ordered by period, then
    flag null, false, true.
    """
    d = F.col(date_col)
    keys = [F.year(d).alias("YEAR"), F.month(d).alias("MONTH")]
    if grain == "day":
        keys.append(F.dayofmonth(d).alias("DAY"))
    elif grain != "month":
        raise ValueError(f"grain must be 'month' or 'day', not {grain!r}")
    key_names = [k for k in ("YEAR", "MONTH", "DAY") if grain == "day" or k != "DAY"]

    per_period = _flag_split(rows.where(d.isNotNull()), keys, flag_col, minutes_col)
    # The observed flags are global; the period table is calendar-bounded (see module docstring).
    everywhere = Window.partitionBy()
    per_period = per_period.withColumns({p: F.max(p).over(everywhere) for p in ("p_null", "p_false", "p_true")})

    null_value = F.col("v_null") if keep_unflagged else F.lit(0.0)
    cells = F.array(
        F.struct(F.lit(0).alias("o"), F.lit(None).cast("boolean").alias("flag"), null_value.alias("v"), F.col("p_null").alias("p")),
        F.struct(F.lit(1).alias("o"), F.lit(False).alias("flag"), F.col("v_false").alias("v"), F.col("p_false").alias("p")),
        F.struct(F.lit(2).alias("o"), F.lit(True).alias("flag"), F.col("v_true").alias("v"), F.col("p_true").alias("p")),
    )
    exploded = per_period.select(*key_names, F.explode(F.filter(cells, lambda c: c["p"])).alias("cell"))
    label = (
        day_label(F.col("YEAR"), F.col("MONTH"), F.col("DAY"))
        if grain == "day"
        else month_label(F.col("YEAR"), F.col("MONTH"))
    )
    return exploded.select(
        label.alias("DATE"),
        *[F.col(k).cast("int").alias(k) for k in key_names],
        F.col("cell.flag").alias(FLAG),
        F.col("cell.v").cast("double").alias("TOTAL_DELAY_MINUTES"),
        F.col("cell.o").alias("_o"),
    ).orderBy(*key_names, "_o").drop("_o")


def weather_split(
    rows: DataFrame,
    keys: list[Column],
    flag_col: str = FLAG,
    minutes_col: str = MINUTES,
) -> DataFrame:
    """Per key: ``non_weather_minutes`` (flag false) and ``weather_minutes`` (flag true), 0 when none.

    Rows with a null flag count in neither column.
    """
    flag = F.col(flag_col)
    m = _minutes(minutes_col)
    return rows.groupBy(*keys).agg(
        F.sum(F.when(~flag, m).otherwise(0.0)).alias("non_weather_minutes"),
        F.sum(F.when(flag, m).otherwise(0.0)).alias("weather_minutes"),
    )
