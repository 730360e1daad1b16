"""Rail delays and call volumes side by side, per day.

Both sides are reduced to one row per date before they meet, so the join is between two
calendar-bounded tables however large the delay and call inputs grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce import tables
from galeforce.operators import calls, storms
from galeforce.operators.grids import weather_split
from galeforce.operators.regression import adjusted_effect
from galeforce.plans.analysis import region_rows
from galeforce.plans.calls import current_publication_series, legacy_publication_series, daily_area_calls
from galeforce.plans.storms import BASELINE_DAYS, baseline_days

MIN_CORRELATION_DAYS = 3


def daily_rail_call_panel(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """One row per date with weather and other delay minutes, calls received and a storm flag."""
    rail = weather_split(
        region_rows(spark, data_dir, rows),
        [F.col("departure_date").alias("day")],
        flag_col="is_weather_related",
        minutes_col="minutes",
    )
    stitched = current_publication_series(spark, data_dir).unionByName(legacy_publication_series(spark, data_dir))
    daily = calls.daily_calls(stitched, keep_all_null=True)
    panel = rail.join(daily, "day", "full_outer")
    panel = storms.flag_storm_days(panel, tables.storm_windows(spark, data_dir), "day")
    return panel.select(
        "day",
        F.coalesce("weather_minutes", F.lit(0.0)).alias("weather_minutes"),
        F.coalesce("non_weather_minutes", F.lit(0.0)).alias("non_weather_minutes"),
        "calls",
        "storm_day",
    )


def storm_call_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per storm: mean daily calls during the storm against the four weeks before."""
    windows = tables.storm_windows(spark, data_dir)
    daily = daily_area_calls(spark, data_dir)
    storm_part = storms.window_days(windows).withColumn("part", F.lit("storm"))
    base_part = baseline_days(windows, BASELINE_DAYS).withColumn("part", F.lit("base"))
    days = storm_part.unionByName(base_part).join(daily, "day")
    per = days.groupBy("storm_name").agg(
        F.count(F.when(F.col("part") == "storm", 1)).cast("int").alias("storm_days"),
        F.avg(F.when(F.col("part") == "storm", F.col("calls"))).alias("storm_daily_calls"),
        F.avg(F.when(F.col("part") == "base", F.col("calls"))).alias("baseline_daily_calls"),
    )
    valid = windows.where(F.col("end_date") >= F.col("start_date")).select("storm_name")
    out = valid.join(per, "storm_name", "left")
    return out.select(
        "storm_name",
        F.coalesce("storm_days", F.lit(0)).alias("storm_days"),
        "storm_daily_calls",
        "baseline_daily_calls",
        F.when(F.col("baseline_daily_calls") != 0, F.col("storm_daily_calls") / F.col("baseline_daily_calls")).alias("ratio"),
    )


def delay_call_correlation(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of daily delay minutes with daily calls over days both are known."""
    rail = region_rows(spark, data_dir, rows).groupBy(F.col("departure_date").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("is_weather_related"), F.coalesce("minutes", F.lit(0.0)))), F.lit(0.0)).alias("w"),
        F.coalesce(F.sum(F.when(F.col("is_weather_related").isNotNull(), F.coalesce("minutes", F.lit(0.0)))), F.lit(0.0)).alias("t"),
    )
    both = rail.join(daily_area_calls(spark, data_dir), "day").withColumn("c", F.col("calls").cast("double"))
    stats = both.agg(
        F.count(F.lit(1)).alias("days"),
        F.corr("w", "c").alias("cw"),
        F.corr("t", "c").alias("ct"),
        F.var_pop("w").alias("vw"),
        F.var_pop("t").alias("vt"),
        F.var_pop("c").alias("vc"),
    )
    enough = F.col("days") >= MIN_CORRELATION_DAYS
    return stats.select(
        "days",
        F.when(enough & (F.col("vw") > 0) & (F.col("vc") > 0), F.col("cw")).alias("corr_weather"),
        F.when(enough & (F.col("vt") > 0) & (F.col("vc") > 0), F.col("ct")).alias("corr_total"),
    )


MAX_LAG_DAYS = 7


def call_delay_lag_correlation(spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG_DAYS, rows: DataFrame | None = None) -> DataFrame:
    """Correlation of daily calls with weather delay minutes ``lag`` days earlier, for each lag.

    Each rail day is copied once per lag (a fixed, small fan-out) and joined to the calls of the
    later day; both sides hold one row per date.
    """
    rail = region_rows(spark, data_dir, rows).groupBy(F.col("departure_date").alias("rail_day")).agg(
        F.coalesce(F.sum(F.when(F.col("is_weather_related"), F.coalesce("minutes", F.lit(0.0)))), F.lit(0.0)).alias("w")
    )
    shifted = rail.select(
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"), "rail_day", "w"
    ).withColumn("day", F.date_add("rail_day", F.col("lag")))
    both = shifted.join(daily_area_calls(spark, data_dir), "day").withColumn("c", F.col("calls").cast("double"))
    stats = both.groupBy("lag").agg(
        F.count(F.lit(1)).alias("days"), F.corr("w", "c").alias("r"), F.var_pop("w").alias("vw"), F.var_pop("c").alias("vc")
    )
    ok = (F.col("days") >= MIN_CORRELATION_DAYS) & (F.col("vw") > 0) & (F.col("vc") > 0)
    return stats.select(F.col("lag").cast("int").alias("lag"), "days", F.when(ok, F.col("r")).alias("corr_weather"))


def adjusted_storm_effect(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """How many delay minutes and calls a storm day adds, beside a level for its weekday and one for its month."""
    panel = daily_rail_call_panel(spark, data_dir, rows).where("day is not null")
    minutes = F.col("weather_minutes") + F.col("non_weather_minutes")
    values = F.array(
        F.struct(F.lit("delay_minutes").alias("measure"), minutes.alias("value")),
        F.struct(F.lit("calls").alias("measure"), F.col("calls").cast("double").alias("value")),
    )
    days = panel.select("day", "storm_day", F.explode(values).alias("v")).where("v.value is not null")
    days = days.select(
        "v.*", F.col("storm_day").alias("flag"), F.weekday("day").alias("outer"), (F.year("day") * 12 + F.month("day")).alias("inner")
    )
    found = adjusted_effect(days).withColumnRenamed("flagged_days", "storm_days")
    measures = spark.createDataFrame([("delay_minutes",), ("calls",)], "measure string")
    return measures.join(found, "measure", "left").na.fill(0, ["days", "storm_days"])
