"""Call-series jobs: the stitched series, its audits and its profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeforce import tables
from galeforce.functions.dates import call_date_form, parse_call_date
from galeforce.functions.text import is_all_digits
from galeforce.operators import calls
from galeforce.session import job_output_folder
from galeforce.sources.csv import reuse_or_rebuild, write_csv

ANOMALY_WINDOW_DAYS = 28
ANOMALY_MIN_BASELINE_DAYS = 14
ANOMALY_SIGMAS = 3.0


def legacy_call_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area's daily calls from the legacy publication, ordered by date."""
    rows = calls.legacy_area_rows(tables.call_counts_legacy(spark, data_dir))
    return calls.series(rows).orderBy("DATE")


def current_publication_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(DATE, VALUE) of the area's parsed calls-received rows in the current publication."""
    return calls.series(calls.current_area_rows(tables.call_counts(spark, data_dir)))


def legacy_publication_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(DATE, VALUE) of the area's parsed rows in the legacy publication."""
    return calls.series(calls.legacy_area_rows(tables.call_counts_legacy(spark, data_dir)))


def combined_call_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area's current-publication rows under all its names stacked with the legacy series."""
    return current_publication_series(spark, data_dir).unionByName(legacy_publication_series(spark, data_dir)).orderBy("DATE")


def call_series_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept call rows of either publication whose date or value does not parse."""
    cur = calls.quarantined(calls.current_area_rows(tables.call_counts(spark, data_dir))).select(
        F.lit("current").alias("source"), "date", "contract_name", F.col("value").alias("value"), "problem"
    )
    leg = calls.quarantined(calls.legacy_area_rows(tables.call_counts_legacy(spark, data_dir))).select(
        F.lit("legacy").alias("source"), "date", "contract_name", F.col(calls.LEGACY_MEASURE).alias("value"), "problem"
    )
    return cur.unionByName(leg)


def write_call_series(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the stitched series and its quarantine as header CSV, replacing earlier output."""
    write_csv(combined_call_series(spark, data_dir), os.path.join(output_dir, "series"))
    write_csv(call_series_quarantine(spark, data_dir), os.path.join(output_dir, "quarantine"))


def reuse_or_rebuild_call_series(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The stitched series from a finished earlier run, else rebuilt, written and reloaded."""
    path = output_dir or job_output_folder(spark, "call_series", data_dir)
    return reuse_or_rebuild(spark, path, calls.SERIES_SCHEMA_DDL, lambda: combined_call_series(spark, data_dir))


def preview_call_series(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the stitched series by date, then value with nulls first."""
    return combined_call_series(spark, data_dir).orderBy(F.asc("DATE"), F.asc_nulls_first("VALUE")).limit(n)


def call_date_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw call date text of both publications with its form and meaning."""
    texts = tables.call_counts(spark, data_dir).select("date").unionAll(tables.call_counts_legacy(spark, data_dir).select("date"))
    counted = texts.groupBy(F.col("date").alias("raw_date")).agg(F.count(F.lit(1)).alias("rows"))
    form = call_date_form(F.col("raw_date"))
    return counted.select(
        "raw_date", form.alias("form"), F.when(form != "invalid", parse_call_date(F.col("raw_date"))).alias("parsed_date"), "rows"
    )


def call_extract_quality_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract: rows, bad dates, null values, bad values and repeated rows.

    Rows are first grouped by all six columns (one row per distinct record with its copies), so
    repeats are counted without a second pass and a hot contract is spread over its records.
    """
    cc = tables.call_counts(spark, data_dir)
    cols = ["date", "item_number", "contract_name", "day", "value", "region_code"]
    distinct = cc.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    copies = F.col("copies")
    bad_date = parse_call_date(F.col("date")).isNull()
    return distinct.groupBy("contract_name").agg(
        F.sum(copies).alias("rows"),
        F.coalesce(F.sum(F.when(bad_date, copies)), F.lit(0)).alias("bad_dates"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), copies)), F.lit(0)).alias("null_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & ~is_all_digits(F.col("value")), copies)), F.lit(0)).alias("bad_values"),
        (F.sum(copies) - F.count(F.lit(1))).alias("repeated_rows"),
    )


def _calls_received(spark: SparkSession, data_dir: str) -> DataFrame:
    cc = tables.call_counts(spark, data_dir).where(F.col("item_number") == calls.CALLS_RECEIVED_ITEM)
    return cc.withColumn("parsed_date", parse_call_date(F.col("date"))).where(F.col("parsed_date").isNotNull())


def calls_by_contract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly calls received per contract of the current publication."""
    rows = _calls_received(spark, data_dir)
    v = F.when(is_all_digits("value"), F.col("value").try_cast("long"))
    rows = rows.where(F.col("value").isNull() | v.isNotNull()).withColumn("v", v)
    return rows.groupBy("contract_name", F.trunc("parsed_date", "month").alias("month_start")).agg(
        F.coalesce(F.sum("v"), F.lit(0)).alias("calls"), F.count_distinct("parsed_date").cast("int").alias("days")
    )


def contract_activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reporting date per contract name."""
    return _calls_received(spark, data_dir).groupBy("contract_name").agg(
        F.min("parsed_date").alias("first_date"),
        F.max("parsed_date").alias("last_date"),
        F.count_distinct("parsed_date").cast("int").alias("days"),
        F.count(F.lit(1)).alias("rows"),
    )


def call_series_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two publications compared on the dates both cover."""
    legacy = calls.daily_calls(legacy_publication_series(spark, data_dir), keep_all_null=True).withColumnRenamed("calls", "legacy_calls")
    current = calls.daily_calls(current_publication_series(spark, data_dir), keep_all_null=True).withColumnRenamed("calls", "current_calls")
    both = legacy.join(current, "day")
    return both.select(
        F.col("day").alias("DATE"),
        "legacy_calls",
        "current_calls",
        (F.col("current_calls") - F.col("legacy_calls")).alias("difference"),
    )


def weekly_call_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-starting) calls received from the stitched series."""
    s = combined_call_series(spark, data_dir)
    week = F.date_trunc("week", F.col("DATE")).cast("date")
    return s.groupBy(week.alias("week_start")).agg(
        F.coalesce(F.sum(F.col("VALUE").cast("long")), F.lit(0)).alias("calls"),
        F.count_distinct("DATE").cast("int").alias("days"),
    )


def daily_area_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calls of the stitched series; dates whose values are all null are left out."""
    s = current_publication_series(spark, data_dir).unionByName(legacy_publication_series(spark, data_dir))
    return calls.daily_calls(s)


def call_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily calls per ISO weekday."""
    daily = daily_area_calls(spark, data_dir)
    iso = ((F.dayofweek("day") + 5) % 7 + 1).alias("weekday")
    return daily.groupBy(iso).agg(
        F.first(F.date_format("day", "EEE")).alias("weekday_name"),
        F.avg("calls").alias("mean_calls"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


def call_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose calls exceed the mean of the previous 28 days by three standard deviations.

    The series holds one row per date, so the ordered range window runs over a calendar-bounded
    table.
    """
    daily = daily_area_calls(spark, data_dir).withColumn("_d", F.datediff("day", F.lit("1970-01-01").cast("date")))
    w = Window.orderBy("_d").rangeBetween(-ANOMALY_WINDOW_DAYS, -1)
    stats = daily.select(
        "day",
        "calls",
        F.count("calls").over(w).alias("n"),
        F.avg("calls").over(w).alias("baseline_mean"),
        F.stddev_samp("calls").over(w).alias("baseline_sd"),
    )
    hits = stats.where(
        (F.col("n") >= ANOMALY_MIN_BASELINE_DAYS)
        & (F.col("calls") > F.col("baseline_mean") + ANOMALY_SIGMAS * F.col("baseline_sd"))
    )
    return hits.select(F.col("day").alias("DATE"), "calls", "baseline_mean", "baseline_sd")
