"""The whole assessment, from raw files to report tables.

Inputs are folders as they arrive from the publishers: delay extract CSVs, spreadsheet workbooks
holding the station and reason lookups, current call-publication CSVs (headers drift) and legacy
call CSVs. The cleaned delay table and the stitched call series are reused when an earlier run
finished them and rebuilt otherwise; the reports are recomputed from them every run. The daily
totals feed several reports, so they are computed once and stored for the run.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeforce.operators import calls, cleaning, grids
from galeforce.operators.storms import mark_storm_days
from galeforce.functions.dates import month_label
from galeforce.plans.lookups import load_lookup_workbook_sheets, reasons_from_workbooks, stations_from_workbooks
from galeforce.session import shared_work_dir
from galeforce.sources.csv import read_by_header, read_text_folder, reuse_or_rebuild, write_csv

CALL_COLUMNS = ["DATE", "ITEM_NUMBER", "CONTRACT_NAME", "DAY", "VALUE"]
LEGACY_COLUMNS = ["date", "contract_name", calls.LEGACY_MEASURE]


@dataclass
class AssessmentInputs:
    delay_dir: str
    workbook_dir: str
    calls_dir: str
    legacy_calls_dir: str
    storm_windows: DataFrame
    months: list[tuple[int, int]] = field(default_factory=lambda: [(2026, 1), (2024, 11)])


def cleaned_delays(spark: SparkSession, inputs: AssessmentInputs, output_dir: str, refresh: bool = False) -> DataFrame:
    """The cleaned delay table, reused from ``output_dir/clean`` when finished, else rebuilt.

    The quarantine is written beside it whenever the table is rebuilt. Both come from one reading of the extract files:
    the records that either of them takes are kept on the executors' disks until both are written. The lookup sheets are
    kept too: once they are loaded Spark knows their size, and joins small ones without shuffling the records.
    """
    held: list[DataFrame] = []

    def build() -> DataFrame:
        raw = cleaning.concerned(read_text_folder(spark, inputs.delay_dir)).persist(StorageLevel.DISK_ONLY)
        sheets = load_lookup_workbook_sheets(spark, inputs.workbook_dir).persist()
        held.extend([raw, sheets])
        sheets.count()
        write_csv(cleaning.quarantine(raw), os.path.join(output_dir, "quarantine"))
        return cleaning.clean_delays(raw, stations_from_workbooks(sheets), reasons_from_workbooks(sheets))

    table = reuse_or_rebuild(spark, os.path.join(output_dir, "clean"), cleaning.CLEAN_SCHEMA_DDL, build, refresh)
    for kept in held:
        kept.unpersist()
    return table


def call_series(spark: SparkSession, inputs: AssessmentInputs, output_dir: str, refresh: bool = False) -> DataFrame:
    """The stitched call series, reused from ``output_dir/calls`` when finished, else rebuilt."""

    def build() -> DataFrame:
        current = calls.current_area_rows(read_by_header(spark, inputs.calls_dir, CALL_COLUMNS))
        legacy = calls.legacy_area_rows(read_by_header(spark, inputs.legacy_calls_dir, LEGACY_COLUMNS))
        quarantine = calls.quarantined(current).select("date", "contract_name", "value", "problem").unionByName(
            calls.quarantined(legacy).select("date", "contract_name", F.col(calls.LEGACY_MEASURE).alias("value"), "problem")
        )
        write_csv(quarantine, os.path.join(output_dir, "call_quarantine"))
        return calls.series(current).unionByName(calls.series(legacy)).orderBy("DATE")

    return reuse_or_rebuild(spark, os.path.join(output_dir, "calls"), calls.SERIES_SCHEMA_DDL, build, refresh)


def legacy_series(spark: SparkSession, legacy_calls_dir: str, output_dir: str) -> DataFrame:
    """The area's series from legacy files alone, ordered by date; rows that don't parse are written to ``output_dir``."""
    rows = calls.legacy_area_rows(read_by_header(spark, legacy_calls_dir, LEGACY_COLUMNS))
    write_csv(calls.quarantined(rows), os.path.join(output_dir, "legacy_quarantine"))
    return calls.series(rows).orderBy("DATE")


def report_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """The lines of every report of :func:`run_assessment` in one table, numbered in each report's own order.

    Reports have at most one line per month or day, so each is ordered in one task.
    """
    nothing = F.lit(None)

    def lines(report: str, table: DataFrame, order: list, **columns) -> DataFrame:
        position = F.row_number().over(Window.orderBy(*order))
        kinds = {"day": "date", "non_weather_minutes": "double", "weather_minutes": "double", "storms": "array<string>", "calls": "int"}
        values = (columns.get(name, nothing).cast(kind).alias(name) for name, kind in kinds.items())
        return table.select(F.lit(report).alias("report"), position.alias("position"), *values)

    minutes = {name: F.col(name) for name in ("non_weather_minutes", "weather_minutes")}
    found = [lines("monthly", tables["monthly_report"], ["year", "month"], day=F.make_date("year", "month", F.lit(1)), **minutes)]
    for name, table in tables.items():
        if name.startswith("storm_month_"):
            year, month = map(int, name.split("_")[2:])
            day = F.make_date(F.lit(year), F.lit(month), "day")
            found.append(lines(f"daily {year}-{month}", table, ["day"], day=day, storms=F.col("storms"), **minutes))
    first = [F.asc("DATE"), F.asc_nulls_first("VALUE")]
    found.append(lines("calls", tables["call_preview"], first, day=F.col("DATE"), calls=F.col("VALUE")))
    return reduce(DataFrame.unionByName, found)


def run_assessment(spark: SparkSession, inputs: AssessmentInputs, output_dir: str, refresh: bool = False) -> dict[str, DataFrame]:
    """Build every table of the assessment; report tables are also written under ``output_dir``."""
    clean = cleaned_delays(spark, inputs, output_dir, refresh)
    shared_work_dir(spark)
    daily = grids.daily_totals(clean).checkpoint()
    monthly = grids.zero_filled_grid(daily, "month", minutes_col="TOTAL_DELAY_MINUTES")
    weather_export = monthly.where(F.col("IS_WEATHER_RELATED"))
    write_csv(weather_export, os.path.join(output_dir, "monthly_weather_delays"), single_file=True)
    d = F.col("ORIGIN_DEPARTURE_DATE")
    split = grids.weather_split(daily, [F.year(d).alias("year"), F.month(d).alias("month")], minutes_col="TOTAL_DELAY_MINUTES")
    monthly_report = split.select(
        month_label(F.col("year"), F.col("month")).alias("label"), "year", "month", "non_weather_minutes", "weather_minutes"
    ).orderBy("year", "month")
    out = {"clean": clean, "monthly_grid": monthly, "monthly_weather_export": weather_export, "monthly_report": monthly_report}
    for year, month in inputs.months:
        in_month = daily.where((F.year(d) == year) & (F.month(d) == month))
        per_day = grids.weather_split(in_month, [d.alias("date")], minutes_col="TOTAL_DELAY_MINUTES")
        marked = mark_storm_days(per_day, inputs.storm_windows, "date").select(
            F.dayofmonth("date").alias("day"),
            "non_weather_minutes",
            "weather_minutes",
            (F.col("non_weather_minutes") + F.col("weather_minutes")).alias("total_minutes"),
            "storms",
        ).orderBy("day")
        out[f"storm_month_{year}_{month:02d}"] = marked
    series = call_series(spark, inputs, output_dir, refresh)
    out["call_series"] = series
    out["call_preview"] = series.orderBy(F.asc("DATE"), F.asc_nulls_first("VALUE")).limit(5)
    return out
