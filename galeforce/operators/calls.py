"""Urgent-care call series from the current (long) and legacy (wide) publications.

The area appears in the current publication under several contract names over time, so the
stitched series keeps rows of all of them, and adds the legacy publication's calls-received
measure for the area. Nothing is de-duplicated or summed: a date can appear several times, across
names or sources, exactly as published.

A kept row whose date or value does not parse is quarantined; rows that are filtered out are never
checked, so junk in other contracts cannot stop the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeforce.functions.dates import parse_call_date, parse_day_month_year
from galeforce.functions.text import unsigned_int_or_null

# Measure code of all calls received in the current publication.
CALLS_RECEIVED_ITEM = "A01"
# Contract names the area has been published under, matched exactly.
AREA_CONTRACTS = ["Pendale (HUC)", "Pendale", "Pendale 111AF1"]
# The area's contract name in the legacy publication, and its calls-received measure column.
LEGACY_CONTRACT = "Pendale 111AF1"
LEGACY_MEASURE = "measure_5_3"

SERIES_SCHEMA_DDL = "DATE date, VALUE int"


def _parsed(date: Column, value: Column, date_parser) -> tuple[Column, Column, Column]:
    parsed_date = date_parser(date)
    parsed_value = unsigned_int_or_null(value)
    problem = (
        F.when(parsed_date.isNull(), F.lit("date"))
        .when(value.isNotNull() & parsed_value.isNull(), F.lit("value"))
    )
    return parsed_date, parsed_value, problem


def current_area_rows(
    calls: DataFrame, item: str = CALLS_RECEIVED_ITEM, contracts: list[str] = AREA_CONTRACTS
) -> DataFrame:
    """Current-publication rows of the area's calls received, with parsed ``_date``, ``_value`` and ``problem``."""
    calls = calls.toDF(*[c.lower() for c in calls.columns])
    kept = calls.where((F.col("item_number") == item) & F.col("contract_name").isin(contracts))
    d, v, p = _parsed(F.col("date"), F.col("value"), parse_call_date)
    return kept.withColumns({"_date": d, "_value": v, "problem": p})


def legacy_area_rows(legacy: DataFrame, contract: str = LEGACY_CONTRACT, measure: str = LEGACY_MEASURE) -> DataFrame:
    """Legacy rows of the area with parsed ``_date``, ``_value`` and ``problem``."""
    legacy = legacy.toDF(*[c.lower() for c in legacy.columns])
    measure = measure.lower()
    kept = legacy.where(F.col("contract_name") == contract)
    d, v, p = _parsed(F.col("date"), F.col(measure), parse_day_month_year)
    # A missing date is no malformed one: such rows stay, without a date.
    p = F.when(F.col("date").isNotNull() | (p == "value"), p).when(F.col(measure).isNotNull() & v.isNull(), F.lit("value"))
    return kept.withColumns({"_date": d, "_value": v, "problem": p})


def series(rows: DataFrame) -> DataFrame:
    """(DATE, VALUE) of rows that parsed."""
    return rows.where(F.col("problem").isNull()).select(F.col("_date").alias("DATE"), F.col("_value").alias("VALUE"))


def quarantined(rows: DataFrame) -> DataFrame:
    """Kept rows that did not parse, raw columns unchanged, with the failed ``problem``."""
    return rows.where(F.col("problem").isNotNull()).drop("_date", "_value")


def daily_calls(series_rows: DataFrame, keep_all_null: bool = False) -> DataFrame:
    """Per date: the sum of non-null values as ``calls`` (long).

    Dates whose values are all null get null calls, and are dropped unless ``keep_all_null``.
    """
    per = series_rows.groupBy(F.col("DATE").alias("day")).agg(F.sum(F.col("VALUE").cast("long")).alias("calls"))
    return per if keep_all_null else per.where(F.col("calls").isNotNull())
