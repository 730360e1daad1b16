"""Loading the input tables of a data folder.

A data folder holds one Parquet table per input: ``delay_records``, ``station_codes``,
``incident_reasons``, ``storm_windows``, ``call_counts`` and ``call_counts_legacy``.
Column pruning and filters reach the Parquet scan because every job reads through
``spark.read.parquet`` and stays declarative afterwards.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DELAY_RECORDS = "delay_records"
STATION_CODES = "station_codes"
INCIDENT_REASONS = "incident_reasons"
STORM_WINDOWS = "storm_windows"
CALL_COUNTS = "call_counts"
CALL_COUNTS_LEGACY = "call_counts_legacy"


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, read lazily."""
    return spark.read.parquet(table_path(data_dir, name))


def delay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delay records, every field as extract text, plus the extract's ``loaded_at``."""
    return load(spark, data_dir, DELAY_RECORDS)


def station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station lookup: ``stanox_no`` and ``full_name``."""
    return load(spark, data_dir, STATION_CODES)


def incident_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason lookup: code, description and weather flag."""
    return load(spark, data_dir, INCIDENT_REASONS)


def storm_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named storm windows with inclusive start and end dates."""
    return load(spark, data_dir, STORM_WINDOWS)


def call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current call publication, one row per contract, item and day, as text."""
    return load(spark, data_dir, CALL_COUNTS)


def call_counts_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy call publication, one row per contract and day with measures as columns."""
    return load(spark, data_dir, CALL_COUNTS_LEGACY)
