"""Keeping a cleaned delay table current as extracts land and are re-issued.

The table is Parquet partitioned by ``FINANCIAL_YEAR_PERIOD``. Applying a set of landed extracts:

1. Per period, the newest landed issue (greatest ``loaded_at``) is found, and compared with the
   issue already applied to that period, read from a small log table (one row per period).
2. Only periods whose landed issue is newer are rebuilt: their rows are cleaned as the batch job
   cleans them and written to a partition of their own issue, beside those of earlier issues.
   Quarantined rows go to a quarantine table partitioned the same way.
3. Last, the new issues are appended to the log. Readers take each period's newest logged issue, so
   they see the old issue whole until then and the new one whole from then on.

Applying the same extract twice, or an older issue after a newer one, changes nothing. A run that
stops anywhere can simply be repeated: periods whose log entry was not written are rebuilt again
from their own rows, so nothing is lost or counted twice. Many extracts are applied in one job, so
catching up on a backlog costs one pass, not one job per extract.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.operators import cleaning
from galeforce.sources.csv import path_exists

PERIOD = "FINANCIAL_YEAR_PERIOD"
LOADED = "LOADED_AT"
ISSUE = "ISSUE"  # LOADED_AT in microseconds, the name of an issue's partition
QUARANTINE_DDL = ", ".join(
    [*(f"{c} string" for c in cleaning.RAW_COLUMNS if c not in (PERIOD.lower(), "loaded_at")), f"loaded_at timestamp, problem string, {PERIOD} string, {ISSUE} long"]
)


def _log_path(table_dir: str) -> str:
    return os.path.join(table_dir, "_applied")


def _data_path(table_dir: str) -> str:
    return os.path.join(table_dir, "rows")


def _quarantine_path(table_dir: str) -> str:
    return os.path.join(table_dir, "quarantine")


def applied_issues(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """(FINANCIAL_YEAR_PERIOD, LOADED_AT) of the issue applied to each period so far."""
    path = _log_path(table_dir)
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        return None
    return spark.read.parquet(path).groupBy(PERIOD).agg(F.max(LOADED).alias(LOADED))


def apply_extracts(spark: SparkSession, table_dir: str, landed: DataFrame, stations: DataFrame, reasons: DataFrame) -> int:
    """Apply landed raw extract rows to the table; returns how many periods were rebuilt."""
    raw = cleaning.lower_columns(landed)
    newest = raw.groupBy(F.col("financial_year_period").alias(PERIOD)).agg(F.max("loaded_at").alias(LOADED))
    applied = applied_issues(spark, table_dir)
    if applied is not None:
        prior = applied.withColumnRenamed(LOADED, "_prior")
        newest = newest.join(prior, PERIOD, "left").where(F.col("_prior").isNull() | (F.col(LOADED) > F.col("_prior")))
        newest = newest.drop("_prior")
    # One row per period, so this is small however many rows the extracts carry.
    newest = newest.cache()
    periods = newest.count()
    if periods == 0:
        newest.unpersist()
        return 0
    chosen = raw.join(
        newest,
        (raw["financial_year_period"] == newest[PERIOD]) & (raw["loaded_at"] == newest[LOADED]),
        "left_semi",
    )
    clean = cleaning.clean_delays(chosen, stations, reasons, keep_extract=True)
    _write_issues(clean.withColumn(ISSUE, F.unix_micros(LOADED)), _data_path(table_dir))
    quarantined = cleaning.quarantine(chosen).withColumn(PERIOD, F.col("financial_year_period"))
    _write_issues(quarantined.withColumn(ISSUE, F.unix_micros("loaded_at")), _quarantine_path(table_dir))
    newest.select(PERIOD, LOADED).write.mode("append").parquet(_log_path(table_dir))
    newest.unpersist()
    return periods


def _write_issues(rows: DataFrame, path: str) -> None:
    """Replace what a stopped run left of the same issues; other issues stay."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PERIOD, ISSUE).parquet(path)


def _current(spark: SparkSession, table_dir: str, rows: DataFrame) -> DataFrame:
    """Those of ``rows`` that belong to their period's newest logged issue."""
    log = spark.read.parquet(_log_path(table_dir)).groupBy(PERIOD).agg(F.unix_micros(F.max(LOADED)).alias(ISSUE))
    return rows.join(log, [PERIOD, ISSUE], "left_semi")


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current cleaned table, each row with the period and issue it came from."""
    return _current(spark, table_dir, spark.read.parquet(_data_path(table_dir))).select(PERIOD, LOADED, *cleaning.CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The malformed rows of the issues that the table holds now, with the failed check."""
    # Without a malformed row in any issue the folder has no files to take the columns from.
    rows = spark.read.schema(QUARANTINE_DDL).parquet(_quarantine_path(table_dir))
    return _current(spark, table_dir, rows).drop(ISSUE).withColumnRenamed(PERIOD, PERIOD.lower())
