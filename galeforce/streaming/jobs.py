"""Incremental jobs over extract and publication files as they land.

All jobs read a landing folder with Structured Streaming's file source and keep their
progress in a checkpoint folder, so a restart resumes from the last committed micro-batch:

* ``clean_delays_stream`` cleans each micro-batch as the batch job does and appends the cleaned
  rows and the quarantined rows. Each micro-batch writes into folders named by its batch id with
  overwrite, so a batch replayed after a failure replaces its own partial output: no row is lost or
  written twice.
* ``daily_totals_stream`` keeps running sums per departure date and weather flag in the state
  store. No watermark is set, because late rows for old days must still count; the state holds one
  row per (day, flag), so it is bounded by the calendar, not by the data. Every micro-batch writes
  the complete totals into a folder named by its batch id, and readers take the newest committed
  one.
* ``call_files_stream`` takes in call files whose column layouts differ, also ones that first appear while
  it runs: the stream carries the names of new files, and each micro-batch binds the columns of its files by
  their own headers.
* ``call_series_stream`` filters, parses and quarantines arriving call rows and appends the kept
  ones, with the same per-batch idempotent output as the cleaning stream.

Lookups are static tables joined to every micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from galeforce.operators import calls, cleaning, grids
from galeforce.sources.csv import literal_path, finished_outputs, read_by_header

FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"


def _landing(spark: SparkSession, landing_dir: str, schema: StructType, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing_dir)


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def clean_delays_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    stations: DataFrame,
    reasons: DataFrame,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Start cleaning delay extracts as they land; returns the running query.

    Of each micro-batch, only the records that the cleaned rows or the quarantine take are kept for the two writes.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = cleaning.concerned(batch).persist()
        cleaning.clean_delays(batch, stations, reasons).write.mode("overwrite").parquet(_batch_folder(output_dir, batch_id))
        cleaning.quarantine(batch).write.mode("overwrite").parquet(_batch_folder(quarantine_dir, batch_id))
        batch.unpersist()

    writer = (
        _landing(spark, landing_dir, schema, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"clean_delays_{abs(hash(output_dir))}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_appended(spark: SparkSession, output_dir: str, columns: list[str]) -> DataFrame:
    """All rows appended by a per-batch stream, without the batch column."""
    return spark.read.parquet(output_dir).select(*columns)


def daily_totals_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    stations: DataFrame,
    reasons: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping daily weather and non-weather totals up to date as extracts land."""
    cleaned = cleaning.clean_delays(_landing(spark, landing_dir, schema, max_files_per_trigger), stations, reasons)
    totals = grids.daily_totals(cleaned)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(output_dir, batch_id))

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"daily_totals_{abs(hash(output_dir))}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The complete totals written by the newest micro-batch whose write was committed."""
    finished = finished_outputs(spark, f"{output_dir}/batch=*")
    if not finished:
        raise FileNotFoundError(f"no finished batch in {output_dir}")
    return spark.read.parquet(max(finished, key=lambda path: int(path.rpartition("=")[2])))


def call_files_stream(
    spark: SparkSession,
    landing_dir: str,
    columns: list[str],
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Start taking in ``*.csv`` files as they land, as text ``columns`` bound by each file's own header.

    A file that lacks a column stops the stream with an error naming it, before any row of its micro-batch is appended;
    once the file is mended, a restart goes on from there.
    """

    def write_batch(files: DataFrame, batch_id: int) -> None:
        paths = [literal_path(row["path"]) for row in files.collect()]  # at most max_files_per_trigger
        if paths:
            read_by_header(spark, paths, columns).write.mode("overwrite").parquet(_batch_folder(output_dir, batch_id))

    files = spark.readStream.format("binaryFile").schema(FILE_COLUMNS).option("pathGlobFilter", "*.csv")
    writer = (
        files.option("maxFilesPerTrigger", max_files_per_trigger).load(landing_dir).select("path")
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def call_series_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Start extending the call series with arriving current-publication rows."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = calls.current_area_rows(batch).persist()
        calls.series(rows).write.mode("overwrite").parquet(_batch_folder(output_dir, batch_id))
        calls.quarantined(rows).write.mode("overwrite").parquet(_batch_folder(quarantine_dir, batch_id))
        rows.unpersist()

    writer = (
        _landing(spark, landing_dir, schema, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"call_series_{abs(hash(output_dir))}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
