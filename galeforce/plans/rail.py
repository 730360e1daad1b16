"""Rail delay jobs: cleaning, decoding, the region filter, quarantine and extract audits.

Each job takes ``(spark, data_dir)``, reads the input tables of that folder and returns a
DataFrame. None collects fact rows to the driver; lookups are broadcast behind a size check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeforce import tables
from galeforce.functions.calendar import financial_period_ordinal, label_ordinal
from galeforce.functions.dates import parse_rail_date, parse_rail_datetime
from galeforce.functions.text import decimal_or_null, is_blank
from galeforce.operators import cleaning
from galeforce.operators.repeats import repeated_rows
from galeforce.operators.lookups import bounded_broadcast, decode_reasons, decode_stations, duplicated_keys, station_lookup
from galeforce.session import job_output_folder
from galeforce.sources.csv import read_typed_csv, reuse_or_rebuild, write_csv


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.delay_records(spark, data_dir)


def clean_rail_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, decoded delay rows of the region, flagged for cancellation and weather."""
    return cleaning.clean_delays(
        raw(spark, data_dir), tables.station_codes(spark, data_dir), tables.incident_reasons(spark, data_dir)
    )


def quarantined_delay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records cleaning sets aside, with the check each one failed."""
    return cleaning.quarantine(raw(spark, data_dir))


def write_clean_delays(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Clean every extract and write the cleaned table and its quarantine as header CSV.

    ``output_dir/clean`` and ``output_dir/quarantine`` are replaced; each is committed with
    ``_SUCCESS`` only once all its rows are written.
    """
    write_csv(clean_rail_delays(spark, data_dir), os.path.join(output_dir, "clean"))
    write_csv(quarantined_delay_rows(spark, data_dir), os.path.join(output_dir, "quarantine"))


def reuse_or_rebuild_clean_delays(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The cleaned table from a finished earlier run, else cleaned again, written, and reloaded.

    Output left unfinished by a stopped run is rebuilt, never returned or extended. When reused,
    the raw extracts are not read.
    """
    path = output_dir or job_output_folder(spark, "clean_delays", data_dir)
    return reuse_or_rebuild(spark, path, cleaning.CLEAN_SCHEMA_DDL, lambda: clean_rail_delays(spark, data_dir))


RAW_SCHEMA_DDL = ", ".join(f"{c} string" for c in cleaning.RAW_COLUMNS[:-1]) + ", loaded_at timestamp"


def write_and_reload_clean_delays(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write delay records as header CSV, replacing the folder, and read them back typed."""
    path = output_dir or job_output_folder(spark, "delay_records_csv", data_dir)
    write_csv(raw(spark, data_dir).select(*cleaning.RAW_COLUMNS), path)
    return read_typed_csv(spark, path, RAW_SCHEMA_DDL)


def region_delay_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records that started or ended in the region's station code range."""
    return cleaning.region_filter(raw(spark, data_dir))


def decode_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delay record with station names in its four location roles (no validation)."""
    rows = raw(spark, data_dir).select(
        "incident_number",
        "trust_train_id_affected",
        "planned_origin_location_code",
        "planned_dest_location_code",
        "start_stanox",
        "end_stanox",
    )
    decoded = decode_stations(rows, tables.station_codes(spark, data_dir))
    return decoded.select(
        "incident_number",
        "trust_train_id_affected",
        "planned_origin_location_code",
        "planned_origin_location_name",
        "planned_dest_location_code",
        "planned_dest_location_name",
        "start_stanox",
        "delay_start_station",
        "end_stanox",
        "delay_end_station",
    )


def decode_incident_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delay record with the looked-up reason description and weather flag."""
    rows = raw(spark, data_dir).select("incident_number", "trust_train_id_affected", "incident_reason", "incident_description")
    return decode_reasons(rows, tables.incident_reasons(spark, data_dir)).select(
        "incident_number",
        "trust_train_id_affected",
        "incident_reason",
        "incident_description",
        "incident_reason_description",
        "is_weather_related",
    )


def departure_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw departure date text with the date it means, and how often it occurs."""
    d = raw(spark, data_dir).where(F.col("origin_departure_date").isNotNull())
    counted = d.groupBy(F.col("origin_departure_date").alias("raw_date")).agg(F.count(F.lit(1)).alias("rows"))
    parsed = parse_rail_date(F.col("raw_date"))
    return counted.select("raw_date", parsed.alias("parsed_date"), parsed.isNotNull().alias("valid"), "rows")


def lookup_key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys listed more than once, which would multiply decoded delay rows."""
    return duplicated_keys(tables.station_codes(spark, data_dir), tables.incident_reasons(spark, data_dir))


def unknown_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used by the region's kept rows that the station lookup cannot name, per role."""
    kept = cleaning.kept_region_rows(raw(spark, data_dir), tables.incident_reasons(spark, data_dir))
    roles = [
        ("planned_origin", "planned_origin_location_code"),
        ("planned_dest", "planned_dest_location_code"),
        ("start", "start_stanox"),
        ("end", "end_stanox"),
    ]
    per_role = F.explode(
        F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("code")) for role, c in roles])
    ).alias("r")
    uses = kept.select(per_role, cleaning.minutes_or_zero().alias("m")).select("r.role", "r.code", "m")
    uses = uses.where(F.col("code").isNotNull())
    # Aggregate before the anti-join: the distinct (code, role) pairs are far fewer than rows.
    counted = uses.groupBy("code", "role").agg(F.count(F.lit(1)).alias("rows"), F.sum("m").alias("minutes"))
    known = station_lookup(tables.station_codes(spark, data_dir)).select(F.col("stanox_no").alias("code")).distinct()
    return counted.join(known, "code", "left_anti").select("code", "role", "rows", "minutes")


def unmatched_reason_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of cleaned rows with no weather flag, per reason code, that zero-filled grids drop."""
    clean = clean_rail_delays(spark, data_dir).where(F.col("IS_WEATHER_RELATED").isNull())
    per_reason = clean.groupBy(F.col("INCIDENT_REASON").alias("incident_reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce(F.col("PFPI_MINUTES"), F.lit(0.0))).alias("minutes")
    )
    listed = tables.incident_reasons(spark, data_dir).select(F.col("incident_reason").alias("__listed")).distinct()
    joined = per_reason.join(listed, per_reason["incident_reason"] == listed["__listed"], "left")
    return joined.select(
        "incident_reason", "rows", "minutes", F.col("__listed").isNotNull().alias("in_lookup")
    )


def latest_extract_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each financial period's latest issue only.

    The latest issue per period is a tiny aggregate, one row per four-weekly period label (13 a
    year), broadcast back to the records, so resolving re-issues shuffles none of the records.
    """
    records = raw(spark, data_dir)
    latest = records.groupBy("financial_year_period").agg(F.max("loaded_at").alias("__latest"))
    latest = bounded_broadcast(latest.withColumnRenamed("financial_year_period", "__period"))
    joined = records.join(
        latest,
        (records["financial_year_period"] == latest["__period"]) & (records["loaded_at"] == latest["__latest"]),
        "left_semi",
    )
    return joined.select(*cleaning.RAW_COLUMNS)


def repeated_delay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records occurring at least twice, identical in all 18 columns, with their copies."""
    return repeated_rows(raw(spark, data_dir), cleaning.RAW_COLUMNS)


def extract_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed extract: rows, region rows, malformed rows, minutes and whether it is the latest issue."""
    checked = cleaning.with_checks(raw(spark, data_dir))
    per_extract = checked.groupBy("financial_year_period", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_in_region"), 1)).alias("region_rows"),
        F.count(F.when(F.col("_problem").isNotNull(), 1)).alias("malformed_rows"),
        F.coalesce(F.sum(decimal_or_null(F.col("pfpi_minutes"))), F.lit(0.0)).alias("minutes"),
    )
    latest = Window.partitionBy("financial_year_period")
    return per_extract.withColumn("latest_issue", F.col("loaded_at") == F.max("loaded_at").over(latest))


def late_delay_rows_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each extract carries for departures in earlier financial periods, and how late."""
    records = raw(spark, data_dir)
    dep = parse_rail_date(F.col("origin_departure_date"))
    lag = label_ordinal(F.col("financial_year_period")) - financial_period_ordinal(dep)
    late = records.select("financial_year_period", lag.alias("lag"), decimal_or_null(F.col("pfpi_minutes")).alias("m"))
    late = late.where(F.col("lag") > 0)
    return late.groupBy("financial_year_period").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.coalesce(F.sum("m"), F.lit(0.0)).alias("late_minutes"),
        F.max("lag").cast("int").alias("max_periods_late"),
    )


# Published formats of the raw extract columns, checked untrimmed.
FIVE_DIGITS = r"^[0-9]{5}\z"
FORMAT_CHECKS = {
    "origin_departure_date": "rail_date",
    "planned_origin_location_code": FIVE_DIGITS,
    "planned_dest_location_code": FIVE_DIGITS,
    "start_stanox": FIVE_DIGITS,
    "end_stanox": FIVE_DIGITS,
    "event_type": r"^[A-Z]\z",
    "incident_reason": r"^[A-Z]{2}\z",
    "incident_start_datetime": "rail_datetime",
    "event_datetime": "rail_datetime",
    "pfpi_minutes": r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z",
    "section_code": r"^[0-9]{5}(:[0-9]{5})?\z",
}


def _format_ok(column: str, rule: str):
    c = F.col(column)
    if rule == "rail_date":
        return parse_rail_date(c).isNotNull()
    if rule == "rail_datetime":
        return parse_rail_datetime(c).isNotNull()
    return c.rlike(rule)


def delay_field_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract period and column: values breaking the published format, and the smallest one.

    Every record is checked once; only records with at least one violation (few) are unpivoted
    into (column, value) cells and grouped, so the string minimum, which Spark aggregates by
    sorting, only ever sees violating values.
    """
    records = raw(spark, data_dir)
    bad = {
        c: ~is_blank(F.col(c)) & ~F.coalesce(_format_ok(c, rule), F.lit(False)) for c, rule in FORMAT_CHECKS.items()
    }
    any_bad = F.lit(False)
    for flag in bad.values():
        any_bad = any_bad | flag
    cells = F.array(
        *[F.when(flag, F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))) for c, flag in bad.items()]
    )
    violations = records.where(any_bad).select(
        "financial_year_period", F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("v")
    )
    return violations.groupBy("financial_year_period", F.col("v.column").alias("column")).agg(
        F.count(F.lit(1)).alias("violations"), F.min("v.value").alias("example")
    )


def reissue_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each re-issued extract changed: its latest issue against the issue before it.

    A record is matched on every column but its minutes and load time, with repeats counted:
    ``rows_dropped`` and ``rows_added`` count copies that the latest issue lost or gained,
    ``rows_restated`` counts records present equally often in both whose plain-decimal minutes
    differ, and ``minutes_change`` is the latest issue's minutes minus the previous one's.

    The two issues of each period are tagged from a small table of extracts (one row per landed
    extract, broadcast), so only rows of re-issued periods reach the record-level grouping.
    """
    records = raw(spark, data_dir)
    extracts = records.select("financial_year_period", "loaded_at").distinct()
    period = Window.partitionBy("financial_year_period")
    issues = extracts.withColumn("_issue", F.row_number().over(period.orderBy(F.desc("loaded_at")))).where(F.col("_issue") <= 2)
    pairs = (
        issues.withColumns(
            {
                "_issues": F.count(F.lit(1)).over(period),
                "previous_loaded_at": F.min("loaded_at").over(period),
                "latest_loaded_at": F.max("loaded_at").over(period),
            }
        )
        .where(F.col("_issues") == 2)
        .drop("_issues")
    )
    tagged = records.join(bounded_broadcast(pairs), ["financial_year_period", "loaded_at"])
    key = [c for c in cleaning.RAW_COLUMNS if c not in ("pfpi_minutes", "loaded_at")]
    stamps = ["previous_loaded_at", "latest_loaded_at"]
    m = decimal_or_null(F.col("pfpi_minutes"))
    latest, previous = F.col("_issue") == 1, F.col("_issue") == 2
    per_record = tagged.groupBy(*key, *stamps).agg(
        F.count(F.when(latest, 1)).alias("n_latest"),
        F.count(F.when(previous, 1)).alias("n_previous"),
        F.coalesce(F.sum(F.when(latest, m)), F.lit(0.0)).alias("m_latest"),
        F.coalesce(F.sum(F.when(previous, m)), F.lit(0.0)).alias("m_previous"),
    )
    same_count = F.col("n_latest") == F.col("n_previous")
    return per_record.groupBy("financial_year_period", *stamps).agg(
        F.sum("n_previous").alias("rows_previous"),
        F.sum("n_latest").alias("rows_latest"),
        F.sum(F.greatest(F.col("n_previous") - F.col("n_latest"), F.lit(0))).alias("rows_dropped"),
        F.sum(F.greatest(F.col("n_latest") - F.col("n_previous"), F.lit(0))).alias("rows_added"),
        F.count(F.when(same_count & (F.col("m_latest") != F.col("m_previous")), 1)).alias("rows_restated"),
        (F.sum("m_latest") - F.sum("m_previous")).alias("minutes_change"),
    )
