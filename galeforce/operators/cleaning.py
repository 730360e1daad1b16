"""Cleaning raw delay records: the region filter, the quarantine checks and the typed output.

Rules, applied to the raw text of each delay record:

* A record is in the region when its start or end station code, read as an integer after
  trimming spaces, lies in ``lo``-``hi`` inclusive (84208-85739 by default). A code that is
  null, blank or not all digits counts as outside.
* A record is malformed when a non-blank start or end code is not all digits after trimming
  (checked on every record), or, for records in the region, when the departure date is not a
  valid ``dd-MON-yy`` date, or when non-blank minutes are not a plain decimal number.
* Every record is exactly one of: malformed (quarantined), cleaned, or outside the region.

Cleaning runs without a shuffle of the fact table: the filter and checks are narrow, and the
lookups are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeforce.functions.dates import parse_rail_date
from galeforce.functions.text import blank_to_null, decimal_or_null, is_blank
from galeforce.functions.text import trimmed_code_number
from galeforce.operators.lookups import decode_reasons, decode_stations

# The region's station code range, both ends inclusive.
REGION_LO = 84208
REGION_HI = 85739

# Event types that mean the service was cancelled.
CANCELLATION_EVENT_TYPES = ["C", "D", "O", "P", "S", "F"]

# Two-digit departure years at or above this value are 19xx.
CENTURY_PIVOT = 70

# Columns of a raw delay record, in extract order.
RAW_COLUMNS = [
    "financial_year_period",
    "origin_departure_date",
    "trust_train_id_affected",
    "train_service_code",
    "planned_origin_location_code",
    "planned_dest_location_code",
    "start_stanox",
    "end_stanox",
    "event_type",
    "incident_number",
    "incident_start_datetime",
    "event_datetime",
    "section_code",
    "responsible_manager",
    "incident_reason",
    "incident_description",
    "pfpi_minutes",
    "loaded_at",
]

# Columns of a cleaned delay row, in output order.
CLEAN_COLUMNS = [
    "TRAIN_SERVICE_CODE",
    "ORIGIN_DEPARTURE_DATE",
    "PLANNED_ORIGIN_LOCATION_NAME",
    "PLANNED_DEST_LOCATION_NAME",
    "DELAY_START_STATION",
    "DELAY_END_STATION",
    "PFPI_MINUTES",
    "IS_CANCELLED",
    "INCIDENT_REASON",
    "INCIDENT_DESCRIPTION",
    "IS_WEATHER_RELATED",
    "EVENT_TYPE",
]

CLEAN_SCHEMA_DDL = (
    "TRAIN_SERVICE_CODE string, ORIGIN_DEPARTURE_DATE date, PLANNED_ORIGIN_LOCATION_NAME string, "
    "PLANNED_DEST_LOCATION_NAME string, DELAY_START_STATION string, DELAY_END_STATION string, "
    "PFPI_MINUTES double, IS_CANCELLED boolean, INCIDENT_REASON string, INCIDENT_DESCRIPTION string, "
    "IS_WEATHER_RELATED boolean, EVENT_TYPE string"
)


def lower_columns(df: DataFrame) -> DataFrame:
    """Column names in lower case, so extracts whose headers differ in case bind alike."""
    return df.toDF(*[c.lower() for c in df.columns])


# A station code field that is blank, or digits with optional surrounding spaces.
CODE_OR_BLANK = r"^(\s*| *[0-9]+ *)\z"
# A minutes field that is blank or a plain decimal number.
MINUTES_OR_BLANK = r"^(\s*|[0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def within(x: Column, lo: int, hi: int) -> Column:
    """``lo <= x <= hi`` as a distance from the midpoint, so ``x`` is evaluated once; never null."""
    return F.coalesce(F.abs(x - F.lit((lo + hi) / 2.0)) <= F.lit((hi - lo) / 2.0), F.lit(False))


def code_ok(c: Column) -> Column:
    """True unless a non-blank code is something other than digits after trimming spaces."""
    return c.isNull() | c.rlike(CODE_OR_BLANK)


def in_region(start: Column, end: Column, lo: int = REGION_LO, hi: int = REGION_HI) -> Column:
    """True when either code, as a trimmed all-digit integer, lies in ``lo``-``hi``; never null."""
    return within(trimmed_code_number(start), lo, hi) | within(trimmed_code_number(end), lo, hi)


def _region_of_valid_codes(start: Column, end: Column, lo: int, hi: int) -> Column:
    """:func:`in_region` for rows whose codes passed :func:`code_ok`, without a second regex."""
    return within(F.trim(start).try_cast("long"), lo, hi) | within(F.trim(end).try_cast("long"), lo, hi)


def cancelled_flag(event_type: Column) -> Column:
    """True for the cancellation event types (exact text), null for blank, else false."""
    et = blank_to_null(event_type)
    return F.when(et.isNotNull(), et.isin(CANCELLATION_EVENT_TYPES))


def with_checks(raw: DataFrame, lo: int = REGION_LO, hi: int = REGION_HI, pivot: int = CENTURY_PIVOT) -> DataFrame:
    """Raw records (lower-case names) plus ``_in_region``, ``_date``, ``_minutes`` and ``_problem``.

    ``_problem`` is ``code``, ``date``, ``minutes`` or null, checked in that order; date and
    minutes are only checked on records in the region.
    """
    raw = lower_columns(raw)
    start, end, minutes = F.col("start_stanox"), F.col("end_stanox"), F.col("pfpi_minutes")
    codes_ok = code_ok(start) & code_ok(end)
    region = codes_ok & _region_of_valid_codes(start, end, lo, hi)
    date = parse_rail_date(F.col("origin_departure_date"), pivot)
    minutes_ok = minutes.isNull() | minutes.rlike(MINUTES_OR_BLANK)
    problem = (
        F.when(~codes_ok, F.lit("code"))
        .when(region & date.isNull(), F.lit("date"))
        .when(region & ~minutes_ok, F.lit("minutes"))
    )
    return raw.withColumns(
        {
            "_in_region": in_region(start, end, lo, hi),
            "_date": date,
            "_minutes": F.when(~is_blank(minutes), decimal_or_null(minutes)),
            "_problem": problem,
        }
    )


def kept_filter(raw: DataFrame, lo: int = REGION_LO, hi: int = REGION_HI, pivot: int = CENTURY_PIVOT) -> DataFrame:
    """Records in the region that pass every check, with ``_date`` and ``_minutes`` added.

    Written as one conjunction in which each raw field is tested by a single regular expression,
    so the filter stays cheap inside whole-stage code generation.
    """
    raw = lower_columns(raw)
    start, end, minutes = F.col("start_stanox"), F.col("end_stanox"), F.col("pfpi_minutes")
    date = parse_rail_date(F.col("origin_departure_date"), pivot)
    keep = (
        code_ok(start)
        & code_ok(end)
        & _region_of_valid_codes(start, end, lo, hi)
        & (minutes.isNull() | minutes.rlike(MINUTES_OR_BLANK))
        & date.isNotNull()
    )
    # Minutes of kept rows are blank or plain decimals, so a plain cast reads them exactly.
    return raw.where(keep).withColumns({"_date": date, "_minutes": minutes.try_cast("double")})


def region_filter(raw: DataFrame, lo: int = REGION_LO, hi: int = REGION_HI) -> DataFrame:
    """Raw records whose start or end code lies in the region, columns unchanged."""
    cols = raw.columns
    lowered = {c.lower(): c for c in cols}
    return raw.where(in_region(F.col(f"`{lowered['start_stanox']}`"), F.col(f"`{lowered['end_stanox']}`"), lo, hi))


def concerned(raw: DataFrame, lo: int = REGION_LO, hi: int = REGION_HI) -> DataFrame:
    """The raw records that cleaning keeps or sets aside; those left out are sound and outside the region."""
    raw = lower_columns(raw)
    start, end = F.col("start_stanox"), F.col("end_stanox")
    return raw.where(~code_ok(start) | ~code_ok(end) | _region_of_valid_codes(start, end, lo, hi))


def quarantine(raw: DataFrame, lo: int = REGION_LO, hi: int = REGION_HI, pivot: int = CENTURY_PIVOT) -> DataFrame:
    """Malformed raw records, columns unchanged, plus ``problem`` naming the failed check."""
    checked = with_checks(raw, lo, hi, pivot)
    return checked.where(F.col("_problem").isNotNull()).select(
        *[F.col(c) for c in lower_columns(raw).columns], F.col("_problem").alias("problem")
    )


def kept_region_rows(
    raw: DataFrame,
    reasons: DataFrame,
    lo: int = REGION_LO,
    hi: int = REGION_HI,
    pivot: int = CENTURY_PIVOT,
) -> DataFrame:
    """The records cleaning keeps, each once, with typed fields for analysis.

    Adds ``departure_date`` (date), ``minutes`` (double, null when blank), ``is_weather_related``
    and ``is_cancelled`` to the raw lower-case columns. Station decoding is left out, so a code
    listed twice in the station lookup does not double a record here.
    """
    checked = kept_filter(raw, lo, hi, pivot)
    typed = checked.select(
        *[F.col(c) for c in RAW_COLUMNS if c in checked.columns],
        F.col("_date").alias("departure_date"),
        F.col("_minutes").alias("minutes"),
        cancelled_flag(F.col("event_type")).alias("is_cancelled"),
    )
    return decode_reasons(typed, reasons, keep_description=False)


def clean_delays(
    raw: DataFrame,
    stations: DataFrame,
    reasons: DataFrame,
    lo: int = REGION_LO,
    hi: int = REGION_HI,
    pivot: int = CENTURY_PIVOT,
    keep_extract: bool = False,
) -> DataFrame:
    """Typed, decoded delay rows of the region, flagged for cancellation and weather.

    Station names attach in four roles on the exact code text; the weather flag comes from the
    exactly equal reason code. The raw free-text description is kept, not the looked-up one.
    With ``keep_extract`` the rows also carry the extract they came from.
    """
    kept = kept_region_rows(raw, reasons, lo, hi, pivot)
    decoded = decode_stations(kept, stations)
    extract_cols = [F.col("financial_year_period").alias("FINANCIAL_YEAR_PERIOD"), F.col("loaded_at").alias("LOADED_AT")]
    return decoded.select(
        *(extract_cols if keep_extract else []),
        F.col("train_service_code").alias("TRAIN_SERVICE_CODE"),
        F.col("departure_date").alias("ORIGIN_DEPARTURE_DATE"),
        F.col("planned_origin_location_name").alias("PLANNED_ORIGIN_LOCATION_NAME"),
        F.col("planned_dest_location_name").alias("PLANNED_DEST_LOCATION_NAME"),
        F.col("delay_start_station").alias("DELAY_START_STATION"),
        F.col("delay_end_station").alias("DELAY_END_STATION"),
        F.col("minutes").alias("PFPI_MINUTES"),
        F.col("is_cancelled").alias("IS_CANCELLED"),
        F.col("incident_reason").alias("INCIDENT_REASON"),
        F.col("incident_description").alias("INCIDENT_DESCRIPTION"),
        F.col("is_weather_related").alias("IS_WEATHER_RELATED"),
        blank_to_null(F.col("event_type")).alias("EVENT_TYPE"),
    )


def minutes_or_zero(c: str = "minutes") -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))
