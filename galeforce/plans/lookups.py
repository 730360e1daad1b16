"""Loading the station and reason lookups from the sheets of spreadsheet workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.session import shared_work_dir
from galeforce.sources.workbook import read_sheet_cells, sheet_table

# Sheet names and header texts of the lookups as published.
STATION_SHEET = "Stanox Codes"
STATION_HEADERS = {"STANOX NO.": "code", "FULL NAME": "name"}
REASON_SHEET = "Incident Reason"
REASON_HEADERS = {
    "Incident Reason": "code",
    "Incident Reason Description": "name",
    "IS_WEATHER_RELATED": "flag",
}


def load_lookup_workbook_sheets(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """(sheet, code, name, is_weather_related) for every data row of both lookup sheets.

    The cells are stored first, as the header and the data rows of each sheet are taken from them separately.
    """
    shared_work_dir(spark)
    cells = read_sheet_cells(spark, workbook_dir, [STATION_SHEET, REASON_SHEET]).checkpoint()
    stations = sheet_table(cells, STATION_SHEET, STATION_HEADERS).select(
        F.lit(STATION_SHEET).alias("sheet"),
        F.col("code.text").alias("code"),
        F.col("name.text").alias("name"),
        F.lit(None).cast("boolean").alias("is_weather_related"),
    )
    reasons = sheet_table(cells, REASON_SHEET, REASON_HEADERS).select(
        F.lit(REASON_SHEET).alias("sheet"),
        F.col("code.text").alias("code"),
        F.col("name.text").alias("name"),
        F.col("flag.flag").alias("is_weather_related"),
    )
    return stations.unionByName(reasons)


def stations_from_workbooks(sheets: DataFrame) -> DataFrame:
    """The station lookup (stanox_no, full_name) from the loaded sheets."""
    return sheets.where(F.col("sheet") == STATION_SHEET).select(F.col("code").alias("stanox_no"), F.col("name").alias("full_name"))


def reasons_from_workbooks(sheets: DataFrame) -> DataFrame:
    """The reason lookup (incident_reason, incident_reason_description, is_weather_related) from the loaded sheets."""
    return sheets.where(F.col("sheet") == REASON_SHEET).select(
        F.col("code").alias("incident_reason"),
        F.col("name").alias("incident_reason_description"),
        "is_weather_related",
    )
