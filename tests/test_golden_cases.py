"""Small hand-made inputs with known answers, covering each cleaning and rollup rule.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from galeforce.operators import calls, cleaning, grids, storms
from galeforce.sources.csv import read_by_header

D = dt.date

STATIONS = [("73000", "FAR TERMINUS"), ("84207", "JUST BELOW"), ("84208", "LOW EDGE"), ("85739", "HIGH EDGE"), ("85740", "JUST ABOVE")]
REASONS = [("XW", "High winds", True), ("TG", "Driver", False)]
RAW_HEADER = (
    "train_service_code string, origin_departure_date string, planned_origin_location_code string, "
    "planned_dest_location_code string, start_stanox string, end_stanox string, pfpi_minutes string, "
    "event_type string, incident_reason string, incident_description string"
)
RAW = [
    ("1", "08-JAN-26", "73000", "85739", "84208", "84207", "10.5", "M", "XW", "start on low edge"),
    ("2", "08-JAN-26", "73000", "85739", "85740", "85739", "4", "C", "TG", "end on high edge"),
    ("3", "09-Jan-26", "85739", "73000", "85000", "85000", "20", "P", "XW", 'tree, "large"'),
    ("4", "09-JAN-26", "73000", "85739", "84207", "85740", "999", "M", "TG", "straddles the range"),
    ("5", "11-JAN-26", "73000", "99999", "84208", None, "6", None, "TG", "null end and null event"),
    ("6", "11-JAN-26", "73000", "85739", "84208", "84208", "7", "M", "ZZ", "unknown reason"),
    ("7", "23-NOV-24", "73000", "85739", "84208", "85739", "30", "F", "XW", "flood"),
    ("8", "02-FEB-24", "73000", "85739", "84208", "85739", None, "M", "TG", "null minutes"),
    ("9", "12-JAN-26", "73000", "85739", None, "85740", "999", "M", "TG", "null start and end outside"),
    ("10", "31-FEB-25", "73000", "85739", "84208", "85739", "5", "M", "TG", "bad date in region"),
    ("11", "10-JAN-26", "73000", "85739", "84208", "85739", "n/a", "M", "TG", "bad minutes in region"),
    ("12", "10-JAN-26", "73000", "85739", "8421O", "85739", "5", "M", "TG", "junk start code"),
    ("13", "bad", "73000", "85739", "11111", "22222", "TBC", "M", "TG", "outside, never checked"),
    ("14", "11-JAN-26", "73000", "85739", " 85000", "", "", " ", "xw", "padded code, blanks, lower reason"),
]
WINDOWS = [
    ("Storm Alder", D(2026, 1, 7), D(2026, 1, 10)),
    ("Storm Birch", D(2026, 1, 20), D(2026, 1, 21)),
    ("Storm Cedar", D(2026, 1, 26), D(2026, 1, 27)),
    ("Storm Dogwood", D(2024, 11, 5), D(2024, 11, 6)),
    ("Storm Zed", D(2026, 1, 9), D(2026, 1, 9)),
    ("Backwards", D(2026, 1, 11), D(2026, 1, 10)),
]


@pytest.fixture()
def rail(spark):
    raw = spark.createDataFrame(RAW, RAW_HEADER)
    stations = spark.createDataFrame(STATIONS, "stanox_no string, full_name string")
    reasons = spark.createDataFrame(REASONS, "incident_reason string, incident_reason_description string, is_weather_related boolean")
    windows = spark.createDataFrame(WINDOWS, "storm_name string, start_date date, end_date date")
    return raw, stations, reasons, windows


def test_cleaning_keeps_flags_and_quarantines(rail):
    raw, stations, reasons, _ = rail
    clean = {r.TRAIN_SERVICE_CODE: r for r in cleaning.clean_delays(raw, stations, reasons).collect()}
    assert sorted(clean, key=int) == ["1", "2", "3", "5", "6", "7", "8", "14"]
    assert [clean[s].IS_CANCELLED for s in ("1", "2", "3", "5", "7", "14")] == [False, True, True, None, True, None]
    assert clean["6"].IS_WEATHER_RELATED is None and clean["14"].IS_WEATHER_RELATED is None
    assert clean["3"].DELAY_START_STATION is None and clean["3"].DELAY_END_STATION is None
    assert clean["1"].DELAY_START_STATION == "LOW EDGE" and clean["1"].DELAY_END_STATION == "JUST BELOW"
    assert clean["3"].ORIGIN_DEPARTURE_DATE == D(2026, 1, 9)
    assert clean["8"].PFPI_MINUTES is None and clean["14"].PFPI_MINUTES is None and clean["1"].PFPI_MINUTES == 10.5
    assert clean["3"].INCIDENT_DESCRIPTION == 'tree, "large"'
    assert clean["14"].EVENT_TYPE is None
    problems = {r.train_service_code: r.problem for r in cleaning.quarantine(raw).collect()}
    assert problems == {"10": "date", "11": "minutes", "12": "code"}


def test_monthly_and_daily_grids(rail):
    raw, stations, reasons, _ = rail
    clean = cleaning.clean_delays(raw, stations, reasons)
    monthly = grids.zero_filled_grid(clean, "month").collect()
    assert [(r.DATE, r.IS_WEATHER_RELATED, r.TOTAL_DELAY_MINUTES) for r in monthly] == [
        ("2024-2", None, 0.0), ("2024-2", False, 0.0), ("2024-2", True, 0.0),
        ("2024-11", None, 0.0), ("2024-11", False, 0.0), ("2024-11", True, 30.0),
        ("2026-1", None, 0.0), ("2026-1", False, 10.0), ("2026-1", True, 30.5),
    ]
    kept = grids.zero_filled_grid(clean, "month", keep_unflagged=True).collect()
    assert sum(r.TOTAL_DELAY_MINUTES for r in kept) == 77.5
    daily = grids.zero_filled_grid(clean, "day").collect()
    assert len(daily) == 15
    assert [r.DATE for r in daily][::3] == ["2024-2-2", "2024-11-23", "2026-1-8", "2026-1-9", "2026-1-11"]


def test_storm_month_view(rail):
    raw, stations, reasons, windows = rail
    clean = cleaning.clean_delays(raw, stations, reasons).where(F.month("ORIGIN_DEPARTURE_DATE") == 1)
    split = grids.weather_split(clean, [F.col("ORIGIN_DEPARTURE_DATE").alias("d")])
    rows = storms.mark_storm_days(split, windows, "d").orderBy("d").collect()
    assert [(r.d.day, r.non_weather_minutes, r.weather_minutes, r.storms) for r in rows] == [
        (8, 4.0, 10.5, ["Storm Alder"]),
        (9, 0.0, 20.0, ["Storm Alder", "Storm Zed"]),
        (11, 6.0, 0.0, None),
    ]


def test_storm_periods_merge_overlapping_and_touching(spark):
    windows = spark.createDataFrame(
        [("A", D(2026, 1, 1), D(2026, 1, 3)), ("B", D(2026, 1, 4), D(2026, 1, 4)), ("C", D(2026, 1, 2), D(2026, 1, 2)),
         ("D", D(2026, 1, 6), D(2026, 1, 7)), ("E", D(2026, 2, 1), D(2026, 1, 1))],
        "storm_name string, start_date date, end_date date",
    )
    rows = storms.merged_storm_periods(windows).collect()
    assert [(r.first_day, r.last_day, r.days, r.storms) for r in rows] == [
        (D(2026, 1, 1), D(2026, 1, 4), 4, ["A", "B", "C"]),
        (D(2026, 1, 6), D(2026, 1, 7), 2, ["D"]),
    ]


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_call_series_from_drifting_files(spark, scratch):
    current = os.path.join(scratch, "current")
    legacy = os.path.join(scratch, "legacy")
    os.makedirs(current)
    os.makedirs(legacy)
    _write(current, "a.csv", "Date,Item_Number,Contract_Name,Day,Value,Region\n"
           "29/10/2022,A01,Tremorra,Sat,700,SW\n44864,A01,Tremorra (HUC),Sun,650,SW\n44865,A01,Tremorra (HUC),Mon,,SW\n"
           "29/10/2022,A03,Tremorra,Sat,999,SW\njunk,A01,Elsewhere,Sat,999,SW\n")
    _write(current, "b.csv", "VALUE,DAY,CONTRACT_NAME,ITEM_NUMBER,DATE\n410,Wed,Tremorra 111AF1,A01,31/03/2021\n999,Wed,tremorra,A01,31/03/2021\n")
    _write(legacy, "l.csv", "Date,Contract_name,5_3,5_7\n30/03/2021,Tremorra 111AF1,390,1\n31/03/2021,Tremorra 111AF1,400,1\n31/03/2021,Tremorra,999,1\n")
    cur = read_by_header(spark, current, ["DATE", "ITEM_NUMBER", "CONTRACT_NAME", "DAY", "VALUE"])
    leg = read_by_header(spark, legacy, ["Date", "Contract_name", "5_3"], ["date", "contract_name", "measure"])
    names = ["Tremorra (HUC)", "Tremorra", "Tremorra 111AF1"]
    series = calls.series(calls.current_area_rows(cur, contracts=names)).unionByName(
        calls.series(calls.legacy_area_rows(leg, contract="Tremorra 111AF1", measure="measure"))
    )
    got = sorted((r.DATE, r.VALUE) for r in series.collect())
    assert got == [
        (D(2021, 3, 30), 390), (D(2021, 3, 31), 400), (D(2021, 3, 31), 410),
        (D(2022, 10, 29), 700), (D(2022, 10, 30), 650), (D(2022, 10, 31), None),
    ]


def test_kept_call_rows_that_do_not_parse_are_quarantined(spark):
    rows = spark.createDataFrame(
        [("31/02/2022", "A01", "Pendale", "Mon", "5"), ("1/3/2021", "A01", "Pendale", "Mon", "1,234"),
         ("Total", "A01", "Elsewhere", "Mon", "x"), ("44866", "A01", "Pendale", "Mon", "7")],
        "date string, item_number string, contract_name string, day string, value string",
    )
    parsed = calls.current_area_rows(rows)
    assert sorted((r.date, r.problem) for r in calls.quarantined(parsed).collect()) == [("1/3/2021", "value"), ("31/02/2022", "date")]
    assert [(r.DATE, r.VALUE) for r in calls.series(parsed).collect()] == [(D(2022, 11, 1), 7)]


def test_a_station_listed_twice_in_all_four_roles_multiplies_a_row_by_16(spark):
    raw = spark.createDataFrame([("1", "08-JAN-26", "84208", "84208", "84208", "84208", "5", "M", "XW", "all roles")], RAW_HEADER)
    stations = spark.createDataFrame([("84208", "LOW EDGE"), ("84208", "Low Edge (old)")], "stanox_no string, full_name string")
    reasons = spark.createDataFrame(REASONS, "incident_reason string, incident_reason_description string, is_weather_related boolean")
    rows = cleaning.clean_delays(raw, stations, reasons).collect()
    assert len(rows) == 16
    assert len({(r.PLANNED_ORIGIN_LOCATION_NAME, r.PLANNED_DEST_LOCATION_NAME, r.DELAY_START_STATION, r.DELAY_END_STATION) for r in rows}) == 16
