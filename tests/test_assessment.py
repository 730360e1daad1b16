"""The whole assessment through real files: extracts, workbooks and call publications in, tables out.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from galeforce.operators import calls, cleaning
from galeforce.plans.assessment import AssessmentInputs, call_series, cleaned_delays, legacy_series, report_lines, run_assessment
from galeforce.plans.lookups import load_lookup_workbook_sheets
from tests import xlsx

D = dt.date

RAIL_A = (
    "TRAIN_SERVICE_CODE,ORIGIN_DEPARTURE_DATE,PLANNED_ORIGIN_LOCATION_CODE,PLANNED_DEST_LOCATION_CODE,START_STANOX,END_STANOX,"
    "PFPI_MINUTES,EVENT_TYPE,INCIDENT_REASON,INCIDENT_DESCRIPTION\n"
    "1,08-JAN-26,73000,85739,84208,84207,10.5,M,XW,start on low edge\n"
    "2,08-JAN-26,73000,85739,85740,85739,4,C,TG,end on high edge\n"
    '3,09-Jan-26,85739,73000,85000,85000,20,P,XW,"tree, ""large"""\n'
    "4,09-JAN-26,73000,85739,84207,85740,999,M,TG,straddles the range\n"
)
RAIL_B = (
    "train_service_code,origin_departure_date,planned_origin_location_code,planned_dest_location_code,start_stanox,end_stanox,"
    "pfpi_minutes,event_type,incident_reason,incident_description\n"
    "5,11-JAN-26,73000,99999,84208,,6,,TG,null end and null event\n"
    "6,11-JAN-26,73000,85739,84208,84208,7,M,ZZ,unknown reason\n"
    "7,23-NOV-24,73000,85739,84208,85739,30,F,XW,flood\n"
    "8,02-FEB-24,73000,85739,84208,85739,,M,TG,null minutes\n"
    "9,12-JAN-26,73000,85739,,85740,999,M,TG,null start and end outside\n"
)


def _write(folder, name, data, mode="w"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), mode, **({} if "b" in mode else {"encoding": "utf-8"})) as fh:
        fh.write(data)


def test_assessment_from_files(spark, scratch):
    _write(f"{scratch}/rail", "a.csv", RAIL_A)
    _write(f"{scratch}/rail", "b.csv", RAIL_B)
    stations = [["STANOX NO.", "FULL NAME"], ["73000", "FAR TERMINUS"], ["84207", "JUST BELOW"], [84208, "LOW EDGE"], ["85739", "HIGH EDGE"], ["85740", "JUST ABOVE"]]
    reasons = [["Incident Reason", "Incident Reason Description", "IS_WEATHER_RELATED"], ["XW", "High winds", True], ["TG", "Driver", False]]
    _write(f"{scratch}/books", "glossary.xlsx", xlsx.build({"Stanox Codes": stations, "Incident Reason": reasons}), "wb")
    _write(f"{scratch}/calls", "a.csv", "Date,Item_Number,Contract_Name,Day,Value,Region\n29/10/2022,A01,Pendale,Sat,700,SW\n44864,A01,Pendale (HUC),Sun,650,SW\n")
    _write(f"{scratch}/calls", "b.csv", "VALUE,DAY,CONTRACT_NAME,ITEM_NUMBER,DATE\n410,Wed,Pendale 111AF1,A01,31/03/2021\n")
    _write(f"{scratch}/legacy", "l.csv", "date,contract_name,measure_5_3,measure_5_7\n30/03/2021,Pendale 111AF1,390,1\n")
    windows = spark.createDataFrame(
        [("Storm Alder", D(2026, 1, 7), D(2026, 1, 10)), ("Storm Dogwood", D(2024, 11, 5), D(2024, 11, 6))],
        "storm_name string, start_date date, end_date date",
    )
    inputs = AssessmentInputs(f"{scratch}/rail", f"{scratch}/books", f"{scratch}/calls", f"{scratch}/legacy", windows)
    out = run_assessment(spark, inputs, f"{scratch}/out")

    assert sorted(int(r.TRAIN_SERVICE_CODE) for r in out["clean"].collect()) == [1, 2, 3, 5, 6, 7, 8]
    grid = [(r.DATE, r.IS_WEATHER_RELATED, r.TOTAL_DELAY_MINUTES) for r in out["monthly_grid"].collect()]
    assert grid[-3:] == [("2026-1", None, 0.0), ("2026-1", False, 10.0), ("2026-1", True, 30.5)]
    assert len(grid) == 9
    assert [r.TOTAL_DELAY_MINUTES for r in out["monthly_weather_export"].collect()] == [0.0, 30.0, 30.5]
    january = [(r.day, r.total_minutes, r.storms) for r in out["storm_month_2026_01"].collect()]
    assert january == [(8, 14.5, ["Storm Alder"]), (9, 20.0, ["Storm Alder"]), (11, 6.0, None)]
    assert [(r.DATE, r.VALUE) for r in out["call_preview"].collect()] == [
        (D(2021, 3, 30), 390), (D(2021, 3, 31), 410), (D(2022, 10, 29), 700), (D(2022, 10, 30), 650)
    ]
    lines = [tuple(row) for row in report_lines(out).collect()]
    daily = [(r[1], r[2].day, r[3], r[4], r[5], r[6]) for r in lines if r[0] == "daily 2026-1"]
    assert daily == [(1, 8, 4.0, 10.5, ["Storm Alder"], None), (2, 9, 0.0, 20.0, ["Storm Alder"], None), (3, 11, 6.0, 0.0, None, None)]
    assert [r for r in lines if r[0] == "monthly"] == [
        ("monthly", 1, D(2024, 2, 1), 0.0, 0.0, None, None),
        ("monthly", 2, D(2024, 11, 1), 0.0, 30.0, None, None),
        ("monthly", 3, D(2026, 1, 1), 10.0, 30.5, None, None),
    ]
    assert [r for r in lines if r[0] == "daily 2024-11"] == [("daily 2024-11", 1, D(2024, 11, 23), 0.0, 30.0, None, None)]
    assert [r[1:3] + r[6:] for r in lines if r[0] == "calls"][:2] == [(1, D(2021, 3, 30), 390), (2, D(2021, 3, 31), 410)]
    exported = spark.read.option("header", True).csv(f"{scratch}/out/monthly_weather_delays").count()
    assert exported == 3

    # A second run reuses the finished tables: removing the raw inputs changes nothing.
    os.remove(f"{scratch}/rail/a.csv")
    again = run_assessment(spark, inputs, f"{scratch}/out")
    assert [tuple(row) for row in report_lines(again).collect()] == lines
    assert again["clean"].count() == 7
    assert calls.SERIES_SCHEMA_DDL == "DATE date, VALUE int"


def test_malformed_rows_are_set_aside_beside_the_written_tables(spark, scratch):
    _write(f"{scratch}/rail", "a.csv", RAIL_A + "10,31-FEB-26,73000,85739,84208,84207,1,M,XW,no such day\n")
    sheets = {"Stanox Codes": [["A", "B"], ["73000", "FAR"]], "Incident Reason": [["A", "B", "C"], ["XW", "High winds", True]]}
    _write(f"{scratch}/books", "glossary.xlsx", xlsx.build(sheets), "wb")
    _write(f"{scratch}/calls", "a.csv", "date,item_number,contract_name,day,value\n29/10/2022,A01,Pendale,Sat,\"1,204\"\n2958465,A01,Pendale,Fri,5\n")
    _write(f"{scratch}/legacy", "l.csv", "date,contract_name,measure_5_3\n32/03/2021,Pendale 111AF1,390\n30/03/2021,Pendale 111AF1,391\n")
    inputs = AssessmentInputs(f"{scratch}/rail", f"{scratch}/books", f"{scratch}/calls", f"{scratch}/legacy", None)

    def problems(name: str) -> list[str]:
        return [row.problem for row in spark.read.option("header", True).csv(f"{scratch}/out/{name}").collect()]

    assert cleaned_delays(spark, inputs, f"{scratch}/out").count() == 3
    assert [(r.DATE, r.VALUE) for r in call_series(spark, inputs, f"{scratch}/out").orderBy("DATE").collect()] == [(D(2021, 3, 30), 391), (D(9999, 12, 31), 5)]
    assert [r.VALUE for r in legacy_series(spark, f"{scratch}/legacy", f"{scratch}/out").collect()] == [391]
    assert problems("quarantine") == ["date"] and problems("legacy_quarantine") == ["date"]
    assert sorted(problems("call_quarantine")) == ["date", "value"]


def test_cleaning_and_quarantine_share_one_reading_of_the_extracts(spark, scratch, monkeypatch):
    _write(f"{scratch}/rail", "a.csv", RAIL_A + "10,31-FEB-26,73000,85739,84208,84207,1,M,XW,no such day\n11,08-JAN-26,1,1,x1,1,1,M,XW,no such code\n")
    sheets = {"Stanox Codes": [["A", "B"], ["73000", "FAR"]], "Incident Reason": [["A", "B", "C"], ["XW", "High winds", True]]}
    _write(f"{scratch}/books", "glossary.xlsx", xlsx.build(sheets), "wb")
    taken = []
    for name in ("quarantine", "clean_delays"):
        job = getattr(cleaning, name)
        monkeypatch.setattr(cleaning, name, lambda raw, *rest, job=job: taken.append((raw, raw.storageLevel.useDisk)) or job(raw, *rest))
    table = cleaned_delays(spark, AssessmentInputs(f"{scratch}/rail", f"{scratch}/books", "", "", None), f"{scratch}/out")
    assert sorted(row.TRAIN_SERVICE_CODE for row in table.collect()) == ["1", "2", "3"]
    assert sorted(row.problem for row in spark.read.option("header", True).csv(f"{scratch}/out/quarantine").collect()) == ["code", "date"]
    assert [stored for _, stored in taken] == [True, True] and taken[0][0] is taken[1][0]
    assert not taken[0][0].storageLevel.useDisk


def test_lookup_workbooks_are_read_once_and_joined_without_shuffling_the_records(spark, scratch, monkeypatch):
    _write(f"{scratch}/rail", "a.csv", RAIL_A + "10,08-JAN-26,,85739,84208,84208,1,M,,no origin and no reason\n")
    stations = [["STANOX NO.", "FULL NAME"], ["84208", "LOW EDGE"], ["84208", "LOW EDGE HALT"], [None, "NO CODE"], ["85739", None]]
    reasons = [["Incident Reason", "Incident Reason Description", "IS_WEATHER_RELATED"], ["XW", "High winds", True], ["TG", "Driver", None]]
    _write(f"{scratch}/books", "glossary.xlsx", xlsx.build({"Stanox Codes": stations, "Incident Reason": reasons}), "wb")
    plans = []
    clean = cleaning.clean_delays

    def planned(*args):
        rows = clean(*args)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(cleaning, "clean_delays", planned)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        table = cleaned_delays(spark, AssessmentInputs(f"{scratch}/rail", f"{scratch}/books", "", "", None), f"{scratch}/out")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]
    assert "binaryFile" not in load_lookup_workbook_sheets(spark, f"{scratch}/books")._jdf.queryExecution().toString()
    found = sorted((r.TRAIN_SERVICE_CODE, r.DELAY_START_STATION, r.DELAY_END_STATION, r.IS_WEATHER_RELATED) for r in table.collect())
    # A code listed twice doubles the row in each role; missing codes, names and flags stay null.
    assert found[:3] == [("1", "LOW EDGE", None, True), ("1", "LOW EDGE HALT", None, True), ("10", "LOW EDGE", "LOW EDGE", None)]
    assert [row[0] for row in found] == ["1", "1", "10", "10", "10", "10", "2", "3"]
