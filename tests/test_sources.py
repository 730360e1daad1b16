"""Reading and writing files: CSV round trips, header drift, file filtering, workbooks."""

from __future__ import annotations

import datetime as dt
import io
import os
from contextlib import redirect_stdout

import pytest

from galeforce.plans.lookups import load_lookup_workbook_sheets
from galeforce.sources import csv
from galeforce.sources.csv import is_finished_output, read_by_header, read_text_folder, read_typed_csv, reuse_or_rebuild, write_csv
from galeforce.sources.workbook import read_sheet_cells
from tests import xlsx


def _write(folder, name, text, mode="w"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), mode, encoding="utf-8") as fh:
        fh.write(text)


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up values chosen to break naive CSV handling.
    values = ["  padded  ", "", None, 'say "hi", ok', "two\nlines", "Séverine ÄÖ", ",", '"', " "]
    stamp = dt.datetime(2024, 5, 31, 7, 12, 3, 123456)
    df = spark.createDataFrame([(v, stamp, i) for i, v in enumerate(values)], "v string, t timestamp, i int")
    path = os.path.join(scratch, "out")
    write_csv(df, path)
    back = read_typed_csv(spark, path, "v string, t timestamp, i int").orderBy("i").collect()
    assert [r.v for r in back] == values
    assert all(r.t == stamp for r in back)


def test_written_tables_are_cut_into_files_that_many_tasks_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "FILE_ROWS", 10)
    path = os.path.join(scratch, "out")
    write_csv(spark.range(25).coalesce(1), path)
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 3
    assert sorted(row.id for row in read_typed_csv(spark, path, "id long").collect()) == list(range(25))


def test_reload_fails_on_records_that_do_not_fit(spark, scratch):
    folder = os.path.join(scratch, "bad")
    _write(folder, "part-0.csv", "a,b\n1,x\nnot-a-number,y\n")
    with pytest.raises(Exception):
        read_typed_csv(spark, folder, "a int, b string").collect()


def test_extract_folder_reads_only_csv_files_and_upper_cases_names(spark, scratch):
    folder = os.path.join(scratch, "extracts")
    _write(folder, "a.csv", "financial_year_period,pfpi_minutes\n2024/25_P01,4\n2024/25_P01,4\n")
    _write(folder, "b.csv", "FINANCIAL_YEAR_PERIOD,PFPI_MINUTES\n2024/25_P02,\"1,204\"\n")
    _write(folder, "x.CSV", "nope,nope\n1,2\n")
    _write(folder, "notes.txt", "not data\n")
    _write(folder, "_hidden.csv", "financial_year_period,pfpi_minutes\nX,1\n")
    _write(os.path.join(folder, "sub"), "c.csv", "financial_year_period,pfpi_minutes\nY,1\n")
    df = read_text_folder(spark, folder)
    assert df.columns == ["FINANCIAL_YEAR_PERIOD", "PFPI_MINUTES"]
    assert sorted(tuple(r) for r in df.collect()) == [("2024/25_P01", "4"), ("2024/25_P01", "4"), ("2024/25_P02", "1,204")]


def test_extract_folder_fails_on_a_file_with_other_columns(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    _write(folder, "a.csv", "financial_year_period,pfpi_minutes\nP,4\n")
    _write(folder, "b.csv", "PFPI_MINUTES,FINANCIAL_YEAR_PERIOD\n5,Q\n")
    _write(folder, "odd_one.csv", "financial_year_period,minutes\nP,4\n")
    with pytest.raises(ValueError, match="odd_one.csv"):
        read_text_folder(spark, folder)


def test_extract_folder_binds_by_name_in_a_case_sensitive_session(spark, scratch):
    folder = os.path.join(scratch, "cased")
    _write(folder, "a.csv", "financial_year_period,pfpi_minutes\nP,4\n")
    _write(folder, "b.csv", "PFPI_MINUTES,Financial_Year_Period\n5,Q\n")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        got = sorted(tuple(r) for r in read_text_folder(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    assert got == [("P", "4"), ("Q", "5")]


def test_header_drift_binds_by_name(spark, scratch):
    folder = os.path.join(scratch, "drift")
    _write(folder, "a.csv", "date,item_number,contract_name,day,value,region_code\n1/3/2021,A01,Pendale,Mon,\"1,2\",X\n")
    _write(folder, "b.csv", "VALUE,DAY,CONTRACT_NAME,ITEM_NUMBER,DATE\n5,Tue,\"Pen, dale\",A01,2/3/2021\n,Wed,\"multi\nline\",A01,3/3/2021\n")
    _write(folder, "c.csv", "Extra,Contract_Name,Date,Value,Day,Item_Number\nz,  padded ,4/3/2021,\"\",Thu,A02\n")
    df = read_by_header(spark, folder, ["DATE", "ITEM_NUMBER", "CONTRACT_NAME", "DAY", "VALUE"])
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == sorted([
        ("1/3/2021", "A01", "Pendale", "Mon", "1,2"),
        ("2/3/2021", "A01", "Pen, dale", "Tue", "5"),
        ("3/3/2021", "A01", "multi\nline", "Wed", None),
        ("4/3/2021", "A02", "  padded ", "Thu", ""),
    ], key=repr)


def test_header_drift_fails_naming_a_file_without_a_required_column(spark, scratch):
    folder = os.path.join(scratch, "missing")
    _write(folder, "good.csv", "date,item_number,contract_name,day,value\n1/3/2021,A01,P,Mon,1\n")
    _write(folder, "no_day.csv", "date,item_number,contract_name,value\n1/3/2021,A01,P,1\n")
    with pytest.raises(ValueError, match="no_day.csv"):
        read_by_header(spark, folder, ["DATE", "ITEM_NUMBER", "CONTRACT_NAME", "DAY", "VALUE"])


def test_reuse_or_rebuild(spark, scratch):
    path = os.path.join(scratch, "table")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1, "a")], "n int, s string")

    assert [tuple(r) for r in reuse_or_rebuild(spark, path, "n int, s string", build).collect()] == [(1, "a")]
    assert is_finished_output(spark, path)

    def fail():
        raise AssertionError("a finished table must be reused, not rebuilt")

    assert [tuple(r) for r in reuse_or_rebuild(spark, path, "n int, s string", fail).collect()] == [(1, "a")]
    os.remove(os.path.join(path, "_SUCCESS"))
    assert not is_finished_output(spark, path)
    assert [tuple(r) for r in reuse_or_rebuild(spark, path, "n int, s string", build).collect()] == [(1, "a")]
    assert len(calls) == 2


def test_workbook_cells_and_lookup_sheets(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    stations = [["STANOX NO.", "FULL NAME"], ["04311", "HALT"], [84208, "LOW EDGE"], ["85360", None], ["85360", " Prystow (Old) "]]
    reasons = [["Incident Reason", "Incident Reason Description", "IS_WEATHER_RELATED"], ["XW", "High winds", True], ["TG", "Driver", False], ["GG", "Overrun", None]]
    with open(os.path.join(folder, "one.xlsx"), "wb") as fh:
        fh.write(xlsx.build({"Cover": [["ignore me"]], "Stanox Codes": stations, "Incident Reason": reasons}))
    with open(os.path.join(folder, "two.xlsx"), "wb") as fh:
        fh.write(xlsx.build({"Incident Reason": [reasons[0], ["XT", "Flooding", True]]}, shared=False))
    got = sorted((tuple(r) for r in load_lookup_workbook_sheets(spark, folder).collect()), key=repr)
    assert got == sorted([
        ("Stanox Codes", "04311", "HALT", None),
        ("Stanox Codes", "84208", "LOW EDGE", None),
        ("Stanox Codes", "85360", None, None),
        ("Stanox Codes", "85360", " Prystow (Old) ", None),
        ("Incident Reason", "XW", "High winds", True),
        ("Incident Reason", "TG", "Driver", False),
        ("Incident Reason", "GG", "Overrun", None),
        ("Incident Reason", "XT", "Flooding", True),
    ], key=repr)
    sheets = {r.sheet for r in read_sheet_cells(spark, folder).select("sheet").distinct().collect()}
    assert sheets == {"Cover", "Stanox Codes", "Incident Reason"}


def test_an_empty_folder_is_an_error(spark, scratch):
    folder = os.path.join(scratch, "empty")
    _write(folder, "notes.txt", "no csv here\n")
    with pytest.raises(FileNotFoundError):
        read_text_folder(spark, folder)
    with pytest.raises(FileNotFoundError):
        read_by_header(spark, folder, ["DATE"])


def test_layouts_with_the_same_positions_share_a_scan(spark, scratch):
    folder = os.path.join(scratch, "shapes")
    _write(folder, "a.csv", "date,value\n1/3/2021,1\n")
    _write(folder, "b.csv", "DATE,VALUE\n2/3/2021,2\n")
    _write(folder, "c.csv", "Value,Date\n3,3/3/2021\n")
    df = read_by_header(spark, folder, ["DATE", "VALUE"])
    assert sorted(tuple(r) for r in df.collect()) == [("1/3/2021", "1"), ("2/3/2021", "2"), ("3/3/2021", "3")]
    assert len(df.inputFiles()) == 3
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    assert buf.getvalue().count("FileScan csv") == 2


def test_long_headers_and_bracketed_names_are_read_whole(spark, scratch):
    names = [f"COLUMN_{i}" for i in range(10_000)]
    for name, value in (("x[1].csv", "a"), ("x1.csv", "b")):
        with open(os.path.join(scratch, name), "w") as out:
            out.write(",".join(names) + "\n" + ",".join([value] * len(names)) + "\n")
    found = read_by_header(spark, scratch, ["COLUMN_0", "COLUMN_9999"])
    assert sorted(tuple(r) for r in found.collect()) == [("a", "a"), ("b", "b")]


def test_a_row_with_too_many_values_fails_naming_the_file(spark, scratch):
    with open(os.path.join(scratch, "wide.csv"), "w") as out:
        out.write("A,B\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match="wide.csv"):
        read_by_header(spark, scratch, ["A"]).collect()
