"""The command-line entry runs a named job over a data folder and writes its result."""

from __future__ import annotations

from galeforce import cli
from galeforce.plans import reports
from tests.helpers import rows_of


def test_jobs_are_discovered():
    jobs = cli.available_jobs()
    assert {"clean_rail_delays", "monthly_delay_grid", "combined_call_series", "storm_recovery_days"} <= set(jobs)
    assert "region_rows" in jobs and "per_day" not in jobs
    assert "materialize_region_rows" not in jobs and "write_clean_delays" not in jobs


def test_run_writes_the_job_result(spark, tables_root, scratch):
    data_dir = f"{tables_root}/sf0.001"
    cli.main(["run", "monthly_delay_grid", "--data-dir", data_dir, "--out", f"{scratch}/grid"])
    written = spark.read.parquet(f"{scratch}/grid").collect()
    assert rows_of(written) == rows_of(reports.monthly_delay_grid(spark, data_dir).collect())


def test_assess_writes_every_table(spark, scratch):
    import datetime as dt

    from tests import xlsx
    from tests.test_assessment import RAIL_A, RAIL_B, _write

    _write(f"{scratch}/rail", "a.csv", RAIL_A)
    _write(f"{scratch}/rail", "b.csv", RAIL_B)
    stations = [["STANOX NO.", "FULL NAME"], ["84208", "LOW EDGE"], ["85739", "HIGH EDGE"]]
    reasons = [["Incident Reason", "Incident Reason Description", "IS_WEATHER_RELATED"], ["XW", "High winds", True], ["TG", "Driver", False]]
    _write(f"{scratch}/books", "glossary.xlsx", xlsx.build({"Stanox Codes": stations, "Incident Reason": reasons}), "wb")
    _write(f"{scratch}/calls", "a.csv", "DATE,ITEM_NUMBER,CONTRACT_NAME,DAY,VALUE\n29/10/2022,A01,Pendale,Sat,700\n")
    _write(f"{scratch}/legacy", "l.csv", "date,contract_name,measure_5_3\n30/03/2021,Pendale 111AF1,390\n")
    spark.createDataFrame(
        [("Storm Alder", dt.date(2026, 1, 8), dt.date(2026, 1, 9))], "storm_name string, start_date date, end_date date"
    ).write.parquet(f"{scratch}/storms")
    cli.main([
        "assess", "--delays", f"{scratch}/rail", "--workbooks", f"{scratch}/books", "--calls", f"{scratch}/calls",
        "--legacy-calls", f"{scratch}/legacy", "--storms", f"{scratch}/storms", "--out", f"{scratch}/out",
    ])
    assert spark.read.parquet(f"{scratch}/out/tables/clean").count() == 7
    assert spark.read.parquet(f"{scratch}/out/tables/call_series").count() == 2
    assert spark.read.parquet(f"{scratch}/out/tables/storm_month_2026_01").count() == 3
