"""Edge cases of the rollups and storm marks, on rows made up for each test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from galeforce.functions import parse_rail_date
from galeforce.operators import cleaning, grids, storms
from galeforce.plans import history

D = dt.date
CLEAN = "ORIGIN_DEPARTURE_DATE date, IS_WEATHER_RELATED boolean, PFPI_MINUTES double"


def test_grid_without_weather_rows_has_no_weather_cells(spark):
    clean = spark.createDataFrame([(D(2026, 1, 1), False, 3.0), (D(2026, 2, 1), None, 4.0)], CLEAN)
    grid = grids.zero_filled_grid(clean, "month").collect()
    assert [(r.DATE, r.IS_WEATHER_RELATED, r.TOTAL_DELAY_MINUTES) for r in grid] == [
        ("2026-1", None, 0.0), ("2026-1", False, 3.0), ("2026-2", None, 0.0), ("2026-2", False, 0.0)
    ]
    assert grids.zero_filled_grid(clean, "month").where(F.col("IS_WEATHER_RELATED")).count() == 0


def test_grid_of_no_rows_is_empty(spark):
    assert grids.zero_filled_grid(spark.createDataFrame([], CLEAN), "day").count() == 0


def test_all_null_minutes_total_zero(spark):
    clean = spark.createDataFrame([(D(2026, 1, 1), True, None), (D(2026, 1, 1), True, None)], CLEAN)
    assert [r.TOTAL_DELAY_MINUTES for r in grids.daily_totals(clean).collect()] == [0.0]


def test_storm_marks_overlaps_and_backwards_windows(spark):
    windows = spark.createDataFrame(
        [("Zeta", D(2026, 1, 2), D(2026, 1, 3)), ("Alpha", D(2026, 1, 3), D(2026, 1, 3)),
         ("Back", D(2026, 1, 9), D(2026, 1, 5)), ("Émile", D(2026, 1, 3), D(2026, 1, 4))],
        "storm_name string, start_date date, end_date date",
    )
    marks = {r.day: r.storms for r in storms.storm_day_marks(windows).collect()}
    assert marks == {
        D(2026, 1, 2): ["Zeta"],
        D(2026, 1, 3): ["Alpha", "Zeta", "Émile"],
        D(2026, 1, 4): ["Émile"],
    }
    days = spark.createDataFrame([(D(2026, 1, 3),), (D(2026, 1, 6),)], "d date")
    flagged = {r.d: r.storm_day for r in storms.flag_storm_days(days, windows, "d").collect()}
    assert flagged == {D(2026, 1, 3): True, D(2026, 1, 6): False}


def test_century_pivot_is_a_parameter(spark):
    df = spark.createDataFrame([("01-JAN-49",), ("01-JAN-50",)], "v string")
    assert [r[0] for r in df.select(parse_rail_date("v", pivot=50)).collect()] == [D(2049, 1, 1), D(1950, 1, 1)]


def test_search_over_an_empty_series_finds_nothing(spark):
    from galeforce.operators.series import first_day_at_or_below

    series = spark.createDataFrame([], "day date, value double")
    probes = spark.createDataFrame([("a", D(2026, 1, 1), 1.0)], "probe string, after_day date, threshold double")
    assert [(r.probe, r.found_day) for r in first_day_at_or_below(series, probes).collect()] == [("a", None)]


def test_serial_zero_is_the_serial_epoch(spark):
    from galeforce.functions import parse_call_date

    df = spark.createDataFrame([("0",), ("1",), ("0044864",)], "v string")
    assert [r[0] for r in df.select(parse_call_date("v")).collect()] == [D(1899, 12, 30), D(1899, 12, 31), D(2022, 10, 30)]


def test_a_table_that_outgrows_the_limit_is_no_longer_broadcast(spark, scratch):
    from galeforce.operators.lookups import bounded_broadcast

    def hinted() -> bool:
        checked = bounded_broadcast(spark.read.parquet(f"{scratch}/keys"), max_rows=10)
        return "broadcast" in checked._jdf.queryExecution().logical().toString().lower()

    spark.range(3).write.parquet(f"{scratch}/keys")
    assert hinted()
    spark.range(100).write.mode("overwrite").parquet(f"{scratch}/keys")
    assert not hinted()


def test_record_history_follows_every_copy_through_the_issues(spark, scratch):
    at = [dt.datetime(2026, 1, day) for day in range(1, 5)]
    # Copies of a record in each issue of its period; another record makes sure that all four issues exist.
    held = {"steady": (1, 1, 1, 1), "copies": (1, 3, 2, 0), "gap": (2, 0, 1, 1), None: (0, 0, 0, 2)}
    rows = [("p1", name, at[i]) for name, counts in held.items() for i, n in enumerate(counts) for _ in range(n)]
    rows += [("p2", "steady", at[2]), ("p2", "steady", None), ("p3", "never landed", None)]
    named = spark.createDataFrame(rows, "financial_year_period string, incident_number string, loaded_at timestamp")
    records = named.withColumns({c: F.lit(None).cast("string") for c in cleaning.RAW_COLUMNS if c not in named.columns})
    records.write.parquet(f"{scratch}/delay_records.parquet")
    found = history.delay_record_history(spark, scratch).select("financial_year_period", "incident_number", "copy", "valid_from", "valid_to")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("p1", "steady", 1, at[0], None),
        ("p1", "copies", 1, at[0], at[3]), ("p1", "copies", 2, at[1], at[3]), ("p1", "copies", 3, at[1], at[2]),
        ("p1", "gap", 1, at[0], at[1]), ("p1", "gap", 2, at[0], at[1]), ("p1", "gap", 1, at[2], None),
        ("p1", None, 1, at[3], None), ("p1", None, 2, at[3], None),
        ("p2", "steady", 1, at[2], None),
    ], key=repr)
    records.limit(0).write.parquet(f"{scratch}/none/delay_records.parquet")
    assert history.delay_record_history(spark, f"{scratch}/none").count() == 0
