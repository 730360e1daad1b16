"""Laws the rail and call jobs must satisfy on the regular tables."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from galeforce import tables
from galeforce.operators import cleaning, grids
from galeforce.plans import analysis, calls, rail, reports, storms
from tests.helpers import rows_of


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def clean(spark, sf01):
    return rail.clean_rail_delays(spark, sf01).cache()


def test_grid_has_every_observed_month_times_every_observed_flag(spark, sf01, clean):
    grid = reports.monthly_delay_grid(spark, sf01).collect()
    months = {(r.ORIGIN_DEPARTURE_DATE.year, r.ORIGIN_DEPARTURE_DATE.month) for r in clean.select("ORIGIN_DEPARTURE_DATE").collect()}
    flags = {r[0] for r in clean.select("IS_WEATHER_RELATED").distinct().collect()}
    assert len(grid) == len(months) * len(flags)
    assert {(r.YEAR, r.MONTH, r.IS_WEATHER_RELATED) for r in grid} == {(y, m, f) for y, m in months for f in flags}


def test_grid_rows_are_ordered_by_period_then_null_false_true(spark, sf01):
    grid = reports.monthly_delay_grid(spark, sf01).collect()
    order = {None: 0, False: 1, True: 2}
    keys = [(r.YEAR, r.MONTH, order[r.IS_WEATHER_RELATED]) for r in grid]
    assert keys == sorted(keys)


def test_daily_cells_sum_to_monthly_cells(spark, sf01):
    daily = reports.daily_delay_grid(spark, sf01).groupBy("YEAR", "MONTH", "IS_WEATHER_RELATED").agg(
        F.round(F.sum("TOTAL_DELAY_MINUTES"), 4).alias("t")
    )
    monthly = reports.monthly_delay_grid(spark, sf01).select(
        "YEAR", "MONTH", "IS_WEATHER_RELATED", F.round("TOTAL_DELAY_MINUTES", 4).alias("t")
    )
    assert rows_of(daily.collect()) == rows_of(monthly.collect())


def test_grid_keeping_unflagged_carries_every_minute(spark, sf01, clean):
    total = clean.agg(F.sum(F.coalesce("PFPI_MINUTES", F.lit(0.0)))).first()[0]
    kept = reports.monthly_delay_grid_keeping_unflagged(spark, sf01).agg(F.sum("TOTAL_DELAY_MINUTES")).first()[0]
    assert kept == pytest.approx(total)


def test_every_record_is_quarantined_kept_or_outside(spark, sf01):
    raw = tables.delay_records(spark, sf01)
    checked = cleaning.with_checks(raw)
    counts = Counter(
        "quarantined" if r._problem else ("kept" if r._in_region else "outside")
        for r in checked.select("_problem", "_in_region").collect()
    )
    assert counts["quarantined"] == rail.quarantined_delay_rows(spark, sf01).count()
    assert counts["kept"] == cleaning.kept_region_rows(raw, tables.incident_reasons(spark, sf01)).count()
    assert sum(counts.values()) == raw.count()


def test_unique_reason_lookup_keeps_row_count(spark, sf01):
    assert rail.decode_incident_reasons(spark, sf01).count() == tables.delay_records(spark, sf01).count()


def test_cleaning_does_not_depend_on_partitioning(spark, sf01, clean):
    raw = tables.delay_records(spark, sf01).repartition(7)
    again = cleaning.clean_delays(raw, tables.station_codes(spark, sf01), tables.incident_reasons(spark, sf01))
    assert rows_of(again.collect()) == rows_of(clean.collect())


def test_daily_totals_do_not_depend_on_partitioning(spark, sf01, clean):
    a = grids.daily_totals(clean).collect()
    b = grids.daily_totals(clean.repartition(5, "INCIDENT_REASON")).collect()
    assert rows_of(a) == rows_of(b)


def test_call_series_is_ordered_and_preview_takes_its_head(spark, sf01):
    series = calls.combined_call_series(spark, sf01).collect()
    dates = [r.DATE for r in series]
    assert dates == sorted(dates)
    by_date_value = sorted(series, key=lambda r: (r.DATE, -1 if r.VALUE is None else r.VALUE))
    preview = calls.preview_call_series(spark, sf01).collect()
    assert [tuple(r) for r in preview] == [tuple(r) for r in by_date_value[:5]]


def test_reports_are_ordered(spark, sf01):
    report = reports.monthly_delay_report(spark, sf01).collect()
    assert [(r.year, r.month) for r in report] == sorted((r.year, r.month) for r in report)
    days = [r.day for r in reports.storm_month_daily_report(spark, sf01, 2024, 11).collect()]
    assert days == sorted(days) and days


def test_reports_from_materialized_rows_equal_direct_ones(spark, sf01, scratch):
    rows = analysis.materialize_region_rows(spark, sf01, f"{scratch}/region_rows")
    for job in (analysis.weather_share_by_month, analysis.incident_impact, storms.storm_impact_summary, storms.weather_episodes):
        assert rows_of(job(spark, sf01, rows=rows).collect()) == rows_of(job(spark, sf01).collect())
    month = rows.where(F.col("departure_month") == "2024-11-01")
    assert "PartitionFilters: [isnotnull(departure_month" in _plan(month)
    assert month.count() == analysis.region_rows(spark, sf01).where(
        (F.year("departure_date") == 2024) & (F.month("departure_date") == 11)
    ).count()


def test_reports_from_reloaded_clean_rows_equal_direct_ones(spark, sf01, clean):
    for job in (reports.monthly_delay_grid, reports.monthly_delay_report, reports.peak_daily_delay_in_month):
        assert rows_of(job(spark, sf01, clean=clean).collect()) == rows_of(job(spark, sf01).collect())
