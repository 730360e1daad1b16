"""Jobs without a closed-form answer, checked against brute force, held-out data or error bounds."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from galeforce import tables
from galeforce.operators import forecast, graph
from galeforce.plans import analysis, calls, storms


def union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_of_a_long_chain_and_islands(spark):
    # A 300-node path converges in a few rounds thanks to pointer jumping.
    chain = [(f"{i:05d}", f"{i + 1:05d}") for i in range(300)]
    edges = chain + [("90000", "90001"), ("90002", "90001")]
    nodes = sorted({n for e in edges for n in e} | {"99999"})
    got = graph.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    ).collect()
    expect = union_find_components(nodes, edges)
    assert {r.node: r.component for r in got} == {n: c for n, (c, _) in expect.items()}


def _seasonal_naive_mae(fit, test):
    last_by_weekday = {}
    for d, v in sorted(fit):
        last_by_weekday[d.weekday()] = v
    return sum(abs(last_by_weekday[d.weekday()] - v) for d, v in test) / len(test)


@pytest.mark.parametrize("kind", ["weather", "calls"])
def test_forecasts_beat_seasonal_naive_on_the_last_four_weeks(spark, sf01, kind):
    if kind == "weather":
        series = storms.daily_weather_series(spark, sf01).withColumnRenamed("weather_minutes", "v")
        method = forecast.recent_median
    else:
        series = calls.daily_area_calls(spark, sf01).withColumnRenamed("calls", "v")
        method = forecast.weekday_median
    points = sorted((r.day, float(r.v)) for r in series.collect())
    cut = points[-1][0] - dt.timedelta(days=28)
    fit = [p for p in points if p[0] <= cut]
    test = [p for p in points if p[0] > cut]
    fitted = spark.createDataFrame(fit, "day date, v double")
    predicted = {r.day: r.forecast for r in method(fitted, "v").collect()}
    assert len(predicted) == 28 and min(predicted) == cut + dt.timedelta(days=1)
    assert all(v >= 0 for v in predicted.values())
    mae = sum(abs(predicted[d] - v) for d, v in test) / len(test)
    assert mae <= _seasonal_naive_mae(fit, test)


def test_distinct_train_estimates_within_five_percent(spark, sf01):
    est = {r.day: r.est_trains for r in analysis.approx_distinct_trains_per_day(spark, sf01).collect()}
    exact = analysis.region_rows(spark, sf01).groupBy(F.col("departure_date").alias("day")).agg(
        F.count_distinct("trust_train_id_affected").alias("n")
    )
    exact = {r.day: r.n for r in exact.collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_minute_quantiles_within_rank_window(spark, sf01):
    got = {(r.year, r.month): r for r in analysis.approx_delay_minute_quantiles_by_month(spark, sf01).collect()}
    rows = analysis.region_rows(spark, sf01).where(F.col("minutes").isNotNull())
    values = defaultdict(list)
    for r in rows.select("departure_date", "minutes").collect():
        values[(r.departure_date.year, r.departure_date.month)].append(r.minutes)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key].n == n
        for q, p in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            lo = sum(v < p for v in vs)
            hi = sum(v <= p for v in vs)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_start_stations(spark, sf01):
    got = analysis.approx_top_delay_start_stations(spark, sf01).collect()
    counts = Counter(
        r.start_stanox for r in analysis.region_rows(spark, sf01).select("start_stanox").collect() if r.start_stanox is not None
    )
    n = sum(counts.values())
    assert [r.rank for r in got] == list(range(1, 21))
    assert all(abs(r.est_rows - counts[r.start_stanox]) <= 0.001 * n for r in got)
    twentieth = sorted(counts.values(), reverse=True)[19]
    must = {c for c, k in counts.items() if k > twentieth + 0.002 * n}
    assert must <= {r.start_stanox for r in got}


def test_sample_is_reproducible_and_sized(spark, sf01):
    a = analysis.sampled_delay_audit(spark, sf01).collect()
    b = analysis.sampled_delay_audit(spark, sf01).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    region = analysis.cleaning.region_filter(tables.delay_records(spark, sf01))
    region_n = region.count()
    sd = math.sqrt(region_n * 0.01 * 0.99)
    assert abs(len(a) - 0.01 * region_n) <= 4 * sd
    assert {repr(r) for r in a} <= {repr(r) for r in region.collect()}


def test_storm_recovery_matches_a_day_by_day_search(spark, sf01):
    got = {r.storm_name: r for r in storms.storm_recovery_days(spark, sf01).collect()}
    rows = storms.per_day(storms.region_rows(spark, sf01)).select("day", "total_minutes")
    daily = {r.day: r.total_minutes for r in rows.collect()}
    last = max(daily)
    for w in tables.storm_windows(spark, sf01).collect():
        if w.end_date < w.start_date:
            assert w.storm_name not in got
            continue
        baseline = sum(daily.get(w.start_date - dt.timedelta(days=i), 0.0) for i in range(1, 29)) / 28
        day, expected = w.end_date + dt.timedelta(days=1), None
        while day <= last:
            if daily.get(day, 0.0) <= baseline:
                expected = day
                break
            day += dt.timedelta(days=1)
        assert got[w.storm_name].baseline_daily_mean == pytest.approx(baseline)
        assert got[w.storm_name].recovery_day == expected


def test_first_day_at_or_below_on_a_small_series(spark):
    from galeforce.operators.series import first_day_at_or_below

    values = [5, 4, 9, 9, 9, 1, 9, 0]
    start = dt.date(2026, 1, 1)
    series = spark.createDataFrame([(start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)], "day date, value double")
    probes = spark.createDataFrame(
        [("a", start, 4.0), ("b", start + dt.timedelta(days=1), 1.0), ("c", start + dt.timedelta(days=6), -1.0), ("d", start - dt.timedelta(days=3), 100.0)],
        "probe string, after_day date, threshold double",
    )
    got = {r.probe: r.found_day for r in first_day_at_or_below(series, probes).collect()}
    assert got == {"a": start + dt.timedelta(days=1), "b": start + dt.timedelta(days=5), "c": None, "d": start}


def test_components_include_nodes_seen_only_on_edges(spark):
    nodes = spark.createDataFrame([("00003",)], "node string")
    edges = spark.createDataFrame([("00002", "00001"), ("00004", "00005")], "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert got == {"00001": "00001", "00002": "00001", "00003": "00003", "00004": "00004", "00005": "00004"}
