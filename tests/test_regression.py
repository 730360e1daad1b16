"""Adjusted effects against a direct least-squares solution with one column per level."""

from __future__ import annotations

import numpy as np
import pytest

from galeforce.operators.regression import adjusted_effect
from galeforce.plans import history, joint


def direct(rows: list[tuple]) -> tuple:
    """days, flagged days, effect and standard error of (outer, inner, flag, value) rows."""
    levels = [sorted({row[i] for row in rows}) for i in (0, 1)]
    columns = [[float(row[i] == level) for row in rows] for i in (0, 1) for level in levels[i]]
    flag, value = (np.array([float(row[i]) for row in rows]) for i in (2, 3))
    others = np.array(columns).T
    x = np.column_stack([others, flag])
    rank = np.linalg.matrix_rank(x)
    if rank == np.linalg.matrix_rank(others):
        return len(rows), int(flag.sum()), None, None
    found = np.linalg.lstsq(x, value, rcond=None)[0]
    left = ((value - x @ found) ** 2).sum()
    free = flag - others @ np.linalg.lstsq(others, flag, rcond=None)[0]
    error = np.sqrt(left / (len(rows) - rank) / (free**2).sum()) if len(rows) > rank else None
    return len(rows), int(flag.sum()), found[-1], error


def close(found, expected) -> bool:
    return found == expected if found is None or expected is None else abs(found - expected) < 1e-6 * max(1, abs(expected))


def test_effects_equal_a_direct_solution(spark):
    random = np.random.default_rng(1)
    cases = {
        f"case {i}": [(int(a), int(b), bool(f), float(v)) for a, b, f, v in zip(random.integers(0, 4, n), random.integers(0, 5, n), random.random(n) < 0.3, 1000 + 50 * random.random(n))]
        for i, n in enumerate([3, 5, 9, 12, 15, 40, 80, 200])
    }
    cases["one flagged level"] = [(i % 3, i // 3, i // 3 == 1, float(i)) for i in range(12)]
    cases["never flagged"] = [(i % 3, i // 3, False, float(i)) for i in range(12)]
    rows = [(name, *row) for name, some in cases.items() for row in some]
    frame = spark.createDataFrame(rows, "measure string, outer int, inner int, flag boolean, value double")
    found = {row.measure: tuple(row)[1:] for row in adjusted_effect(frame).collect()}
    for name, some in cases.items():
        assert all(map(close, found[name], direct(some))), (name, found[name], direct(some))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_storm_effect_equals_a_direct_solution(spark, tables_root, folder):
    panel = joint.daily_rail_call_panel(spark, f"{tables_root}/{folder}").collect()
    found = {row.measure: tuple(row)[1:] for row in joint.adjusted_storm_effect(spark, f"{tables_root}/{folder}").collect()}
    for measure, value in (("delay_minutes", lambda r: r.weather_minutes + r.non_weather_minutes), ("calls", lambda r: r.calls)):
        rows = [(r.day.weekday(), (r.day.year, r.day.month), r.storm_day, value(r)) for r in panel if r.day and value(r) is not None]
        assert all(map(close, found[measure], direct(rows)))


def test_gaps_between_overlapping_ranges(spark):
    ranges = [("x", 1, 10), ("x", 2, 4), ("x", 11, 12), ("x", 15, 15), ("x", 15, 15), ("x", 20, 22), ("y", 5, 5)]
    frame = spark.createDataFrame(ranges, "source string, a int, b int")
    frame = frame.selectExpr("source", "date_add(date'2024-01-01', a) first_day", "date_add(date'2024-01-01', b) last_day")
    found = history.gaps_between(frame).selectExpr("source", "day(first_day) - 1", "day(last_day) - 1").collect()
    assert sorted(map(tuple, found)) == [("x", 13, 14), ("x", 16, 19)]
