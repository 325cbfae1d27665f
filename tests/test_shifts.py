"""Level shifts of monthly counts against all ways to cut a series, on made-up counts."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from estate_analytics.operators.shifts import best_levels, completion_shifts

DEALS = "property_type string, home_region string, status string, start_date date, closed_date date"


def _cost(counts, cuts):
    found = 0.0
    for a, b in zip(cuts, [*cuts[1:], len(counts)]):
        n = sum(counts[a:b])
        found += 3 * math.log(len(counts)) - (2 * n * math.log(n / (b - a)) if n else 0.0)
    return found


def test_levels_cost_least_of_all_cuts():
    rng = random.Random(3)
    for size in (1, 2, 5, 9, 12):
        for _ in range(12):
            counts = [rng.choice([0, 3, 20, 25, 60]) for _ in range(size)]
            every = [
                [0, *cuts]
                for k in range(size)
                for cuts in itertools.combinations(range(1, size), k)
                if k == 0 or all(b - a >= 3 for a, b in zip([0, *cuts], [*cuts, size]))
            ]
            assert _cost(counts, best_levels(counts)) == pytest.approx(min(_cost(counts, cuts) for cuts in every))


def test_shifts_of_completions(spark):
    # Flats in London double from July on; detached homes in Scotland stay as they are but for quiet months.
    rows = []
    for month in range(1, 13):
        day = dt.date(2025, month, 9)
        rows += [("Flat", "London", "Completed", dt.date(2025, 1, 1), day)] * (60 if month < 7 else 120)
        rows += [("Detached", None, "Completed", dt.date(2025, 1, 1), day)] * (month % 2)
    rows += [("Flat", "London", "Started", dt.date(2025, 1, 1), None), ("Flat", "London", "Completed", dt.date(2025, 1, 1), dt.date(2026, 3, 1))]
    found = sorted(tuple(r) for r in completion_shifts(spark.createDataFrame(rows, DEALS)).collect())
    flats = ("2025-07", 60.0, 120.0, 6)
    assert [r for r in found if r[0] == "Flat"] == [("Flat", "All", *flats), ("Flat", "London", *flats)]
    assert {r[:3] for r in found} == {("Flat", "All", "2025-07"), ("Flat", "London", "2025-07"), ("All", "All", "2025-07"), ("All", "London", "2025-07")}
    assert completion_shifts(spark.createDataFrame([], DEALS)).count() == 0
