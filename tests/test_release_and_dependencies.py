"""Hidden counts against every table an outsider could think of; column dependencies against all pairs of rows."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from estate_analytics.operators.dependencies import _agreement, column_dependencies
from estate_analytics.operators.release import MIN_DEALS, hidden_cells, with_totals
from estate_analytics.plans import jobs, runs


def possible_tables(shown: np.ndarray, hidden: np.ndarray, largest: int) -> np.ndarray:
    """All tables with totals, of cells up to ``largest``, that agree with what is shown."""
    rows, columns = shown.shape[0] - 1, shown.shape[1] - 1
    choices = [
        range(largest + 1) if hidden[r, c] else [shown[r, c]] for r in range(rows) for c in range(columns)
    ]
    inner = np.stack(np.meshgrid(*choices, indexing="ij"), axis=-1).reshape(-1, rows, columns)
    wide = np.concatenate([inner, inner.sum(axis=2, keepdims=True)], axis=2)
    whole = np.concatenate([wide, wide.sum(axis=1, keepdims=True)], axis=1)
    return whole[((whole == shown) | hidden).all(axis=(1, 2))]


@pytest.mark.parametrize("seed", range(60))
def test_no_small_count_can_be_told_from_a_large_one(seed):
    rng = np.random.default_rng(seed)
    shape = [(2, 2), (2, 3), (1, 3), (1, 1)][seed % 4]
    table = with_totals(rng.choice([0, 0, 1, 2, 3, 4, 5, 6], size=shape))
    hidden = hidden_cells(table, min_deals=3)
    tables = possible_tables(table, hidden, largest=9)
    assert len(tables)
    small = (table > 0) & (table < 3)
    assert hidden[small].all()
    assert (tables.max(axis=0)[small] >= 3).all(), table
    if not small.any():
        assert not hidden.any()


def test_release_shows_true_counts_and_no_small_ones(spark, sf01):
    deals = runs.deal_mart(spark, sf01).where("status = 'Completed' and closed_date >= coalesce(start_date, closed_date)").collect()
    true = defaultdict(int)
    for r in deals:
        for region in (r["home_region"] or "Unknown", "All"):
            for kind in (r["property_type"] or "Unknown", "All"):
                true[f"{r['closed_date']:%Y-%m}", region, kind] += 1
    rows = runs.kpi_release_safe(spark, sf01).collect()
    assert {k for k in true} <= {(r["month"], r["home_region"], r["property_type"]) for r in rows}
    for r in rows:
        n = true.get((r["month"], r["home_region"], r["property_type"]), 0)
        assert r["num_completed"] == (None if r["hidden"] else n)
        assert r["hidden"] or n == 0 or n >= MIN_DEALS
    assert any(not r["hidden"] and r["num_completed"] for r in rows)


def determined(rows: list[tuple], of: tuple[int, ...], to: int) -> bool:
    seen = {}
    return all(seen.setdefault(tuple(r[i] for i in of), r[to]) == r[to] for r in rows)


@pytest.mark.parametrize("seed", range(4))
def test_dependencies_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(60):
        a, b = rng.choice(["x", "y", "z", None]), rng.choice([1, 2, None])
        # Made-up rules: c follows from a, d from a and b, f never changes; e is free.
        rows.append((a, b, {"x": 1, "y": 1, "z": None, None: 2}[a], f"{a}{b}", rng.choice("pq"), "same"))
    table = spark.createDataFrame(rows + rows[:5], "a string, b int, c int, d string, `e.1` string, f string")
    names = table.columns
    want = set()
    for size in range(3):
        for of in combinations(range(6), size):
            for to in set(range(6)) - set(of):
                parts = [p for k in range(size) for p in combinations(of, k)]
                if determined(rows, of, to) and not any(determined(rows, p, to) for p in parts):
                    want.add((tuple(names[i] for i in of), names[to]))
    got = column_dependencies(table).collect()
    assert {(tuple(r["determinant"]), r["dependent"]) for r in got} == want
    for r in got:
        at = [names.index(c) for c in r["determinant"]]
        assert (r["num_values"], r["num_rows"]) == (len({tuple(x[i] for i in at) for x in rows}), 65)


def test_dependencies_of_empty_table_and_delivered_tables(spark, sf001):
    assert column_dependencies(spark.createDataFrame([], "a string, b int")).collect() == []
    found = {(r["table_name"], tuple(r["determinant"]), r["dependent"]) for r in jobs.column_dependencies(spark, sf001).collect()}
    assert ("solicitor_teams", ("solicitor_name",), "team") in found


def test_only_open_columns_travel_with_a_value(spark):
    rows = [("a", "bc", 1, 1), ("ab", "c", 2, 1), ("ab", "c", 3, 2), (None, "x", 4, 1), ("", "x", 5, 1)]
    table = spark.createDataFrame(rows, "p string, q string, r int, s int")
    seen = _agreement(table, {("p", "q"): {"s"}, ("p",): {"q", "r"}}, 1)
    assert seen["p", "q"] == {"num_values": 4, "num_rows": 5, "differ": {"s"}}  # r differs too, but isn't asked for
    assert seen["p",] == {"num_values": 4, "num_rows": 5, "differ": {"r"}}


@pytest.mark.parametrize("report", [runs.moving_chains, runs.kpi_change_points, runs.kpi_release_safe, runs.open_deal_forecast])
def test_reports_do_not_write_the_whole_mart(spark, sf001, monkeypatch, report):
    def whole(*_):
        raise AssertionError("a report needs a few columns of the mart only")

    monkeypatch.setattr(runs, "deal_mart", whole)
    assert report(spark, sf001).columns
