"""Adjusted solicitor rates and mergeable buyer counts, on made-up deals and the small tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from estate_analytics.operators.buyers import buyer_sketches, distinct_buyers, distinct_buyers_any_period
from estate_analytics.operators.league import solicitor_league
from estate_analytics.plans import jobs

DEALS = "solicitor_name string, property_type string, home_region string, valuation double, status string"


def _closed(name, kind, n, done):
    return [(name, kind, "London", 2e5, "Completed" if k < done else "Abandoned") for k in range(n)]


def test_the_mix_of_deals_no_longer_counts(spark):
    # Flats complete in half of all cases, houses in nine of ten, whoever handles them; only Slow is worse at both.
    rows = _closed("Flats", "Flat", 900, 450) + _closed("Flats", "Detached", 100, 90)
    rows += _closed("Houses", "Flat", 100, 50) + _closed("Houses", "Detached", 900, 810)
    rows += _closed("Slow", "Flat", 500, 150) + _closed("Slow", "Detached", 500, 350)
    rows += _closed("New", "Detached", 2, 0) + _closed(None, "Flat", 50, 0) + [("Flats", "Flat", None, None, "Started")]
    found = {r["solicitor_name"]: r for r in solicitor_league(spark.createDataFrame(rows, DEALS)).collect()}
    assert set(found) == {"Flats", "Houses", "Slow", "New"}
    flats, houses = found["Flats"], found["Houses"]
    assert (flats["num_closed"], flats["completion_rate"], houses["completion_rate"]) == (1000, 0.54, 0.86)
    assert flats["adjusted_rate"] == pytest.approx(houses["adjusted_rate"], abs=0.04)
    assert found["Slow"]["standing"] == "below" and flats["standing"] == houses["standing"] == "above"
    assert found["New"]["completion_rate"] == 0 and found["New"]["standing"] == "usual"
    assert all(0 <= r["low"] <= r["adjusted_rate"] <= r["high"] <= 1 for r in found.values())
    assert solicitor_league(spark.createDataFrame([], DEALS)).count() == 0


def test_every_solicitor_has_a_place(spark, odd):
    mart = jobs.deal_mart(spark, odd)
    closed = mart.where("status IN ('Completed', 'Abandoned') AND solicitor_name IS NOT NULL")
    found = solicitor_league(mart)
    assert found.count() == closed.select("solicitor_name").distinct().count()
    assert found.agg({"num_closed": "sum"}).first()[0] == closed.count()
    assert found.where("adjusted_rate IS NULL OR isnan(adjusted_rate)").count() == 0


def test_merged_sketches_come_close_to_exact_counts(spark):
    rng = random.Random(9)
    rows = [
        (dt.date(2024, rng.randint(1, 6), 5), rng.choice(["London", "Scotland", None]), rng.choice([f"c{rng.randint(1, 9000)}", " C1 ", "", None]))
        for _ in range(40_000)
    ]
    sketches = buyer_sketches(spark.createDataFrame(rows, "start_date date, home_region string, customer_id string"))
    found = {tuple(r)[:3]: r["num_buyers"] for r in distinct_buyers_any_period(sketches).collect()}
    assert len(found) == 21 * 4
    for (first, last, region), estimate in found.items():
        exact = {
            who.strip().lower() for day, where, who in rows
            if who and first <= day.strftime("%Y-%m") <= last and region in ("All", where or "Unknown")
        }
        assert estimate == pytest.approx(len(exact), rel=0.05)
    assert distinct_buyers(sketches).first()["num_buyers"] == found["2024-01", "2024-06", "All"]
    assert distinct_buyers_any_period(sketches.limit(0)).count() == 0
