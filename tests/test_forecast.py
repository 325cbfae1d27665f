"""The forecast of open deals against a plain version, and against what happened."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from estate_analytics.functions.dates import month_label
from estate_analytics.operators.forecast import open_deal_forecast
from estate_analytics.operators.mart import well_dated
from estate_analytics.plans import jobs

AS_OF = dt.date(2025, 6, 30)
DDL = "team string, status string, start_date date, closed_date date, valuation double"


def _plain(deals, as_of, months):
    """Every open deal on its own, day by day."""
    closed, watched = Counter(), Counter()
    for _, status, start, end, _ in deals:
        if start <= as_of:
            known = end is not None and end <= as_of
            days = ((end if known else as_of) - start).days
            watched[days] += 1
            if known:
                closed[days, status == "Completed"] += 1
    open_share, done, left, before, so_far = {}, {}, sum(watched.values()), 1.0, 0.0
    for day in range(2000):
        if left:
            so_far += before * closed[day, True] / left
            before *= 1 - (closed[day, True] + closed[day, False]) / left
        open_share[day], done[day] = before, so_far
        left -= watched[day]
    out = defaultdict(lambda: [0.0, 0.0])
    for team, _, start, end, value in deals:
        if start <= as_of and (end is None or end > as_of):
            age = (as_of - start).days
            for k in range(31 * months + 1):
                day = as_of + dt.timedelta(days=k + 1)
                month = day.strftime("%Y-%m")
                if (day.year - as_of.year) * 12 + day.month - as_of.month <= months:
                    chance = (done[age + k + 1] - done[age + k]) / open_share[age] if open_share[age] else 0.0
                    out[team, month][0] += chance
                    out[team, month][1] += chance * (value or 0.0)
    return out


def test_forecast_equals_the_plain_version(spark):
    rng = random.Random(4)
    deals = []
    for _ in range(600):
        start = dt.date(2024, 6, 1) + dt.timedelta(days=rng.randint(0, 500))
        status = rng.choice(["Completed", "Completed", "Abandoned", "Started"])
        end = start + dt.timedelta(days=rng.randint(0, 250)) if status != "Started" else None
        deals.append((rng.choice(["North", "South", None]), status, start, end, rng.choice([None, 250_000.0, 99.5])))
    odd = [("North", None, AS_OF, None, 1.0), ("North", "Completed", AS_OF, dt.date(2025, 1, 1), 1.0)]
    found = open_deal_forecast(spark.createDataFrame(deals + odd, DDL), AS_OF, months=6).collect()
    expected = _plain(deals, AS_OF, 6)
    assert {(r["team"], r["month"]) for r in found} == set(expected) and len(found) == 18
    for row in found:
        assert (row["expected_completions"], row["expected_value"]) == pytest.approx(tuple(expected[row["team"], row["month"]]))
    assert open_deal_forecast(spark.createDataFrame([], DDL), AS_OF).count() == 0


def test_forecast_knows_nothing_from_later_and_comes_close(spark, sf01):
    mart = jobs.deal_mart(spark, sf01).select("team", "status", "start_date", "closed_date", "valuation").cache()
    later = F.col("closed_date") > AS_OF
    then = mart.where(F.col("start_date") <= AS_OF).withColumns(
        {"status": F.when(later, "Started").otherwise(F.col("status")), "closed_date": F.when(~later, F.col("closed_date"))}
    )
    now, before = ({(r["team"], r["month"]): r for r in open_deal_forecast(m, AS_OF).collect()} for m in (mart, then))
    assert set(now) == set(before)
    for key, row in now.items():
        assert row["expected_completions"] == pytest.approx(before[key]["expected_completions"])
    done = well_dated(mart).where((F.col("start_date") <= AS_OF) & later & (F.col("status") == "Completed"))
    actual = Counter({r[0]: r[1] for r in done.groupBy(month_label("closed_date")).count().collect()})
    expected = Counter()
    for (_, month), row in now.items():
        expected[month] += row["expected_completions"]
    assert sum(abs(expected[m] - actual[m]) for m in expected) <= 0.15 * sum(actual[m] for m in expected)
