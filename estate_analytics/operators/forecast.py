"""Forecast of the open deals that each team will complete in the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.functions.dates import date_lit, days_between, month_label
from estate_analytics.functions.metrics import count_where, exact_total
from estate_analytics.operators.mart import well_dated
from estate_analytics.schemas import COMPLETED, DEFAULT_AS_OF


def _months_after(as_of: dt.date, months: int) -> list[tuple[dt.date, int, int]]:
    """First day of each month that follows the month of ``as_of``, with the days from
    ``as_of`` to the last day before it and to its own last day."""
    firsts = [dt.date(as_of.year + (as_of.month + k) // 12, (as_of.month + k) % 12 + 1, 1) for k in range(months + 1)]
    return [(a, (a - as_of).days - 1, (b - as_of).days - 1) for a, b in zip(firsts, firsts[1:])]


def completion_curve(mart: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """``day, open_share, completed_share``: the shares of deals still open and completed
    by the end of each day after their start, from day 0 to ``days``.

    Only what was known on ``as_of`` counts: a deal closed later was watched until then
    (the Kaplan-Meier and Aalen-Johansen estimates). Deals are counted per day before any
    running total, so the windows hold days, not deals.
    """
    today = date_lit(as_of)
    closed = F.coalesce(F.col("closed_date") <= today, F.lit(False))
    every_day = mart.sparkSession.range(days + 1).select(
        F.col("id").cast("int").alias("day"), *(F.lit(0).cast("bigint").alias(c) for c in ("n", "closed", "completed"))
    )
    counts = (
        mart.where(F.col("start_date") <= today)
        .groupBy(days_between(F.when(closed, F.col("closed_date")).otherwise(today), "start_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            count_where(closed).alias("closed"),
            count_where(closed & (F.col("status") == COMPLETED)).alias("completed"),
        )
        .unionByName(every_day)
        .groupBy("day")
        .agg(*(F.sum(c).alias(c) for c in ("n", "closed", "completed")))
    )
    in_time = Window.orderBy("day")  # one row per day of a deal's life
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    rest = F.sum("n").over(in_time.rowsBetween(0, Window.unboundedFollowing))
    curve = counts.withColumn("at_risk", rest).withColumn(
        "open_share", F.product(1 - F.coalesce(F.try_divide("closed", "at_risk"), F.lit(0.0))).over(so_far)
    )
    step = F.lag("open_share", 1, 1.0).over(in_time) * F.coalesce(F.try_divide("completed", "at_risk"), F.lit(0.0))
    return curve.withColumn("step", step).select("day", "open_share", F.sum("step").over(so_far).alias("completed_share"))


def open_deal_forecast(mart: DataFrame, as_of: dt.date = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Expected completions of the deals open on ``as_of``, and their home value, per team and month.

    A deal that has been open for so many days completes in a later month with the share of
    deals that did so among all that were open as long. Open deals are first counted per team
    and age, so the joins with the curve see ages, not deals. Deals that closed before
    they started and those without a known status are left out; deals without a team form
    one of their own. Missing valuations add nothing.
    """
    today = date_lit(as_of)
    deals = well_dated(mart)
    still_open = deals.where((F.col("start_date") <= today) & F.coalesce(F.col("closed_date") > today, F.lit(True)))
    waiting = still_open.groupBy("team", days_between(today, "start_date").alias("age")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(exact_total("valuation"), F.lit(0.0)).alias("value")
    )
    spans = _months_after(as_of, months)
    oldest = deals.where(F.col("start_date") <= today).agg(days_between(today, F.min("start_date"))).first()[0] or 0
    in_time = Window.orderBy("day")  # one row per day of a deal's life

    def chance(after: int, until: int) -> Column:
        done = F.lead("completed_share", until).over(in_time) - F.lead("completed_share", after).over(in_time)
        return F.greatest(F.coalesce(F.try_divide(done, "open_share"), F.lit(0.0)), F.lit(0.0))

    chances = (
        completion_curve(deals, as_of, oldest + spans[-1][2])
        .select(F.col("day").alias("age"), *(chance(a, b).alias(str(k)) for k, (_, a, b) in enumerate(spans)))
        .select("age", F.inline(F.array(*(F.struct(F.lit(s[0]).alias("first"), F.col(str(k)).alias("chance")) for k, s in enumerate(spans)))))
    )
    return (
        waiting.join(chances, "age")
        .groupBy("team", month_label("first").alias("month"))
        .agg(
            F.sum(F.col("n") * F.col("chance")).alias("expected_completions"),
            F.sum(F.col("value") * F.col("chance")).alias("expected_value"),
        )
        .select(today.alias("as_of"), "team", "month", "expected_completions", "expected_value")
    )
