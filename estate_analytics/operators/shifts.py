"""Months in which a KPI moved to another level."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.dates import date_lit, month_label
from estate_analytics.operators.mart import well_dated
from estate_analytics.schemas import COMPLETED, DEFAULT_AS_OF
from estate_analytics.sources.layers import stored

MIN_MONTHS = 3
SHIFTS = "property_type string, home_region string, month string, level_before double, level_after double, num_months bigint"


def best_levels(counts: list[int], min_months: int = MIN_MONTHS) -> list[int]:
    """Where each level starts, the first at 0, when a series of counts is cut at the least cost.

    Optimal partitioning: the cost of a level is how badly one mean explains its counts (the
    Poisson deviance), and every further level has to save three times the logarithm of the number of
    months, so that chance alone makes none. No level is shorter than ``min_months``.
    """
    size = len(counts)
    total = np.concatenate([[0], np.cumsum(counts)])
    cost = [-math.inf if k == 0 else math.inf for k in range(size + 1)]
    cost[0] = 0.0
    start = [0] * (size + 1)
    for end in range(1, size + 1):
        for begin in range(end):
            if end - begin >= min_months or (begin == 0 and end == size):
                n = int(total[end] - total[begin])
                deviance = -2 * n * math.log(n / (end - begin)) if n else 0.0
                if cost[begin] + deviance + 3 * math.log(size) < cost[end]:
                    cost[end], start[end] = cost[begin] + deviance + 3 * math.log(size), begin
    cuts, end = [], size
    while end:
        end = start[end]
        cuts.append(end)
    return cuts[::-1]


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("month")
    counts, months = series["n"].tolist(), series["month"].tolist()
    cuts = [*best_levels(counts), len(counts)]
    means = [sum(counts[a:b]) / (b - a) for a, b in zip(cuts, cuts[1:])]
    kind, region = series["property_type"].iloc[0], series["home_region"].iloc[0]
    rows = [(kind, region, months[at], means[k], means[k + 1], cuts[k + 2] - at) for k, at in enumerate(cuts[1:-1])]
    return pd.DataFrame(rows, columns=["property_type", "home_region", "month", "level_before", "level_after", "num_months"])


def completion_shifts(mart: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Months from which on completions ran at another level, per home type and region.

    ``All`` stands for all types or regions, ``Unknown`` for homes without one. Each row has the mean number of
    completions a month before and after, and how many months the new level lasted. Quiet months count as
    zero, from the first completion of all to the month of ``as_of``. Deals are counted before the
    series are made, so a series has one row per month.
    """
    month = F.trunc("closed_date", "month")
    done = well_dated(mart).where((F.col("status") == COMPLETED) & (F.col("closed_date") <= date_lit(as_of)))
    counts = stored(done.groupBy("property_type", "home_region", month.alias("on")).agg(F.count(F.lit(1)).alias("n")), "completions")
    first = counts.agg(F.min("on")).first()[0]
    every = F.sequence(F.lit(first).cast("date"), date_lit(as_of.replace(day=1)), F.expr("interval 1 month"))

    def labels(c: str):
        return F.explode(F.array(F.coalesce(c, F.lit("Unknown")), F.lit("All"))).alias(c)

    summed = counts.select(labels("property_type"), "home_region", "on", "n").select("property_type", labels("home_region"), "on", "n")
    quiet = summed.select("property_type", "home_region").distinct().select("*", F.explode(every).alias("on"), F.lit(0).cast("bigint").alias("n"))
    series = (
        summed.unionByName(quiet)
        .groupBy("property_type", "home_region", month_label("on").alias("month"))
        .agg(F.sum("n").alias("n"))
    )
    return series.groupBy("property_type", "home_region").applyInPandas(_shifts, SHIFTS)
