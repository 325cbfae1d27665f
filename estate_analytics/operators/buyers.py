"""Distinct buyers over any months and regions, from sketches that are stored once.

Distinct counts can't be added up: who buys in two months is one buyer. A sketch per month
and region is a few kilobytes however many deals it covers, and sketches of any months and regions
can be merged. So a new question reads sketches, never deals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.dates import month_label
from estate_analytics.operators.mart import match_key

#: 2^12 registers: an estimate is off by 1.6% on average, and by less than 5% in 99.8% of cases.
SKETCH_BITS = 12


def buyer_sketches(mart: DataFrame) -> DataFrame:
    """``month, region, buyers``: a sketch of who started a deal in each month and home region.

    Ids are compared without regard to case and surrounding white space; blank ones don't count.
    Homes without a known region have a null one.
    """
    return (
        mart.select(month_label("start_date").alias("month"), F.col("home_region").alias("region"), match_key("customer_id").alias("buyer"))
        .where("month IS NOT NULL AND buyer <> ''")
        .groupBy("month", "region")
        .agg(F.hll_sketch_agg("buyer", F.lit(SKETCH_BITS)).alias("buyers"))
    )


def distinct_buyers(sketches: DataFrame, *by: str) -> DataFrame:
    """``by`` and ``num_buyers``: the merged sketches of each group, or of all of them."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return sketches.groupBy(*by).agg(merged.alias("num_buyers"))


def distinct_buyers_any_period(sketches: DataFrame) -> DataFrame:
    """``first_month, last_month, region, num_buyers`` for every span of months, per region and
    for all regions together (``region`` is ``All``; ``Unknown`` for homes without one).

    The work grows with the months and regions, not with the deals.
    """
    region = F.coalesce("region", F.lit("Unknown"))
    rows = sketches.select("month", F.explode(F.array(region, F.lit("All"))).alias("region"), "buyers")
    months = sketches.select("month").distinct()
    spans = months.toDF("first_month").join(months.toDF("last_month"), F.col("first_month") <= F.col("last_month"))
    within = F.col("month").between(F.col("first_month"), F.col("last_month"))
    return distinct_buyers(rows.join(F.broadcast(spans), within), "first_month", "last_month", "region")
