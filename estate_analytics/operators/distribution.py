"""Medians, quantiles and distinct counts per group, exact or bounded-error.

The exact median never gathers a whole group: a quantile sketch first brackets
the middle ranks, then only the distinct values inside that bracket (with their
counts) are ranked. The bracket holds about ``6 / accuracy`` of the group, so the
work per group stays bounded however large the group grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.functions.dates import days_between
from estate_analytics.schemas import COMPLETED

DEFAULT_ACCURACY = 100_000


def exact_median_by(
    df: DataFrame, key: str, value: str, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """``key, num_rows, median`` over non-null ``value``: the middle value, or the
    mean of the two middle values for an even count.

    ``percentile_approx`` guarantees a rank error of at most ``n / accuracy``, so
    the values at ranks ``0.5 ± 3 / accuracy`` bracket both middle ranks. Values
    below the bracket are only counted; values inside are grouped by value and
    ranked by a running count, which needs one row per distinct value.
    """
    data = df.select(F.col(key).alias("_k"), F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    margin = 3.0 / accuracy
    bounds = data.groupBy("_k").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", max(0.0, 0.5 - margin), accuracy).alias("_lo"),
        F.percentile_approx("_v", min(1.0, 0.5 + margin), accuracy).alias("_hi"),
    )
    # Null is a group of its own, so every join on the key is null-safe.
    b = bounds.withColumnRenamed("_k", "_bk")
    located = data.join(b, data["_k"].eqNullSafe(b["_bk"])).drop("_bk")
    below = located.groupBy("_k").agg(
        F.sum((F.col("_v") < F.col("_lo")).cast("bigint")).alias("_below"), F.first("_n").alias("_n")
    ).withColumnRenamed("_k", "_wk")
    inside = (
        located.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy("_k", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy("_k").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        inside.join(below, inside["_k"].eqNullSafe(below["_wk"]))
        .drop("_wk")
        .withColumn("_upto", F.col("_below") + F.sum("_c").over(w))
        .withColumn("_from", F.col("_upto") - F.col("_c"))
    )
    # 0-based ranks of the two middle values (equal for an odd count).
    r1 = F.floor((F.col("_n") - 1) / 2)
    r2 = F.floor(F.col("_n") / 2)
    picks = ranked.select(
        "_k",
        "_n",
        F.when((F.col("_from") <= r1) & (r1 < F.col("_upto")), F.col("_v")).alias("_m1"),
        F.when((F.col("_from") <= r2) & (r2 < F.col("_upto")), F.col("_v")).alias("_m2"),
    )
    medians = picks.groupBy("_k", "_n").agg(
        ((F.max("_m1") + F.max("_m2")) / 2).alias("median")
    )
    return medians.select(
        F.col("_k").alias(key), F.col("_n").alias("num_rows"), "median"
    )


def median_valuation_by_region(homes: DataFrame) -> DataFrame:
    """Exact median valuation per region over distinct property records."""
    distinct = homes.dropDuplicates().where(F.col("valuation").isNotNull())
    return exact_median_by(distinct, "region", "valuation").select(
        "region",
        F.col("num_rows").alias("num_properties"),
        F.col("median").alias("median_valuation"),
    )


def approx_quantiles_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact count and approximate quantiles (rank error at most n / accuracy)
    per group, from a mergeable sketch: one pass, map-side combined."""
    qs = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), qs.alias("_q"))
    return grouped.select(
        *keys, "_n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )


def approx_completion_days_quantiles(facts: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of days to complete, by property type."""
    done = facts.where(
        (F.col("status") == COMPLETED)
        & F.col("start_date").isNotNull()
        & F.col("completion_date").isNotNull()
    ).withColumn("_days", days_between("completion_date", "start_date"))
    out = approx_quantiles_by(
        done, ["property_type"], "_days", [0.5, 0.9, 0.99], ["p50_days", "p90_days", "p99_days"]
    )
    return out.select(
        "property_type",
        F.col("_n").alias("num_completed"),
        *[F.col(c).cast("int").alias(c) for c in ("p50_days", "p90_days", "p99_days")],
    )


def approx_valuation_quantiles(homes: DataFrame) -> DataFrame:
    """Quartiles of valuation by region, repeats included."""
    valued = homes.where(F.col("valuation").isNotNull())
    out = approx_quantiles_by(valued, ["region"], "valuation", [0.25, 0.5, 0.75], ["q1", "q2", "q3"])
    return out.select("region", F.col("_n").alias("num_properties"), "q1", "q2", "q3")


def approx_distinct_customers_monthly(deals: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-null buyers per start month (HyperLogLog++)."""
    return deals.groupBy(F.date_format("start_date", "yyyy-MM").alias("start_month")).agg(
        F.approx_count_distinct("customer_id", rsd=relative_error).alias("approx_customers")
    )
