"""Satisfaction statistics over customer_feedback rows without materialising them.

customer_feedback is csat ⟕ deals ⟕ customers: a survey repeats once per
delivered row of its deal and once per customers row carrying the deal's
customer id. Reports on it only need counts and score sums per group, so the
surveys are first aggregated per (deal customer id, grouping keys) and only
those aggregates meet the customers table. A very active account then costs
one row per group instead of one per survey, and the join has no hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.metrics import percentage

STAT_COLUMNS = ("n_rows", "score_sum", "score_count", "n_perfect")


def feedback_stats(
    csat: DataFrame,
    deals: DataFrame,
    customers: DataFrame,
    survey_keys: Sequence[tuple[str, Column]] = (),
    deal_keys: Sequence[tuple[str, Column]] = (),
    customer_keys: Sequence[str] = (),
) -> DataFrame:
    """Sufficient statistics of customer_feedback grouped by the given keys.

    ``survey_keys`` and ``deal_keys`` are ``(name, expression)`` pairs over the
    aliases ``s`` (csat) and ``d`` (deals); ``customer_keys`` are customers
    columns, null for a survey whose deal or customer is unknown. Returns the
    keys plus ``n_rows, score_sum, score_count, n_perfect``.
    """
    s, d = csat.alias("s"), deals.alias("d")
    key_exprs = [e.alias(n) for n, e in list(survey_keys) + list(deal_keys)]
    key_names = [n for n, _ in list(survey_keys) + list(deal_keys)]
    per_customer = (
        s.join(d, F.col("s.transaction_id") == F.col("d.transaction_id"), "left")
        .groupBy(F.col("d.customer_id").alias("_deal_customer_id"), *key_exprs)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col("s.score").cast("bigint")).alias("score_sum"),
            F.count(F.col("s.score")).alias("score_count"),
            F.count(F.when(F.col("s.score") == 5, 1)).alias("n_perfect"),
        )
    )
    if customer_keys:
        c = customers.select(
            F.col("customer_id").alias("_customer_id"), *[F.col(k) for k in customer_keys]
        )
        joined = per_customer.join(
            c, per_customer["_deal_customer_id"] == c["_customer_id"], "left"
        )
        weight = F.lit(1)
    else:
        mult = (
            customers.where(F.col("customer_id").isNotNull())
            .groupBy(F.col("customer_id").alias("_customer_id"))
            .agg(F.count(F.lit(1)).alias("_n_customer_rows"))
        )
        joined = per_customer.join(
            mult, per_customer["_deal_customer_id"] == mult["_customer_id"], "left"
        )
        weight = F.coalesce(F.col("_n_customer_rows"), F.lit(1))
    return joined.groupBy(*key_names, *customer_keys).agg(
        *[F.sum(F.col(c) * weight).alias(c) for c in STAT_COLUMNS]
    )


def satisfaction_metrics(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``num_responses, average_scores, perfect_score, percent_perfect`` per key
    from statistics that may hold several rows per key."""
    sums = stats.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in STAT_COLUMNS])
    return sums.select(
        *keys,
        F.col("n_rows").cast("bigint").alias("num_responses"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("score_count")).alias(
            "average_scores"
        ),
        F.col("n_perfect").cast("bigint").alias("perfect_score"),
        percentage("n_perfect", "n_rows").alias("percent_perfect"),
    )


def team_of(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Attach a team to statistics keyed by ``solicitor_name``.

    Distinct (solicitor_name, team) pairs match on exact text; a name with two
    teams counts under each; an unmapped name is its own team (null stays null).
    The map does not grow with the deals, so the planner broadcasts it by size.
    """
    pairs = teams.select("solicitor_name", "team").distinct().withColumnRenamed(
        "solicitor_name", "_map_solicitor"
    )
    joined = stats.join(pairs, stats["solicitor_name"] == pairs["_map_solicitor"], "left")
    return joined.withColumn("team", F.coalesce(F.col("team"), F.col("solicitor_name"))).drop(
        "_map_solicitor"
    )
