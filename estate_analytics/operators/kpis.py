"""Operational KPIs: completion times, drop-off, satisfaction by region and team,
solicitor performance and where open deals wait.

Counts are over delivered deal rows (repeats and earlier states included) unless
a function says it works on current states.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.dates import date_lit, days_between, month_label, parse_iso_date
from estate_analytics.functions.metrics import count_where, percentage
from estate_analytics.operators.feedback import feedback_stats, satisfaction_metrics, team_of
from estate_analytics.schemas import (
    ABANDONED,
    COMPLETED,
    DEFAULT_AS_OF,
    OPEN_STATUSES,
)


def time_to_completion(facts: DataFrame, by: tuple[str, ...] = ("property_type", "region")) -> DataFrame:
    """Days from start to completion of Completed fact rows with both dates,
    by ``by`` (home type and region by default). Negative spans count."""
    done = facts.where(
        (F.col("status") == COMPLETED)
        & F.col("start_date").isNotNull()
        & F.col("completion_date").isNotNull()
    ).withColumn("days", days_between("completion_date", "start_date"))
    return done.groupBy(*by).agg(
        F.count(F.lit(1)).alias("num_completed"),
        F.avg("days").alias("avg_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )


def drop_off_rate(deals: DataFrame) -> DataFrame:
    """Per start month: deal rows, abandoned rows and their share in percent."""
    return (
        deals.groupBy(month_label("start_date").alias("start_month"))
        .agg(
            F.count(F.lit(1)).alias("num_transactions"),
            count_where(F.col("status") == ABANDONED).alias("num_abandoned"),
        )
        .withColumn("drop_off_pct", percentage("num_abandoned", "num_transactions"))
    )


def csat_by_region(csat: DataFrame, deals: DataFrame, customers: DataFrame) -> DataFrame:
    """Satisfaction metrics of customer_feedback by the customer's region."""
    stats = feedback_stats(csat, deals, customers, customer_keys=["region"])
    return satisfaction_metrics(stats, ["region"])


def _team_stats(
    csat: DataFrame, deals: DataFrame, customers: DataFrame, teams: DataFrame, survey_keys=()
) -> DataFrame:
    stats = feedback_stats(
        csat,
        deals,
        customers,
        survey_keys=survey_keys,
        deal_keys=[("solicitor_name", F.col("d.solicitor_name"))],
    )
    return team_of(stats, teams)


def csat_by_team(
    csat: DataFrame, deals: DataFrame, customers: DataFrame, teams: DataFrame
) -> DataFrame:
    """Satisfaction metrics by solicitor team; an unmapped solicitor is a team."""
    return satisfaction_metrics(_team_stats(csat, deals, customers, teams), ["team"])


def team_monthly_csat(
    csat: DataFrame, deals: DataFrame, customers: DataFrame, teams: DataFrame
) -> DataFrame:
    """Satisfaction metrics per (team, survey month)."""
    stats = _team_stats(
        csat, deals, customers, teams,
        survey_keys=[("survey_month", month_label(F.col("s.survey_date")))],
    )
    return satisfaction_metrics(stats, ["team", "survey_month"])


def solicitor_performance(
    deals: DataFrame, csat: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per solicitor (null a group): caseload, completions, abandonments,
    completion rate, mean days to complete, and mean survey score.

    Deals and surveys are aggregated separately and then joined, so surveys can
    never inflate the caseload; a hot solicitor is combined map-side.
    """
    completed = F.col("status") == COMPLETED
    days = F.when(completed, days_between(parse_iso_date("completion_date"), "start_date"))
    work = deals.groupBy("solicitor_name").agg(
        F.count(F.lit(1)).alias("num_transactions"),
        count_where(completed).alias("num_completed"),
        count_where(F.col("status") == ABANDONED).alias("num_abandoned"),
        F.avg(days).alias("avg_days"),
    )
    scores = feedback_stats(
        csat, deals, customers, deal_keys=[("solicitor_name", F.col("d.solicitor_name"))]
    ).where(F.col("solicitor_name").isNotNull())
    scores = scores.select(
        F.col("solicitor_name").alias("_score_solicitor"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("score_count")).alias("avg_score"),
    )
    return work.join(scores, work["solicitor_name"] == scores["_score_solicitor"], "left").select(
        "solicitor_name",
        "num_transactions",
        "num_completed",
        "num_abandoned",
        percentage("num_completed", "num_transactions").alias("completion_pct"),
        "avg_days",
        "avg_score",
    )


def stage_bottlenecks(deals: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open deal rows (Started, Under Offer) by current stage, with their age in
    days on ``as_of`` counted from the start date."""
    age = days_between(date_lit(as_of), "start_date")
    return (
        deals.where(F.col("status").isin(*OPEN_STATUSES))
        .groupBy("current_stage")
        .agg(
            F.count(F.lit(1)).alias("num_open"),
            F.avg(age).alias("avg_age_days"),
            F.max(age).alias("max_age_days"),
        )
    )


def team_performance(
    deals: DataFrame, csat: DataFrame, customers: DataFrame, teams: DataFrame
) -> DataFrame:
    """Solicitor performance rolled up to teams (an unmapped solicitor is a team).

    Deal rows and surveys are first reduced to sums per solicitor, so the team
    map meets one row per solicitor; a name in two teams counts under each.
    """
    completed = F.col("status") == COMPLETED
    days = F.when(completed, days_between(parse_iso_date("completion_date"), "start_date"))
    work = deals.groupBy("solicitor_name").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(completed).alias("n_done"),
        count_where(F.col("status") == ABANDONED).alias("n_lost"),
        F.sum(days.cast("bigint")).alias("days_sum"),
        F.count(days).alias("days_count"),
    )
    scores = feedback_stats(
        csat, deals, customers, deal_keys=[("solicitor_name", F.col("d.solicitor_name"))]
    ).where(F.col("solicitor_name").isNotNull()).select(
        F.col("solicitor_name").alias("_s"), "score_sum", "score_count"
    )
    per_solicitor = work.join(scores, work["solicitor_name"] == scores["_s"], "left").drop("_s")
    teamed = team_of(per_solicitor, teams)
    sums = teamed.groupBy("team").agg(
        F.sum("n").alias("num_transactions"),
        F.sum("n_done").alias("num_completed"),
        F.sum("n_lost").alias("num_abandoned"),
        F.sum("days_sum").alias("_days_sum"),
        F.sum("days_count").alias("_days_count"),
        F.sum("score_sum").alias("_score_sum"),
        F.sum("score_count").alias("_score_count"),
    )
    return sums.select(
        "team",
        F.col("num_transactions").cast("bigint").alias("num_transactions"),
        F.col("num_completed").cast("bigint").alias("num_completed"),
        F.col("num_abandoned").cast("bigint").alias("num_abandoned"),
        percentage("num_completed", "num_transactions").alias("completion_pct"),
        F.try_divide(F.col("_days_sum").cast("double"), F.col("_days_count")).alias("avg_days"),
        F.try_divide(F.col("_score_sum").cast("double"), F.col("_score_count")).alias("avg_score"),
    )
