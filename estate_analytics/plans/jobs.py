"""Read-only jobs: each takes a session and the folder of delivered tables and
returns the lazy result DataFrame of one report. Nothing is collected.

Each job only binds tables to the operator of the same name; the rules of a
report (joins, groups, how nulls and repeats count) are documented on that
operator in ``estate_analytics.operators``. Jobs on current deal states compute
the current state from the delivered deal rows; to reuse a stored state instead,
call the operator with it directly.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators import (
    asof,
    comments,
    dependencies,
    distribution,
    gold,
    graph,
    insights,
    kpis,
    mart,
    models,
    quality,
    silver,
    state,
)
from estate_analytics.schemas import ALL_TABLES, COMPLETED, RAW_TABLES
from estate_analytics.sources.tables import if_present, load_tables, table_path


def customer_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return silver.customer_transactions(t.deals, t.customers, t.homes)


def customer_feedback(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return silver.customer_feedback(t.csat, t.deals, t.customers)


def property_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return silver.property_transactions(t.deals, t.homes, t.customers)


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return silver.customer_spend(t.deals, t.homes)


def customer_feedback_stats(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return silver.customer_feedback_stats(t.csat, t.deals, t.customers)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return silver.customer_summary(t.customers, t.csat, t.deals, t.homes)


def property_summary(spark: SparkSession, root: str) -> DataFrame:
    return silver.property_summary(load_tables(spark, root).homes)


def transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return silver.transaction_summary(t.deals, t.homes)


def transaction_facts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return silver.transaction_facts(t.deals, t.homes)


def monthly_completed_kpis(spark: SparkSession, root: str) -> DataFrame:
    return gold.monthly_completed_kpis(transaction_facts(spark, root))


def revenue_summary_monthly_prop(spark: SparkSession, root: str) -> DataFrame:
    return gold.revenue_summary_monthly_prop(transaction_facts(spark, root))


def csat_prop_kpi_by_customer(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return gold.csat_prop_kpi(t.csat, t.deals, t.customers, t.homes, attribution="customer")


def csat_prop_kpi_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return gold.csat_prop_kpi(t.csat, t.deals, t.customers, t.homes, attribution="transaction")


def csat_kpi_preview(spark: SparkSession, root: str) -> DataFrame:
    return gold.csat_kpi_preview(csat_prop_kpi_by_customer(spark, root))


def abandoned_properties(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return gold.abandoned_properties(customer_transactions(spark, root), t.homes)


def report_monthly_completed_kpi(spark: SparkSession, root: str) -> DataFrame:
    return gold.report_monthly_completed_kpi(monthly_completed_kpis(spark, root))


def report_csat_prop_kpi(spark: SparkSession, root: str) -> DataFrame:
    return gold.report_csat_prop_kpi(csat_prop_kpi_by_customer(spark, root))


def report_abandoned_property_kpi(spark: SparkSession, root: str) -> DataFrame:
    return gold.report_abandoned_property_kpi(abandoned_properties(spark, root))


# ---------------------------------------------------------------- current state

def deal_current_state(spark: SparkSession, root: str) -> DataFrame:
    return state.current_state(load_tables(spark, root).deals)


def deal_state_history(spark: SparkSession, root: str) -> DataFrame:
    return state.state_history(load_tables(spark, root).deals)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return state.current_state(load_tables(spark, root).deals)


# ---------------------------------------------------------------- KPIs

def time_to_completion(spark: SparkSession, root: str) -> DataFrame:
    return kpis.time_to_completion(transaction_facts(spark, root))


def drop_off_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.drop_off_rate(load_tables(spark, root).deals)


def csat_by_region(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return kpis.csat_by_region(t.csat, t.deals, t.customers)


def csat_by_team(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return kpis.csat_by_team(t.csat, t.deals, t.customers, t.solicitor_teams)


def team_monthly_csat(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return kpis.team_monthly_csat(t.csat, t.deals, t.customers, t.solicitor_teams)


def solicitor_performance(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return kpis.solicitor_performance(t.deals, t.csat, t.customers)


def stage_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    return kpis.stage_bottlenecks(load_tables(spark, root).deals)


def team_performance(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return kpis.team_performance(t.deals, t.csat, t.customers, t.solicitor_teams)


# ---------------------------------------------------------------- data quality

def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return quality.data_freshness(
        {
            "customers": (t.customers, "signup_date"),
            "deals": (t.deals, "start_date"),
            "csat": (t.csat, "survey_date"),
        }
    )


def input_readiness(spark: SparkSession, root: str) -> DataFrame:
    return quality.input_readiness(spark, existing_tables(spark, root, RAW_TABLES))


def existing_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame | None]:
    """Each named table under ``root``, or None where there is none."""
    return {name: if_present(lambda: spark.read.parquet(table_path(root, name))) for name in names}


def quarantine_invalid_deals(spark: SparkSession, root: str) -> DataFrame:
    return quality.quarantine_invalid_deals(load_tables(spark, root).deals)[1]


def quarantine_invalid_surveys(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return quality.quarantine_invalid_surveys(t.csat, t.deals)[1]


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return quality.orphan_references(
        [
            ("deals.customer_id", t.deals, "customer_id", t.customers, "customer_id"),
            ("deals.property_id", t.deals, "property_id", t.homes, "property_id"),
            ("csat.transaction_id", t.csat, "transaction_id", t.deals, "transaction_id"),
            ("deals.solicitor_name", t.deals, "solicitor_name", t.solicitor_teams, "solicitor_name"),
        ]
    )


def duplicate_property_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_property_ids(load_tables(spark, root).homes)


def customer_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_id_collisions(load_tables(spark, root).customers)


def completion_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.completion_date_anomalies(load_tables(spark, root).deals)


def survey_anomalies(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return quality.survey_anomalies(t.csat, t.deals)


def status_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.status_value_profile(load_tables(spark, root).deals)


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return quality.column_null_profile({name: t[name] for name in ALL_TABLES})


def valuation_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.valuation_outliers(load_tables(spark, root).homes)


def survey_arrival_latency(spark: SparkSession, root: str) -> DataFrame:
    return quality.survey_arrival_latency(load_tables(spark, root).csat)


# ---------------------------------------------------------------- insights

def cross_region_moves(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return insights.cross_region_moves(_current(spark, root), t.customers, t.homes)


def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    return insights.repeat_buyers(_current(spark, root))


def completions_by_completion_month(spark: SparkSession, root: str) -> DataFrame:
    return insights.completions_by_completion_month(_current(spark, root), load_tables(spark, root).homes)


def month_over_month_completions(spark: SparkSession, root: str) -> DataFrame:
    return insights.month_over_month_completions(completions_by_completion_month(spark, root))


def channel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return insights.channel_conversion(load_tables(spark, root).customers, _current(spark, root))


def signup_cohort_conversion(spark: SparkSession, root: str) -> DataFrame:
    return insights.signup_cohort_conversion(load_tables(spark, root).customers, _current(spark, root))


def survey_response_rate(spark: SparkSession, root: str) -> DataFrame:
    return insights.survey_response_rate(_current(spark, root), load_tables(spark, root).csat)


def survey_lag_days(spark: SparkSession, root: str) -> DataFrame:
    return insights.survey_lag_days(_current(spark, root), load_tables(spark, root).csat)


def open_deals_value(spark: SparkSession, root: str) -> DataFrame:
    return insights.open_deals_value(_current(spark, root), load_tables(spark, root).homes)


def stale_open_deals(spark: SparkSession, root: str) -> DataFrame:
    return insights.stale_open_deals(_current(spark, root))


def solicitor_monthly_workload(spark: SparkSession, root: str) -> DataFrame:
    return insights.solicitor_monthly_workload(_current(spark, root))


def csat_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return insights.csat_monthly_trend(load_tables(spark, root).csat)


def low_score_alerts(spark: SparkSession, root: str) -> DataFrame:
    return insights.low_score_alerts(load_tables(spark, root).csat, _current(spark, root))


def comment_word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return comments.comment_word_frequencies(load_tables(spark, root).csat)


def top_customers_by_completed_value(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_customers_by_completed_value(_current(spark, root), load_tables(spark, root).homes)


def top_solicitors_by_region(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_solicitors_by_region(_current(spark, root), load_tables(spark, root).homes)


def status_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    return insights.status_month_pivot(_current(spark, root))


def region_type_status_cube(spark: SparkSession, root: str) -> DataFrame:
    return insights.region_type_status_cube(_current(spark, root), load_tables(spark, root).homes)


def property_resale_chains(spark: SparkSession, root: str) -> DataFrame:
    return insights.property_resale_chains(_current(spark, root))


def valuation_band_drop_off(spark: SparkSession, root: str) -> DataFrame:
    return insights.valuation_band_drop_off(_current(spark, root), load_tables(spark, root).homes)


def completion_time_trend(spark: SparkSession, root: str) -> DataFrame:
    return insights.completion_time_trend(_current(spark, root))


def audit_sample_deals(spark: SparkSession, root: str) -> DataFrame:
    return insights.audit_sample(_current(spark, root))


# ---------------------------------------------------------------- distributions

def median_valuation_by_region(spark: SparkSession, root: str) -> DataFrame:
    return distribution.median_valuation_by_region(load_tables(spark, root).homes)


def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return distribution.approx_distinct_customers_monthly(load_tables(spark, root).deals)


def approx_completion_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return distribution.approx_completion_days_quantiles(transaction_facts(spark, root))


def approx_valuation_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return distribution.approx_valuation_quantiles(load_tables(spark, root).homes)


# ---------------------------------------------------------------- mart

def deal_mart(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return mart.deal_mart(_current(spark, root), t.customers, t.homes, t.csat, t.solicitor_teams)


def team_backlog_monthly(spark: SparkSession, root: str) -> DataFrame:
    return mart.team_backlog_monthly(deal_mart(spark, root))


def completion_share_curve(spark: SparkSession, root: str) -> DataFrame:
    return mart.completion_share_curve(deal_mart(spark, root))


def customer_master(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    crosswalk = graph.customer_identity_resolution(spark, t.customers)
    return mart.customer_master(t.customers, _current(spark, root), crosswalk)


# ---------------------------------------------------------------- graphs

def customer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return graph.customer_identity_resolution(spark, load_tables(spark, root).customers)


def customer_property_components(spark: SparkSession, root: str) -> DataFrame:
    completed = _current(spark, root).where(F.col("status") == COMPLETED)
    return graph.customer_property_components(spark, completed)


# ---------------------------------------------------------------- models

def abandonment_risk_model(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return models.abandonment_risk(_current(spark, root), t.homes, t.customers)


def completion_days_model(spark: SparkSession, root: str) -> DataFrame:
    return models.completion_days(_current(spark, root), load_tables(spark, root).homes)


def comment_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    return models.fill_missing_scores(load_tables(spark, root).csat)


def deal_state_at_survey(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return asof.deal_state_at_survey(t.csat, t.deals)


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """The dependencies of every delivered table, under its name."""
    t = load_tables(spark, root)
    parts = [dependencies.column_dependencies(t[name]).select(F.lit(name).alias("table_name"), "*") for name in ALL_TABLES]
    return functools.reduce(DataFrame.unionByName, parts)
