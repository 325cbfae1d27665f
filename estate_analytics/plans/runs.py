"""Layer jobs run over a folder of delivered tables, writing into a fresh run
folder under the session's shared checkpoint folder.

The delivered Parquet tables serve as the bronze layer; each job writes the
layers it needs and returns the row counts it reports, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import functools
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators import buyers, chains, forecast, graph, league, mart, quality, release, shifts
from estate_analytics.plans import deal_state, jobs, pseudonyms, refresh
from estate_analytics.schemas import ALL_TABLES, DEFAULT_AS_OF
from estate_analytics.session import new_run_dir
from estate_analytics.sources.layers import Layout, stored, write_parquet
from estate_analytics.sources.tables import load_tables


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    layout = Layout(new_run_dir(spark, "silver"))
    return refresh.bronze_to_silver(spark, root, layout.layer("silver"))


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    layout = Layout(new_run_dir(spark, "gold"))
    refresh.bronze_to_silver(spark, root, layout.layer("silver")).collect()
    return refresh.silver_to_gold(spark, root, layout.layer("silver"), layout.layer("gold"))


def _gold(spark: SparkSession, root: str, purpose: str) -> Layout:
    layout = Layout(new_run_dir(spark, purpose))
    refresh.bronze_to_silver(spark, root, layout.layer("silver")).collect()
    refresh.silver_to_gold(spark, root, layout.layer("silver"), layout.layer("gold")).collect()
    return layout


def gold_to_reporting(spark: SparkSession, root: str) -> DataFrame:
    layout = _gold(spark, root, "reports")
    return refresh.gold_to_reporting(spark, layout.layer("gold"), layout.layer("reports"))


def export_reports_csv(spark: SparkSession, root: str) -> DataFrame:
    layout = _gold(spark, root, "export")
    return refresh.export_reports_csv(spark, layout.layer("gold"), layout.layer("export"))


def dedupe_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write one deduplicated copy per delivered table; report rows in and out."""
    layout = Layout(new_run_dir(spark, "clean"))
    t = load_tables(spark, root)
    parts = []
    for name in ALL_TABLES:
        path = layout.table("clean", name)
        write_parquet(quality.dedupe_exact_rows(t[name]), path)
        tagged = t[name].select(F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionByName(
            spark.read.parquet(path).select(F.lit(0).alias("_in"), F.lit(1).alias("_out"))
        )
        parts.append(
            tagged.agg(
                F.coalesce(F.sum("_in"), F.lit(0)).cast("bigint").alias("rows_in"),
                F.coalesce(F.sum("_out"), F.lit(0)).cast("bigint").alias("rows_out"),
            ).select(F.lit(name).alias("table_name"), "rows_in", "rows_out")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# ---------------------------------------------------------------- published tables

def _publish(spark: SparkSession, layer: str, name: str, df: DataFrame, order_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as table ``name`` of ``layer`` in a fresh run folder and
    return the stored table (in ``order_by`` order when given: files keep the
    order they were written in, but a scan may read them in any order)."""
    path = Layout(new_run_dir(spark, layer)).table(layer, name)
    write_parquet(df, path)
    table = spark.read.parquet(path)
    return table.orderBy(*(F.col(c).asc_nulls_first() for c in order_by)) if order_by else table


def customer_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "silver", "customer_transactions", jobs.customer_transactions(spark, root))


def customer_feedback(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "silver", "customer_feedback", jobs.customer_feedback(spark, root))


def property_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "silver", "property_transactions", jobs.property_transactions(spark, root))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "silver", "customer_summary", jobs.customer_summary(spark, root))


def property_summary(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "silver", "property_summary", jobs.property_summary(spark, root))


def transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "silver", "transaction_summary", jobs.transaction_summary(spark, root))


def transaction_facts(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "silver", "transaction_facts", jobs.transaction_facts(spark, root))


def monthly_completed_kpis(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "gold", "monthly_completed_kpis", jobs.monthly_completed_kpis(spark, root))


def revenue_summary_monthly_prop(spark: SparkSession, root: str) -> DataFrame:
    return _publish(
        spark, "gold", "revenue_summary_monthly_prop",
        jobs.revenue_summary_monthly_prop(spark, root), order_by=("start_month",),
    )


def csat_prop_kpi_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "gold", "csat_prop_kpi", jobs.csat_prop_kpi_by_customer(spark, root))


def abandoned_properties(spark: SparkSession, root: str) -> DataFrame:
    return _publish(
        spark, "gold", "abandoned_properties",
        jobs.abandoned_properties(spark, root), order_by=("month", "property_id"),
    )


def quarantine_invalid_deals(spark: SparkSession, root: str) -> DataFrame:
    """Validate deal rows: valid ones to bronze, the rest to quarantine with
    their first broken rule; returns the quarantine table."""
    layout = Layout(new_run_dir(spark, "deal-quarantine"))
    refresh.load_with_quarantine(
        spark, quality.judged_deals(load_tables(spark, root).deals), layout.table("bronze", "deals"), layout.table("quarantine", "deals")
    ).collect()
    return spark.read.parquet(layout.table("quarantine", "deals"))


def quarantine_invalid_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Validate surveys against their deals: valid ones to bronze, the rest to
    quarantine with their first broken rule; returns the quarantine table."""
    layout = Layout(new_run_dir(spark, "survey-quarantine"))
    t = load_tables(spark, root)
    refresh.load_with_quarantine(
        spark, quality.judged_surveys(t.csat, t.deals), layout.table("bronze", "csat"), layout.table("quarantine", "csat")
    ).collect()
    return spark.read.parquet(layout.table("quarantine", "csat"))


def deal_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the delivered deal rows into a fresh current-state table keyed by
    transaction_id and return the table."""
    path = new_run_dir(spark, "deal-state")
    deal_state.merge_batch(load_tables(spark, root).deals, path, "delivered")
    return deal_state.read_state(spark, path)


def deal_state_history(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "silver", "deal_state_history", jobs.deal_state_history(spark, root))


def deal_mart(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "gold", "deal_mart", jobs.deal_mart(spark, root))


def customer_master(spark: SparkSession, root: str) -> DataFrame:
    """Write the crosswalk from customer ids to persons, then the master table from it."""
    t = load_tables(spark, root)
    clusters = graph.customer_identity_resolution(spark, t.customers).select("customer_id", "cluster_id")
    crosswalk = _publish(spark, "gold", "customer_crosswalk", clusters)
    master = mart.customer_master(t.customers, jobs.deal_current_state(spark, root), crosswalk)
    return _publish(spark, "gold", "customer_master", master)


def _deals(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``columns`` of the mart, stored for a report that reads them more than once. The
    others are neither moved nor written."""
    return stored(jobs.deal_mart(spark, root).select(*columns), "deals")


def open_deal_forecast(
    spark: SparkSession, root: str, as_of: tuple[dt.date, ...] = (DEFAULT_AS_OF, dt.date(2025, 6, 30))
) -> DataFrame:
    """The forecast for the extract date, and one from half a year before, whose months can be
    compared with what happened. Both read the deals as stored once."""
    deals = _deals(spark, root, "team", "status", "start_date", "closed_date", "valuation")
    parts = [forecast.open_deal_forecast(deals, day) for day in as_of]
    return functools.reduce(DataFrame.unionByName, parts)


def moving_chains(spark: SparkSession, root: str) -> DataFrame:
    deals = _deals(spark, root, "transaction_id", "customer_id", "property_id", "status", "closed_date")
    return chains.moving_chains(spark, deals)


def pseudonymised_copy(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Write a copy of the tables without personal data, and return the detail table of deals
    built from it. Without a ``key`` the copy gets one of its own that nobody keeps."""
    copy = Layout(new_run_dir(spark, "pseudonymised")).layer("bronze")
    pseudonyms.pseudonymised_copy(spark, root, copy, key or secrets.token_bytes(32))
    return jobs.property_transactions(spark, copy)


def solicitor_league_adjusted(spark: SparkSession, root: str) -> DataFrame:
    return league.solicitor_league(deal_mart(spark, root))


def distinct_buyers_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Store the buyer sketches, and answer from them alone."""
    sketches = _publish(spark, "gold", "buyer_sketches", buyers.buyer_sketches(jobs.deal_mart(spark, root)))
    return buyers.distinct_buyers_any_period(sketches)


def kpi_change_points(spark: SparkSession, root: str) -> DataFrame:
    return shifts.completion_shifts(jobs.deal_mart(spark, root))


def kpi_release_safe(spark: SparkSession, root: str) -> DataFrame:
    """Publish the release table: once given out, its numbers must not change with a later run."""
    return _publish(spark, "reports", "kpi_release_safe", release.safe_release(jobs.deal_mart(spark, root)))
