"""The analytics mart (one clean, wide row per transaction) and reports built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.functions.dates import date_lit, days_between, month_label, parse_iso_date, utc_date
from estate_analytics.functions.keys import fresh_key
from estate_analytics.functions.metrics import count_where
from estate_analytics.functions.text import stripped
from estate_analytics.schemas import (
    ABANDONED,
    COMPLETED,
    DEFAULT_AS_OF,
    MAX_SCORE,
    MIN_SCORE,
    PROPERTY_TYPES,
    REGIONS,
    STATUSES,
)


def match_key(c: str) -> Column:
    """Text as compared between tables: without surrounding white space, in lower case."""
    return F.lower(stripped(c))


def standard_spelling(c: str, spellings: tuple[str, ...]) -> Column:
    """The one of ``spellings`` that equals the text but for case and surrounding
    white space; null if none does."""
    known = F.create_map(*[F.lit(text) for s in spellings for text in (s.lower(), s)])
    return F.try_element_at(known, match_key(c))


def parse_delivered_date(c: str) -> Column:
    """``yyyy-MM-dd`` or ``dd/MM/yyyy`` text as a date; anything else is null."""
    british = F.when(F.col(c).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(F.col(c), "dd/MM/yyyy"))
    return F.coalesce(parse_iso_date(c), british)


def _looked_up(rows: DataFrame, source: DataFrame, key: str, **values: Column) -> DataFrame:
    """``rows`` with each of ``values`` of the ``source`` rows whose ``key`` matches:
    the single distinct value that is not null, or null if there are none or several."""
    only = [
        F.when(F.min(name) == F.max(name), F.min(name)).alias(name) for name in values
    ]
    found = source.select(match_key(key).alias("_key"), *[v.alias(n) for n, v in values.items()]).groupBy("_key").agg(*only)
    return (
        rows.withColumn("_of", match_key(key))
        .join(found.withColumn("_key", fresh_key("_key")), F.col("_of") == F.col("_key"), "left")
        .drop("_of", "_key")
    )


def deal_mart(
    current: DataFrame, customers: DataFrame, homes: DataFrame, csat: DataFrame, solicitor_teams: DataFrame
) -> DataFrame:
    """One row per transaction with its state, home, buyer's region, team and survey score.

    ``current`` holds the current state of each deal. Statuses, property types and
    regions get their standard spelling, or null if they have none. A completed deal
    closes on its completion date, or on the day of its last update if that is missing;
    an abandoned one on the day of its last update. Attributes on which the rows of one
    customer, home or solicitor disagree stay null. Surveys count once however often they
    were delivered, and only with a valid score.
    """
    deals = current.select(
        "transaction_id",
        "customer_id",
        "property_id",
        "solicitor_name",
        standard_spelling("status", STATUSES).alias("status"),
        "start_date",
        parse_delivered_date("completion_date").alias("completion_date"),
        utc_date("updated_at").alias("_updated_on"),
    ).withColumn(
        "closed_date",
        F.when(F.col("status") == COMPLETED, F.coalesce("completion_date", "_updated_on")).when(
            F.col("status") == ABANDONED, F.col("_updated_on")
        ),
    )
    scores = (
        csat.where(F.col("score").between(MIN_SCORE, MAX_SCORE))
        .withColumn("comment", F.unhex(F.md5("comment")))  # tells repeats apart at a fraction of the size
        .distinct()
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("num_surveys"), F.avg("score").alias("avg_score"))
    )
    # The current state lies by transaction already, so this join comes before those that move it.
    deals = deals.join(scores, "transaction_id", "left")
    deals = _looked_up(deals, customers, "customer_id", buyer_region=standard_spelling("region", REGIONS))
    deals = _looked_up(
        deals,
        homes,
        "property_id",
        property_type=standard_spelling("property_type", PROPERTY_TYPES),
        home_region=standard_spelling("region", REGIONS),
        valuation=F.col("valuation"),
    )
    deals = _looked_up(deals, solicitor_teams, "solicitor_name", team=F.col("team"))
    return deals.select(
        "transaction_id",
        "customer_id",
        "property_id",
        "solicitor_name",
        "status",
        "start_date",
        "completion_date",
        "closed_date",
        "buyer_region",
        "property_type",
        "home_region",
        "valuation",
        "team",
        F.coalesce("num_surveys", F.lit(0)).cast("bigint").alias("num_surveys"),
        "avg_score",
    )


def well_dated(mart: DataFrame) -> DataFrame:
    """Deals with a known status that did not close before they started."""
    return mart.where(F.col("status").isNotNull() & F.coalesce(F.col("closed_date") >= F.col("start_date"), F.lit(True)))


def team_backlog_monthly(mart: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Deals started, completed, abandoned and still open per team at each month's end.

    A team has a row for every month from its first deal to the month of ``as_of``, quiet
    months included. Deals are first counted per team and pair of months, so the running
    total sees months, not deals.
    """
    last = date_lit(as_of.replace(day=1))
    counts = (
        well_dated(mart)
        .groupBy("team", "status", F.trunc("start_date", "month").alias("began"), F.trunc("closed_date", "month").alias("ended"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    none = F.lit(0).cast("bigint")

    def event(month: Column, started: Column, completed: Column, abandoned: Column) -> Column:
        return F.struct(month.alias("on"), started.alias("s"), completed.alias("c"), abandoned.alias("a"))

    def closed_as(status: str) -> Column:
        return F.when(F.col("status") == status, F.col("n")).otherwise(none)

    events = counts.select(
        "team",
        F.inline(
            F.array(
                event(F.col("began"), F.col("n"), none, none),
                event(F.col("ended"), none, closed_as(COMPLETED), closed_as(ABANDONED)),
            )
        ),
    )
    quiet = (
        counts.groupBy("team")
        .agg(F.min("began").alias("first"))
        .where(F.col("first") <= last)
        .select("team", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("on"), none.alias("s"), none.alias("c"), none.alias("a"))
    )
    monthly = (
        events.where(F.col("on") <= last)
        .unionByName(quiet)
        .groupBy("team", "on")
        .agg(F.sum("s").alias("num_started"), F.sum("c").alias("num_completed"), F.sum("a").alias("num_abandoned"))
    )
    so_far = Window.partitionBy("team").orderBy("on").rowsBetween(Window.unboundedPreceding, 0)
    still_open = F.sum(F.col("num_started") - F.col("num_completed") - F.col("num_abandoned")).over(so_far)
    return monthly.select(
        "team", month_label("on").alias("month"), "num_started", "num_completed", "num_abandoned", still_open.alias("num_open")
    )


def completion_share_curve(mart: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Shares of deals completed, abandoned and open by each day after their start.

    Deals still open on ``as_of`` count for as long as they were watched (the
    Kaplan-Meier and Aalen-Johansen estimates), so young deals do not pull the shares
    down. Deals are counted per property type and number of days before any running
    total, so a type's window holds days, not deals.
    """
    today = date_lit(as_of)
    closed = F.coalesce(F.col("closed_date") <= today, F.lit(False))
    per_day = (
        well_dated(mart)
        .where(F.col("start_date") <= today)
        .groupBy("property_type", days_between(F.when(closed, F.col("closed_date")).otherwise(today), "start_date").alias("days"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            count_where(closed & (F.col("status") == COMPLETED)).alias("num_completed"),
            count_where(closed & (F.col("status") == ABANDONED)).alias("num_abandoned"),
        )
    )
    by_day = Window.partitionBy("property_type").orderBy("days")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    ended = F.col("num_completed") + F.col("num_abandoned")
    at_risk = F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    steps = per_day.withColumn("at_risk", at_risk).where(ended > 0)
    steps = steps.withColumn("open_share", F.product(1 - ended / F.col("at_risk")).over(so_far))
    steps = steps.withColumn("_before", F.lag("open_share", 1, 1.0).over(by_day))

    def share(count: str) -> Column:
        return F.sum(F.col("_before") * F.col(count) / F.col("at_risk")).over(so_far)

    return steps.select(
        "property_type",
        "days",
        "at_risk",
        "num_completed",
        "num_abandoned",
        "open_share",
        share("num_completed").alias("completed_share"),
        share("num_abandoned").alias("abandoned_share"),
    )


def customer_master(customers: DataFrame, current: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One record per person from all their customer accounts.

    ``crosswalk`` gives the ``cluster_id`` of every ``customer_id``. Each attribute is
    taken on its own from the latest signup that has it; among equal dates the greatest
    value wins. Accounts are reduced to one row per id before they meet the crosswalk.
    """
    details = ("full_name", "email", "region", "source_channel")

    def latest(name: str) -> Column:
        value = stripped(name)
        return F.max(F.when(value != "", F.struct("signup_date", value.alias("value")))).alias(name)

    accounts = customers.groupBy("customer_id").agg(F.min("signup_date").alias("first_signup_date"), *map(latest, details))
    deals = current.groupBy("customer_id").agg(F.count(F.lit(1)).alias("num_deals"))
    return (
        crosswalk.select("customer_id", "cluster_id")
        .join(accounts, "customer_id")
        .join(deals, "customer_id", "left")
        .groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).alias("num_ids"),
            F.min("first_signup_date").alias("first_signup_date"),
            *[F.max(name)["value"].alias(name) for name in details],
            F.coalesce(F.sum("num_deals"), F.lit(0)).cast("bigint").alias("num_deals"),
        )
    )
