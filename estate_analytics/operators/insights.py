"""Business insight tables over the current state of each deal.

Most functions take ``current`` = :func:`~estate_analytics.operators.state.current_state`
of the deals, so a deal counts once whatever earlier states were delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.functions.dates import date_lit, days_between, month_label, parse_iso_date
from estate_analytics.functions.metrics import MONEY, count_where, exact_mean, exact_total, percentage
from estate_analytics.schemas import (
    ABANDONED,
    COMPLETED,
    DEFAULT_AS_OF,
    OPEN_STATUSES,
    STARTED,
    UNDER_OFFER,
)


def _completed(current: DataFrame) -> DataFrame:
    return current.where(F.col("status") == COMPLETED)


def _completed_with_date(current: DataFrame) -> DataFrame:
    return _completed(current).withColumn("_done_on", parse_iso_date("completion_date")).where(
        F.col("_done_on").isNotNull()
    )


def _with_home(deals: DataFrame, homes: DataFrame, how: str = "left", cols=("property_type", "region", "valuation")) -> DataFrame:
    h = homes.select(F.col("property_id").alias("_home_id"), *[F.col(c).alias(f"home_{c}") for c in cols])
    return deals.join(h, deals["property_id"] == h["_home_id"], how)


def cross_region_moves(current: DataFrame, customers: DataFrame, homes: DataFrame) -> DataFrame:
    """Completed deals by (buyer's region, home's region); ``num_same`` counts
    the deals whose two regions are equal.

    Deals are joined to homes and reduced to counts per (customer, home region)
    before meeting customers, so an account with thousands of purchases joins
    as a handful of rows.
    """
    per_customer = (
        _with_home(_completed(current), homes, "inner", cols=("region",))
        .groupBy("customer_id", F.col("home_region"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    c = customers.select(F.col("customer_id").alias("_cid"), F.col("region").alias("customer_region"))
    joined = per_customer.join(c, per_customer["customer_id"] == c["_cid"], "inner")
    same = F.coalesce(F.col("customer_region") == F.col("home_region"), F.lit(False))
    return joined.groupBy("customer_region", "home_region").agg(
        F.sum("_n").cast("bigint").alias("num_deals"),
        F.sum(F.when(same, F.col("_n")).otherwise(0)).cast("bigint").alias("num_same"),
    )


def repeat_buyers(current: DataFrame) -> DataFrame:
    """Customers with at least two completed deals, with first and last
    completion dates (parseable dates only)."""
    done = _completed(current).where(F.col("customer_id").isNotNull())
    return (
        done.groupBy("customer_id")
        .agg(
            F.countDistinct("transaction_id").alias("num_completed"),
            F.min(parse_iso_date("completion_date")).alias("first_completion"),
            F.max(parse_iso_date("completion_date")).alias("last_completion"),
        )
        .where(F.col("num_completed") >= 2)
    )


def completions_by_completion_month(current: DataFrame, homes: DataFrame) -> DataFrame:
    """Completed deals and home value by the month each deal completed."""
    done = _with_home(_completed_with_date(current), homes, cols=("valuation",))
    return done.groupBy(month_label("_done_on").alias("completion_month")).agg(
        F.count(F.lit(1)).alias("num_completed"),
        exact_total("home_valuation").alias("total_value"),
        exact_mean("home_valuation").alias("avg_value"),
    )


def month_over_month_completions(by_month: DataFrame) -> DataFrame:
    """Change against the calendar month just before, found by a join on the
    shifted month label rather than a global window over one partition."""
    prev = by_month.select(
        F.date_format(
            F.add_months(F.to_date(F.concat(F.col("completion_month"), F.lit("-01"))), 1), "yyyy-MM"
        ).alias("_next_month"),
        F.col("num_completed").alias("prev_num_completed"),
        F.col("total_value").alias("prev_total_value"),
    )
    joined = by_month.join(prev, by_month["completion_month"] == prev["_next_month"], "left")

    def change(cur: str, before: str):
        return F.when(
            F.col(before).isNotNull() & (F.col(before) != 0),
            (F.col(cur) - F.col(before)).cast("double") / F.col(before) * F.lit(100.0),
        )

    return joined.select(
        "completion_month",
        "num_completed",
        "total_value",
        "prev_num_completed",
        "prev_total_value",
        change("num_completed", "prev_num_completed").alias("completed_change_pct"),
        change("total_value", "prev_total_value").alias("value_change_pct"),
    )


def channel_conversion(customers: DataFrame, current: DataFrame) -> DataFrame:
    """Per acquisition channel: distinct customers, those who started a deal and
    those who completed one."""
    buyers = current.where(F.col("customer_id").isNotNull()).groupBy(
        F.col("customer_id").alias("_buyer")
    ).agg(F.max(F.coalesce(F.col("status") == COMPLETED, F.lit(False)).cast("int")).alias("_done"))
    units = customers.select("source_channel", "customer_id").where(
        F.col("customer_id").isNotNull()
    ).distinct()
    joined = units.join(buyers, units["customer_id"] == buyers["_buyer"], "left")
    return joined.groupBy("source_channel").agg(
        F.count(F.lit(1)).alias("num_customers"),
        count_where(F.col("_buyer").isNotNull()).alias("num_buyers"),
        count_where(F.col("_done") == 1).alias("num_completed_buyers"),
    ).withColumn("conversion_pct", percentage("num_completed_buyers", "num_customers"))


def signup_cohort_conversion(
    customers: DataFrame, current: DataFrame, window_days: int = 180
) -> DataFrame:
    """Share of each monthly signup cohort that completed a purchase within
    ``window_days`` of signing up.

    Completed deals are reduced to distinct (customer, completion date) pairs
    before the range check, so a hot account contributes at most one row per day.
    """
    done = (
        _completed_with_date(current)
        .where(F.col("customer_id").isNotNull())
        .select(F.col("customer_id").alias("_cid"), F.col("_done_on"))
        .distinct()
    )
    units = customers.select("customer_id", "signup_date").distinct()
    hits = (
        units.where(F.col("signup_date").isNotNull() & F.col("customer_id").isNotNull())
        .join(done, F.col("customer_id") == F.col("_cid"), "inner")
        .where(
            (F.col("_done_on") >= F.col("signup_date"))
            & (F.col("_done_on") <= F.date_add(F.col("signup_date"), window_days))
        )
        .select(F.col("customer_id").alias("_hit_id"), F.col("signup_date").alias("_hit_date"))
        .distinct()
    )
    joined = units.join(
        hits,
        (units["customer_id"] == hits["_hit_id"]) & (units["signup_date"] == hits["_hit_date"]),
        "left",
    )
    return joined.groupBy(month_label("signup_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("num_customers"),
        count_where(F.col("_hit_id").isNotNull()).alias("num_converted"),
    ).withColumn("conversion_pct", percentage("num_converted", "num_customers"))


def survey_response_rate(current: DataFrame, csat: DataFrame) -> DataFrame:
    """Share of completed deals with at least one survey, by completion month."""
    surveyed = csat.select(F.col("transaction_id").alias("_sid")).distinct()
    done = _completed_with_date(current)
    joined = done.join(surveyed, done["transaction_id"] == surveyed["_sid"], "left")
    return joined.groupBy(month_label("_done_on").alias("completion_month")).agg(
        F.count(F.lit(1)).alias("num_completed"),
        count_where(F.col("_sid").isNotNull()).alias("num_surveyed"),
    ).withColumn("response_pct", percentage("num_surveyed", "num_completed"))


def survey_lag_days(current: DataFrame, csat: DataFrame) -> DataFrame:
    """Days from completion to survey answer, by completion month."""
    surveys = csat.dropDuplicates().select(
        F.col("transaction_id").alias("_sid"), F.col("survey_date")
    )
    done = _completed_with_date(current)
    joined = done.join(surveys, done["transaction_id"] == surveys["_sid"], "inner").withColumn(
        "_lag", days_between("survey_date", "_done_on")
    )
    return joined.groupBy(month_label("_done_on").alias("completion_month")).agg(
        F.count(F.lit(1)).alias("num_surveys"),
        F.avg("_lag").alias("avg_lag_days"),
        F.min("_lag").alias("min_lag_days"),
        F.max("_lag").alias("max_lag_days"),
        count_where(F.col("_lag") < 0).alias("num_before_completion"),
    )


def _open(current: DataFrame) -> DataFrame:
    return current.where(F.col("status").isin(*OPEN_STATUSES))


def open_deals_value(current: DataFrame, homes: DataFrame) -> DataFrame:
    """Open deals and their home value by (current stage, home region)."""
    joined = _with_home(_open(current), homes, cols=("region", "valuation"))
    return joined.groupBy("current_stage", F.col("home_region").alias("region")).agg(
        F.count(F.lit(1)).alias("num_open"),
        exact_total("home_valuation").alias("total_value"),
    )


def stale_open_deals(
    current: DataFrame, as_of: dt.date = DEFAULT_AS_OF, min_age_days: int = 180
) -> DataFrame:
    """Open deals running for at least ``min_age_days`` on ``as_of``."""
    age = days_between(date_lit(as_of), "start_date")
    return (
        _open(current)
        .withColumn("age_days", age)
        .where(F.col("age_days") >= min_age_days)
        .select(
            "transaction_id",
            "customer_id",
            "solicitor_name",
            "status",
            "current_stage",
            "start_date",
            "age_days",
        )
    )


def solicitor_monthly_workload(current: DataFrame) -> DataFrame:
    """Deals started, completed, abandoned and still open per solicitor and
    start month. A hot solicitor is combined map-side by partial aggregation."""
    status = F.col("status")
    return current.groupBy("solicitor_name", month_label("start_date").alias("start_month")).agg(
        F.count(F.lit(1)).alias("num_started"),
        count_where(status == COMPLETED).alias("num_completed"),
        count_where(status == ABANDONED).alias("num_abandoned"),
        count_where(status.isin(*OPEN_STATUSES)).alias("num_open"),
    )


def csat_monthly_trend(csat: DataFrame) -> DataFrame:
    """Per survey month, over distinct valid surveys: responses, mean score and
    the shares of perfect (5) and poor (1 or 2) scores."""
    valid = csat.dropDuplicates().where(F.col("score").between(1, 5))
    return valid.groupBy(month_label("survey_date").alias("survey_month")).agg(
        F.count(F.lit(1)).alias("num_responses"),
        F.avg("score").alias("avg_score"),
        percentage(count_where(F.col("score") == 5), F.count(F.lit(1))).alias("perfect_pct"),
        percentage(count_where(F.col("score") <= 2), F.count(F.lit(1))).alias("low_pct"),
    )


def low_score_alerts(csat: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct poor surveys (score 1 or 2) with the deal's solicitor and status."""
    poor = csat.dropDuplicates().where(F.col("score").isin(1, 2))
    state = current.select(
        F.col("transaction_id").alias("_tid"), "solicitor_name", "status"
    )
    return poor.join(state, poor["transaction_id"] == state["_tid"], "left").select(
        "survey_id", "transaction_id", "score", "survey_date", "comment", "solicitor_name", "status"
    )


def top_customers_by_completed_value(
    current: DataFrame, homes: DataFrame, n: int = 100
) -> DataFrame:
    """The ``n`` customers with the greatest completed home value (ties by id).

    Partitions keep their own top ``n`` before a final merge, so no step sees
    more than ``n`` rows per partition.
    """
    done = _completed(current).where(F.col("customer_id").isNotNull())
    per_customer = _with_home(done, homes, cols=("valuation",)).groupBy("customer_id").agg(
        F.countDistinct("transaction_id").alias("num_completed"),
        F.coalesce(exact_total("home_valuation"), F.lit(0.0)).alias("total_value"),
    )
    order = [F.col("total_value").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_id",
        "num_completed",
        "total_value",
    )


def top_solicitors_by_region(current: DataFrame, homes: DataFrame, n: int = 5) -> DataFrame:
    """In each home region, the ``n`` solicitors with most completed deals.

    The window runs over (region, solicitor) counts, at most one row per
    solicitor and region, never over deal rows.
    """
    done = _completed(current).where(F.col("solicitor_name").isNotNull())
    counts = _with_home(done, homes, "inner", cols=("region",)).groupBy(
        F.col("home_region").alias("region"), "solicitor_name"
    ).agg(F.count(F.lit(1)).alias("num_completed"))
    w = Window.partitionBy("region").orderBy(F.col("num_completed").desc(), F.col("solicitor_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("region", "rank", "solicitor_name", "num_completed")
    )


def status_month_pivot(current: DataFrame) -> DataFrame:
    """One row per start month with a deal count per exact status and one for
    anything else."""
    status = F.col("status")
    exact = [STARTED, UNDER_OFFER, COMPLETED, ABANDONED]
    names = ["started", "under_offer", "completed", "abandoned"]
    return current.groupBy(month_label("start_date").alias("start_month")).agg(
        *[count_where(status == s).alias(n) for s, n in zip(exact, names)],
        count_where(~F.coalesce(status.isin(*exact), F.lit(False))).alias("other"),
    )


def region_type_status_cube(current: DataFrame, homes: DataFrame) -> DataFrame:
    """Deal counts and value for all 8 groupings of (home region, property type,
    status). ``level`` adds 1, 2, 4 for each rolled-up column in that order.

    Deals are counted at the finest level first, so the groupings multiply those few
    rows instead of every deal.
    """
    joined = _with_home(current, homes).select(
        F.col("home_region").alias("region"),
        F.col("home_property_type").alias("property_type"),
        "status",
        F.col("home_valuation").alias("valuation"),
    )
    finest = joined.groupBy("region", "property_type", "status").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("valuation").cast(MONEY)).alias("value")
    )
    cube = finest.cube("region", "property_type", "status").agg(
        F.sum("n").alias("num_deals"),
        F.sum("value").cast("double").alias("total_value"),
        (F.grouping("region") + 2 * F.grouping("property_type") + 4 * F.grouping("status"))
        .cast("int")
        .alias("level"),
    )
    return cube.select("region", "property_type", "status", "level", "num_deals", "total_value")


def property_resale_chains(current: DataFrame) -> DataFrame:
    """Each completed purchase with the previous completed purchase of the same
    home (by completion date, then transaction id) and the days between them.

    A window over a whole property would put a very busy property in one task,
    so each property's history is cut into ordered chunks (one completion day
    and the first two characters of the transaction id; both order the same way
    as the purchases). The previous purchase is found inside the chunk, and for
    the first purchase of a chunk it is the last one of the chunk before, found
    by a window over one row per chunk.
    """
    done = (
        _completed_with_date(current)
        .where(F.col("property_id").isNotNull())
        .select(
            "property_id",
            "transaction_id",
            "customer_id",
            F.col("_done_on").alias("completion_date"),
            F.substring("transaction_id", 1, 2).alias("_prefix"),
        )
    )
    chunk = ["property_id", "completion_date", "_prefix"]
    inside = Window.partitionBy(*chunk).orderBy("transaction_id")
    within = done.select(
        *done.columns,
        F.lag(F.struct("transaction_id", "customer_id", "completion_date")).over(inside).alias("_prev_in"),
    )
    last_of_chunk = done.groupBy(*chunk).agg(
        F.max(F.struct("transaction_id", "customer_id", "completion_date")).alias("_last")
    )
    chunks_in_order = Window.partitionBy("property_id").orderBy("completion_date", "_prefix")
    before_chunk = last_of_chunk.select(*chunk, F.lag("_last").over(chunks_in_order).alias("_prev_chunk"))
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_chunk"))
    return within.join(before_chunk, chunk, "left").select(
        "property_id",
        "transaction_id",
        "customer_id",
        "completion_date",
        prev["transaction_id"].alias("prev_transaction_id"),
        prev["customer_id"].alias("prev_customer_id"),
        days_between(F.col("completion_date"), prev["completion_date"]).alias("days_since_prev"),
    )


def valuation_band_drop_off(current: DataFrame, homes: DataFrame, band_width: int = 100_000) -> DataFrame:
    """Abandonment rate by valuation band and property type."""
    joined = _with_home(current, homes, cols=("property_type", "valuation"))
    band = (F.floor(F.col("home_valuation") / band_width) * band_width).cast("bigint")
    return joined.groupBy(band.alias("band"), F.col("home_property_type").alias("property_type")).agg(
        F.count(F.lit(1)).alias("num_deals"),
        count_where(F.col("status") == ABANDONED).alias("num_abandoned"),
    ).withColumn("drop_off_pct", percentage("num_abandoned", "num_deals"))


def audit_sample(current: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each current state independently with probability ``fraction``.

    The draw is a hash of the transaction id and the seed, so the sample depends
    on neither partitioning nor retries, and every status stratum is sampled at
    the same rate.
    """
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.col("transaction_id"), F.lit(seed)), F.lit(scale))
    return current.where(draw < F.lit(int(round(fraction * scale))))


def completion_time_trend(current: DataFrame) -> DataFrame:
    """How long completed deals took, by the month they completed: deals, mean,
    shortest and longest days from start (completions dated before their start
    are left out as data errors)."""
    done = _completed_with_date(current).where(F.col("_done_on") >= F.col("start_date"))
    days = days_between("_done_on", "start_date")
    return done.groupBy(month_label("_done_on").alias("completion_month")).agg(
        F.count(F.lit(1)).alias("num_completed"),
        F.avg(days).alias("avg_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
    )
