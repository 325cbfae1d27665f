"""Silver tables: deals joined to their buyers, homes and surveys, and the
per-customer, per-property and per-status summaries built on those joins.

Every join here is a left outer equi-join on exact text, so an unmatched fact
keeps one row with nulls and a reused dimension id multiplies rows, as the
business's dashboards expect. Ids in the detail tables come from the dimension
side, so an orphan's id is null there.

Scale notes. The dimensions (customers, homes) grow with the deals, so nothing
is forced to broadcast; adaptive execution broadcasts a side only when its
runtime size is under the threshold and otherwise sort-merge joins, splitting a
skewed partition (a very active account) across tasks. The summaries that need
only counts and sums per customer aggregate the deals first and join the
aggregates, so no many-to-many expansion is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.dates import month_label, parse_iso_date
from estate_analytics.functions.metrics import MONEY, exact_mean, exact_total


def _c(qualified: str) -> Column:
    return F.col(qualified)


def customer_transactions(deals: DataFrame, customers: DataFrame, homes: DataFrame) -> DataFrame:
    """Every deal row with its buyer and home; both dates typed.

    deals ⟕ customers (customer_id) ⟕ homes (property_id). ``completion_date``
    becomes a date when it is ``yyyy-MM-dd`` text, else null.
    """
    d, c, h = deals.alias("d"), customers.alias("c"), homes.alias("h")
    return (
        d.join(c, _c("d.customer_id") == _c("c.customer_id"), "left")
        .join(h, _c("d.property_id") == _c("h.property_id"), "left")
        .select(
            _c("d.transaction_id").alias("transaction_id"),
            _c("c.customer_id").alias("customer_id"),
            _c("c.full_name").alias("full_name"),
            _c("c.email").alias("email"),
            _c("h.property_id").alias("property_id"),
            _c("h.address").alias("address"),
            _c("h.valuation").alias("valuation"),
            _c("d.status").alias("status"),
            _c("d.start_date").alias("start_date"),
            parse_iso_date(_c("d.completion_date")).alias("completion_date"),
        )
    )


def customer_feedback(csat: DataFrame, deals: DataFrame, customers: DataFrame) -> DataFrame:
    """Every survey with its deal's solicitor and the buyer's name, e-mail and region.

    csat ⟕ deals (transaction_id) ⟕ customers (the deal's customer_id). A deal
    with several delivered rows, or a reused customer id, repeats the survey.
    """
    s, d, c = csat.alias("s"), deals.alias("d"), customers.alias("c")
    return (
        s.join(d, _c("s.transaction_id") == _c("d.transaction_id"), "left")
        .join(c, _c("d.customer_id") == _c("c.customer_id"), "left")
        .select(
            _c("c.customer_id").alias("customer_id"),
            _c("d.transaction_id").alias("transaction_id"),
            _c("c.full_name").alias("full_name"),
            _c("c.email").alias("email"),
            _c("c.region").alias("region"),
            _c("s.score").alias("score"),
            _c("d.solicitor_name").alias("solicitor_name"),
            _c("s.comment").alias("feedback"),
            _c("s.survey_date").alias("survey_date"),
        )
    )


def property_transactions(deals: DataFrame, homes: DataFrame, customers: DataFrame) -> DataFrame:
    """Every deal row with home type, buyer and solicitor; completion date as delivered.

    deals ⟕ homes (property_id) ⟕ customers (customer_id): the same rows as
    :func:`customer_transactions`.
    """
    d, h, c = deals.alias("d"), homes.alias("h"), customers.alias("c")
    return (
        d.join(h, _c("d.property_id") == _c("h.property_id"), "left")
        .join(c, _c("d.customer_id") == _c("c.customer_id"), "left")
        .select(
            _c("d.transaction_id").alias("transaction_id"),
            _c("c.customer_id").alias("customer_id"),
            _c("c.full_name").alias("full_name"),
            _c("c.email").alias("email"),
            _c("h.property_id").alias("property_id"),
            _c("h.address").alias("address"),
            _c("h.property_type").alias("property_type"),
            _c("h.valuation").alias("valuation"),
            _c("d.status").alias("status"),
            _c("d.start_date").alias("start_date"),
            _c("d.completion_date").alias("completion_date"),
            _c("d.solicitor_name").alias("solicitor_name"),
        )
    )


def customer_transactions_from(property_transactions: DataFrame) -> DataFrame:
    """:func:`customer_transactions` from stored :func:`property_transactions`, whose
    rows and columns include all of its own, without joining again."""
    return property_transactions.select(
        "transaction_id",
        "customer_id",
        "full_name",
        "email",
        "property_id",
        "address",
        "valuation",
        "status",
        "start_date",
        parse_iso_date("completion_date").alias("completion_date"),
    )


def transaction_facts(deals: DataFrame, homes: DataFrame) -> DataFrame:
    """Row-level facts for the monthly KPIs: deals ⟕ homes (property_id).

    Ids are the deal's (kept when the home is unknown); ``region`` is the home's;
    ``start_month`` is ``yyyy-MM``; ``completion_date`` is parsed strictly.
    """
    d, h = deals.alias("d"), homes.alias("h")
    return d.join(h, _c("d.property_id") == _c("h.property_id"), "left").select(
        _c("d.transaction_id").alias("transaction_id"),
        _c("d.customer_id").alias("customer_id"),
        _c("d.property_id").alias("property_id"),
        _c("h.property_type").alias("property_type"),
        _c("h.region").alias("region"),
        _c("h.valuation").alias("valuation"),
        _c("d.status").alias("status"),
        _c("d.start_date").alias("start_date"),
        month_label(_c("d.start_date")).alias("start_month"),
        parse_iso_date(_c("d.completion_date")).alias("completion_date"),
    )


def customer_spend(deals: DataFrame, homes: DataFrame) -> DataFrame:
    """Per deals.customer_id (null one group), over all statuses: joined deal rows,
    and the exact total and mean valuation of the homes involved."""
    d, h = deals.alias("d"), homes.alias("h")
    return (
        d.join(h, _c("d.property_id") == _c("h.property_id"), "left")
        .groupBy(_c("d.customer_id").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("num_transactions"),
            exact_total(_c("h.valuation")).alias("total_spent"),
            exact_mean(_c("h.valuation")).alias("avg_spent"),
        )
    )


def customer_spend_from(property_transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`customer_spend` of known customers from stored :func:`property_transactions`,
    whose deals have met their homes already.

    A deal stands there once for each customers row of its id, so counts and totals are
    divided by the number of those rows. That leaves no remainder.
    """
    sums = property_transactions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("valuation").cast(MONEY)).alias("total"),
        F.count("valuation").alias("n_valued"),
    )
    times = F.col("n_customer_rows")
    total = (F.col("total") / times).cast("decimal(28,2)").cast("double")
    return sums.join(customer_multiplicity(customers), "customer_id").select(
        "customer_id",
        (F.col("n_rows") / times).cast("bigint").alias("num_transactions"),
        total.alias("total_spent"),
        F.try_divide(total, F.col("n_valued") / times).alias("avg_spent"),
    )


def _feedback_by_deal_customer(csat: DataFrame, deals: DataFrame) -> DataFrame:
    """Survey rows reaching each deals.customer_id, pre-aggregated before any
    join with customers: count, score sum, non-null score count, fives."""
    s, d = csat.alias("s"), deals.alias("d")
    return (
        s.join(d, _c("s.transaction_id") == _c("d.transaction_id"), "left")
        .groupBy(_c("d.customer_id").alias("deal_customer_id"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(_c("s.score").cast("bigint")).alias("score_sum"),
            F.count(_c("s.score")).alias("score_count"),
            F.count(F.when(_c("s.score") == 5, 1)).alias("n_perfect"),
        )
    )


def customer_multiplicity(customers: DataFrame) -> DataFrame:
    """How many customers rows carry each id (a reused id multiplies joins)."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_customer_rows"))
    )


def _feedback_by_customer(csat: DataFrame, deals: DataFrame, customers: DataFrame) -> DataFrame:
    """Sufficient statistics of customer_feedback grouped by customers.customer_id.

    Equal to grouping the csat ⟕ deals ⟕ customers rows, but each customer id is
    joined once as an aggregate instead of once per survey row: a matched group
    is weighted by the id's customers rows; unmatched groups merge into null.
    """
    fb = _feedback_by_deal_customer(csat, deals).alias("f")
    mult = customer_multiplicity(customers).alias("m")
    weight = F.coalesce(_c("m.n_customer_rows"), F.lit(1))
    return (
        fb.join(mult, _c("f.deal_customer_id") == _c("m.customer_id"), "left")
        .groupBy(_c("m.customer_id").alias("customer_id"))
        .agg(
            F.sum(_c("f.n_rows") * weight).alias("n_rows"),
            F.sum(_c("f.score_sum") * weight).alias("score_sum"),
            F.sum(_c("f.score_count") * weight).alias("score_count"),
            F.sum(_c("f.n_perfect") * weight).alias("n_perfect"),
        )
    )


def feedback_totals(customer_feedback: DataFrame) -> DataFrame:
    """Survey rows of a stored :func:`customer_feedback` per customer (null one group):
    count, score sum, non-null score count, fives. Its surveys have met their deals and
    customers already, so nothing is joined again."""
    return customer_feedback.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("score").cast("bigint")).alias("score_sum"),
        F.count("score").alias("score_count"),
        F.count(F.when(F.col("score") == 5, 1)).alias("n_perfect"),
    )


def customer_feedback_stats(csat: DataFrame, deals: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customers.customer_id (unmatched rows one null group): survey rows
    reaching the customer through their deals, and the mean non-null score."""
    return _mean_scores(_feedback_by_customer(csat, deals, customers))


def _mean_scores(stats: DataFrame) -> DataFrame:
    return stats.select(
        "customer_id",
        F.col("n_rows").cast("bigint").alias("num_feedbacks"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("score_count")).alias(
            "avg_feedback_score"
        ),
    )


def customer_summary(
    customers: DataFrame, csat: DataFrame, deals: DataFrame, homes: DataFrame
) -> DataFrame:
    """Every customers row with survey and spend metrics; missing metrics are 0."""
    return _summary(customers, customer_feedback_stats(csat, deals, customers), customer_spend(deals, homes))


def customer_summary_from(
    customers: DataFrame, customer_feedback: DataFrame, deals: DataFrame, homes: DataFrame
) -> DataFrame:
    """:func:`customer_summary` with the surveys of a stored :func:`customer_feedback`."""
    return _summary(customers, _mean_scores(feedback_totals(customer_feedback)), customer_spend(deals, homes))


def customer_summary_from_details(
    customers: DataFrame, customer_feedback: DataFrame, property_transactions: DataFrame
) -> DataFrame:
    """:func:`customer_summary` with the surveys of a stored :func:`customer_feedback` and the
    deals of a stored :func:`property_transactions`."""
    spend = customer_spend_from(property_transactions, customers)
    return _summary(customers, _mean_scores(feedback_totals(customer_feedback)), spend)


def _summary(customers: DataFrame, feedback: DataFrame, spend: DataFrame) -> DataFrame:
    c, fs, sp = customers.alias("c"), feedback.alias("fs"), spend.alias("sp")
    return (
        c.join(fs, _c("c.customer_id") == _c("fs.customer_id"), "left")
        .join(sp, _c("c.customer_id") == _c("sp.customer_id"), "left")
        .select(
            _c("c.customer_id").alias("customer_id"),
            _c("c.full_name").alias("full_name"),
            _c("c.email").alias("email"),
            _c("c.signup_date").alias("signup_date"),
            _c("c.region").alias("region"),
            _c("c.source_channel").alias("source_channel"),
            F.coalesce(_c("fs.num_feedbacks"), F.lit(0).cast("bigint")).alias("num_feedbacks"),
            F.coalesce(_c("fs.avg_feedback_score"), F.lit(0.0)).alias("avg_feedback_score"),
            F.coalesce(_c("sp.num_transactions"), F.lit(0).cast("bigint")).alias(
                "num_transactions"
            ),
            F.coalesce(_c("sp.total_spent"), F.lit(0.0)).alias("total_spent"),
            F.coalesce(_c("sp.avg_spent"), F.lit(0.0)).alias("avg_spent"),
        )
    )


def property_summary(homes: DataFrame) -> DataFrame:
    """Valuation profile of all property records by (region, property_type) as
    delivered: rows, exact mean, lowest and highest non-null valuation."""
    return homes.groupBy("region", "property_type").agg(
        F.count(F.lit(1)).alias("num_properties"),
        exact_mean("valuation").alias("avg_valuation"),
        F.min("valuation").alias("min_valuation"),
        F.max("valuation").alias("max_valuation"),
    )


def transaction_summary(deals: DataFrame, homes: DataFrame) -> DataFrame:
    """Deal rows, exact total and mean valuation by (home type, deal status)."""
    d, h = deals.alias("d"), homes.alias("h")
    return (
        d.join(h, _c("d.property_id") == _c("h.property_id"), "left")
        .groupBy(_c("h.property_type").alias("property_type"), _c("d.status").alias("status"))
        .agg(
            F.count(F.lit(1)).alias("num_transactions"),
            exact_total(_c("h.valuation")).alias("total_value"),
            exact_mean(_c("h.valuation")).alias("avg_valuation"),
        )
    )


__all__ = [
    "MONEY",
    "customer_feedback",
    "customer_feedback_stats",
    "customer_spend",
    "customer_spend_from",
    "customer_summary",
    "customer_summary_from",
    "customer_summary_from_details",
    "customer_transactions",
    "customer_transactions_from",
    "feedback_totals",
    "property_summary",
    "property_transactions",
    "transaction_facts",
    "transaction_summary",
]
