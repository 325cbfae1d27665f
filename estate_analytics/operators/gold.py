"""Gold KPI tables and the dashboard tables that relabel them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.dates import month_label
from estate_analytics.functions.metrics import exact_mean, exact_total, percentage
from estate_analytics.operators.silver import customer_multiplicity, feedback_totals
from estate_analytics.schemas import ABANDONED, COMPLETED


def _c(qualified: str) -> Column:
    return F.col(qualified)


def monthly_completed_kpis(facts: DataFrame) -> DataFrame:
    """Completed deal rows by (property type, home region, start month): count,
    exact total, highest, lowest and mean valuation. ``facts`` is
    :func:`~estate_analytics.operators.silver.transaction_facts`."""
    return (
        facts.where(F.col("status") == COMPLETED)
        .groupBy("property_type", "region", "start_month")
        .agg(
            F.count(F.lit(1)).alias("num_transactions"),
            exact_total("valuation").alias("total_value"),
            F.max("valuation").alias("max_value"),
            F.min("valuation").alias("min_value"),
            exact_mean("valuation").alias("avg_value"),
        )
    )


def revenue_summary_monthly_prop(facts: DataFrame) -> DataFrame:
    """Completed deal rows by (property type, start month), ordered by month
    (null first): count, exact total and mean valuation."""
    return (
        facts.where(F.col("status") == COMPLETED)
        .groupBy("property_type", "start_month")
        .agg(
            F.count(F.lit(1)).alias("num_sales"),
            exact_total("valuation").alias("total_revenue"),
            exact_mean("valuation").alias("avg_revenue"),
        )
        .orderBy(F.col("start_month").asc_nulls_first())
    )


def _satisfaction(
    grouped_stats: DataFrame, key: str, weight: Column | None = None
) -> DataFrame:
    """Satisfaction metrics from per-row sufficient statistics, optionally weighted.

    ``grouped_stats`` carries ``n_rows, score_sum, score_count, n_perfect``.
    """
    w = weight if weight is not None else F.lit(1)
    sums = grouped_stats.groupBy(key).agg(
        F.sum(F.col("n_rows") * w).cast("bigint").alias("num_responses"),
        F.sum(F.col("score_sum") * w).alias("score_sum"),
        F.sum(F.col("score_count") * w).alias("score_count"),
        F.sum(F.col("n_perfect") * w).cast("bigint").alias("perfect_score"),
    )
    return sums.select(
        key,
        "num_responses",
        F.try_divide(F.col("score_sum").cast("double"), F.col("score_count")).alias(
            "average_scores"
        ),
        "perfect_score",
        percentage("perfect_score", "num_responses").alias("percent_perfect"),
    )


def csat_prop_kpi(
    csat: DataFrame,
    deals: DataFrame,
    customers: DataFrame,
    homes: DataFrame,
    attribution: str = "customer",
) -> DataFrame:
    """Satisfaction by property type.

    ``attribution="customer"`` joins customer_feedback to property_transactions
    on customer_id, so a survey counts once for every deal row of its customer;
    ``"transaction"`` joins on transaction_id, so it counts for its own deal rows.
    Unmatched surveys keep one row with a null property type.

    The result equals grouping that many-to-many join, but neither side is
    expanded: surveys are reduced to sufficient statistics per join key, deal
    rows to a count per (join key, property type), and each statistic is
    weighted by that count. A customer with thousands of deals and surveys thus
    costs one row per property type instead of their product.
    """
    if attribution not in ("customer", "transaction"):
        raise ValueError("attribution must be 'customer' or 'transaction'")
    mult = customer_multiplicity(customers)

    by_customer = attribution == "customer"
    # Survey side: customer_feedback rows summarised per deal customer (and per
    # deal when attributing by transaction), then weighted by how many customers
    # rows carry that customer id.
    s, d = csat.alias("s"), deals.alias("d")
    fb_keys = [_c("d.customer_id").alias("deal_customer_id")]
    if not by_customer:
        fb_keys.append(_c("d.transaction_id").alias("transaction_id"))
    fb0 = (
        s.join(d, _c("s.transaction_id") == _c("d.transaction_id"), "left")
        .groupBy(*fb_keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(_c("s.score").cast("bigint")).alias("score_sum"),
            F.count(_c("s.score")).alias("score_count"),
            F.count(F.when(_c("s.score") == 5, 1)).alias("n_perfect"),
        )
        .alias("f")
    )
    fb1 = fb0.join(mult.alias("m"), _c("f.deal_customer_id") == _c("m.customer_id"), "left")
    m = F.coalesce(_c("m.n_customer_rows"), F.lit(1))
    fb_key = _c("m.customer_id") if by_customer else _c("f.transaction_id")
    fb_stats = fb1.groupBy(fb_key.alias("k")).agg(
        F.sum(_c("f.n_rows") * m).alias("n_rows"),
        F.sum(_c("f.score_sum") * m).alias("score_sum"),
        F.sum(_c("f.score_count") * m).alias("score_count"),
        F.sum(_c("f.n_perfect") * m).alias("n_perfect"),
    )

    # Deal side: property_transactions rows counted per (join key, property type).
    d2, h = deals.alias("d2"), homes.alias("h")
    pt_keys = [
        _c("d2.customer_id").alias("deal_customer_id"),
        _c("h.property_type").alias("property_type"),
    ]
    if not by_customer:
        pt_keys.append(_c("d2.transaction_id").alias("transaction_id"))
    pt0 = (
        d2.join(h, _c("d2.property_id") == _c("h.property_id"), "left")
        .groupBy(*pt_keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .alias("p0")
    )
    pt1 = pt0.join(mult.alias("m2"), _c("p0.deal_customer_id") == _c("m2.customer_id"), "left")
    if by_customer:
        pt1 = pt1.where(_c("m2.customer_id").isNotNull())
        pt_key, pt_w = _c("m2.customer_id"), _c("m2.n_customer_rows")
    else:
        pt1 = pt1.where(_c("p0.transaction_id").isNotNull())
        pt_key, pt_w = _c("p0.transaction_id"), F.coalesce(_c("m2.n_customer_rows"), F.lit(1))
    pt_counts = pt1.groupBy(pt_key.alias("k"), _c("p0.property_type").alias("property_type")).agg(
        F.sum(_c("p0.n") * pt_w).alias("n_deal_rows")
    )

    return _by_property_type(fb_stats, pt_counts)


def csat_prop_kpi_from(customer_feedback: DataFrame, facts: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`csat_prop_kpi` by customer from stored tables: the surveys of ``customer_feedback``
    have met their deals, and the deals of ``facts`` their homes, so neither join runs again."""
    surveys = feedback_totals(customer_feedback).withColumnRenamed("customer_id", "k")
    n = facts.groupBy("customer_id", "property_type").agg(F.count(F.lit(1)).alias("n"))
    deal_rows = n.join(customer_multiplicity(customers), "customer_id").select(
        F.col("customer_id").alias("k"), "property_type", (F.col("n") * F.col("n_customer_rows")).alias("n_deal_rows")
    )
    return _by_property_type(surveys, deal_rows)


def _by_property_type(fb_stats: DataFrame, pt_counts: DataFrame) -> DataFrame:
    """Satisfaction from survey totals per key ``k``, weighted by ``n_deal_rows`` of each
    (``k``, ``property_type``)."""
    joined = fb_stats.alias("f").join(pt_counts.alias("p"), _c("f.k") == _c("p.k"), "left")
    weighted = joined.select(
        _c("p.property_type").alias("property_type"),
        "n_rows",
        "score_sum",
        "score_count",
        "n_perfect",
        F.coalesce(_c("p.n_deal_rows"), F.lit(1)).alias("w"),
    )
    return _satisfaction(weighted, "property_type", F.col("w"))


def csat_kpi_preview(kpi: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the satisfaction KPI by property type (null first)."""
    return kpi.orderBy(F.col("property_type").asc_nulls_first()).limit(n)


def abandoned_properties(customer_transactions: DataFrame, homes: DataFrame) -> DataFrame:
    """Abandoned deal rows per (property id, start month), with the property type.

    Groups the abandoned rows of customer_transactions (property_id null for an
    unknown home), then joins homes back for the type, so a reused property id
    multiplies rows twice. ``num_properties`` counts deal rows. Month order.
    """
    grouped = (
        customer_transactions.where(F.col("status") == ABANDONED)
        .groupBy("property_id", month_label("start_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("num_properties"),
            exact_mean("valuation").alias("avg_valuation"),
        )
        .alias("g")
    )
    h = homes.alias("h")
    return (
        grouped.join(h, _c("g.property_id") == _c("h.property_id"), "left")
        .select(
            _c("h.property_type").alias("property_type"),
            _c("g.property_id").alias("property_id"),
            _c("g.month").alias("month"),
            _c("g.num_properties").alias("num_properties"),
            _c("g.avg_valuation").alias("avg_valuation"),
        )
        .orderBy(F.col("month").asc_nulls_first(), "property_id")
    )


# Dashboard column labels, kept exactly as the dashboards bind them (including
# the spellings "Mininum Value" and "Perfect score").
MONTHLY_COMPLETED_KPI_LABELS: dict[str, str] = {
    "property_type": "Property Type",
    "region": "Region",
    "start_month": "Start Month",
    "num_transactions": "Number of Transactions",
    "total_value": "Total Value",
    "max_value": "Maximum Value",
    "min_value": "Mininum Value",
    "avg_value": "Average Value",
}
CSAT_PROP_KPI_LABELS: dict[str, str] = {
    "property_type": "Property Type",
    "num_responses": "Number of Responses",
    "average_scores": "Average Score",
    "perfect_score": "Perfect score",
    "percent_perfect": "Percentage of Perfect Score",
}
ABANDONED_PROPERTY_KPI_LABELS: dict[str, str] = {
    "property_type": "Property Type",
    "property_id": "Property ID",
    "month": "Month",
    "num_properties": "Number of Properties",
    "avg_valuation": "Average Valuation",
}


def with_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rename columns to display labels, keeping order and values."""
    return df.withColumnsRenamed(labels)


def report_monthly_completed_kpi(gold: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    return with_labels(gold, labels or MONTHLY_COMPLETED_KPI_LABELS)


def report_csat_prop_kpi(gold: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    return with_labels(gold, labels or CSAT_PROP_KPI_LABELS)


def report_abandoned_property_kpi(
    gold: DataFrame, labels: dict[str, str] | None = None
) -> DataFrame:
    return with_labels(gold, labels or ABANDONED_PROPERTY_KPI_LABELS)
