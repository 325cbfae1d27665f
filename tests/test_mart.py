"""The mart and its reports on a few made-up deals, worked out by hand."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows, spark_rows
from estate_analytics.operators import mart, state
from estate_analytics.plans import jobs
from estate_analytics.schemas import TABLE_DDL

UTC = dt.timezone.utc


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_mart_cleans_text_and_leaves_disputed_values_null(spark):
    noon = dt.datetime(2025, 3, 9, 12, tzinfo=UTC)
    deals = spark.createDataFrame(
        [
            ("T1", " c1", "P1", "SAM", " completed ", day("2025-01-05"), "07/02/2025", "N/A", noon),
            ("T2", "C2", "P2", None, "ABANDONED", day("2025-01-05"), "N/A", "N/A", noon),
            ("T3", None, "P9", "Sam", "lost", day("2025-01-05"), None, "Offer", noon),
        ],
        TABLE_DDL["deals"],
    )
    customers = spark.createDataFrame(
        [("C1", "A", None, None, "LONDON ", None), ("c1", "A", None, None, None, None),
         ("C2", "B", None, None, "London", None), ("C2", "B", None, None, "Scotland", None)],
        TABLE_DDL["customers"],
    )
    homes = spark.createDataFrame(
        [("P1", None, None, "flat", 1.0, "London"), ("P2", None, None, "Castle", 2.0, "London"),
         ("P2", None, None, "Castle", 3.0, "london")],
        TABLE_DDL["homes"],
    )
    survey = ("S1", "T1", day("2025-02-08"), 4, None, noon)
    csat = spark.createDataFrame(
        [survey, survey, ("S2", "T1", day("2025-02-08"), 1, None, noon), ("S3", "T1", day("2025-02-08"), 9, None, noon)],
        TABLE_DDL["csat"],
    )
    teams = spark.createDataFrame([("sam ", "North")], TABLE_DDL["solicitor_teams"])
    got = mart.deal_mart(deals, customers, homes, csat, teams).select(
        "transaction_id", "status", "completion_date", "closed_date", "buyer_region", "property_type",
        "home_region", "valuation", "team", "num_surveys", "avg_score",
    )
    assert_same_rows(
        spark_rows(got),
        [
            ("T1", "Completed", day("2025-02-07"), day("2025-02-07"), "London", "Flat", "London", 1.0, "North", 2, 2.5),
            ("T2", "Abandoned", None, day("2025-03-09"), None, None, "London", None, None, 0, None),
            ("T3", None, None, None, None, None, None, None, "North", 0, None),
        ],
    )


def _mart(spark, rows):
    ddl = "team string, property_type string, status string, start_date date, closed_date date"
    return spark.createDataFrame(
        [(t, t, s, day(a), day(b) if b else None) for t, s, a, b in rows], ddl
    )


def test_backlog_lists_quiet_months_and_carries_open_deals(spark):
    rows = [
        ("N", "Completed", "2025-09-30", "2025-11-30"),
        ("N", "Started", "2025-09-01", None),
        ("N", "Abandoned", "2025-12-02", "2026-01-05"),
        ("N", "Completed", "2025-09-02", "2025-09-01"),  # closed before it started
        (None, "Abandoned", "2025-12-01", "2025-12-31"),
        ("Late", "Started", "2026-01-01", None),
    ]
    assert_same_rows(
        spark_rows(mart.team_backlog_monthly(_mart(spark, rows))),
        [
            ("N", "2025-09", 2, 0, 0, 2), ("N", "2025-10", 0, 0, 0, 2), ("N", "2025-11", 0, 1, 0, 1),
            ("N", "2025-12", 1, 0, 0, 2), (None, "2025-12", 1, 0, 1, 0),
        ],
    )


def test_completion_curve_counts_open_deals_while_they_were_watched(spark):
    rows = [
        ("F", "Completed", "2025-12-01", "2025-12-11"),
        ("F", "Started", "2025-12-16", None),  # watched for 15 days
        ("F", "Abandoned", "2025-12-01", "2025-12-21"),
        ("F", "Completed", "2025-12-01", "2026-02-01"),  # open on the last day, 30 days
    ]
    assert_same_rows(
        spark_rows(mart.completion_share_curve(_mart(spark, rows))),
        [("F", 10, 4, 1, 0, 0.75, 0.25, 0.0), ("F", 20, 2, 0, 1, 0.375, 0.25, 0.375)],
    )


def test_master_takes_each_attribute_from_the_latest_signup_that_has_it(spark):
    customers = spark.createDataFrame(
        [("a", "Ann", "x@example.org", day("2024-01-01"), "London", "Web"),
         ("b", " Ann B ", " ", day("2025-01-01"), None, "Ads"),
         ("b", "Ann A", None, day("2025-01-01"), None, "Web"),
         ("c", None, None, None, None, None)],
        TABLE_DDL["customers"],
    )
    crosswalk = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "customer_id string, cluster_id string")
    deals = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "customer_id string")
    assert_same_rows(
        spark_rows(mart.customer_master(customers, deals, crosswalk)),
        [("a", 2, day("2024-01-01"), "Ann B", "x@example.org", "London", "Web", 3), ("c", 1, None, None, None, None, None, 0)],
    )


def test_history_spans_meet_and_repeats_count_once(spark):
    def row(status, hour):
        return ("T", "C", "P", "S", status, day("2025-01-01"), None, "x", dt.datetime(2025, 1, 1, hour, tzinfo=UTC))

    deals = spark.createDataFrame(
        [row("Completed", 9), row("Started", 8), row("Started", 8), row("Offer", 8)], TABLE_DDL["deals"]
    )
    got = state.state_history(deals).selectExpr("version", "status", "hour(valid_from) AS f", "hour(valid_to) AS t")
    assert_same_rows(spark_rows(got), [(1, "Started", 8, 9), (2, "Completed", 9, None)])


def test_scores_meet_the_deals_where_the_current_state_left_them(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.deal_mart(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning(transaction_id#") == 2  # the deals once, the scores once
