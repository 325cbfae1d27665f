"""Deal states at the time of a survey, on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows, spark_rows
from estate_analytics.operators.asof import deal_state_at_survey
from estate_analytics.schemas import TABLE_DDL

UTC = dt.timezone.utc


def _state(deal, status, stage, at):
    return (deal, "c", "p", "Sol", status, dt.date(2025, 1, 1), "N/A", stage, at)


def _survey(survey, deal, day, comment="ok"):
    return (survey, deal, dt.date(2025, 1, day), 4, comment, dt.datetime(2025, 2, 1, tzinfo=UTC))


def test_the_last_state_of_the_day_or_before_counts(spark):
    first = dt.datetime(2025, 1, 5, 9, tzinfo=UTC)
    last_moment = dt.datetime(2025, 1, 8, 23, 59, 59, 999999, tzinfo=UTC)
    midnight = dt.datetime(2025, 1, 9, tzinfo=UTC)
    states = [
        _state("t", "Completed", "N/A", midnight),  # delivered first, recorded last
        _state("t", "Started", "Search", first),
        _state("t", "Started", "Search", first),
        _state("t", "Under Offer", "Offer", last_moment),
    ]
    surveys = [
        _survey("before", "t", 4), _survey("first day", "t", 5), _survey("between", "t", 7), _survey("late", "t", 8),
        _survey("after", "t", 20), _survey("after", "t", 20), _survey("after", "t", 20, "another comment"), _survey("lost", "x", 7),
    ]
    got = deal_state_at_survey(spark.createDataFrame(surveys, TABLE_DDL["csat"]), spark.createDataFrame(states, TABLE_DDL["deals"]))
    expected = [
        ("before", None, None, None), ("lost", None, None, None),
        ("first day", "Started", "Search", first), ("between", "Started", "Search", first),
        ("late", "Under Offer", "Offer", last_moment),
        ("after", "Completed", "N/A", midnight), ("after", "Completed", "N/A", midnight),
    ]
    rows = spark_rows(got.selectExpr("survey_id", "status", "current_stage", "to_utc_timestamp(state_since, 'UTC')"))
    assert_same_rows([(*r[:3], r[3] and r[3].replace(tzinfo=UTC)) for r in rows], expected)
    assert deal_state_at_survey(spark.createDataFrame([], TABLE_DDL["csat"]), spark.createDataFrame(states, TABLE_DDL["deals"])).count() == 0
