"""Results do not depend on the session's time zone."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, spark_rows
from estate_analytics.plans import jobs

NAMES = [
    "monthly_completed_kpis",
    "survey_arrival_latency",
    "deal_current_state",
    "stale_open_deals",
    "data_freshness",
    "csat_monthly_trend",
    "drop_off_rate",
]


@pytest.mark.parametrize("name", NAMES)
def test_same_result_in_another_zone(spark, odd, name):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    utc = spark_rows(getattr(jobs, name)(spark, odd))
    far = spark_rows(getattr(jobs, name)(other, odd))
    assert_same_rows(far, utc)
