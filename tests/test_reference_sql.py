"""Every query with reference SQL against it, on clean and on odd data."""

from __future__ import annotations

import pytest

from compare import duck_connection, assert_same_rows, spark_rows
from estate_analytics.plans import jobs
from estate_analytics.reference_sql import available, reference_sql

ORDERED = {"revenue_summary_monthly_prop", "abandoned_properties"}
NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, root)
    expected = duck_connection(root).execute(reference_sql(name))
    expected_cols = [d[0] for d in expected.description]
    assert df.columns == expected_cols
    assert_same_rows(spark_rows(df), expected.fetchall())


def test_month_sorted_tables_are_in_month_order(spark, odd):
    for job, col in (
        (jobs.revenue_summary_monthly_prop, "start_month"),
        (jobs.abandoned_properties, "month"),
    ):
        months = [r[col] for r in job(spark, odd).collect()]
        assert months == sorted(months, key=lambda m: (m is not None, m or ""))


def test_flagship_plan_prunes_and_pushes_down(spark, sf001):
    plan = jobs.monthly_completed_kpis(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Completed)]" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
