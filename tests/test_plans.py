"""Physical plans stay on the JVM and never pair rows blindly."""

from __future__ import annotations

import pytest

from estate_analytics.__main__ import _reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")
# Model jobs train while building their plan; they are checked by their own tests.
SKIP = {"abandonment_risk_model", "completion_days_model", "comment_sentiment_model"}
NAMES = sorted(n for n in _reports() if n not in SKIP)


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_cartesian_steps(spark, sf001, name):
    df = _reports()[name](spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for step in FORBIDDEN:
        assert step not in plan, f"{name}: {step}"


def test_deal_scans_read_only_the_columns_used(spark, sf001):
    plan = _reports()["drop_off_rate"](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<status:string,start_date:date>" in plan
