"""Medians, quantiles, distinct counts and the audit sample against brute force."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from estate_analytics.operators.distribution import exact_median_by
from estate_analytics.operators.insights import audit_sample
from estate_analytics.operators.state import current_state
from estate_analytics.plans import jobs
from estate_analytics.sources.tables import read_table


def test_exact_median_with_repeats_nulls_and_even_counts(spark):
    # Made-up values: a heavily repeated value, a null key, nulls, even and odd groups.
    rows = [("a", float(v)) for v in [5, 1, 3, 3, 3, 3, 9, 2]]
    rows += [("b", 7.0), ("b", None), (None, 4.0), (None, 6.0), (None, 6.0)]
    rows += [("c", float(v % 97)) for v in range(1001)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["num_rows"], r["median"]) for r in exact_median_by(df, "k", "v", accuracy=50).collect()}
    groups = defaultdict(list)
    for k, v in rows:
        if v is not None:
            groups[k].append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k] == (len(values), statistics.median(values)), k


def test_approx_distinct_within_five_percent(spark, sf01):
    deals = read_table(spark, sf01, "deals")
    exact = {
        r[0]: r[1]
        for r in deals.groupBy(F.date_format("start_date", "yyyy-MM")).agg(F.countDistinct("customer_id")).collect()
    }
    for r in jobs.approx_distinct_customers_monthly(spark, sf01).collect():
        assert abs(r["approx_customers"] - exact[r["start_month"]]) <= 0.05 * exact[r["start_month"]] + 1


def _rank_ok(values, got, p, tol):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    target = p * n
    return got in values and (lo - tol * n - 1 <= target <= hi + tol * n + 1)


def test_approx_quantiles_rank_error_within_one_percent(spark, odd):
    homes = read_table(spark, odd, "homes").collect()
    by_region = defaultdict(list)
    for r in homes:
        if r["valuation"] is not None:
            by_region[r["region"]].append(r["valuation"])
    for r in jobs.approx_valuation_quantiles(spark, odd).collect():
        values = by_region[r["region"]]
        assert r["num_properties"] == len(values)
        for p, name in ((0.25, "q1"), (0.5, "q2"), (0.75, "q3")):
            assert _rank_ok(values, r[name], p, 0.01), (r["region"], name)


def test_audit_sample_is_repeatable_and_within_bounds(spark, sf01):
    current = current_state(read_table(spark, sf01, "deals"))
    first = sorted(r["transaction_id"] for r in audit_sample(current, seed=7).collect())
    assert first == sorted(r["transaction_id"] for r in audit_sample(current.repartition(5), seed=7).collect())
    assert len(first) == len(set(first))
    kept = dict(audit_sample(current, seed=7).groupBy("status").count().collect())
    for status, n in current.groupBy("status").count().collect():
        k = kept.get(status, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, status
