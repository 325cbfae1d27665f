"""Current state of deals: choice rule, batch independence, idempotent merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from estate_analytics.operators.state import DEAL_COLUMNS, current_state, merge_current_state
from estate_analytics.plans import deal_state
from estate_analytics.sources.tables import read_table

SCHEMA = (
    "transaction_id string, customer_id string, property_id string, solicitor_name string, "
    "status string, start_date date, completion_date string, current_stage string, updated_at timestamp"
)


def test_latest_state_wins_even_when_delivered_first(spark):
    # Made-up deal rows for the test.
    d = dt.date(2024, 1, 2)
    t1, t2 = dt.datetime(2024, 1, 3, 9), dt.datetime(2024, 2, 3, 9)
    rows = [
        ("t", "c", "p", "s", "Completed", d, "2024-02-03", "N/A", t2),
        ("t", "c", "p", "s", "Started", d, "N/A", "Search", t1),
        ("u", "c", "p", "s", "Started", d, "N/A", None, t1),
        ("u", "c", "p", "s", "Started", d, "N/A", "Offer", t1),
        ("u", "c", "p", "s", "Started", d, "N/A", "Offer", t1),
    ]
    got = {r["transaction_id"]: r for r in current_state(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["t"]["status"] == "Completed"
    assert got["u"]["current_stage"] == "Offer"
    assert len(got) == 2


def test_merge_in_any_batches_equals_whole_and_is_idempotent(spark, odd):
    deals = read_table(spark, odd, "deals")
    whole = spark_rows(current_state(deals))
    split = F.col("updated_at") < F.lit(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    state = current_state(deals.where(split))
    merged = merge_current_state(state, deals.where(~split))
    assert_same_rows(spark_rows(merged), whole)
    assert_same_rows(spark_rows(merge_current_state(merged, deals.where(~split))), whole)


def test_batches_merge_in_any_order_and_once(spark, odd, tmp_path):
    deals = read_table(spark, odd, "deals")
    last = F.substring("transaction_id", -1, 1)
    parts = {"new": deals.where(F.col("updated_at") >= "2025-07-01"), "old": deals.where(F.col("updated_at") < "2025-07-01"), "some": deals.where(last < "4")}
    for batch_id in ("new", "old", "new", "some"):
        deal_state.merge_batch(parts[batch_id], f"{tmp_path}/state", batch_id)
    found = deal_state.read_state(spark, f"{tmp_path}/state")
    assert found.columns == list(DEAL_COLUMNS)
    assert_same_rows(spark_rows(found), spark_rows(current_state(deals)))
    deal_state.combine(spark, f"{tmp_path}/state", f"{tmp_path}/combined")
    assert spark.read.parquet(f"{tmp_path}/combined").count() == found.count()
    assert_same_rows(spark_rows(deal_state.read_state(spark, f"{tmp_path}/combined")), spark_rows(found))
