"""Layer jobs: exact CSV exchange, readiness gates, restartable refresh, exports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from estate_analytics.operators import gold, quality, silver
from estate_analytics.plans import refresh
from estate_analytics.schemas import RAW_TABLES
from estate_analytics.sources.layers import Layout, write_parquet
from estate_analytics.sources.tables import read_table, table_path


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="estate-test-run-")


def _same_multiset(a, b) -> bool:
    row = quality.multiset_difference_counts(a, b.select(*a.columns)).first()
    return row["missing"] == 0 and row["extra"] == 0


def test_readiness_refuses_missing_and_empty_tables(spark, sf001):
    empty = read_table(spark, sf001, "homes").where(F.lit(False))
    ready = quality.input_readiness(
        spark, {"customers": read_table(spark, sf001, "customers"), "homes": empty, "deals": None}
    )
    rows = {r["table_name"]: (r["num_rows"], r["is_ready"]) for r in ready.collect()}
    assert rows["customers"][1] and rows["homes"] == (0, False) and rows["deals"] == (0, False)
    with pytest.raises(quality.NotReadyError):
        quality.require_ready(ready)


def test_gold_laws_and_reports(spark, sf001):
    out = _fresh()
    refresh.bronze_to_silver(spark, sf001, f"{out}/silver").collect()
    refresh.silver_to_gold(spark, sf001, f"{out}/silver", f"{out}/gold").collect()

    def gold(name):
        return read_table(spark, f"{out}/gold", name)

    per_month = (
        gold("monthly_completed_kpis")
        .groupBy("property_type", "start_month")
        .agg(F.sum("num_transactions").alias("n"), F.sum("total_value").alias("v"))
    )
    revenue = gold("revenue_summary_monthly_prop").select(
        "property_type", "start_month", F.col("num_sales").alias("n"), F.col("total_revenue").alias("v")
    )
    assert_same_rows(spark_rows(per_month), spark_rows(revenue), rel=1e-9)
    months = [r["start_month"] for r in gold("revenue_summary_monthly_prop").collect()]
    assert months == sorted(months, key=lambda m: (m is not None, m or ""))
    reports = refresh.gold_to_reporting(spark, f"{out}/gold", f"{out}/reports").collect()
    assert {r["table_name"] for r in reports} == set(refresh.REPORT_TABLES)
    report = read_table(spark, f"{out}/reports", "report_monthly_completed_kpi")
    assert "Mininum Value" in report.columns
    assert_same_rows(spark_rows(report), spark_rows(gold("monthly_completed_kpis")))


def test_quarantine_splits_every_row_exactly_once(spark, odd):
    out = _fresh()
    deals, csat = read_table(spark, odd, "deals"), read_table(spark, odd, "csat")
    for rows, judged in ((deals, quality.judged_deals(deals)), (csat, quality.judged_surveys(csat, deals))):
        name = "deals" if "updated_at" in rows.columns else "csat"
        counts = dict(
            refresh.load_with_quarantine(spark, judged, f"{out}/bronze/{name}", f"{out}/quarantine/{name}").collect()
        )
        assert counts["bronze"] + counts["quarantine"] == rows.count()
        both = spark.read.parquet(f"{out}/bronze/{name}").unionByName(
            spark.read.parquet(f"{out}/quarantine/{name}").drop("reason")
        )
        assert _same_multiset(rows, both)
        assert spark.read.parquet(f"{out}/quarantine/{name}").where(F.col("reason").isNull()).count() == 0


@pytest.mark.parametrize("root", ["/lake", "s3a://lake", "hdfs://store/lake/"])
def test_layers_are_read_from_where_they_are_written(root):
    layout = Layout(root)
    assert layout.table("bronze", "deals") == table_path(layout.layer("bronze"), "deals")
    assert layout.table("bronze", "deals") == f"{root.rstrip('/')}/bronze/deals.parquet"


def test_a_failed_write_leaves_the_last_good_table(spark, tmp_path):
    path = f"{tmp_path}/part=1"  # a part of a larger table
    write_parquet(spark.range(5), path)
    # Fails in the last of its tasks, after others have written their rows.
    with pytest.raises(Exception, match="broken row"):
        write_parquet(spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).cast("bigint").alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    write_parquet(spark.read.parquet(path).where("id > 1"), path)  # the new table may read the old one
    assert spark.read.parquet(path).count() == 3
    assert [name for name in os.listdir(tmp_path) if not name.endswith(".crc")] == ["part=1"]


def test_stored_surveys_and_facts_give_the_same_tables(spark, odd):
    t = {name: read_table(spark, odd, name) for name in RAW_TABLES}
    feedback = silver.customer_feedback(t["csat"], t["deals"], t["customers"])
    facts = silver.transaction_facts(t["deals"], t["homes"])
    assert_same_rows(
        spark_rows(silver.customer_summary_from(t["customers"], feedback, t["deals"], t["homes"])),
        spark_rows(silver.customer_summary(t["customers"], t["csat"], t["deals"], t["homes"])),
    )
    assert_same_rows(
        spark_rows(gold.csat_prop_kpi_from(feedback, facts, t["customers"])),
        spark_rows(gold.csat_prop_kpi(t["csat"], t["deals"], t["customers"], t["homes"])),
    )


def test_random_ids_are_stored_at_half_their_length(spark):
    path = f"{_fresh()}/ids"
    write_parquet(spark.range(0, 50_000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("id")), path)
    assert sum(os.path.getsize(f"{path}/{f}") for f in os.listdir(path)) < 50_000 * 32 * 0.7


def test_summary_reads_what_customers_spent_from_stored_details(spark, odd, sf001):
    for source in (odd, sf001):
        t = {name: read_table(spark, source, name) for name in RAW_TABLES}
        folder = _fresh()
        refresh.bronze_to_silver(spark, source, folder)
        stored = spark.read.parquet(table_path(folder, "customer_summary"))
        assert_same_rows(spark_rows(stored), spark_rows(silver.customer_summary(t["customers"], t["csat"], t["deals"], t["homes"])))


def test_spend_counts_a_deal_once_when_its_buyer_has_several_records(spark):
    # Made-up rows for the test: one buyer with three records, one home with two.
    customers = spark.createDataFrame([("a", "A", "a@x")] * 3 + [("b", "B", None)], "customer_id string, full_name string, email string")
    homes = spark.createDataFrame([("h", 0.1), ("h", 0.2), ("k", None)], "property_id string, valuation double")
    homes = homes.withColumns({"address": F.lit("1 Road"), "property_type": F.lit("Flat")})
    deals = spark.createDataFrame([("1", "a", "h"), ("2", "a", "k"), ("3", "b", "k"), ("4", "z", "h"), ("5", None, "h")], "transaction_id string, customer_id string, property_id string")
    deals = deals.withColumns({c: F.lit(None).cast("string") for c in ("status", "start_date", "completion_date", "solicitor_name")})
    details = silver.property_transactions(deals, homes, customers)
    found = silver.customer_spend_from(details, customers)
    known = silver.customer_spend(deals, homes).where("customer_id in ('a', 'b')")
    assert_same_rows(spark_rows(found), spark_rows(known))
    assert ("a", 3, 0.3, 0.15) in spark_rows(found)
