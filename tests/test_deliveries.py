"""Deliveries of deals and erased customers: stored tables stay whole and consistent."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from estate_analytics.plans import deliveries, erasure, jobs
from estate_analytics.sources.tables import read_table, table_path

GOLD = {
    "monthly_completed_kpis": jobs.monthly_completed_kpis,
    "revenue_summary_monthly_prop": jobs.revenue_summary_monthly_prop,
    "csat_prop_kpi": jobs.csat_prop_kpi_by_customer,
    "abandoned_properties": jobs.abandoned_properties,
}


def test_a_delivery_loaded_twice_counts_once(spark, odd, tmp_path):
    gold = str(tmp_path / "gold")
    deals = read_table(spark, odd, "deals")
    late = F.month("updated_at") > 6
    deliveries.load_delivery(spark, deals.where(~late), "first", odd, gold)
    before = spark_rows(spark.read.parquet(table_path(gold, "monthly_completed_kpis")))
    for _ in range(2):
        deliveries.load_delivery(spark, deals.where(late), "second", odd, gold)
    assert len(before) > 0
    facts = deliveries.read_delivered(spark, gold, "transaction_facts")
    assert_same_rows(spark_rows(facts), spark_rows(jobs.transaction_facts(spark, odd)))
    for name, job in GOLD.items():
        assert_same_rows(spark_rows(spark.read.parquet(table_path(gold, name))), spark_rows(job(spark, odd)))


def test_changed_kpis_lists_new_and_grown_groups(spark):
    ddl = "property_type string, region string, start_month string, num_transactions bigint, total_value double"
    before = spark.createDataFrame([("Flat", "London", "2025-01", 2, 5.0), (None, None, "2025-01", 1, None)], ddl)
    after = spark.createDataFrame(
        [("Flat", "London", "2025-01", 2, 5.0), (None, None, "2025-01", 3, 4.0), ("Flat", None, "2025-02", 1, 7.0)], ddl
    )
    assert set(spark_rows(deliveries.changed_kpis(before, after))) == {
        (None, None, "2025-01", 1, None, 3, 4.0),
        ("Flat", None, "2025-02", 0, None, 1, 7.0),
    }


def test_erased_customers_leave_every_table(spark):
    # Made-up people; C1 is spelled in three ways.
    tables = {
        "customers": spark.createDataFrame([("C1", "Ann"), (" c1 ", "Ann"), ("C2", "Bo")], "customer_id string, full_name string"),
        "deals": spark.createDataFrame(
            [("T1", "c1"), ("T1", None), ("T2", "C2"), ("T3", "C1 ")], "transaction_id string, customer_id string"
        ),
        "csat": spark.createDataFrame(
            [("S1", "T1", "Ann was here"), ("S2", "T2", "fine"), ("S3", "T3", None), ("S4", None, "lost")],
            "survey_id string, transaction_id string, comment string",
        ),
    }
    left = erasure.without_customers(tables, tables["customers"].where("full_name = 'Ann'"))
    assert_same_rows(spark_rows(left["customers"]), [("C2", "Bo")])
    assert_same_rows(spark_rows(left["deals"]), [("T1", None), ("T1", None), ("T2", "C2"), ("T3", None)])
    assert_same_rows(
        spark_rows(left["csat"]), [("S1", "T1", None), ("S2", "T2", "fine"), ("S3", "T3", None), ("S4", None, "lost")]
    )


def test_erasing_again_changes_nothing(spark, odd, tmp_path):
    requests = read_table(spark, odd, "customers").where(F.col("customer_id").endswith("0"))
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    first = erasure.erase_customers(spark, odd, requests, once, str(tmp_path / "silver"))
    assert [r.table_name for r in first.where("rows_changed > 0").collect()]
    again = erasure.erase_customers(spark, once, requests, twice, str(tmp_path / "silver"))
    deals_changed = {r.table_name: r.rows_changed for r in again.collect()}
    assert deals_changed == {"customers": 0, "deals": 0, "csat": 0}
    assert_same_rows(
        spark_rows(jobs.monthly_completed_kpis(spark, odd)), spark_rows(jobs.monthly_completed_kpis(spark, once))
    )
