"""Keeps the fact and gold tables up to date with deliveries of deals.

Every delivery has its own part of the stored deals and facts, named by its id. Loading
a delivery writes that part and no other, so the join with homes covers only new rows,
and loading it again after a stop replaces it instead of counting it twice. Rows alone
could not tell: equal deal rows are delivered on purpose and all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators import gold, silver
from estate_analytics.plans import refresh
from estate_analytics.sources.layers import write_parquet
from estate_analytics.sources.tables import read_table, table_path

KPI_KEYS = ("property_type", "region", "start_month")


def _part(root: str, table: str, delivery: str) -> str:
    return f"{table_path(root, table)}/delivery={delivery}"


def read_delivered(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All deliveries of a table that is stored in parts."""
    return spark.read.parquet(table_path(root, table)).drop("delivery")


def load_delivery(spark: SparkSession, deals: DataFrame, delivery: str, bronze_root: str, gold_root: str) -> None:
    """Add one delivery of deals and bring ``transaction_facts`` and the gold tables up to date.

    ``bronze_root`` holds the other tables; deals and facts are kept under ``gold_root``.
    """
    homes, customers, csat = (read_table(spark, bronze_root, n) for n in ("homes", "customers", "csat"))
    write_parquet(deals, _part(gold_root, "deals", delivery))
    stored = spark.read.schema(deals.schema).parquet(_part(gold_root, "deals", delivery))
    write_parquet(silver.transaction_facts(stored, homes), _part(gold_root, "transaction_facts", delivery))

    every_deal = read_delivered(spark, gold_root, "deals")
    tables = refresh.gold_tables(
        read_delivered(spark, gold_root, "transaction_facts"),
        silver.customer_transactions(every_deal, customers, homes),
        homes,
        gold.csat_prop_kpi(csat, every_deal, customers, homes),
    )
    for name, df in tables:
        write_parquet(df, table_path(gold_root, name))


def changed_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of ``monthly_completed_kpis`` whose number of transactions differs between
    two versions, with both figures (0 and null where a group is absent)."""
    versions = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))

    def figure(column: str, new: bool):
        return F.max(F.when(F.col("_new") == new, F.col(column)))

    none = F.lit(0).cast("bigint")
    return (
        versions.groupBy(*KPI_KEYS)
        .agg(
            F.coalesce(figure("num_transactions", False), none).alias("old_num_transactions"),
            figure("total_value", False).alias("old_total_value"),
            F.coalesce(figure("num_transactions", True), none).alias("new_num_transactions"),
            figure("total_value", True).alias("new_total_value"),
        )
        .where(F.col("old_num_transactions") != F.col("new_num_transactions"))
    )
