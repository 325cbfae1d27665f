"""Erases customers from the stored tables and keeps the business records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.keys import fresh_key
from estate_analytics.operators.mart import match_key
from estate_analytics.plans import refresh
from estate_analytics.schemas import RAW_TABLES
from estate_analytics.sources.layers import write_parquet
from estate_analytics.sources.tables import read_table, table_path

# What each table loses: the column whose values become null (customers lose whole rows).
_CLEARED = {"customers": "customer_id", "deals": "customer_id", "csat": "comment"}


def _flagged(rows: DataFrame, keys: DataFrame, key) -> DataFrame:
    """``rows`` with ``_hit``: true where ``key`` is among the distinct ``keys.k``."""
    marked = keys.select(fresh_key("k").alias("_k"), F.lit(True).alias("_found"))
    return rows.join(marked, key == F.col("_k"), "left").withColumn("_hit", F.col("_found").isNotNull()).drop("_k", "_found")


def without_customers(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """``customers``, ``deals`` and ``csat`` without the customers in ``requests``.

    Ids match whatever their case and surrounding white space. Their ``customers`` rows
    go. Their deals stay without the id, and surveys on those deals stay without the
    comment, which may name the customer.
    """
    asked = requests.select(match_key("customer_id").alias("k")).where(F.col("k").isNotNull()).distinct()
    deals = _flagged(tables["deals"], asked, match_key("customer_id"))
    theirs = deals.where("_hit").select(F.col("transaction_id").alias("k")).distinct()
    customers = _flagged(tables["customers"], asked, match_key("customer_id"))
    csat = _flagged(tables["csat"], theirs, F.col("transaction_id"))
    return {
        "customers": customers.where(~F.col("_hit")).drop("_hit"),
        "deals": deals.withColumn("customer_id", F.when(~F.col("_hit"), F.col("customer_id"))).drop("_hit"),
        "csat": csat.withColumn("comment", F.when(~F.col("_hit"), F.col("comment"))).drop("_hit"),
    }


def erase_customers(
    spark: SparkSession, bronze_root: str, requests: DataFrame, erased_root: str, silver_root: str
) -> DataFrame:
    """Write the bronze tables of ``bronze_root`` to ``erased_root`` without the customers
    in ``requests`` (``customer_id``), and build the silver tables anew from them.

    ``erased_root`` must be another folder, so a run that fails leaves the old tables
    whole. Returns ``table_name, rows_before, rows_after, rows_changed``.
    """
    before = {name: read_table(spark, bronze_root, name) for name in RAW_TABLES}
    for name, df in (before | without_customers(before, requests)).items():
        write_parquet(df, table_path(erased_root, name))
    refresh.bronze_to_silver(spark, erased_root, silver_root)

    reports = []
    for name, column in _CLEARED.items():
        sides = before[name].select(F.lit(True).alias("old"), column).unionByName(
            read_table(spark, erased_root, name).select(F.lit(False).alias("old"), column)
        )
        old, filled = F.col("old"), F.col(column).isNotNull()
        reports.append(
            sides.agg(
                F.count_if(old).alias("rows_before"),
                F.count_if(~old).alias("rows_after"),
                (F.count_if(old & filled) - F.count_if(~old & filled)).alias("rows_changed"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
