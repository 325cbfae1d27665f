"""Chains of open deals that wait for each other because a seller is buying too."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.keys import fresh_key
from estate_analytics.operators.graph import component_labels
from estate_analytics.operators.mart import match_key
from estate_analytics.schemas import COMPLETED, OPEN_STATUSES
from estate_analytics.session import checkpoint_root


def _id(c: str) -> Column:
    """An id as compared between deals; null if blank."""
    return F.nullif(match_key(c), F.lit(""))


def moving_chains(spark: SparkSession, mart: DataFrame) -> DataFrame:
    """One row per open deal: its chain, and how many deals it waits for and holds up.

    A home is sold by whoever completed its last purchase. An open deal waits for every
    other open deal in which that seller buys. Deals are counted per person before any join, and a
    person links the deals around them as a star, so one who buys and sells
    thousands of homes adds no pairs.
    """
    checkpoint_root(spark)
    last_purchase = F.max(F.struct("closed_date", "transaction_id", _id("customer_id").alias("seller")))
    sellers = (
        mart.where(F.col("status") == COMPLETED)
        .groupBy(_id("property_id").alias("_home"))
        .agg(last_purchase["seller"].alias("seller"))
        .where("_home IS NOT NULL AND seller IS NOT NULL")
    )
    deals = (
        mart.where(F.col("status").isin(*OPEN_STATUSES))
        .select("transaction_id", _id("customer_id").alias("buyer"), _id("property_id").alias("home"))
        .join(sellers.withColumn("_home", fresh_key("_home")), F.col("home") == F.col("_home"), "left")
        .select("transaction_id", "buyer", "seller")
        .checkpoint()
    )
    roles = F.array(
        F.struct(F.col("buyer").alias("person"), F.lit(1).alias("buys"), F.lit(0).alias("sells")),
        F.struct(F.col("seller").alias("person"), F.lit(0).alias("buys"), F.lit(1).alias("sells")),
    )
    parts = deals.select("transaction_id", F.inline(roles)).where("person IS NOT NULL")
    people = (
        parts.groupBy("person")
        .agg(F.sum("buys").alias("buying"), F.sum("sells").alias("selling"), F.min("transaction_id").alias("hub"))
        .where("buying > 0 AND selling > 0")
    )
    links = parts.join(people.withColumn("person", fresh_key("person")), "person").select(F.col("transaction_id").alias("u"), F.col("hub").alias("v"))
    labels = component_labels(spark, deals.select(F.col("transaction_id").alias("node")), links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("chain_size"))

    def others(person: str, count: str) -> DataFrame:
        return people.select(fresh_key("person").alias(f"_{person}"), F.col(count).alias(f"_{count}"))

    itself = F.coalesce(F.col("buyer") == F.col("seller"), F.lit(False)).cast("int")

    def met(count: str) -> Column:
        return F.coalesce(F.col(count) - itself, F.lit(0)).cast("bigint")

    return (
        deals.join(others("seller", "buying"), F.col("seller") == F.col("_seller"), "left")
        .join(others("buyer", "selling"), F.col("buyer") == F.col("_buyer"), "left")
        .join(labels, F.col("transaction_id") == F.col("node"))
        .join(sizes.withColumn("component", fresh_key("component")), "component")
        .select(
            "transaction_id",
            F.col("component").alias("chain_id"),
            "chain_size",
            met("_buying").alias("waits_for"),
            met("_selling").alias("holds_up"),
        )
    )
