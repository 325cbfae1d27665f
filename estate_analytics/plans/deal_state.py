"""The current state of every deal, kept up to date batch by batch.

Each merged batch is a part of its own, named by its id, so merging costs what the batch
costs, and merging one again after a stop replaces its part. The current state is the
greatest row of a deal over all parts, whatever order they came in, so reading takes one
aggregation. :func:`combine` replaces many small parts by a new table when they slow it down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators.state import DEAL_COLUMNS, current_state
from estate_analytics.schemas import OPEN_STATUSES, schema_of
from estate_analytics.sources.layers import write_parquet


def merge_batch(batch: DataFrame, state_path: str, batch_id: str) -> None:
    """Merge deal rows into the state under ``state_path``."""
    write_parquet(current_state(batch.select(*DEAL_COLUMNS)), f"{state_path}/batch={batch_id}")


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The latest state of each deal merged so far."""
    return current_state(spark.read.schema(schema_of("deals")).parquet(state_path))


def combine(spark: SparkSession, state_path: str, new_path: str) -> None:
    """Write the state as the first part of a new table, from which merging can go on."""
    merge_batch(read_state(spark, state_path), new_path, "combined")


def open_stage_counts(state: DataFrame) -> DataFrame:
    """``current_stage, num_open``: open deals per stage; stages without one are absent."""
    return (
        state.where(F.col("status").isin(*OPEN_STATUSES)).groupBy("current_stage").agg(F.count(F.lit(1)).alias("num_open"))
    )
