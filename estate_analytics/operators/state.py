"""Current state of each deal: the latest delivered row per transaction.

Deal rows arrive out of order (an earlier state can be delivered after the
final one), so the current state is chosen by content, never by arrival: the
greatest ``updated_at``, then the greatest status, completion date and stage in
code-point order, nulls lowest. Rows tied on all four are normally identical
repeats; should they differ, the greatest customer id, property id, solicitor
and start date decide in that order, so the same row is always chosen.

The choice is a ``max`` over a struct whose leading fields are those keys, so it
is one aggregation with map-side partial aggregation, is associative, and gives
the same answer for any batching of the input: merging a batch into a stored
state is the same operation over their union, and re-merging it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEAL_COLUMNS = (
    "transaction_id",
    "customer_id",
    "property_id",
    "solicitor_name",
    "status",
    "start_date",
    "completion_date",
    "current_stage",
    "updated_at",
)

# Order in which rows of one transaction are compared; the remaining columns
# follow in the struct, breaking any tie left and keeping the chosen row whole.
PRECEDENCE = ("updated_at", "status", "completion_date", "current_stage")
REST = tuple(c for c in DEAL_COLUMNS if c not in PRECEDENCE and c != "transaction_id")


def current_state(deals: DataFrame) -> DataFrame:
    """One row per transaction_id: its latest delivered state, columns unchanged."""
    chosen = F.max(F.struct(*[F.col(c) for c in PRECEDENCE + REST])).alias("s")
    return deals.groupBy("transaction_id").agg(chosen).select(
        "transaction_id", *[F.col(f"s.{c}").alias(c) for c in DEAL_COLUMNS[1:]]
    )


def state_history(deals: DataFrame) -> DataFrame:
    """Every delivered state of each deal with the span of time in which it held.

    States delivered with the same ``updated_at`` are reduced to the one that
    :func:`current_state` would choose, map-side, so repeated rows never reach the
    window over a transaction's states. ``valid_to`` is null for the current state.
    """
    rest = [c for c in PRECEDENCE + REST if c != "updated_at"]
    states = deals.groupBy("transaction_id", "updated_at").agg(F.max(F.struct(*rest)).alias("s"))
    in_time = Window.partitionBy("transaction_id").orderBy("updated_at")
    return states.select(
        "transaction_id",
        F.row_number().over(in_time).cast("bigint").alias("version"),
        *[F.col(f"s.{c}").alias(c) for c in DEAL_COLUMNS if c not in ("transaction_id", "updated_at")],
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(in_time).alias("valid_to"),
    )


def merge_current_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``state`` by transaction_id.

    Only transactions present in the batch are recomputed; the rest of the state
    passes through untouched. The result equals ``current_state`` of all rows
    ever merged, so a late earlier state never replaces a later one and applying
    the same batch twice changes nothing.
    """
    state = state.select(*DEAL_COLUMNS)
    batch = batch.select(*DEAL_COLUMNS)
    touched = batch.select("transaction_id").distinct()
    untouched = state.join(touched, "transaction_id", "left_anti")
    affected = state.join(touched, "transaction_id", "left_semi")
    return untouched.unionByName(current_state(affected.unionByName(batch)))
