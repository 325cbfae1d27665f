"""The state that each deal was in when its customer answered a survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.functions.dates import utc_date
from estate_analytics.functions.keys import fresh_key
from estate_analytics.operators.state import PRECEDENCE, REST

SURVEY_COLUMNS = ("survey_id", "transaction_id", "survey_date", "score")


def deal_state_at_survey(csat: DataFrame, deals: DataFrame) -> DataFrame:
    """Every distinct survey with the state its deal had at the end of the survey's day (UTC).

    An as-of join by one sorted union instead of a comparison of all surveys with all
    states. Only the last state of a day can be the answer to a day's question, so states are
    reduced to one per deal and day, and surveys to the days asked about, before both
    meet in one window over the deal's days. However often a state is delivered or a
    survey repeated, the window stays as short as the deal's life. Surveys without a deal,
    or from before its first state, keep nulls.
    """
    by_day = deals.groupBy("transaction_id", utc_date("updated_at").alias("day")).agg(
        F.max(F.struct(*PRECEDENCE, *REST)).alias("state")
    )
    surveys = csat.distinct()
    asked = surveys.select("transaction_id", F.col("survey_date").alias("day")).distinct()
    so_far = Window.partitionBy("transaction_id").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        by_day.withColumn("asked", F.lit(False))
        .unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
        .withColumn("state", F.last("state", ignorenulls=True).over(so_far))
        .where("asked AND state IS NOT NULL")
        .select(fresh_key("transaction_id").alias("_deal"), F.col("day").alias("_day"), "state")
    )
    matched = surveys.join(
        found, (F.col("transaction_id") == F.col("_deal")) & (F.col("survey_date") == F.col("_day")), "left"
    )
    return matched.select(
        *SURVEY_COLUMNS,
        "state.status",
        "state.current_stage",
        "state.solicitor_name",
        F.col("state.updated_at").alias("state_since"),
    )
