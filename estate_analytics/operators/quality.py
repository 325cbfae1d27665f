"""Data-quality checks: readiness gates, freshness, load audits, validation with
quarantine, exact-repeat removal, broken references, id collisions, anomaly
counts and column profiles.

Every check is one or a few aggregations over the tables; none brings rows to
the driver except the gate, which reads one row per table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estate_analytics.functions.dates import (
    date_lit,
    days_between,
    parse_iso_date,
    utc_midnight_seconds,
)
from estate_analytics.functions.metrics import count_where, flag, percentage
from estate_analytics.schemas import (
    ABANDONED,
    COMPLETED,
    DEFAULT_AS_OF,
    MAX_NORMAL_VALUATION,
    MAX_SCORE,
    MIN_NORMAL_VALUATION,
    MIN_SCORE,
    NOT_APPLICABLE,
    STATUSES,
)


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------- gates


def input_readiness(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """``table_name, num_rows, is_ready`` per named table; a missing table
    (``None``) has 0 rows and is not ready."""
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("num_rows")
                )
            )
        else:
            parts.append(
                df.agg(F.count(F.lit(1)).alias("num_rows")).select(
                    F.lit(name).alias("table_name"), "num_rows"
                )
            )
    return _union_all(parts).withColumn("is_ready", F.col("num_rows") > 0)


class NotReadyError(RuntimeError):
    """An upstream table is missing or empty, so a layer must not run."""


def require_ready(readiness: DataFrame) -> list[tuple[str, int]]:
    """Raise :class:`NotReadyError` unless every table is ready; returns counts."""
    rows = readiness.collect()
    missing = [r["table_name"] for r in rows if not r["is_ready"]]
    if missing:
        raise NotReadyError(f"tables missing or empty: {', '.join(sorted(missing))}")
    return [(r["table_name"], r["num_rows"]) for r in rows]


def data_freshness(
    watched: Mapping[str, tuple[DataFrame, str]],
    as_of: dt.date = DEFAULT_AS_OF,
    max_age_days: int = 28,
) -> DataFrame:
    """Per table: newest non-null business date, its age on ``as_of`` and
    whether it is stale (no date, or older than ``max_age_days``)."""
    parts = [
        df.agg(F.max(column).alias("latest_date")).select(
            F.lit(name).alias("table_name"), "latest_date"
        )
        for name, (df, column) in watched.items()
    ]
    age = days_between(date_lit(as_of), "latest_date")
    return _union_all(parts).select(
        "table_name",
        "latest_date",
        age.alias("age_days"),
        (F.col("latest_date").isNull() | (age > max_age_days)).alias("is_stale"),
    )


# ---------------------------------------------------------------- load audit


def multiset_difference_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: rows of ``left`` beyond their count in ``right`` and the reverse,
    comparing all columns with nulls equal.

    One aggregation over the tagged union: a row repeated a million times is one
    group combined map-side, and no row is ever replicated.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_l").alias("nl"), F.sum("_r").alias("nr"))
    return per_row.agg(
        F.sum("nl").cast("bigint").alias("left_rows"),
        F.sum("nr").cast("bigint").alias("right_rows"),
        F.sum(F.greatest(F.col("nl") - F.col("nr"), F.lit(0))).cast("bigint").alias("missing"),
        F.sum(F.greatest(F.col("nr") - F.col("nl"), F.lit(0))).cast("bigint").alias("extra"),
    )


def ingestion_audit(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per table, compare the raw extract with its bronze copy as multisets."""
    parts = []
    for name, (raw, bronze) in pairs.items():
        diff = multiset_difference_counts(raw, bronze.select(*raw.columns))
        parts.append(
            diff.select(
                F.lit(name).alias("table_name"),
                F.coalesce("left_rows", F.lit(0).cast("bigint")).alias("raw_rows"),
                F.coalesce("right_rows", F.lit(0).cast("bigint")).alias("bronze_rows"),
                F.coalesce("missing", F.lit(0).cast("bigint")).alias("missing_rows"),
                F.coalesce("extra", F.lit(0).cast("bigint")).alias("extra_rows"),
            )
        )
    return _union_all(parts).withColumn(
        "is_ok", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)
    )


# ---------------------------------------------------------------- validation


def _first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure predicate is true, else null."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def deal_rejection_reason(as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Why a raw deal row is invalid (first broken rule), or null when valid."""
    status = F.col("status")
    completed = status == COMPLETED
    done_on = parse_iso_date("completion_date")
    good_completion = done_on.isNotNull() & (done_on >= F.col("start_date")) & (
        done_on <= date_lit(as_of)
    )
    rules = [
        ("status", ~F.coalesce(status.isin(*STATUSES), F.lit(False))),
        (
            "completion",
            F.when(completed, ~F.coalesce(good_completion, F.lit(False))).otherwise(
                ~F.coalesce(F.col("completion_date") == NOT_APPLICABLE, F.lit(False))
            ),
        ),
        (
            "stage",
            completed & ~F.coalesce(F.col("current_stage") == NOT_APPLICABLE, F.lit(False)),
        ),
        ("reference", F.col("customer_id").isNull() | F.col("property_id").isNull()),
    ]
    return _first_failure(rules)


def judged_deals(deals: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Raw deal rows with the ``reason`` to reject them, null for valid ones."""
    return deals.withColumn("reason", deal_rejection_reason(as_of))


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reason``)."""
    return judged.where(F.col("reason").isNull()).drop("reason"), judged.where(F.col("reason").isNotNull())


def quarantine_invalid_deals(
    deals: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Split raw deal rows into (valid rows, rejected rows with ``reason``)."""
    return split_judged(judged_deals(deals, as_of))


def latest_deal_facts(deals: DataFrame) -> DataFrame:
    """Per transaction_id, facts of its latest rows (greatest ``updated_at``):
    whether any of them is exactly Abandoned and their greatest start date."""
    abandoned = flag(F.col("status") == ABANDONED)
    agg = deals.groupBy("transaction_id").agg(
        F.max(F.struct("updated_at", abandoned.alias("v"))).alias("a"),
        F.max(F.struct("updated_at", F.col("start_date").alias("v"))).alias("b"),
    )
    return agg.select(
        "transaction_id",
        (F.col("a.v") == 1).alias("latest_abandoned"),
        F.col("b.v").alias("latest_start_date"),
    )


def _surveys_with_latest(csat: DataFrame, deals: DataFrame) -> DataFrame:
    latest = latest_deal_facts(deals).withColumnRenamed("transaction_id", "_latest_tid")
    return csat.join(latest, csat["transaction_id"] == latest["_latest_tid"], "left")


def judged_surveys(
    csat: DataFrame, deals: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Survey rows with the ``reason`` to reject them, null for valid ones.

    Rules in order: score, orphan, abandoned (the deal's latest row), date
    (before the latest row's start or after ``as_of``).
    """
    cols = csat.columns
    joined = _surveys_with_latest(csat, deals)
    score = F.col("score")
    rules = [
        ("score", score.isNull() | (score < MIN_SCORE) | (score > MAX_SCORE)),
        ("orphan", F.col("_latest_tid").isNull()),
        ("abandoned", F.col("latest_abandoned")),
        (
            "date",
            (F.col("survey_date") < F.col("latest_start_date"))
            | (F.col("survey_date") > date_lit(as_of)),
        ),
    ]
    return joined.select(*[csat[c] for c in cols], _first_failure(rules).alias("reason"))


def quarantine_invalid_surveys(
    csat: DataFrame, deals: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Split survey rows into (valid rows, rejected rows with ``reason``)."""
    return split_judged(judged_surveys(csat, deals, as_of))


# ---------------------------------------------------------------- repeats and ids


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """Distinct rows, comparing every column with nulls equal."""
    return df.dropDuplicates()


def dedupe_counts(name: str, df: DataFrame) -> DataFrame:
    """``table_name, rows_in, rows_out`` for one table, in one aggregation pass."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
    ).select(F.lit(name).alias("table_name"), "rows_in", "rows_out")


def orphan_references(links: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Per link ``(name, referencing df, column, referenced df, column)``: rows,
    nulls, and non-null values that match no referenced value (exact text).

    The referencing side is reduced to one row per value before the join, so a
    hot value is counted map-side and joined once.
    """
    parts = []
    for name, fact, fact_col, dim, dim_col in links:
        values = fact.groupBy(F.col(fact_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        known = dim.select(F.col(dim_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        matched = values.join(known, values["_v"] == known["_k"], "left")
        parts.append(
            matched.agg(
                F.sum("_n").cast("bigint").alias("num_rows"),
                F.sum(F.when(F.col("_v").isNull(), F.col("_n")).otherwise(0))
                .cast("bigint")
                .alias("num_null"),
                F.sum(
                    F.when(F.col("_v").isNotNull() & F.col("_k").isNull(), F.col("_n")).otherwise(0)
                )
                .cast("bigint")
                .alias("num_orphan"),
            ).select(F.lit(name).alias("link"), "num_rows", "num_null", "num_orphan")
        )
    return _union_all(parts)


def shared_ids(df: DataFrame, key: str, distinct_counts: Sequence[str] = ()) -> DataFrame:
    """Ids carried by at least two distinct rows: ``key, num_rows,
    num_distinct_rows`` and one distinct non-null count per ``distinct_counts``."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    extra = [F.countDistinct(c).alias(f"_d_{c}") for c in distinct_counts]
    grouped = per_row.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("num_rows"),
        F.count(F.lit(1)).alias("num_distinct_rows"),
        *extra,
    )
    return grouped.where(F.col("num_distinct_rows") >= 2)


def duplicate_property_ids(homes: DataFrame) -> DataFrame:
    """Property ids shared by different property records."""
    return shared_ids(homes, "property_id")


def customer_id_collisions(customers: DataFrame) -> DataFrame:
    """Customer ids carried by different customer records, with distinct names."""
    return shared_ids(customers, "customer_id", ["full_name"]).withColumnRenamed(
        "_d_full_name", "num_names"
    )


# ---------------------------------------------------------------- anomaly counts

COMPLETION_ANOMALIES = ("not_a_date", "before_start", "after_as_of", "date_on_open", "bad_sentinel")
SURVEY_ANOMALIES = ("orphan", "abandoned_deal", "before_start", "after_as_of", "bad_score")


def _kind_counts(spark: SparkSession, counts: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """All ``kinds`` as rows of ``anomaly, num_rows`` from a one-row frame with
    one count column per kind (absent counts are 0)."""
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("anomaly"), F.col(k).cast("bigint").alias("num_rows"))
                    for k in kinds
                ]
            )
        ).alias("r")
    ).select("r.anomaly", F.coalesce("r.num_rows", F.lit(0).cast("bigint")).alias("num_rows"))
    return stacked


def completion_date_anomalies(
    deals: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Deal rows whose completion date disagrees with their status or dates,
    one row per kind (all five, 0 when none)."""
    completed = F.col("status") == COMPLETED
    done_on = parse_iso_date("completion_date")
    kind = (
        F.when(completed & done_on.isNull(), "not_a_date")
        .when(completed & (done_on < F.col("start_date")), "before_start")
        .when(completed & (done_on > date_lit(as_of)), "after_as_of")
        .when(~F.coalesce(completed, F.lit(False)) & done_on.isNotNull(), "date_on_open")
        .when(
            ~F.coalesce(completed, F.lit(False))
            & ~F.coalesce(F.col("completion_date") == NOT_APPLICABLE, F.lit(False)),
            "bad_sentinel",
        )
    )
    counts = deals.agg(*[count_where(kind == k).alias(k) for k in COMPLETION_ANOMALIES])
    return _kind_counts(deals.sparkSession, counts, COMPLETION_ANOMALIES)


def survey_anomalies(
    csat: DataFrame, deals: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Survey rows breaking each business rule (a row may count under several)."""
    joined = _surveys_with_latest(csat, deals)
    score = F.col("score")
    rules = {
        "orphan": F.col("_latest_tid").isNull(),
        "abandoned_deal": F.col("latest_abandoned"),
        "before_start": F.col("survey_date") < F.col("latest_start_date"),
        "after_as_of": F.col("survey_date") > date_lit(as_of),
        "bad_score": score.isNull() | (score < MIN_SCORE) | (score > MAX_SCORE),
    }
    counts = joined.agg(*[count_where(rules[k]).alias(k) for k in SURVEY_ANOMALIES])
    return _kind_counts(csat.sparkSession, counts, SURVEY_ANOMALIES)


# ---------------------------------------------------------------- profiles

_SURROUNDING_SPACE = r"(?U)^\s+|\s+$"
_BLANK = r"(?U)^\s*$"


def canonical_status(c: Column | str = "status") -> Column:
    """The canonical status equal to the text after trimming surrounding white
    space and ignoring case; null when none matches."""
    col = F.col(c) if isinstance(c, str) else c
    folded = F.lower(F.regexp_replace(col, _SURROUNDING_SPACE, ""))
    result = F.lit(None).cast("string")
    for status in reversed(STATUSES):
        result = F.when(folded == status.lower(), F.lit(status)).otherwise(result)
    return result


def status_value_profile(deals: DataFrame) -> DataFrame:
    """Each raw status value with its row count and canonical status."""
    return (
        deals.groupBy("status")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .withColumn("canonical_status", canonical_status("status"))
    )


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, nulls, and blank strings (empty or only white
    space; 0 for non-string columns). One scan per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for field in df.schema.fields:
            c = F.col(field.name)
            aggs.append(count_where(c.isNull()).alias(f"n_{field.name}"))
            if isinstance(field.dataType, T.StringType):
                aggs.append(count_where(c.rlike(_BLANK)).alias(f"b_{field.name}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"b_{field.name}"))
        counts = df.agg(*aggs)
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("table_name"),
                                F.lit(field.name).alias("column_name"),
                                F.col("_rows").cast("bigint").alias("num_rows"),
                                F.col(f"n_{field.name}").cast("bigint").alias("num_null"),
                                F.col(f"b_{field.name}").cast("bigint").alias("num_blank"),
                            )
                            for field in df.schema.fields
                        ]
                    )
                ).alias("r")
            ).select("r.*")
        )
    return _union_all(parts)


def valuation_outliers(
    homes: DataFrame,
    low: float = MIN_NORMAL_VALUATION,
    high: float = MAX_NORMAL_VALUATION,
) -> DataFrame:
    """Property records valued outside ``[low, high]`` pounds (nulls excluded)."""
    v = F.col("valuation")
    return homes.where(v.isNotNull() & ((v < low) | (v > high))).select(
        "property_id", "address", "property_type", "region", "valuation"
    )


def survey_arrival_latency(csat: DataFrame, late_after_days: int = 7) -> DataFrame:
    """How long surveys take to reach the business, by survey month.

    Over distinct survey rows: responses, mean and greatest delay from the
    survey date (midnight UTC) to ``received_at`` in hours, and how many arrived
    more than ``late_after_days`` days after the survey date, with their share.
    A rising share shows the feed falling behind before any report goes stale.
    """
    seconds = F.unix_seconds(F.col("received_at")) - utc_midnight_seconds("survey_date")
    rows = csat.dropDuplicates().withColumn("_delay_h", seconds / F.lit(3600.0))
    late = F.col("_delay_h") > F.lit(24.0 * late_after_days)
    return (
        rows.groupBy(F.date_format("survey_date", "yyyy-MM").alias("survey_month"))
        .agg(
            F.count(F.lit(1)).alias("num_responses"),
            F.avg("_delay_h").alias("avg_delay_hours"),
            F.max("_delay_h").alias("max_delay_hours"),
            count_where(late).alias("num_late"),
        )
        .withColumn("late_pct", percentage("num_late", "num_responses"))
    )
