"""Solicitors compared by the deals they complete, as if all had worked on the same mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.metrics import count_where
from estate_analytics.schemas import ABANDONED, COMPLETED

MIX = ("property_type", "home_region", "band")
BAND_POUNDS = 250_000
#: Deals of a kind that stand for a solicitor's general share of deals when theirs of that kind are few.
PRIOR_DEALS = 20.0
Z = 1.96


def solicitor_league(mart: DataFrame) -> DataFrame:
    """``solicitor_name, num_closed, completion_rate, adjusted_rate, low, high, standing``.

    Some solicitors get the easy deals. So each closed deal is weighted by the inverse of the
    chance that its solicitor gets a deal of that kind (home type, region and valuation
    band), which gives every solicitor the mix of all. Where deals of a kind are few, that
    chance leans towards the solicitor's share of all deals, so no single deal weighs without
    bound. The weighted rate is then shrunk towards the usual one, by as much as rates differ by
    chance alone. ``low`` and ``high`` are its 95% limits, and ``standing`` is ``above`` or ``below``
    where the usual rate lies outside them, else ``usual``.

    Deals are counted per solicitor and kind first, so a busy solicitor is a few rows. Deals
    without a solicitor are left out; unknown types, regions and valuations are kinds too.
    """
    closed = mart.where(F.col("status").isin(COMPLETED, ABANDONED) & F.col("solicitor_name").isNotNull())
    counts = closed.groupBy(
        "solicitor_name", "property_type", "home_region", F.floor(F.col("valuation") / BAND_POUNDS).alias("band")
    ).agg(F.count(F.lit(1)).alias("n"), count_where(F.col("status") == COMPLETED).alias("done"))
    kind = F.to_json(F.struct(*MIX))
    counts = counts.select("solicitor_name", kind.alias("kind"), "n", "done")
    kinds = counts.groupBy("kind").agg(F.sum("n").alias("n_kind"))
    own = counts.groupBy("solicitor_name").agg(F.sum("n").alias("n_own"))
    total = counts.agg(F.sum("n"), F.sum("done")).first()
    n_all, usual = total[0] or 1, (total[1] or 0) / (total[0] or 1)

    share = F.col("n_own") / n_all
    chance = (F.col("n") + PRIOR_DEALS * share) / (F.col("n_kind") + PRIOR_DEALS)
    w = F.col("w")
    weighted = (
        counts.join(kinds, "kind")
        .join(own, "solicitor_name")
        .withColumn("w", share / chance)
        .groupBy("solicitor_name")
        .agg(
            F.sum("n").alias("num_closed"),
            (F.sum("done") / F.sum("n")).alias("completion_rate"),
            (F.sum(w * F.col("done")) / F.sum(w * F.col("n"))).alias("rate"),
            (F.sum(w * F.col("n")) ** 2 / F.sum(w**2 * F.col("n"))).alias("weight"),
        )
    )
    # Spread of the rates among solicitors beyond chance; the less it is, the more a rate is shrunk.
    by_chance = usual * (1 - usual)
    beyond = F.col("weight") * (F.col("rate") - usual) ** 2 - by_chance
    spread = weighted.agg(F.sum(beyond) / F.sum("weight")).first()[0] or 0.0
    prior = by_chance / max(spread, 1e-6)
    adjusted = (F.col("weight") * F.col("rate") + prior * usual) / (F.col("weight") + prior)
    off = Z * F.sqrt(F.col("adjusted_rate") * (1 - F.col("adjusted_rate")) / (F.col("weight") + prior))
    limits = weighted.withColumn("adjusted_rate", adjusted).withColumns(
        {"low": F.greatest(F.col("adjusted_rate") - off, F.lit(0.0)), "high": F.least(F.col("adjusted_rate") + off, F.lit(1.0))}
    )
    standing = F.when(F.col("low") > usual, "above").when(F.col("high") < usual, "below").otherwise("usual")
    return limits.select(
        "solicitor_name", "num_closed", "completion_rate", "adjusted_rate", "low", "high", standing.alias("standing")
    )
