"""Links records of the same home that differ in id and spelling.

Records are compared by address, postcode, type, region and valuation. How much each
agreement or difference tells is learned from the records themselves by
expectation-maximisation over counted comparison patterns (Fellegi and Sunter's model), so no
labelled pairs are needed and nothing but the counts of a few hundred patterns reaches the
driver. Only records that share a block are compared: the same house number within a few
neighbouring postcodes, which holds few homes however many there are in all. Records equal
in address and postcode enter a block as one, so a home recorded many times adds no pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.keys import fresh_key
from estate_analytics.operators.graph import component_labels
from estate_analytics.operators.mart import match_key
from estate_analytics.session import checkpoint_root

#: Levels of each comparison: 0 says nothing (a value is missing), then from different to equal.
LEVELS = {"street": 5, "code": 4, "kind": 3, "area": 3, "price": 5}
MIN_PROBABILITY = 0.9
EM_ROUNDS = 200


def _records(homes: DataFrame) -> DataFrame:
    """Homes with an address and a postcode, in plain spelling."""
    plain = F.trim(F.regexp_replace(F.lower("address"), r"[^\p{L}\p{N}]+", " "))
    return homes.select(
        "property_id",
        plain.alias("address"),
        match_key("postcode").alias("postcode"),
        match_key("property_type").alias("kind"),
        match_key("region").alias("area"),
        F.col("valuation").alias("price"),
    ).where("address <> '' AND postcode <> ''")


def _profiles(records: DataFrame) -> DataFrame:
    """One row per distinct address and postcode, with the values of its least id."""
    values = F.struct("property_id", "kind", "area", "price")
    return records.groupBy("address", "postcode").agg(F.min(values).alias("v")).select("address", "postcode", "v.*")


def _blocks(profiles: DataFrame) -> DataFrame:
    """``profiles`` once for each block: the numbers in the address with the postcode less one
    of its characters. Homes with other numbers are other homes, however much else agrees,
    as the flats of one tower show."""
    numbers = F.array_join(F.regexp_extract_all("address", F.lit(r"\p{N}+"), F.lit(0)), " ")
    street = F.trim(F.regexp_replace("address", r"[\p{N} ]*\p{N}[\p{N} ]*", " "))
    places = F.sequence(F.lit(1), F.char_length("postcode"))
    grams = F.transform(places, lambda k: F.concat_ws("|", k, F.overlay("postcode", F.lit("_"), k, F.lit(1)), numbers))
    return profiles.select("*", street.alias("street"), F.explode(grams).alias("block"))


def _level(a: Column, b: Column, *steps: Column) -> Column:
    """0 if a value is missing, else 1 plus the number of ``steps`` that hold."""
    return F.when(a.isNull() | b.isNull(), 0).otherwise(sum((s.cast("int") for s in steps), F.lit(1)))


def compared_pairs(homes: DataFrame) -> DataFrame:
    """``u, v`` and a level for each comparison, for all pairs that share a block."""
    rows = _blocks(_profiles(_records(homes)))
    a, b = rows.alias("a"), rows.alias("b")

    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"a.{name}"), F.col(f"b.{name}")

    apart = F.levenshtein(*both("street")) / F.greatest(F.char_length("a.street"), F.char_length("b.street"), F.lit(1))
    (kind, kind2), (area, area2), (price, price2) = map(both, ("kind", "area", "price"))
    off = F.abs(price - price2) / F.greatest(price, price2, F.lit(1.0))
    code_off = F.levenshtein(*both("postcode"))
    levels = {
        "street": _level(*both("street"), apart <= 0.5, apart <= 0.3, apart == 0),
        "code": _level(*both("postcode"), code_off <= 1, code_off == 0),
        "kind": _level(kind, kind2, kind == kind2),
        "area": _level(area, area2, area == area2),
        "price": _level(price, price2, off <= 0.25, off <= 0.1, off == 0),
    }
    met = a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.property_id") < F.col("b.property_id")))
    pairs = met.select(F.col("a.property_id").alias("u"), F.col("b.property_id").alias("v"), *(c.alias(n) for n, c in levels.items()))
    return pairs.dropDuplicates(["u", "v"])


def match_probabilities(patterns: list[tuple[tuple[int, ...], int]]) -> list[float]:
    """The probability that a pair is a match, for each pattern of levels with its count.

    Starts from matches that mostly agree and others that mostly differ, and turns in
    rounds between each pattern's probability and the share of each level among
    matches and among others. Missing values weigh nothing.
    """
    levels = np.array([p for p, _ in patterns])
    counts = np.array([n for _, n in patterns], dtype=float)
    sizes = list(LEVELS.values())
    tops = np.array(sizes) - 1
    chance = np.clip((np.where(levels > 0, levels - 1, 0).sum(1) / (tops - 1).sum()) ** 2, 0.01, 0.99)
    for _ in range(EM_ROUNDS):
        weights = counts * chance
        odds = np.full(len(counts), np.log(weights.sum() / (counts - weights).sum()))
        for k, size in enumerate(sizes):
            seen = levels[:, k] > 0
            match, other = (
                np.bincount(levels[seen, k], w[seen], size) + 0.1 for w in (weights, counts - weights)
            )
            odds += np.where(seen, np.log(match / match[1:].sum())[levels[:, k]] - np.log(other / other[1:].sum())[levels[:, k]], 0)
        chance = np.clip(1 / (1 + np.exp(-odds)), 1e-9, 1 - 1e-9)
    return chance.tolist()


def link_homes(spark: SparkSession, homes: DataFrame) -> DataFrame:
    """``property_id, home_id``: the least id among the records judged to be the same home.

    Records equal in address and postcode are the same home; others are if their agreement
    makes it probable, directly or through further records. One without an address or a
    postcode is linked only through its id. Repeated rows count once. The numbers in an address
    must agree, and all but one character of the postcode.
    """
    checkpoint_root(spark)
    pairs = compared_pairs(homes).checkpoint()
    counted = pairs.groupBy(*LEVELS).count().collect()  # at most one row per combination of levels
    linked = pairs.select("u", "v").limit(0)
    if counted:
        chances = match_probabilities([(tuple(r[n] for n in LEVELS), r["count"]) for r in counted])
        likely = [tuple(r[n] for n in LEVELS) for r, p in zip(counted, chances, strict=True) if p >= MIN_PROBABILITY]
        schema = ", ".join(f"{n} int" for n in LEVELS)
        linked = pairs.join(F.broadcast(spark.createDataFrame(likely, schema)), list(LEVELS), "left_semi").select("u", "v")
    equal = _records(homes).select("property_id", F.to_json(F.struct("address", "postcode")).alias("k"))
    least = equal.groupBy("k").agg(F.min("property_id").alias("v"))
    same = equal.join(least.withColumn("k", fresh_key("k")), "k").select(F.col("property_id").alias("u"), "v")
    nodes = homes.select(F.col("property_id").alias("node"))
    labels = component_labels(spark, nodes, linked.unionByName(same))
    return labels.select(F.col("node").alias("property_id"), F.col("component").alias("home_id"))
