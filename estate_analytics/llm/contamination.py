"""Finds benchmark passages in documents.

Item-sized windows of a document are compared with the benchmark's items by SimHash
fingerprints, and candidates are verified by the exact similarity of their weighted
word shingles. Everything is DataFrame functions; no Python runs on the executors.

A window that passes shares most of its shingles with its item, in whatever order. So a
document is looked at only if enough shingles of one item stand in it, and windows are taken
only where enough of them lie within the item's length. Of all windows, the best starts at
such a shingle or ends with the text. That leaves out most of the text and no possible find.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.postings import with_small_side
from estate_analytics.llm.shared import SPACES, stored

SHINGLE_WORDS = 5
MIN_PCT = 75
#: Fingerprints of 63 bits that differ in at most this many agree in one of as many
#: blocks plus one. Windows three quarters alike differ in 11 bits on average, with a
#: standard deviation of 3, so five deviations more lose none.
RADIUS = 26
#: Every third shingle is enough to find a text by, from this similarity on.
SPARSE_MIN_PCT = 70


def with_words(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys`` of each row and the ``words`` of its ``text`` in lower case."""
    text = F.lower("text")
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return rows.select(*keys, F.array_remove(F.split(text, " "), "").alias("words"))


def shingle_at(at: Column) -> Column:
    """The hash of the five ``words`` from position ``at`` on."""
    return F.xxhash64(*[F.get("words", at + k) for k in range(SHINGLE_WORDS)])


def with_shingles(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys`` of each row and ``shingles``: hashes of the runs of five words in its
    ``text``, in order. A text with fewer words has one, a text without words none."""
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    found = F.when(F.size("words") > 0, F.transform(F.sequence(F.lit(0), last), shingle_at))
    return with_words(rows, *keys).select(*keys, F.coalesce(found, F.array().cast("array<bigint>")).alias("shingles"))


def with_anchors(rows: DataFrame, every: int, *keys: str) -> DataFrame:
    """``keys``, the number of shingles ``n``, and a row with ``at`` and ``shingle`` for every
    ``every``-th of them."""
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    anchors = F.transform(F.sequence(F.lit(0), last, F.lit(every)), lambda at: F.struct(at.alias("at"), shingle_at(at).alias("shingle")))
    # An outer explode keeps Spark from evaluating the array once more in a filter.
    return with_words(rows, *keys).select(*keys, (last + 1).alias("n"), F.explode_outer(anchors).alias("anchor")).select(
        *keys, "n", "anchor.at", "anchor.shingle"
    )


def with_fingerprints(rows: DataFrame, *keys: str) -> DataFrame:
    """The SimHash of ``shingles`` for each of ``keys``: each of 63 bits is the majority of
    that bit among the hashes. Ones are counted for three bits in one sum, 21 bits apart."""
    apart = F.lit(1 | 1 << 21 | 1 << 42)
    sums = [F.sum(F.shiftright("shingle", k).bitwiseAND(apart)).alias(f"ones_{k}") for k in range(21)]
    counted = rows.select(*keys, F.explode("shingles").alias("shingle")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"), *sums
    )
    counted = counted.select(*keys, "total", F.array(*[f"ones_{k}" for k in range(21)]).alias("ones"))

    def bit(k: Column) -> Column:
        ones = F.call_function("shiftright", F.get("ones", k % 21), F.lit(21) * F.floor(k / 21).cast("int"))
        mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), k)
        return F.when(2 * ones.bitwiseAND(F.lit((1 << 21) - 1)) > F.col("total"), mark).otherwise(F.lit(0).cast("bigint"))

    bits = F.aggregate(F.sequence(F.lit(0), F.lit(62)), F.lit(0).cast("bigint"), lambda bits, k: bits.bitwiseOR(bit(k)))
    return counted.select(*keys, "total", bits.alias("fingerprint"))


def fingerprint_blocks(fingerprint: Column, radius: int = RADIUS) -> Column:
    """The fingerprint cut into ``radius + 1`` blocks, each with its number."""
    edges = [63 * k // (radius + 1) for k in range(radius + 2)]
    blocks = [
        F.shiftright(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) + F.lit(k << 32)
        for k, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    return F.array(*blocks)


def _weights(rows: DataFrame, key: str) -> DataFrame:
    """How often each shingle occurs for each ``key``."""
    return rows.select(key, F.explode("shingles").alias("shingle")).groupBy(key, "shingle").agg(F.count(F.lit(1)).alias("weight"))


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, min_pct: int = MIN_PCT, radius: int = RADIUS
) -> DataFrame:
    """``doc_id, item_id, similarity, start_word, n_words``: the best match of each document
    with each benchmark item it holds.

    A match is a window as long as the item whose weighted shingles (each counts as often
    as it occurs) have a Jaccard similarity of at least ``min_pct`` percent with the item's.
    A document shorter than the item is one window. Null and empty texts and items match
    nothing; repeated rows give one result; rows without an id are left out; other columns
    are ignored.
    """
    items = with_shingles(benchmark, "item_id").where(F.size("shingles") > 0).dropDuplicates(["item_id"])
    items = items.join(with_fingerprints(items, "item_id"), "item_id").withColumnRenamed("total", "size")
    items = stored(items, "benchmark-items")
    held = items.select("item_id", "size", F.explode(F.array_distinct("shingles")).alias("shingle"))
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")

    def strangers(size: Column) -> Column:
        """How many shingles of a matching window can be missing from its item."""
        return F.floor(size * (100 - min_pct) / (100 + min_pct))

    size = F.least("size", "n")  # of a window: the whole text if that is shorter than the item
    sparse = min_pct >= SPARSE_MIN_PCT and (items.agg(F.min("size")).first()[0] or 0) >= 3
    every = 3 if sparse else 1
    enough = F.greatest(F.floor(size / every) - strangers(size), F.lit(1))
    suspects = (
        with_anchors(texts, every, "doc_id")
        .join(held, "shingle")
        .groupBy("doc_id", "item_id", "size", "n")
        .agg(F.count(F.lit(1)).alias("found"))
        .where(F.col("found") >= enough)
        .groupBy("doc_id")
        .agg(F.collect_set("item_id").alias("items"))
    )
    suspects = stored(suspects, "benchmark-suspects")
    suspected = with_small_side(texts, suspects, "items").where("items IS NOT NULL").withColumn("text_id", F.xxhash64("doc_id", "text"))
    shingled = stored(with_shingles(suspected, "text_id", "doc_id"), "benchmark-texts").dropDuplicates(["text_id"])

    # Where each item's shingles stand in a text; a window may start where enough follow in time.
    need = size - strangers(size)
    places = (
        shingled.select("text_id", F.size("shingles").alias("n"), F.posexplode("shingles").alias("at", "shingle"))
        .join(held, "shingle")
        .groupBy("text_id", "n", "item_id", "size")
        .agg(F.sort_array(F.collect_list("at")).alias("hits"))
        .select("text_id", "item_id", size.alias("length"), F.col("n") - size, need.cast("int"), "hits")
        .toDF("text_id", "item_id", "length", "last", "need", "hits")
        .where(F.size("hits") >= F.col("need"))
        .select("*", F.posexplode("hits").alias("k", "at"))
        .where(F.get("hits", F.col("k") + F.col("need") - 1) < F.col("at") + F.col("length"))
        .select("text_id", "item_id", "length", F.least("at", "last").alias("start"))
        .distinct()
    )
    windows = stored(
        shingled.join(places, "text_id").select(
            F.xxhash64("text_id", "item_id", "start").alias("window"),
            "doc_id",
            "item_id",
            "start",
            F.slice("shingles", F.col("start") + 1, F.col("length")).alias("shingles"),
        ),
        "benchmark-windows",
    )
    marked = stored(with_fingerprints(windows, "window", "doc_id", "item_id", "start"), "benchmark-fingerprints")

    def blocks(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.select(*keys, "item_id", "fingerprint", F.explode(fingerprint_blocks(F.col("fingerprint"), radius)).alias("block"))

    a = blocks(marked, "window", "doc_id", "start", "total")
    b = blocks(items, "size").withColumnRenamed("fingerprint", "item_fingerprint")
    candidates = (
        a.join(b, ["item_id", "block"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= radius)
        .select("window", "doc_id", "start", "total", "item_id", "size")
        .distinct()
    )
    in_window = _weights(windows, "window")
    in_item = _weights(items, "item_id").withColumnRenamed("weight", "item_weight")
    shared = (
        candidates.join(in_window, "window")
        .join(in_item, ["item_id", "shingle"])
        .groupBy("window", "doc_id", "start", "total", "item_id", "size")
        .agg(F.sum(F.least("weight", "item_weight")).alias("common"))
    )
    similarity = F.col("common") / (F.col("total") + F.col("size") - F.col("common"))
    best = F.max_by(F.struct("start", "total"), F.struct(similarity, -F.col("start")))
    return (
        shared.where(100 * F.col("common") >= min_pct * (F.col("total") + F.col("size") - F.col("common")))
        .groupBy("doc_id", "item_id")
        .agg(F.max(similarity).alias("similarity"), best.alias("best"))
        .select(
            "doc_id",
            "item_id",
            "similarity",
            F.col("best.start").alias("start_word"),
            (F.col("best.total") + SHINGLE_WORDS - 1).alias("n_words"),
        )
    )
