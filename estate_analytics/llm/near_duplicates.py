"""Exact similarity join of documents on their word shingles.

Two documents link if their sets of shingles have a Jaccard similarity of at least
``min_pct`` percent. Put the shingles of all documents in any one order. If two sets are
that similar, the smallest shingle they share lies among the first few of either, its
prefix. So only documents whose prefixes meet need a comparison, and they must meet
under every order: candidates of several orders are intersected before any set is
compared.

All orders put rare shingles first. A shingle that no other document has cannot make a
pair, yet uses up the prefix. Most documents drop out at this point, since too few of
their shingles occur anywhere else.

Copies never meet in pairs. Equal sets are one class. Classes that meet at a prefix shingle
gather round their most typical member, the leader, and are described by how they differ
from the centre of that gathering, the set of shingles that most of them have: ``lost``
shingles only the centre has, ``gained`` ones it lacks. With ``common`` differences, two
classes link exactly if, for a centre of ``R`` shingles,

    (100 + min_pct) * common >= cost(a) + cost(b) - (100 - min_pct) * R,
    cost = 100 * lost + min_pct * gained.

So pairs without a common difference need no search: if such a pair links, both also link
with the class of least cost. Pairs with one meet at that difference. Chance edits are
seldom the same, so few pairs do, even in a large group of near copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.postings import (
    Columns,
    answered,
    by_key,
    document_ranges,
    gathered,
    mixed,
    packed,
    ranges,
    unpack,
    window_hashes,
    word_hashes,
)
from estate_analytics.llm.shared import map_batches, stored
from estate_analytics.operators.graph import component_labels

SHINGLE_WORDS = 5
MIN_PCT = 75
ORDERS = ("first_order", "second_order")
#: Classes round one leader up to which the leader is their centre; above it, so many vote.
SMALL_GATHERING = 4
VOTERS = 25
#: A shingle is common if at least one in so many documents has it, and no fewer than the least.
COMMON_SHARE = 1000
COMMON_LEAST = 800
#: Documents whose shingles are counted in one block.
COUNTED_TOGETHER = 10_000
#: Texts whose shingles are put into one array.
TEXTS_TOGETHER = 500
#: Shingles are told apart by their upper 48 bits where documents meet.
_KEY_BITS = np.uint64(0xFFFFFFFFFFFF0000)
#: Marks the entry that carries a document's number of shingles.
_SIZE = np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words, A-Z in lower case. A text with
    fewer words is one shingle; one without words has none."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def set_name(found: np.ndarray) -> int:
    """A 63-bit name for a set of shingles."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little") >> 1


def shingle_sets(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id`` for every row; ``set_id`` is null for an empty set."""

    def apply(rows: dict) -> dict:
        sets = [shingles(text) for text in rows["text"]]
        return {
            "doc_id": rows["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "set_id": [set_name(s) if len(s) else None for s in sets],
        }

    return map_batches(documents.select("doc_id", "text"), apply, "doc_id bigint, n_shingles bigint, set_id bigint")


def often_in(texts: pa.Array, least: int, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The keys of shingles that at least ``least`` of ``texts`` have, in order, and how many
    have each; only those of ``among``, if given.

    Texts are read one by one and the keys sorted in place, so little but the keys is in memory.
    Those of some texts are put together at a time: thousands of small arrays would leave
    gaps that the worker can't give back.
    """

    def keys_of(text: pa.Scalar) -> np.ndarray:
        keys = np.unique(shingles(text.as_py()) & _KEY_BITS)
        return keys if among is None else keys[among[np.minimum(np.searchsorted(among, keys), len(among) - 1)] == keys]

    starts = range(0, len(texts), TEXTS_TOGETHER)
    found = [np.concatenate([keys_of(text) for text in texts[start : start + TEXTS_TOGETHER]]) for start in starts]
    keys = np.concatenate(found)
    del found
    keys.sort()
    ahead = keys[least - 1 :]
    often = np.unique(keys[: len(ahead)][keys[: len(ahead)] == ahead])
    return often, np.searchsorted(keys, often, "right") - np.searchsorted(keys, often)


def common_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The keys of shingles that very many documents have, in order, and how many have each.

    Two passes over all documents. The first leaves out what is rare in its own block. That
    takes less than half of ``least`` from any count, so every common shingle keeps half of it
    or more. The second pass counts those that did. There are at most :data:`COMMON_SHARE`
    times as many common shingles as a document has on average.
    """
    texts = documents.select("text")
    total = texts.count()
    least = max(COMMON_LEAST, total // COMMON_SHARE)
    schema = "key bigint, seen bigint"

    def counted(likely: Broadcast | None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, COUNTED_TOGETHER):
                    block = batch.slice(start, COUNTED_TOGETHER)["text"]
                    keys, seen = often_in(block, 1 if likely else -(-least * len(block) // (2 * total)), likely and likely.value)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(seen, pa.int64())], ["key", "seen"])

        return texts.mapInArrow(run, schema)

    def summed(parts: DataFrame, at_least: float) -> tuple[np.ndarray, np.ndarray]:
        found = parts.groupBy("key").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= at_least).toPandas()
        keys = found["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return keys[order], found["seen"].to_numpy(np.int64)[order]

    likely, _ = summed(counted(None), least / 2)
    if not len(likely):
        return likely, np.zeros(0, dtype="<u4")
    keys, seen = summed(counted(documents.sparkSession.sparkContext.broadcast(likely)), least)
    return keys, np.minimum(seen, 2**32 - 1).astype("<u4")


def shared_shingles(documents: DataFrame, sets: DataFrame, min_pct: int) -> DataFrame:
    """Documents that share enough shingles with others to link with one at all.

    ``doc_id, n, shared, typical`` and a prefix for each order. ``shared`` are the
    document's shingles that others have too; ``typical`` is higher the commoner they are.
    """
    parts = ranges(documents.sparkSession)
    back = document_ranges(documents.sparkSession)
    names = ("key", "doc", "count")
    seen: set[int] = set()
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents))

    def entries(row: dict) -> dict | None:
        found = shingles(row["text"])
        name = set_name(found)
        if row["doc_id"] is None or name in seen:  # a task sends equal sets once
            return None
        if len(seen) > 1_000_000:
            seen.clear()
        seen.add(name)
        return {"key": found & _KEY_BITS, "doc": np.full(len(found), row["doc_id"], dtype="<i8")}

    def settle(columns: Columns) -> tuple[Columns, Columns]:
        """Common shingles need not meet: their frequency is known."""
        keys, often = common.value
        place = np.searchsorted(keys, columns["key"])
        known = np.append(keys, 0)[place] == columns["key"] if len(keys) else np.zeros(len(place), dtype=bool)
        answers = {n: c[known] for n, c in columns.items()}
        return {n: c[~known] for n, c in columns.items()}, answers | {"count": often[place[known]]}

    def meet(table: pa.Table) -> Columns:
        columns, _, counts = by_key({"key": unpack(table["key"], "<u8"), "doc": unpack(table["doc"], "<i8")})
        each = np.repeat(counts, counts).astype("<u4")
        return {n: c[each > 1] for n, c in (columns | {"count": each}).items()}

    def sizes(row: dict) -> dict | None:
        if row["doc_id"] is None:
            return None
        return {
            "key": np.array([_SIZE]),
            "doc": np.array([row["doc_id"]], dtype="<i8"),
            "count": np.array([row["n_shingles"]], dtype="<u4"),
        }

    def choose(table: pa.Table) -> pa.Table:
        key, doc, count = (unpack(table[n], t) for n, t in zip(names, ("<u8", "<i8", "<u4"), strict=True))
        order = np.lexsort((key, count, doc))
        # A repeated row sends its shingles again.
        first = np.append(True, (np.diff(doc[order]) != 0) | (np.diff(key[order]) != 0))[: len(order)]
        key, doc, count = key[order][first], doc[order][first], count[order][first]
        rows = []
        for part in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(doc)) + 1):
            size = count[part][key[part] == _SIZE]
            part = part[key[part] != _SIZE]
            if not len(size) or not len(part):
                continue
            n = int(size.max())
            needed = -(-min_pct * n // 100)
            if len(part) < needed:
                continue
            own, often = key[part], count[part]
            length = len(part) - needed + 1  # shingles that no one shares come first
            other = np.lexsort((mixed(own), often))[:length]
            rows.append(
                {
                    "doc_id": int(doc[part[0]]),
                    "n": n,
                    "shared": own.view(np.int64),
                    ORDERS[0]: own[:length].view(np.int64),
                    ORDERS[1]: own[other].view(np.int64),
                    "typical": float(np.log(often).sum() / n),
                }
            )
        return pa.Table.from_pylist(rows, schema=to_schema)

    longs = pa.list_(pa.int64())
    to_schema = pa.schema(
        [("doc_id", pa.int64()), ("n", pa.int64()), ("shared", longs), (ORDERS[0], longs), (ORDERS[1], longs), ("typical", pa.float64())]
    )
    blocks = packed(documents.select("doc_id", "text"), entries, names, "key", parts, settle)
    shared = answered(blocks, meet, names, parts)
    known = packed(sets.select("doc_id", "n_shingles").where("n_shingles > 0"), sizes, names, "doc*", back)
    return gathered(
        shared.unionByName(known),
        choose,
        f"doc_id bigint, n bigint, shared array<bigint>, {ORDERS[0]} array<bigint>, {ORDERS[1]} array<bigint>, typical double",
    )


def _equal(left: str, right: str) -> Column:
    """Equality of two numbers by new expressions. An aggregate leaves its rows partitioned by
    its key; only a join that shuffles both sides anew lets Spark split a hot key."""
    return F.bitwise_not(F.col(left)) == F.bitwise_not(F.col(right))


def _side(classes: DataFrame, name: str) -> DataFrame:
    return classes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("shared").alias(f"shared_{name}"))


def leaders(classes: DataFrame, order: str) -> DataFrame:
    """``node, leader``: each class with the most typical class of every shingle in its prefix."""
    postings = classes.select("node", "typical", F.explode(order).alias("key"))
    best = postings.groupBy(F.col("key").alias("shingle")).agg(
        F.max(F.struct("typical", "node"))["node"].alias("leader"), F.count(F.lit(1)).alias("size")
    )
    met = postings.join(best.where("size > 1"), _equal("key", "shingle")).where("node != leader")
    return met.select("node", "leader").distinct()


def centres(met: DataFrame, classes: DataFrame) -> DataFrame:
    """``leader, centre``: the shingles that most of the classes round a leader have.

    Any set would give right results; one near the middle gives few common differences. So
    about :data:`VOTERS` classes decide for a large gathering, and the leader for a small one.
    """
    sizes = met.groupBy("leader").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > SMALL_GATHERING)
    every = F.ceil(F.col("size") / VOTERS)
    voters = met.join(sizes, "leader").where(F.pmod(F.xxhash64("node", "leader"), every) == 0).select("leader", "node")
    votes = voters.join(classes.select("node", "shared"), "node").select("leader", F.explode("shared").alias("key"))
    needed = voters.groupBy("leader").agg((F.count(F.lit(1)) / 2).alias("half"))
    counted = votes.groupBy("leader", "key").agg(F.count(F.lit(1)).alias("votes")).join(needed, "leader")
    return counted.where("votes > half").groupBy("leader").agg(F.collect_list("key").alias("centre"))


def described_by_leaders(classes: DataFrame, min_pct: int) -> DataFrame:
    """``node, leader, orders, n, cost, room, differences`` for each class and leader that met,
    and for each leader with itself.

    ``orders`` has the orders under which they met; ``room`` is what two costs may add up to
    without a common difference.
    """
    met = leaders(classes, ORDERS[0]).withColumn("order", F.lit(0)).union(leaders(classes, ORDERS[1]).withColumn("order", F.lit(1)))
    met = met.union(met.select(F.col("leader").alias("node"), "leader", "order"))
    pairs = stored(met.groupBy("node", "leader").agg(F.collect_set("order").alias("orders")), "leaders")
    middle = (
        pairs.where("node = leader")
        .select("leader")
        .join(_side(classes, "leader"), "leader")
        .join(centres(pairs, classes), "leader", "left")
        .select(F.col("leader").alias("middle"), F.coalesce("centre", "shared_leader").alias("centre"))
    )
    both = (
        pairs.join(_side(classes, "node"), "node")
        .join(middle, _equal("leader", "middle"))
        .withColumn("common", F.size(F.array_intersect("shared_node", "centre")))
    )
    gained = F.transform(F.array_except("shared_node", "centre"), lambda x: F.xxhash64(x, F.lit(1)))
    lost = F.transform(F.array_except("centre", "shared_node"), lambda x: F.xxhash64(x, F.lit(-1)))
    return both.select(
        "node",
        "leader",
        "orders",
        F.col("n_node").alias("n"),
        (100 * (F.size("centre") - F.col("common")) + min_pct * (F.col("n_node") - F.col("common"))).alias("cost"),
        ((100 - min_pct) * F.size("centre")).alias("room"),
        F.sort_array(F.concat(gained, lost)).alias("differences"),
    )


def compared_with_best(described: DataFrame, min_pct: int) -> DataFrame:
    """``described`` with the ``best`` class of each leader, the one of least cost, and whether
    each class is ``linked`` with it.

    ``differences`` are cut to those needed: two classes of which one is not linked must have
    as many in common as its cost exceeds the room, so all but that many, less one, in a
    fixed order are enough to find them.
    """
    best = described.groupBy(F.col("leader").alias("led")).agg(F.min(F.struct("cost", "node")).alias("best"))
    excess = F.col("cost") + F.col("best.cost") - F.col("room")
    needed = F.greatest(F.lit(1), F.ceil(excess / (100 + min_pct))).cast("int")
    return described.join(best, _equal("leader", "led")).select(
        "node",
        "leader",
        "orders",
        "n",
        "cost",
        "room",
        F.size("differences").alias("size"),
        F.col("best.node").alias("best"),
        (excess <= 0).alias("linked"),
        F.slice("differences", 1, F.greatest(F.size("differences") - needed + 1, F.lit(0))).alias("differences"),
    )


def pairs_across(compared: DataFrame, order: int, min_pct: int) -> DataFrame:
    """Pairs of classes of different groups that met one leader under ``order`` and can have
    enough differences in common.

    Differences stand in one order everywhere. At the first that two classes share, what is
    left of either list bounds how many they can share at all.
    """
    keyed = compared.where(F.array_contains("orders", order)).select(
        "leader", "node", "component", "cost", "room", "size", F.posexplode("differences").alias("at", "key")
    )
    split = keyed.groupBy("leader", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    keyed = keyed.join(split.where("low < high").select("leader", "key"), ["leader", "key"], "left_semi")

    def side(name: str) -> DataFrame:
        left = F.col("size") - F.col("at")
        columns = [F.col(c).alias(f"{c}_{name}") for c in ("node", "component", "cost")]
        return keyed.select("leader", "key", "room", left.alias(f"left_{name}"), *columns)

    excess = F.col("cost_u") + F.col("cost_v") - F.col("room")
    return (
        side("u")
        .join(side("v").drop("room"), ["leader", "key"])
        .where((F.col("node_u") > F.col("node_v")) & (F.col("component_u") != F.col("component_v")))
        .where((100 + min_pct) * F.least("left_u", "left_v") >= excess)
        .select(F.col("node_u").alias("u"), F.col("node_v").alias("v"))
        .distinct()
    )


def similar(pairs: DataFrame, classes: DataFrame, min_pct: int) -> DataFrame:
    """The pairs ``u, v`` of classes that link."""
    common = F.size(F.array_intersect("shared_u", "shared_v"))
    union = F.col("n_u") + F.col("n_v") - common
    both = pairs.join(_side(classes, "u"), "u").join(_side(classes, "v"), "v")
    return both.where(100 * common >= min_pct * union).select("u", "v")


def near_duplicate_groups(documents: DataFrame, min_pct: int = MIN_PCT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own
    included. A null or empty text has no shingles and links with nothing. Repeated rows
    stay repeated; rows without an id belong to their text's group but never name it.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    sets = stored(shingle_sets(documents), "shingle-sets")
    found = shared_shingles(documents, sets, min_pct)
    named = found.join(sets.select("doc_id", F.col("set_id").alias("node")).distinct(), "doc_id")
    classes = stored(named.drop("doc_id").dropDuplicates(["node"]), "shingle-classes")

    described = stored(described_by_leaders(classes, min_pct), "described-by-leaders")
    compared = compared_with_best(described, min_pct)
    links = compared.where("linked").select(F.col("node").alias("u"), F.col("best").alias("v"))
    groups = component_labels(spark, classes.select("node"), links)
    grouped = stored(compared.join(groups, "node"), "near-groups")
    across = pairs_across(grouped, 0, min_pct).intersect(pairs_across(grouped, 1, min_pct))
    more = stored(similar(across, classes, min_pct), "links-across")
    labels = component_labels(spark, classes.select("node"), links.unionByName(more))

    grouped_sets = (
        sets.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first"))
        .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    firsts = grouped_sets.groupBy("component").agg(F.min("first").alias("component_id"))
    answers = grouped_sets.select("set_id", "component").join(firsts, "component").select("set_id", "component_id")
    return sets.join(answers, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
