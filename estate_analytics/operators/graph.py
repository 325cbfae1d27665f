"""Connected components of large graphs with DataFrame joins and aggregations.

Uses the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
min-aggregation per node and a join back to the edges, and after O(log² n)
rounds each component is a star around its least node. No step gathers a
component in one task; a high-degree node is combined map-side by partial
aggregation, and its join is split by adaptive skew handling, for which the
aggregated side joins on a :func:`fresh_key`.

Each round's edges are checkpointed to the session's checkpoint folder, so the
plan does not grow with the number of rounds and a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from estate_analytics.functions.keys import fresh_key
from estate_analytics.functions.text import stripped
from estate_analytics.session import checkpoint_root
from estate_analytics.sources.layers import stored

MAX_ROUNDS = 100


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's least neighbour."""
    d = _both_ways(edges)
    low = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return d.join(low.withColumn("u", fresh_key("u")), "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("u"), F.col("m").alias("v")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the least of them."""
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = d.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = d.join(low.withColumn("u", fresh_key("u")), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    selves = low.select("u", F.col("m").alias("v"))
    return neighbours.unionByName(selves)


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as (greater, lesser), without self loops."""
    return edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when canonical edges form stars around their least node: every
    greater endpoint has exactly one edge and is never a lesser endpoint.

    This is exactly the fixed point of the rounds, so it decides convergence
    with one aggregation instead of comparing successive edge sets.
    """
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("as_u"), F.lit(0).alias("as_v")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("as_u"), F.lit(1).alias("as_v"))
    )
    broken = (
        ends.groupBy("node")
        .agg(F.sum("as_u").alias("nu"), F.sum("as_v").alias("nv"))
        .where((F.col("nu") > 1) | ((F.col("nu") >= 1) & (F.col("nv") >= 1)))
    )
    return broken.limit(1).count() == 0


def _rounds(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` of every node with an edge: the least node that edges reach."""
    checkpoint_root(spark)
    current = _canonical(edges).checkpoint()
    for _ in range(MAX_ROUNDS):
        if _is_star_forest(current):
            break
        current = _canonical(_small_star(_large_star(current))).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every edge joins a node to the least node of its component.
    return _both_ways(current).groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.col("u")).alias("component"))


def component_labels(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the least node of each node's connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``u, v`` (undirected; self
    loops and repeats allowed), both among the nodes. Nodes without edges are their own
    component. Text is numbered first: the rounds move their edges many times, and numbers
    are smaller and are combined without a sort.
    """
    names = nodes.select("node").distinct()
    if not isinstance(names.schema["node"].dataType, StringType):
        labels = _rounds(spark, edges)
        return names.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    numbered = stored(names.withColumn("number", F.monotonically_increasing_id()), "graph-nodes")

    def end(c: str) -> DataFrame:
        return numbered.select(F.col("node").alias(c), F.col("number").alias(f"number_{c}"))

    links = edges.select("u", "v").join(end("u"), "u").join(end("v"), "v")
    labels = _rounds(spark, links.select(F.col("number_u").alias("u"), F.col("number_v").alias("v")))
    found = numbered.join(labels.withColumnRenamed("node", "number"), "number", "left").select(
        "node", F.coalesce("component", "number").alias("group")
    )
    least = found.groupBy("group").agg(F.min("node").alias("component"))
    return found.join(least.withColumn("group", fresh_key("group")), "group").select("node", "component")


def normalised_email(c: str = "email"):
    """E-mail with surrounding white space removed, lower-cased; null if blank."""
    cleaned = F.lower(stripped(c))
    return F.when(cleaned != "", cleaned)


def customer_identity_resolution(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """Clusters of customer ids that share an e-mail address, transitively.

    Each address links its ids as a star around the least of them, so an
    address shared by many ids adds one edge per id, never one per pair.
    """
    keyed = customers.select(
        F.col("customer_id").alias("node"), normalised_email().alias("email")
    ).where(F.col("node").isNotNull())
    by_email = (
        keyed.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.min("node").alias("hub"))
    )
    edges = keyed.join(by_email.withColumn("email", fresh_key("email")), "email").select(F.col("node").alias("u"), F.col("hub").alias("v"))
    labels = component_labels(spark, keyed, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.withColumn("component", fresh_key("component")), "component").select(
        F.col("node").alias("customer_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def customer_property_components(spark: SparkSession, completed: DataFrame) -> DataFrame:
    """Connected groups of buyers and homes linked by completed purchases.

    ``completed`` holds current deal states with status Completed. Customer and
    property ids live in separate namespaces (prefixed ``c:`` and ``p:``), and
    since ``c:`` sorts first, each component's least node is its least customer.
    """
    links = completed.where(
        F.col("customer_id").isNotNull() & F.col("property_id").isNotNull()
    ).select(
        F.concat(F.lit("c:"), "customer_id").alias("u"),
        F.concat(F.lit("p:"), "property_id").alias("v"),
    ).distinct()
    links = stored(links, "purchases")  # read for the nodes and for the edges
    nodes = links.select(F.col("u").alias("node")).unionByName(links.select(F.col("v").alias("node")))
    labels = component_labels(spark, nodes, links)
    is_customer = F.col("node").startswith("c:")
    sizes = labels.groupBy("component").agg(
        F.count(F.when(is_customer, 1)).alias("num_customers"),
        F.count(F.when(~is_customer, 1)).alias("num_properties"),
    )
    return (
        labels.where(is_customer)
        .join(sizes.withColumn("component", fresh_key("component")), "component")
        .select(
            F.expr("substring(node, 3)").alias("customer_id"),
            F.expr("substring(component, 3)").alias("component_id"),
            "num_customers",
            "num_properties",
        )
    )
