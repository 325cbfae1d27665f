"""Connected components against a union-find over the same edges."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from estate_analytics.operators import graph
from estate_analytics.operators.graph import _large_star, component_labels
from estate_analytics.operators.state import current_state
from estate_analytics.plans import jobs
from estate_analytics.sources.tables import read_table


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for n in nodes:
        groups[find(n)].add(n)
    return {n: min(g) for g in groups.values() for n in g}, groups


def test_long_chain_and_isolated_nodes(spark):
    n = 200
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n + 3)], "node string")
    # A path visited in a scrambled order, plus three isolated nodes.
    order = [(i * 37) % n for i in range(n)]
    edges = spark.createDataFrame(
        [(f"n{order[i]:04d}", f"n{order[i + 1]:04d}") for i in range(n - 1)], "u string, v string"
    )
    labels = dict(component_labels(spark, nodes, edges).collect())
    assert set(labels[f"n{i:04d}"] for i in range(n)) == {"n0000"}
    assert labels[f"n{n + 2:04d}"] == f"n{n + 2:04d}"


def test_identity_resolution_matches_union_find(spark, odd):
    customers = read_table(spark, odd, "customers").collect()
    nodes = {r["customer_id"] for r in customers}
    by_email = defaultdict(set)
    for r in customers:
        if r["email"] is not None and r["email"].strip():
            by_email[r["email"].strip().lower()].add(r["customer_id"])
    edges = [(min(ids), i) for ids in by_email.values() for i in ids]
    expected_label, groups = _union_find(nodes, edges)
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.customer_identity_resolution(spark, odd).collect()}
    assert set(got) == nodes
    for node, (cluster, size) in got.items():
        assert cluster == expected_label[node]
        assert size == len(groups[expected_label[node]])


def test_customer_property_components_match_union_find(spark, odd):
    cur = current_state(read_table(spark, odd, "deals")).where(F.col("status") == "Completed")
    pairs = [
        (r["customer_id"], r["property_id"])
        for r in cur.collect()
        if r["customer_id"] is not None and r["property_id"] is not None
    ]
    nodes = {"c:" + c for c, _ in pairs} | {"p:" + p for _, p in pairs}
    label, groups = _union_find(nodes, [("c:" + c, "p:" + p) for c, p in pairs])
    got = {r["customer_id"]: r for r in jobs.customer_property_components(spark, odd).collect()}
    assert set(got) == {c for c, _ in pairs}
    for cid, row in got.items():
        comp = groups[label["c:" + cid]]
        assert row["component_id"] == label["c:" + cid][2:]
        assert row["num_customers"] == sum(1 for x in comp if x.startswith("c:"))
        assert row["num_properties"] == sum(1 for x in comp if x.startswith("p:"))


def test_the_join_at_a_hub_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        edges = spark.range(0, 60_000, 1, 8).select(
            F.concat(F.lit("n"), F.col("id").cast("string")).alias("u"), F.lit("hub").alias("v")
        )
        stars = _large_star(edges)
        assert len(stars.collect()) == 60_000
        assert "skew=true" in stars._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_rounds_move_numbers_instead_of_text(spark, monkeypatch):
    seen = []
    original = graph._large_star

    def watched(edges):
        seen.append({f.dataType.typeName() for f in edges.schema})
        return original(edges)

    monkeypatch.setattr(graph, "_large_star", watched)
    nodes = spark.createDataFrame([(c,) for c in "abcdef"] + [("a",), (None,)], "node string")
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "d"), ("f", "e"), ("b", "a"), ("e", "e")], "u string, v string")
    found = dict(component_labels(spark, nodes, edges).collect())
    assert found == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", None: None}
    assert seen and all(types == {"long"} for types in seen)
