"""Chains of open deals against a comparison of all pairs, on made-up deals."""

from __future__ import annotations

import datetime as dt
import random

from estate_analytics.operators.chains import moving_chains

DDL = "transaction_id string, customer_id string, property_id string, status string, closed_date date"


def _plain(deals):
    def key(text):
        return (text or "").strip().lower() or None

    sold = {}
    for deal, buyer, home, status, closed in deals:
        if status == "Completed" and key(home):
            sold.setdefault(key(home), []).append((closed, deal, key(buyer)))
    seller = {home: max(rows)[2] for home, rows in sold.items()}
    live = [(d, key(b), seller.get(key(h))) for d, b, h, s, _ in deals if s in ("Started", "Under Offer")]
    waits = {d: {e for e, buyer, _ in live if s and buyer == s and e != d} for d, _, s in live}
    chain = {d: d for d in waits}
    for _ in live:
        for d, others in waits.items():
            for e in others:
                chain[d] = chain[e] = min(chain[d], chain[e])
    return {
        d: (chain[d], sum(c == chain[d] for c in chain.values()), len(waits[d]), sum(d in w for w in waits.values()))
        for d in waits
    }


def test_chains_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    people = [f"c{k}" for k in range(40)] + [" C1", "c2 ", "", " ", None]
    homes = [f"h{k}" for k in range(60)] + ["H1 ", "", None]
    rows = []
    for k in range(260):
        status = rng.choice(["Completed", "Completed", "Started", "Under Offer", "Abandoned", None])
        closed = dt.date(2025, 1, rng.randint(1, 28)) if status in ("Completed", "Abandoned") else None
        rows.append((f"t{k:03d}", rng.choice(people), rng.choice(homes), status, closed))
    rows += [("self", "only", "own", "Started", None), ("bought", "only", "own", "Completed", dt.date(2024, 1, 1))]
    found = moving_chains(spark, spark.createDataFrame(rows, DDL)).collect()
    assert {r["transaction_id"]: tuple(r)[1:] for r in found} == _plain(rows)
    assert len(found) == len(_plain(rows)) and max(r["chain_size"] for r in found) > 3
    assert moving_chains(spark, spark.createDataFrame([], DDL)).count() == 0
