"""Linking of home records, on made-up addresses."""

from __future__ import annotations

import random

from estate_analytics.operators.linkage import link_homes
from estate_analytics.schemas import TABLE_DDL
from estate_analytics.sources.tables import read_table

STREETS = ("Orchard", "Willow", "Harbour", "Station", "Castle", "Meadow", "Priory", "Beacon")
KINDS = ("Road", "Lane", "Avenue", "Gardens", "Square")


def test_other_spellings_are_linked_and_neighbours_are_not(spark):
    rng = random.Random(2)
    rows = []
    for k in range(300):
        address = f"{rng.randint(1, 90)} {rng.choice(STREETS)} {rng.choice(KINDS)}"
        code = f"{rng.randint(0, 99999):05d}"
        kind, area, value = rng.choice(["Flat", "Detached", "Terraced"]), rng.choice(["London", "Scotland", "Wales"]), rng.randint(150, 700) * 1000.0
        rows.append((f"a{k:03d}", address, code, kind, value, area))
        if k % 2:  # a slip of the pen, another valuation, at times another digit
            slip = address.replace("r", "", 1) if "r" in address else address + "s"
            rows.append((f"b{k:03d}", slip.upper() + ".", code[:4] + (code[4] if k % 4 == 1 else "x"), kind, value * 1.07, area))
    first = rows[0]
    rows += [first, ("a900", f" {first[1].lower()}", f"{first[2]} ", None, None, None)]  # repeated; the same place without details
    rows += [("c1", None, "12345", "Flat", 1.0, None), ("c2", "", "12345", "Flat", 1.0, None), ("c3", "1 A Road", None, None, None, None)]
    # Every flat of one tower, each with many records.
    rows += [(f"t{k:04d}", f"Flat {k % 40}, 7 Long Tower", "77777", "Flat", 2e5, "London") for k in range(2000)]
    found = {r["property_id"]: r["home_id"] for r in link_homes(spark, spark.createDataFrame(rows, TABLE_DDL["homes"])).collect()}
    assert len(found) == len({r[0] for r in rows})
    for key, home in found.items():
        if key[0] in "ab" and key != "a900":
            assert home == f"a{key[1:]}", key
        elif key[0] == "t":
            assert home == f"t{int(key[1:]) % 40:04d}"
    assert found["a900"] == "a000" and (found["c1"], found["c2"], found["c3"]) == ("c1", "c2", "c3")
    assert link_homes(spark, spark.createDataFrame([], TABLE_DDL["homes"])).count() == 0


def test_records_that_differ_stay_apart(spark, sf01):
    homes = read_table(spark, sf01, "homes")
    places = {r["property_id"]: (r["address"], r["postcode"]) for r in homes.collect()}
    joined = [r for r in link_homes(spark, homes).collect() if places[r["property_id"]] != places[r["home_id"]]]
    assert len(joined) <= 0.01 * len(places)
