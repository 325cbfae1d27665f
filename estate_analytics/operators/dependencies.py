"""Which columns of a table determine others.

A column depends on a set of columns if rows that agree in the set always agree in the column. Such
rules show the real keys of a table, and which columns could live in a table of their own.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One in so many values of a column set is looked at before all of them are.
FIRST_LOOK = 64
DEPENDENCIES = "determinant array<string>, dependent string, num_values bigint, num_rows bigint"

Columns = tuple[str, ...]


def _agreement(table: DataFrame, open_columns: dict[Columns, set[str]], one_in: int) -> dict[Columns, dict]:
    """For each column set: how many values and rows it has, and which of its open columns differ
    among rows of one value. Looks at one in ``one_in`` values of each set, and at all rows of those.

    All sets share one scan. Rows of one value are combined before they are shuffled, and one row per
    column set comes back. A value travels as a hash of 128 bits, and with it only what is open for its set.
    """
    sets = list(open_columns)
    chosen = []
    for at, columns in enumerate(sets):
        # Lengths tell "a", "bc" from "ab", "c", and a null from an empty text.
        texts = [F.col(f"`{c}`").cast("string") for c in columns]
        parts = [part for text in texts for part in (F.coalesce(F.length(text), F.lit(-1)).cast("string"), F.coalesce(text, F.lit("")))]
        value = F.unhex(F.md5(F.concat_ws(":", *parts)))
        drawn = F.pmod(F.xxhash64(F.lit(at), *[F.col(f"`{c}`") for c in columns]), F.lit(one_in)) == 0
        chosen.append(F.when(drawn | F.lit(not columns), F.struct(F.lit(at).alias("at"), value.alias("value"))))
    names = [f"h{i}" for i in range(len(table.columns))]
    hashed = [F.xxhash64(f"`{c}`").alias(h) for c, h in zip(table.columns, names, strict=True)]
    rows = table.select(F.explode(F.array(*chosen)).alias("of"), *hashed).where("of is not null")
    open_in = {h: [at for at, columns in enumerate(sets) if c in open_columns[columns]] for c, h in zip(table.columns, names, strict=True)}
    rows = rows.select("of", *[F.when(F.col("of.at").isin(ats), F.col(h)).alias(h) for h, ats in open_in.items()])
    per_value = rows.groupBy("of.at", "of.value").agg(
        F.count(F.lit(1)).alias("n"), *[(F.min(h) != F.max(h)).alias(h) for h in names]
    )
    found = per_value.groupBy("at").agg(
        F.count(F.lit(1)).alias("num_values"), F.sum("n").alias("num_rows"), *[F.max(h).alias(h) for h in names]
    )
    return {
        sets[r["at"]]: {
            "num_values": r["num_values"],
            "num_rows": r["num_rows"],
            "differ": {c for c, h in zip(table.columns, names, strict=True) if r[h]},
        }
        for r in found.collect()
    }


def column_dependencies(table: DataFrame, max_columns: int = 2) -> DataFrame:
    """``determinant, dependent, num_values, num_rows`` for every least set of up to ``max_columns``
    columns that determines another column.

    A set is least if no part of it determines the column; a constant column has an empty one. Nulls
    equal each other. A set with nearly as many values as rows is close to a key, and says
    little about the column. An empty table has no dependencies.

    Sets are tried from small to large. A set that holds a column which the rest of it determines can't be
    least for anything and is passed over. Most others are refuted by a few of their values; only
    those that survive are tested on every row.
    """
    found: list[tuple[Columns, str, int, int]] = []
    for size in range(max_columns + 1):
        open_columns: dict[Columns, set[str]] = {}
        for columns in combinations(table.columns, size):
            inside = [(set(of), to) for of, to, *_ in found if set(of) <= set(columns)]
            rest = set(table.columns) - set(columns) - {to for _, to in inside}
            if rest and not any(to in columns for _, to in inside):
                open_columns[columns] = rest
        for one_in in (FIRST_LOOK, 1):
            if not open_columns:
                break
            seen = _agreement(table, open_columns, one_in)
            if one_in == 1:
                for columns, rest in open_columns.items():
                    if columns in seen:
                        result = seen[columns]
                        found += [(columns, c, result["num_values"], result["num_rows"]) for c in sorted(rest - result["differ"])]
            else:
                left = {columns: rest - seen.get(columns, {"differ": set()})["differ"] for columns, rest in open_columns.items()}
                open_columns = {columns: rest for columns, rest in left.items() if rest}
    rows = [(list(of), to, values, rows) for of, to, values, rows in found]
    return table.sparkSession.createDataFrame(rows, DEPENDENCIES)
