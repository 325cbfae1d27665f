"""Completed deals by month, region and home type, in a form that outsiders may see.

A count of one or two deals can point at a person, so small counts are hidden. That alone is not
enough, because the table has totals: a cell hidden by itself is its total less the other cells. So some
larger counts are hidden too, until no small one can be worked out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.dates import month_label
from estate_analytics.operators.mart import well_dated
from estate_analytics.schemas import COMPLETED

#: Counts from 1 to one less than this are hidden.
MIN_DEALS = 10
TOTAL = "All"
RELEASE = "month string, home_region string, property_type string, num_completed bigint, hidden boolean"


def with_totals(counts: np.ndarray) -> np.ndarray:
    """``counts`` with a last column and a last row of totals."""
    wide = np.hstack([counts, counts.sum(axis=1, keepdims=True)])
    return np.vstack([wide, wide.sum(axis=0, keepdims=True)])


def hidden_cells(table: np.ndarray, min_deals: int = MIN_DEALS) -> np.ndarray:
    """Which cells of ``table``, whose last row and column are totals, must be hidden.

    Each small cell is made the corner of a rectangle of hidden cells. Deals can be moved round
    its corners without a change to any number shown, so the small cell might just as well hold
    ``min_deals``: nobody can tell that it is small. Of all such rectangles the one that hides the
    fewest further deals is taken. Where there is none, the whole table is hidden.
    """
    small = (table > 0) & (table < min_deals)
    hidden = small.copy()
    # Totals stand on the other side of each sum, so they move the other way.
    sign = np.ones(table.shape, dtype=int)
    sign[-1, :] *= -1
    sign[:, -1] *= -1
    for row, column in np.argwhere(small):
        moved = (min_deals - table[row, column]) * sign[row, column] * sign
        can_lose, can_gain = table - moved >= 0, table + moved >= 0
        price = np.where(hidden, 0, table + 1).astype(float)
        whole = price[row, :][None, :] + price[:, column][:, None] + price
        possible = can_lose[row, :][None, :] & can_lose[:, column][:, None] & can_gain
        possible[row, :] = possible[:, column] = False
        if not possible.any():
            return np.ones(table.shape, dtype=bool)
        other_row, other_column = np.unravel_index(np.where(possible, whole, np.inf).argmin(), table.shape)
        hidden[row, other_column] = hidden[other_row, column] = hidden[other_row, other_column] = True
    return hidden


def safe_release(mart: DataFrame, min_deals: int = MIN_DEALS) -> DataFrame:
    """``month, home_region, property_type, num_completed, hidden``: completed deals per month of completion.

    ``All`` stands for the total of regions or types, ``Unknown`` for homes without one. A hidden count is
    null. Regions and types without a deal in a month show zero if the month has them elsewhere. There are no
    totals over months, so a month's table is protected by itself. Deals are counted before a
    month's table is made, so that table has one row per region and type however many deals there are.
    """

    def protect(month: pd.DataFrame) -> pd.DataFrame:
        grid = month.pivot(index="home_region", columns="property_type", values="n").fillna(0).astype("int64")
        table = with_totals(grid.to_numpy())
        hidden = hidden_cells(table, min_deals)
        regions, kinds = [*grid.index, TOTAL], [*grid.columns, TOTAL]
        return pd.DataFrame(
            {
                "month": month["month"].iloc[0],
                "home_region": np.repeat(regions, len(kinds)),
                "property_type": np.tile(kinds, len(regions)),
                "num_completed": pd.array(np.where(hidden, -1, table).ravel(), dtype="Int64"),
                "hidden": hidden.ravel(),
            }
        ).assign(num_completed=lambda rows: rows["num_completed"].mask(rows["hidden"]))

    counts = (
        well_dated(mart)
        .where((F.col("status") == COMPLETED) & F.col("closed_date").isNotNull())
        .groupBy(
            month_label("closed_date").alias("month"),
            F.coalesce("home_region", F.lit("Unknown")).alias("home_region"),
            F.coalesce("property_type", F.lit("Unknown")).alias("property_type"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("month").applyInPandas(protect, RELEASE)
