"""Aggregate rules shared by the KPI tables.

Money is summed as ``DECIMAL(18,2)``: valuations carry at most two decimals, so
the sum is exact and independent of row order and partitioning, unlike a sum of
doubles. A mean is that exact total divided by the number of non-null values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_total(c: Column | str) -> Column:
    """Exact sum of the non-null amounts as a double; null when there is none."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Exact total over the number of non-null amounts; null when there is none."""
    return F.try_divide(exact_total(c), F.count(_col(c)))


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, 0 when it is false or null."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def count_where(predicate: Column) -> Column:
    """Number of rows where the predicate holds (0 for an empty or all-null group)."""
    return F.sum(flag(predicate)).cast("bigint")


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as an unrounded double; null when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole)) * F.lit(100.0)
