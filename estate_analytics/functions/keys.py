"""Join keys that let adaptive execution split a hot key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fresh_key(key: str) -> Column:
    """The text column ``key`` with equal values, as a new expression.

    An aggregate leaves its rows partitioned by its key, and a join on that key
    reuses the partitions. Adaptive execution splits a skewed partition only if both
    sides were shuffled for the join itself. Joining on a fresh key brings that
    shuffle about, at the price of moving the aggregated rows once more.
    """
    return F.concat(F.col(key), F.lit(""))
