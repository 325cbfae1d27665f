"""What survey comments say, by score band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.text import words


def score_band(score: str = "score"):
    """low (1-2), mid (3), high (4-5); null outside 1 to 5."""
    s = F.col(score)
    return (
        F.when(s.between(1, 2), F.lit("low"))
        .when(s == 3, F.lit("mid"))
        .when(s.between(4, 5), F.lit("high"))
    )


def comment_word_frequencies(csat: DataFrame) -> DataFrame:
    """Per (band, word): occurrences in the band's comments and the number of
    comments containing the word, over distinct surveys with a valid score.

    Each comment's words are sorted and exploded once. A word counts towards
    ``num_comments`` only where it differs from the word before it, so one
    aggregation yields both figures, and long comments cost no more per word.
    """
    rows = (
        csat.dropDuplicates()
        .where(F.col("score").between(1, 5) & F.col("comment").isNotNull())
        .select(score_band().alias("band"), F.array_sort(words("comment")).alias("_words"))
    )
    exploded = rows.select("band", "_words", F.posexplode("_words").alias("_pos", "word"))
    first_here = (F.col("_pos") == 0) | (F.get("_words", F.col("_pos") - 1) != F.col("word"))
    return exploded.groupBy("band", "word").agg(
        F.count(F.lit(1)).alias("num_occurrences"),
        F.count(F.when(first_here, 1)).alias("num_comments"),
    )
