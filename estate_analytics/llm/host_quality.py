"""Quality rules judged per document and per host.

A document's own figures decide the clear cases. For the rest the host decides: its
share of documents that break a rule, shrunk towards the share usual among hosts, says
whether a document that looks doubtful gets the benefit of the doubt.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.shared import SPACES, map_batches, stored

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class HostRules:
    """``min_words`` and ``max_repeat_pct`` reject a document by itself. One with more
    than ``max_symbol_pct`` symbols per hundred words, or more than ``max_dup_line_pct``
    repeated lines per hundred lines, is doubtful: it is kept only if the shrunken share
    of failing documents of its host is below ``trusted_share`` of the usual rate."""

    min_words: int = 50
    max_repeat_pct: int = 50
    max_symbol_pct: int = 30
    max_dup_line_pct: int = 30
    trusted_share: float = 0.9


def text_figures(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, words in repeated 3-word
    windows, and lines with a word."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    covered = 0
    if len(seen) < len(windows):
        until = 0  # first word not counted yet
        for start, window in enumerate(windows):
            if seen[window] > 1:
                covered += start + 3 - max(start, until)
                until = start + 3
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        covered,
        len(lines),
    )


def document_figures(documents: DataFrame, host: str) -> DataFrame:
    """``doc_id, host`` and the figures of :func:`text_figures` for every row."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

    def apply(rows: dict) -> dict:
        figures = zip(*map(text_figures, rows["text"]), strict=True)
        return {"doc_id": rows["doc_id"], "host": rows["host"]} | dict(zip(names, map(list, figures), strict=True))

    return map_batches(
        documents.select("doc_id", F.col(host).cast("string").alias("host"), "text"),
        apply,
        "doc_id bigint, host string, " + ", ".join(f"{n} bigint" for n in names),
    )


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of failure rates among ``hosts`` (``n, failed``), by moments.

    The spread of the observed rates less what binomial chance alone gives. With fewer
    than two hosts, or no spread beyond chance, the prior weighs like a hundred documents.
    """
    rate = F.col("failed") / F.col("n")
    row = hosts.agg(
        F.sum("failed").alias("failed"), F.sum("n").alias("n"), F.var_samp(rate).alias("spread"), F.avg(1 / F.col("n")).alias("chance")
    ).first()
    mean = ((row["failed"] or 0) + 0.5) / ((row["n"] or 0) + 1)
    between = (row["spread"] or 0.0) - mean * (1 - mean) * (row["chance"] or 0.0)
    weight = min(100.0, max(1.0, mean * (1 - mean) / between - 1)) if between > 0 else 100.0
    return mean * weight, (1 - mean) * weight


def judge_documents(documents: DataFrame, host: str = "source", rules: HostRules = HostRules()) -> DataFrame:
    """Every row's figures with ``base_failed``, ``host_rate`` and ``kept``.

    Failures are counted per host before any shuffle, so a host with a third of all
    documents sends one row per task. Documents without a host are judged at the usual
    rate. A null or empty text has no words and fails. Repeated rows are judged alike,
    and each counts for its host; other columns are ignored.
    """
    base = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_pct * F.col("n_words")
    )
    doubtful = (100 * F.col("n_symbols") > rules.max_symbol_pct * F.col("n_words")) | (
        100 * F.col("n_dup_lines") > rules.max_dup_line_pct * F.col("n_lines")
    )
    figures = stored(
        document_figures(documents, host).withColumns({"base_failed": base, "doubtful": doubtful}), "host-quality"
    )
    hosts = figures.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("base_failed") | F.col("doubtful")).alias("failed")
    )
    alpha, beta = beta_prior(hosts)
    rates = hosts.select("host", ((F.col("failed") + alpha) / (F.col("n") + alpha + beta)).alias("host_rate"))
    usual = alpha / (alpha + beta)
    rate = F.coalesce("host_rate", F.lit(usual))
    return figures.join(rates, "host", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (~F.col("doubtful") | (rate < rules.trusted_share * usual))).alias("kept"),
        "host",
        rate.alias("host_rate"),
    )
