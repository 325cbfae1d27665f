"""Removes word sequences that an earlier document already holds.

Repeats are found by anchors. Every document is cut into blocks of seven words that do
not overlap; these are the index. Every run of seven consecutive words of every document
probes it. Of thirteen words in a row that two documents share, seven always form a
block of either, so no repeat is missed. Hits are then extended: the windows of thirteen
words around them are compared exactly, and the windows that an earlier document holds
too are merged into maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from estate_analytics.llm.postings import (
    Columns,
    answered,
    by_key,
    gathered,
    packed,
    ranges,
    unpack,
    window_hashes,
    word_hashes,
)
from estate_analytics.llm.shared import map_batches, stored

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
RUNS = "doc_id bigint, starts array<int>, ends array<int>"


def runs(positions: np.ndarray, before: int, after: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions, each reaching from ``before`` words ahead to ``after`` past it, merged."""
    first = np.flatnonzero(np.diff(positions, prepend=-(2**30)) > before + after)
    last = np.append(first[1:], len(positions)) - 1
    return np.maximum(positions[first] - before, 0), positions[last] + after


def _by_document(hits: DataFrame, before: int, after: int) -> DataFrame:
    """Packed ``doc, at`` entries as one row of merged runs for each document."""

    def merge(table: pa.Table) -> pa.RecordBatch:
        doc, at = unpack(table["doc"], "<i8"), unpack(table["at"], "<u4").astype(np.int64)
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        cuts = np.flatnonzero(np.diff(doc)) + 1
        ids = doc[np.concatenate([[0], cuts])] if len(doc) else doc
        found = [runs(x, before, after) for x in np.split(at, cuts)] if len(doc) else []
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array([s for s, _ in found], pa.list_(pa.int32())),
                pa.array([e for _, e in found], pa.list_(pa.int32())),
            ],
            names=["doc_id", "starts", "ends"],
        )

    return gathered(hits, merge, RUNS)


def _with_runs(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, text, starts, ends`` of every document; no runs where none were found.

    Both steps that need texts beside runs go through here, in one query: Spark then
    shuffles the texts once and reads that shuffle twice.
    """
    return documents.select("doc_id", "text").join(found, "doc_id", "left")


def _entries(doc_id: int, keys: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    return {"key": keys, "doc": np.full(len(keys), doc_id, dtype="<i8"), "at": at.astype("<u4")}


def _unpacked(table: pa.Table) -> Columns:
    return {n: unpack(table[n], t) for n, t in (("key", "<u8"), ("doc", "<i8"), ("at", "<u4"))}


def _places(columns: Columns, chosen: np.ndarray) -> Columns:
    return {n: columns[n][chosen] for n in ("doc", "at")}


def settled_hits(columns: Columns) -> tuple[Columns, Columns]:
    """Splits the probes of one task. If an indexed block and a window of another document
    are among them, all windows equal to these are hits; the two speak for them elsewhere."""
    columns, starts, counts = by_key(columns)
    doc, size = columns["doc"], len(columns["doc"])
    block = np.minimum.reduceat(np.where(columns["at"] % BLOCK == 0, np.arange(size), size), starts)
    indexed = block < size
    block = np.where(indexed, block, starts)
    other = np.where(doc[starts] != doc[block], starts, starts + counts - 1)
    known = indexed & (doc[other] != doc[block])
    settled = np.repeat(known, counts)
    settled[block[known]] = settled[other[known]] = False
    return {n: c[~settled] for n, c in columns.items()}, _places(columns, settled)


def later_windows(columns: Columns) -> tuple[Columns, Columns]:
    """Splits windows into those of the first document that has them and all others."""
    columns, starts, counts = by_key(columns)
    later = columns["doc"] > np.repeat(np.minimum.reduceat(columns["doc"], starts), counts)
    return {n: c[~later] for n, c in columns.items()}, _places(columns, later)


def anchor_hits(documents: DataFrame) -> DataFrame:
    """Stretches of each document whose windows of seven words meet an indexed block elsewhere."""
    parts = ranges(documents.sparkSession)

    def probes(row: dict) -> dict | None:
        words = word_hashes((row["text"] or "").encode("utf-8", "surrogatepass"))
        if len(words) < WINDOW or row["doc_id"] is None:
            return None
        # 40 bits do here: a chance hit costs a comparison, never a wrong result.
        keys = window_hashes(words, BLOCK) & np.uint64(0xFFFFFFFFFF000000)
        return _entries(row["doc_id"], keys, np.arange(len(keys)))

    def meet(table: pa.Table) -> Columns:
        columns, starts, counts = by_key(_unpacked(table))
        indexed = np.logical_or.reduceat(columns["at"] % BLOCK == 0, starts)
        elsewhere = np.minimum.reduceat(columns["doc"], starts) != np.maximum.reduceat(columns["doc"], starts)
        return _places(columns, np.repeat(indexed & elsewhere, counts))

    blocks = packed(documents.select("doc_id", "text"), probes, ("key", "doc", "at"), "key", parts, settled_hits)
    hits = answered(blocks, meet, ("doc", "at"), parts)
    # A window of thirteen words that holds the hit starts up to six words ahead of it.
    return stored(_by_document(hits, WINDOW - BLOCK, 0), "repeats")


def repeated_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, starts, ends``: maximal runs of words that an earlier document holds too.

    Word positions, ends exclusive. Only documents with such runs are listed.
    """
    parts = ranges(documents.sparkSession)

    def windows(row: dict) -> dict | None:
        if not row["starts"]:
            return None
        keys = window_hashes(word_hashes((row["text"] or "").encode("utf-8", "surrogatepass")), WINDOW)
        at = np.concatenate([np.arange(a, b + 1) for a, b in zip(row["starts"], row["ends"], strict=True)])
        at = at[at < len(keys)]
        return _entries(row["doc_id"], keys[at], at)

    def meet(table: pa.Table) -> Columns:
        return later_windows(_unpacked(table))[1]

    found = _with_runs(documents, anchor_hits(documents))
    blocks = packed(found, windows, ("key", "doc", "at"), "key", parts, later_windows)
    return _by_document(answered(blocks, meet, ("doc", "at"), parts), 0, WINDOW)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``documents``.

    A word goes if one of the windows of thirteen words that cover it also starts in a
    document with a smaller ``doc_id``. Windows are judged on the texts as they came, so
    the first document keeps what all later ones lose, however many there are.
    ``kept_text`` is the rest, joined by single spaces. A null or empty text has no words;
    texts under thirteen words and rows without an id lose nothing. Rows that share an id
    count as one document. Other columns are ignored.
    """

    def kept(text: str | None, starts: list[int] | None, ends: list[int] | None) -> tuple[int, int, str]:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        rest, at = [], 0
        for start, end in zip(starts or (), ends or (), strict=True):
            rest += words[at:start]
            at = end
        rest += words[at:]
        return len(words), len(words) - len(rest), b" ".join(rest).decode("utf-8", "surrogatepass")

    def apply(rows: dict) -> dict:
        found = list(map(kept, rows["text"], rows["starts"], rows["ends"]))
        return {"doc_id": rows["doc_id"]} | {
            name: [x[k] for x in found] for k, name in enumerate(("n_words", "n_removed", "kept_text"))
        }

    return map_batches(
        _with_runs(documents, repeated_runs(documents)),
        apply,
        "doc_id bigint, n_words bigint, n_removed bigint, kept_text string",
    )
