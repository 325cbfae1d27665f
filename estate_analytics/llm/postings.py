"""Exchange of word-sequence hashes, packed in blocks.

Finding what documents have in common means bringing equal hashes together: several
hundred for each document. As table rows they would outweigh the texts. Here each task
sorts the hashes of many documents, cuts them into ranges and sends one row per range,
whose columns are arrays stored byte by byte: first all lowest bytes, then all second
ones and so on. In a sorted range the high bytes hardly change, and the others use few of
their bits, so compressing each array before it is sent leaves about a third of it.

Ranges grow in number with ``spark.sql.shuffle.partitions``. A hash that very many
documents share would still bring all their entries to one range. So a task first settles
what it can tell from its own documents: those answers go straight back to the documents,
and the range sees only the few entries that others need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.shared import in_blocks

ENTRIES_PER_BLOCK = 1_000_000
RANGES_PER_PARTITION = 2
_MIX = np.uint64(0x9E3779B97F4A7C15)
_COMPRESSION = "zstd"


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of UTF-8 text."""
    words = text.split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of each hash over all 64."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; none if there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    h = words[:count].copy()
    for k in range(1, size):
        h *= _MIX
        h += words[k : k + count]
    return mixed(h)


def ranges(spark: SparkSession) -> int:
    return RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_ranges(spark: SparkSession) -> int:
    """Ranges for what goes back to documents: fewer, since every task has some for each."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed_schema(names: tuple[str, ...]) -> str:
    return "part int, " + ", ".join(f"{n} binary" for n in names)


def pack(columns: dict[str, np.ndarray], by: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row for each range of ``by``, spread evenly over 64 bits, with its entries of every column."""
    order = np.argsort(by, kind="stable")
    part = ((by[order] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts + 1)))
    ends = [*starts[1:].tolist(), len(part)][: len(starts)]
    codec = pa.Codec(_COMPRESSION)
    arrays = [pa.array(part[starts].astype(np.int32))]
    for column in columns.values():
        planes = column[order].view(np.uint8).reshape(-1, column.dtype.itemsize)
        blobs = [codec.compress(planes[a:b].T.tobytes(), asbytes=True) for a, b in zip(starts.tolist(), ends, strict=True)]
        arrays.append(pa.array(blobs, pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=["part", *columns])


def unpack(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """The entries of all rows of a packed column."""
    size = np.dtype(dtype).itemsize
    blocks = [
        np.frombuffer(pa.input_stream(blob.as_buffer(), _COMPRESSION).read(), dtype=np.uint8).reshape(size, -1).T
        for blob in column
        if blob.is_valid
    ]
    if not blocks:
        return np.zeros(0, dtype=dtype)
    return np.ascontiguousarray(np.concatenate(blocks)).view(dtype).ravel()


Columns = dict[str, np.ndarray]


def by_key(columns: Columns) -> tuple[Columns, np.ndarray, np.ndarray]:
    """The entries in the order of ``key``, where each key starts, and how often it occurs."""
    order = np.argsort(columns["key"], kind="stable")
    columns = {name: column[order] for name, column in columns.items()}
    key = columns["key"]
    starts = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    return columns, starts, np.diff(np.append(starts, len(key)))


def packed(
    rows: DataFrame,
    entries: Callable[[dict], Columns | None],
    names: tuple[str, ...],
    by: str,
    parts: int,
    settle: Callable[[Columns], tuple[Columns, Columns]] | None = None,
) -> DataFrame:
    """The arrays that ``entries`` gives for each row, packed by the ranges of column ``by``.

    ``by`` names one of ``names``, or ``<name>*`` for the mixed hash of its values.
    ``settle`` splits the entries of a block into those that must meet others and answers
    that are certain already. The answers are packed by document, in ranges numbered from
    ``parts`` on, which :func:`answered` hands on as they are.
    """
    back = document_ranges(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        size = 0
        for block in in_blocks(batches):
            for row in block.to_pylist():
                found = entries(row)
                if found is not None and len(found[names[0]]):
                    held.append(found)
                    size += len(found[names[0]])
                if size >= ENTRIES_PER_BLOCK:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)

    def flush(held: list[Columns]) -> Iterator[pa.RecordBatch]:
        columns = {n: np.concatenate([h[n] for h in held]) for n in held[0]}
        if settle:
            columns, answers = settle(columns)
            if len(answers["doc"]):
                yield complete(pack(answers, mixed(answers["doc"].astype(np.uint64)), back), parts)
        key = columns[by.rstrip("*")].astype(np.uint64, copy=False)
        if len(key):
            yield complete(pack(columns, mixed(key) if by.endswith("*") else key, parts), 0)

    def complete(batch: pa.RecordBatch, first: int) -> pa.RecordBatch:
        missing = pa.nulls(batch.num_rows, pa.binary())
        part = pc.add(batch["part"], pa.scalar(first, pa.int32()))
        return pa.RecordBatch.from_arrays(
            [part, *(batch[n] if n in batch.schema.names else missing for n in names)], names=["part", *names]
        )

    return rows.mapInArrow(run, packed_schema(names))


def gathered(blocks: DataFrame, apply: Callable[[pa.Table], pa.Table | pa.RecordBatch], schema: str) -> DataFrame:
    """``apply`` on the rows of each range together."""

    def run(table: pa.Table) -> pa.Table:
        out = apply(table)
        return out if isinstance(out, pa.Table) else pa.Table.from_batches([out])

    return blocks.groupBy("part").applyInArrow(run, schema)


def answered(blocks: DataFrame, apply: Callable[[pa.Table], Columns], names: tuple[str, ...], parts: int) -> DataFrame:
    """The answers for each document, packed by document: those of ``apply`` on the entries
    of each range, and those that were settled before."""
    back = document_ranges(blocks.sparkSession)

    def run(table: pa.Table) -> pa.Table | pa.RecordBatch:
        if table["part"][0].as_py() < parts:
            found = apply(table)
            return pack(found, mixed(found["doc"].astype(np.uint64)), back)
        part = pc.subtract(table["part"], pa.scalar(parts, pa.int32()))
        return pa.table([part, *(table[n] for n in names)], names=["part", *names])

    return gathered(blocks, run, packed_schema(names))


def with_small_side(rows: DataFrame, notes: DataFrame, entries: str, limit: int = 16_000_000) -> DataFrame:
    """``rows`` with the stored ``notes`` on their documents, if any.

    ``notes`` (``doc_id`` and arrays, of which ``entries`` is one) are broadcast if they
    measure at most ``limit`` bytes; beyond that both sides are shuffled by ``doc_id``.
    """
    size = notes.agg(F.coalesce(F.sum(40 + 8 * F.size(entries)), F.lit(0))).first()[0]
    return rows.join(F.broadcast(notes) if size <= limit else notes, "doc_id", "left")
