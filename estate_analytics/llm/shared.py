"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from estate_analytics.sources.layers import stored

__all__ = ["ROWS_AT_ONCE", "SPACES", "in_blocks", "map_batches", "read", "stored"]

#: Characters that separate words: space, tab, line feed, vertical tab, form feed
#: and carriage return. ``bytes.split()`` splits UTF-8 text at exactly these.
SPACES = " \t\n\x0b\x0c\r"
#: Rows whose texts a task holds as Python objects at one time.
ROWS_AT_ONCE = 1000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_blocks(batches: Iterator[pa.RecordBatch], rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of at most ``rows`` (:data:`ROWS_AT_ONCE` if not given), without
    a copy. Spark hands over ten thousand texts at once, which take several times their size
    as Python objects; memory once taken stays with the worker."""
    rows = rows or ROWS_AT_ONCE
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(df: DataFrame, apply: Callable[[dict], dict | None], schema: str, rows: int = ROWS_AT_ONCE) -> DataFrame:
    """``apply`` on blocks of at most ``rows`` rows, as a narrow step without a shuffle.

    ``apply`` gets a dict of column name to list and returns one of column name to
    list or Arrow array, in the order of ``schema`` (None: no rows).
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches, rows):
            out = apply(block.to_pydict())
            if out is not None:
                yield pa.RecordBatch.from_arrays(
                    [out[f.name] if isinstance(out[f.name], pa.Array) else pa.array(out[f.name], f.type) for f in target],
                    schema=target,
                )

    return df.mapInArrow(run, schema)
