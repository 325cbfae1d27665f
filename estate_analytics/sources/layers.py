"""Parquet layers: where each table of the refresh lives and how it is replaced."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.session import new_run_dir
from estate_analytics.sources.tables import table_path

#: Ids are random text, which the default codec stores at full length.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Layout:
    """Paths of every layer below one root folder (local, HDFS or object store)."""

    root: str

    def layer(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def table(self, layer: str, name: str) -> str:
        return table_path(self.layer(layer), name)


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, on whatever storage it lies."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` whole, so a rerun never adds rows.

    Where a table exists, the new rows are first computed in full in a folder beside it.
    If that fails, the last good table stays as it was. Only then are they copied over; should
    the copy be cut off, the folder beside it still holds every row. ``df`` may read ``path``.
    """
    spark = df.sparkSession
    target, files = _hadoop_path(spark, path)
    if not files.exists(target):
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        return
    folder, _, name = path.rstrip("/").rpartition("/")
    beside = f"{folder}/.{name}.new-{uuid.uuid4().hex}"  # readers of the folder pass over such a name
    own, _ = _hadoop_path(spark, beside)
    try:
        df.write.parquet(beside, compression=COMPRESSION)
    except BaseException:
        files.delete(own, True)
        raise
    spark.read.schema(df.schema).parquet(beside).write.mode("overwrite").parquet(path, compression=COMPRESSION)
    files.delete(own, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Cuts the lineage: later jobs read the stored rows, so neither a second use nor
    a lost executor repeats the work before this point.
    """
    path = f"{new_run_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def computed_once(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``df`` as stored rows that several writes can read; they go at the end."""
    folder = f"{new_run_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(folder)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(folder)
    finally:
        own, files = _hadoop_path(df.sparkSession, folder)
        files.delete(own, True)


def row_counts(spark: SparkSession, written: list[tuple[str, str]]) -> DataFrame:
    """``table_name, num_rows`` of tables already written, read back from storage.

    Each count reads only Parquet footers and metadata, never the data pages.
    """
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("num_rows"))
        .select(F.lit(name).alias("table_name"), "num_rows")
        for name, path in written
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
