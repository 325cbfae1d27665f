"""Reading the delivered tables and the Parquet layers built from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from estate_analytics.schemas import ALL_TABLES, TABLE_DDL, schema_of


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lies under ``root``: ``<root>/<name>.parquet``.

    Delivered tables and the layers built from them share this rule, on local
    disks and on shared storage alike, so a layer is read from where it was written.
    """
    return f"{root.rstrip('/')}/{name}.parquet"


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None where its path does not exist or holds no
    files. Any other failure to read propagates."""
    try:
        return read()
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table. Column pruning and filters reach the scan lazily.

    A delivered table is read with its declared schema, which skips schema
    inference from the file footers.
    """
    reader = spark.read
    if name in TABLE_DDL:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(root, name))


class LazyTables:
    """Binds a table only when first used, so a job never lists unused files."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self._spark, self._root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.__getattr__(name)


def load_tables(spark: SparkSession, root: str) -> LazyTables:
    """Lazily bound input tables under ``root``."""
    return LazyTables(spark, root)
