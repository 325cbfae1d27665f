"""Loads extracts whose columns changed over the years into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estate_analytics.schemas import schema_of
from estate_analytics.sources.csv import header_of, read_csv
from estate_analytics.sources.layers import write_parquet

REPORT = "extract string, missing_columns array<string>, additional_columns array<string>"


def load_changed_extracts(spark: SparkSession, extracts: dict[str, str], table: str, table_path: str) -> DataFrame:
    """Load headered CSV extracts of ``table``, given as name and path, into ``table_path``.

    The names in an extract's header decide which column a value belongs to. Each extract
    has its own part of the table, so extracts may come in any order, and loading one
    again replaces it. Returns the columns that each extract lacked or had besides.
    """
    declared = schema_of(table)
    report = []
    for name, path in extracts.items():
        header = header_of(spark, path)
        known = {f.name: f.dataType for f in declared}
        schema = T.StructType([T.StructField(c, known.get(c, T.StringType())) for c in header])
        write_parquet(read_csv(spark, path, schema, check_header=True), f"{table_path}/extract={name}")
        report.append((name, [c for c in known if c not in header], [c for c in header if c not in known]))
    return spark.createDataFrame(report, REPORT)


def read_extracts(spark: SparkSession, table: str, table_path: str) -> DataFrame:
    """All loaded extracts: the declared columns of ``table``, then the others by name. A
    column is null for the extracts that lack it."""
    rows = spark.read.option("mergeSchema", "true").parquet(table_path).drop("extract")
    declared = schema_of(table)
    absent = {f.name: F.lit(None).cast(f.dataType) for f in declared if f.name not in rows.columns}
    others = sorted(set(rows.columns) - set(declared.names))
    return rows.withColumns(absent).select(*declared.names, *others)
