"""Reading and writing tables: delivered Parquet, layer folders and headered CSV."""
from estate_analytics.sources.layers import Layout, row_counts, write_parquet
from estate_analytics.sources.tables import load_tables, read_table, table_path

__all__ = [
    "Layout",
    "load_tables",
    "read_table",
    "row_counts",
    "table_path",
    "write_parquet",
]
