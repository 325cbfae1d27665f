"""Analytics for a residential conveyancing business, built on Spark DataFrames.

The package refines four raw extracts (customers, homes, deals and satisfaction
surveys) through bronze, silver and gold Parquet layers into dashboard tables,
and adds data-quality checks, current-state maintenance, streaming ingestion,
graph clustering and a few learned models on the same tables.

Layout:

* ``sources``   reading and writing tables (Parquet layers, headered CSV)
* ``functions`` column expressions that carry a business rule
* ``operators`` ``DataFrame -> DataFrame`` transformations, one per table
* ``plans``     jobs that bind tables on disk to operators and write layers
* ``streaming`` Structured Streaming jobs over arriving extract files
"""

__version__ = "0.1.0"
