"""The daily refresh: raw CSV extracts → bronze → silver → gold → reports.

Each layer reads only the stored tables of the layers before it, so every
layer is a lineage cut: a lost executor recomputes at most one layer's stages,
and a stopped run can restart from any layer. Every table is replaced whole, so
a rerun never adds rows, and a layer runs only after its inputs pass the
readiness gate. Any failure propagates: the run stops at the first failed layer.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators import gold, quality, silver
from estate_analytics.schemas import RAW_TABLES, schema_of
from estate_analytics.sources.csv import large_files, read_csv, read_raw_table, write_csv
from estate_analytics.sources.layers import Layout, computed_once, row_counts, write_parquet
from estate_analytics.sources.tables import if_present, table_path

SILVER_TABLES = (
    "customer_transactions",
    "customer_feedback",
    "property_transactions",
    "customer_summary",
    "property_summary",
    "transaction_summary",
)
GOLD_TABLES = (
    "transaction_facts",
    "monthly_completed_kpis",
    "revenue_summary_monthly_prop",
    "csat_prop_kpi",
    "abandoned_properties",
)
REPORT_TABLES = (
    "report_monthly_completed_kpi",
    "report_csat_prop_kpi",
    "report_abandoned_property_kpi",
)
LAYER_ORDER = ("bronze", "silver", "gold", "reports")


class LayerFailed(RuntimeError):
    """A layer of the refresh failed; later layers were not run."""

    def __init__(self, layer: str, cause: BaseException):
        super().__init__(f"layer {layer!r} failed: {cause}")
        self.layer = layer
        self.cause = cause


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _write_all(
    spark: SparkSession, tables: Sequence[tuple[str, DataFrame]], folder: str
) -> list[tuple[str, str]]:
    written = []
    for name, df in tables:
        path = table_path(folder, name)
        write_parquet(df, path)
        written.append((name, path))
    return written


def raw_to_bronze(
    spark: SparkSession, raw_root: str, bronze_root: str, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Load each raw CSV folder ``<raw_root>/<table>`` with its declared schema
    (no inference, no filtering, trimming or deduplication) and replace the
    bronze Parquet table of the same name. Returns ``table_name, num_rows``.

    Text may hold line breaks, so one task reads each file from its start to its end. Files
    too large for that are named in a warning; deliver them in parts."""
    for name in tables:
        for row in large_files(spark, f"{raw_root.rstrip('/')}/{name}").limit(10).collect():
            warnings.warn(f"{row['path']} is read by one task and has {row['length']} bytes", stacklevel=2)
    written = _write_all(
        spark,
        [(name, read_raw_table(spark, f"{raw_root.rstrip('/')}/{name}", name)) for name in tables],
        bronze_root,
    )
    return row_counts(spark, written)


def bronze_to_silver(spark: SparkSession, bronze_root: str, silver_root: str) -> DataFrame:
    """Write the six silver tables from the bronze tables; ``table_name, num_rows``.

    Both detail tables of deals hold the same joined rows, so the second is taken from
    the first as stored. The customers' summary reads deals and surveys as stored with their buyers.
    """
    b = {name: _read(spark, bronze_root, name) for name in RAW_TABLES}
    details_path = table_path(silver_root, "property_transactions")
    write_parquet(silver.property_transactions(b["deals"], b["homes"], b["customers"]), details_path)
    feedback_path = table_path(silver_root, "customer_feedback")
    write_parquet(silver.customer_feedback(b["csat"], b["deals"], b["customers"]), feedback_path)
    details, feedback = spark.read.parquet(details_path), spark.read.parquet(feedback_path)
    tables = [
        ("customer_transactions", silver.customer_transactions_from(details)),
        ("customer_summary", silver.customer_summary_from_details(b["customers"], feedback, details)),
        ("property_summary", silver.property_summary(b["homes"])),
        ("transaction_summary", silver.transaction_summary(b["deals"], b["homes"])),
    ]
    written = [("property_transactions", details_path), ("customer_feedback", feedback_path)]
    written += _write_all(spark, tables, silver_root)
    return row_counts(spark, written)


def gold_tables(
    facts: DataFrame, customer_transactions: DataFrame, homes: DataFrame, csat_prop_kpi: DataFrame
) -> list[tuple[str, DataFrame]]:
    """The four gold KPI tables, of which ``csat_prop_kpi`` is given."""
    return [
        ("monthly_completed_kpis", gold.monthly_completed_kpis(facts)),
        ("revenue_summary_monthly_prop", gold.revenue_summary_monthly_prop(facts)),
        ("csat_prop_kpi", csat_prop_kpi),
        ("abandoned_properties", gold.abandoned_properties(customer_transactions, homes)),
    ]


def silver_to_gold(
    spark: SparkSession, bronze_root: str, silver_root: str, gold_root: str
) -> DataFrame:
    """Write transaction_facts and the four gold KPI tables.

    The facts are stored first and the KPIs read them back, so the deal and home join
    runs once. Surveys come from the silver layer, where they have met their deals. The two month-ordered tables are written after a
    range-partitioned sort, so their files hold the months in order.
    """
    b = {name: _read(spark, bronze_root, name) for name in RAW_TABLES}
    facts_path = table_path(gold_root, "transaction_facts")
    write_parquet(silver.transaction_facts(b["deals"], b["homes"]), facts_path)
    facts = spark.read.parquet(facts_path)
    ct = _read(spark, silver_root, "customer_transactions")
    satisfaction = gold.csat_prop_kpi_from(_read(spark, silver_root, "customer_feedback"), facts, b["customers"])
    tables = gold_tables(facts, ct, b["homes"], satisfaction)
    written = [("transaction_facts", facts_path)] + _write_all(spark, tables, gold_root)
    return row_counts(spark, written)


def report_tables(spark: SparkSession, gold_root: str) -> list[tuple[str, DataFrame]]:
    """The three dashboard tables: gold rows under display labels."""
    return [
        ("report_monthly_completed_kpi",
         gold.report_monthly_completed_kpi(_read(spark, gold_root, "monthly_completed_kpis"))),
        ("report_csat_prop_kpi", gold.report_csat_prop_kpi(_read(spark, gold_root, "csat_prop_kpi"))),
        ("report_abandoned_property_kpi",
         gold.report_abandoned_property_kpi(_read(spark, gold_root, "abandoned_properties"))),
    ]


def gold_to_reporting(spark: SparkSession, gold_root: str, reports_root: str) -> DataFrame:
    """Write the three dashboard tables; ``table_name, num_rows``."""
    return row_counts(spark, _write_all(spark, report_tables(spark, gold_root), reports_root))


def export_reports_csv(spark: SparkSession, gold_root: str, export_root: str) -> DataFrame:
    """Write each dashboard table as a headered CSV folder (labels as header,
    quoting with doubled quotes, no index) and count the rows read back."""
    parts = []
    for name, df in report_tables(spark, gold_root):
        path = f"{export_root.rstrip('/')}/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, schema=df.schema)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("num_rows")).select(
                F.lit(name).alias("table_name"), "num_rows"
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _gate(spark: SparkSession, layer: str, tables: dict[str, DataFrame | None]) -> None:
    try:
        quality.require_ready(quality.input_readiness(spark, tables))
    except quality.NotReadyError as err:
        raise LayerFailed(layer, err) from err


def _existing(spark: SparkSession, paths: dict[str, str], reader) -> dict[str, DataFrame | None]:
    return {name: if_present(lambda: reader(path, name)) for name, path in paths.items()}


def daily_refresh(
    spark: SparkSession, raw_root: str, out_root: str, start_from: str = "bronze"
) -> DataFrame:
    """Run the refresh from ``start_from`` through reports under ``out_root``.

    Before each layer its inputs must exist and hold rows; a failed gate or a
    failed write raises :class:`LayerFailed` naming the layer, leaving later
    layers untouched. Rerunning from the start or from the failed layer leaves
    every table equal to one clean run. Returns ``table_name, num_rows`` of all
    eighteen tables.
    """
    if start_from not in LAYER_ORDER:
        raise ValueError(f"start_from must be one of {LAYER_ORDER}")
    layout = Layout(out_root)
    bronze_root, silver_root = layout.layer("bronze"), layout.layer("silver")
    gold_root, reports_root = layout.layer("gold"), layout.layer("reports")

    def run(layer: str, inputs: dict[str, DataFrame | None], step) -> None:
        if LAYER_ORDER.index(layer) < LAYER_ORDER.index(start_from):
            return
        _gate(spark, layer, inputs)
        try:
            step().collect()
        except LayerFailed:
            raise
        except Exception as err:
            raise LayerFailed(layer, err) from err

    raw_paths = {name: f"{raw_root.rstrip('/')}/{name}" for name in RAW_TABLES}
    bronze_paths = {name: table_path(bronze_root, name) for name in RAW_TABLES}
    silver_paths = {name: table_path(silver_root, name) for name in SILVER_TABLES}
    gold_paths = {name: table_path(gold_root, name) for name in GOLD_TABLES}

    def parquet(path: str, _name: str) -> DataFrame:
        return spark.read.parquet(path)

    def raw(path: str, name: str) -> DataFrame:
        # One row is enough to pass; the load itself parses the rest.
        return read_csv(spark, path, schema_of(name), multi_line=True).limit(1)

    run("bronze", _existing(spark, raw_paths, raw),
        lambda: raw_to_bronze(spark, raw_root, bronze_root))
    run("silver", _existing(spark, bronze_paths, parquet),
        lambda: bronze_to_silver(spark, bronze_root, silver_root))
    from_silver = {name: silver_paths[name] for name in ("customer_transactions", "customer_feedback")}
    run("gold", _existing(spark, bronze_paths | from_silver, parquet),
        lambda: silver_to_gold(spark, bronze_root, silver_root, gold_root))
    run("reports", _existing(spark, gold_paths, parquet),
        lambda: gold_to_reporting(spark, gold_root, reports_root))

    written = (
        [(n, bronze_paths[n]) for n in RAW_TABLES]
        + [(n, silver_paths[n]) for n in SILVER_TABLES]
        + [(n, gold_paths[n]) for n in GOLD_TABLES]
        + [(n, table_path(reports_root, n)) for n in REPORT_TABLES]
    )
    return row_counts(spark, written)


def load_with_quarantine(spark: SparkSession, judged: DataFrame, bronze_path: str, quarantine_path: str) -> DataFrame:
    """Write the valid of ``judged`` rows to bronze and the rest, with their ``reason``, to a
    quarantine table; ``table_name, num_rows`` of both. The rows are judged once, and
    each lands in exactly one table, since the split is on whether a reason exists."""
    with computed_once(judged, "judged") as rows:
        valid, rejected = quality.split_judged(rows)
        write_parquet(valid, bronze_path)
        write_parquet(rejected, quarantine_path)
    return row_counts(spark, [("bronze", bronze_path), ("quarantine", quarantine_path)])
