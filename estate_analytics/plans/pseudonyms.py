"""A copy of the tables for people who may not see personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.schemas import ALL_TABLES
from estate_analytics.sources.layers import write_parquet
from estate_analytics.sources.tables import read_table, table_path

REPLACED = (
    "transaction_id", "customer_id", "property_id", "survey_id", "full_name", "email", "address", "postcode", "solicitor_name",
)
REMOVED = ("comment",)
MIN_KEY_BYTES = 16
_BLOCK = 64


def pseudonym(column: str, key: bytes) -> Column:
    """The keyed hash (HMAC-SHA-256) of a column's name and text, shortened to 128 bits.

    Equal texts of one column get equal values in every table, and without the key no
    guessed text can be confirmed. Null and blank texts stay.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")
    if len(key) > _BLOCK:
        raise ValueError(f"the key has more than {_BLOCK} bytes")
    padded = key.ljust(_BLOCK, b"\0")
    inner, outer = (bytes(b ^ mark for b in padded) for mark in (0x36, 0x5C))
    text = F.concat(F.lit(f"{column}\0"), F.col(column)).cast("binary")
    digest = F.sha2(F.concat(F.lit(outer), F.unhex(F.sha2(F.concat(F.lit(inner), text), 256))), 256)
    return F.when(F.col(column).rlike(r"(?U)\S"), F.substring(digest, 1, 32)).otherwise(F.col(column))


def pseudonymised(df: DataFrame, key: bytes) -> DataFrame:
    """``df`` with ids, names and addresses replaced and comments removed."""
    changed = {c: pseudonym(c, key) for c in df.columns if c in REPLACED}
    removed = {c: F.lit(None).cast(df.schema[c].dataType) for c in df.columns if c in REMOVED}
    return df.withColumns(changed | removed)


def pseudonymised_copy(spark: SparkSession, root: str, copy_root: str, key: bytes) -> None:
    """Write the five tables of ``root`` to ``copy_root`` without personal data.

    Rows, columns and types stay, so joins and KPIs come out as from the originals. The
    same ``key`` gives the same values again; it is stored nowhere in the copy.
    """
    for name in ALL_TABLES:
        write_parquet(pseudonymised(read_table(spark, root, name), key), table_path(copy_root, name))
