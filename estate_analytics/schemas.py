"""Declared schemas of the input tables and the business constants they use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Declared column types of the five delivered tables. Ids and postcodes are text
# so that values such as ``0012345678`` or ``12e4567890`` survive any load.
TABLE_DDL: dict[str, str] = {
    "customers": (
        "customer_id STRING, full_name STRING, email STRING, signup_date DATE, "
        "region STRING, source_channel STRING"
    ),
    "homes": (
        "property_id STRING, address STRING, postcode STRING, property_type STRING, "
        "valuation DOUBLE, region STRING"
    ),
    "deals": (
        "transaction_id STRING, customer_id STRING, property_id STRING, "
        "solicitor_name STRING, status STRING, start_date DATE, completion_date STRING, "
        "current_stage STRING, updated_at TIMESTAMP"
    ),
    "csat": (
        "survey_id STRING, transaction_id STRING, survey_date DATE, score INT, "
        "comment STRING, received_at TIMESTAMP"
    ),
    "solicitor_teams": "solicitor_name STRING, team STRING",
}

# The four raw extracts that the refresh loads; solicitor_teams is a hand-kept map.
RAW_TABLES: tuple[str, ...] = ("customers", "homes", "deals", "csat")
ALL_TABLES: tuple[str, ...] = RAW_TABLES + ("solicitor_teams",)


def schema_of(table: str) -> T.StructType:
    """The declared ``StructType`` of one input table."""
    return T._parse_datatype_string(TABLE_DDL[table])


# Deal statuses exactly as the business writes them.
STARTED = "Started"
UNDER_OFFER = "Under Offer"
COMPLETED = "Completed"
ABANDONED = "Abandoned"
STATUSES: tuple[str, ...] = (STARTED, UNDER_OFFER, COMPLETED, ABANDONED)
OPEN_STATUSES: tuple[str, ...] = (STARTED, UNDER_OFFER)

# Standard spellings of property types and regions.
PROPERTY_TYPES: tuple[str, ...] = ("Flat", "Detached", "Terraced", "Semi-detached")
REGIONS: tuple[str, ...] = (
    "North West",
    "London",
    "South East",
    "Scotland",
    "East Midlands",
    "West Midlands",
    "South West",
    "Yorkshire and the Humber",
)

# Text held in completion_date and current_stage when there is no value.
NOT_APPLICABLE = "N/A"

# Date on which the extract was taken; the default "today" of every age rule.
DEFAULT_AS_OF = dt.date(2025, 12, 31)

# Valuation range the business considers normal, in pounds.
MIN_NORMAL_VALUATION = 150_000.0
MAX_NORMAL_VALUATION = 750_000.0

# Lowest and highest satisfaction score of a valid survey.
MIN_SCORE = 1
MAX_SCORE = 5
