"""Column expressions that carry a business rule (dates, money, rates, text)."""

from estate_analytics.functions.dates import days_between, month_label, parse_iso_date
from estate_analytics.functions.metrics import (
    count_where,
    exact_mean,
    exact_total,
    flag,
    percentage,
)

__all__ = [
    "count_where",
    "days_between",
    "exact_mean",
    "exact_total",
    "flag",
    "month_label",
    "parse_iso_date",
    "percentage",
]
