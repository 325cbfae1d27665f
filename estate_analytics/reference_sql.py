"""Reference SQL: an independent statement of what a query returns.

Each ``<name>.sql`` file sits beside the module that implements query ``name``
and is written for DuckDB over the delivered tables registered as views under
their own names. Tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = (
    "estate_analytics.operators",
    "estate_analytics.plans",
    "estate_analytics.streaming",
)


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None when it has none."""
    for package in _PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    return None


def available() -> list[str]:
    """Names of every query that has reference SQL."""
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)
