"""Reference SQL (DuckDB dialect) stating what individual queries return.

Each ``<query>.sql`` file beside the plan modules is an independent statement
of that query's result over the input tables, registered as views under
their own names; the test suite compares the Spark query with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name → reference SQL text."""
    out = {}
    for entry in resources.files("labelaudit.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
