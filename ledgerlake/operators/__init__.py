"""Relational operators of the warehouse: star schema, reports and quality checks.

Each ``<name>.sql`` file beside these modules states, in plain DuckDB SQL over
the raw tables (one view per table name), what the operator of that name
returns. The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL statement of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
