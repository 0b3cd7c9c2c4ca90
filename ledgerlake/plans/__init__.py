"""Jobs: each reads a folder of raw tables (and writes its layer where it is a writing job).

Each ``<name>.sql`` file beside these modules states, in plain DuckDB SQL over
the raw tables, what the job of that name returns; the test suite compares.
A name in braces stands for the statement of another job or operator.
"""

from __future__ import annotations

import re
from importlib import resources

from ledgerlake import operators


def expected_sql(name: str) -> str:
    """The SQL statement of ``<name>.sql`` in this package, or else among the operators."""
    file = resources.files(__package__).joinpath(f"{name}.sql")
    text = file.read_text(encoding="utf-8") if file.is_file() else operators.expected_sql(name)
    return re.sub(r"\{([a-z_]+)\}", lambda included: expected_sql(included[1]).strip(), text)
