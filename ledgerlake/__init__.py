"""ledgerlake: a PySpark library for a layered insurance-ledger warehouse.

Raw extracts land as typed Parquet with a latest copy and a snapshot history,
are staged whole or month by month, feed a contract dimension and a
multi-currency transaction fact, pass data-quality checks and are loaded into
the warehouse by full refresh or by replacing only the months that changed.
Every transform is a lazy DataFrame function built from Spark's own operators.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
