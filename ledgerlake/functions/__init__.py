"""Column-level building blocks: period arithmetic and schema conversions."""
