"""Declared catalog schema: which columns and types each raw table should have.

The catalog is a small metadata table (``database_name``, ``table_name``,
``column_name``, ``data_type``, ``ordinal``). Reading one table's column list
brings a handful of metadata rows to the driver; no data rows are involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def declared_columns(catalog: DataFrame, database: str, table: str) -> list[tuple[str, str]]:
    """``(column name, Spark SQL type)`` of one catalog table, in ordinal order."""
    rows = (catalog.where((F.lower("database_name") == database.lower())
                          & (F.lower("table_name") == table.lower()))
            .select("column_name", "data_type", "ordinal").distinct()
            .orderBy("ordinal").collect())
    return [(r["column_name"], r["data_type"]) for r in rows]


def declared_schema(catalog: DataFrame, database: str, table: str) -> T.StructType:
    """The declared columns as a nullable ``StructType``."""
    return T.StructType([T.StructField(name, T._parse_datatype_string(type_name), True)
                         for name, type_name in declared_columns(catalog, database, table)])


def declared_database(catalog: DataFrame, database: str) -> dict[str, list[tuple[str, str]]]:
    """Every table of a catalog database with its declared columns, in one small collect."""
    rows = (catalog.where(F.lower("database_name") == database.lower())
            .select("table_name", "column_name", "data_type", "ordinal").distinct()
            .orderBy("table_name", "ordinal").collect())
    tables: dict[str, list[tuple[str, str]]] = {}
    for r in rows:
        tables.setdefault(r["table_name"], []).append((r["column_name"], r["data_type"]))
    return tables


def catalog_scan(spark: SparkSession, table: str, path: str | None = None) -> DataFrame:
    """Read a whole table by catalog name, or from ``path`` when the catalog lacks it."""
    if spark.catalog.tableExists(table):
        return spark.table(table)
    if path is None:
        raise ValueError(f"table {table!r} is not in the catalog and no path was given")
    return spark.read.parquet(path)
