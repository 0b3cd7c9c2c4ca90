"""Warehouse loads over JDBC, each committed as one transaction.

Spark's JDBC writer commits per partition and has no hook to run statements
before or after the load, so both loads first write the rows in parallel to
a staging table (one task per partition, as wide as the cluster), then run a
single transaction on the driver:

* dimension: ``DELETE FROM target``, ``INSERT INTO target SELECT * FROM staging``;
* fact: ``DELETE FROM target WHERE month IN (SELECT DISTINCT month FROM staging)``,
  ``INSERT INTO target SELECT * FROM staging``.

The staging table is dropped afterwards. A failure before the commit rolls
the transaction back, so the target keeps its previous content. Missing
targets are created from the frame's schema with exact decimal precision and
scale (see :func:`ledgerlake.functions.schema.warehouse_type`). The driver-side
connection uses Spark's JVM gateway, which classic (non-Connect) sessions have.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.schema import warehouse_columns
from ledgerlake.sinks.lake import validate_months
from ledgerlake.sinks.warehouse import SchemaDriftError, prepare_dimension, prepare_fact


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _column_types(schema: T.StructType, dialect_types: Mapping[str, str] | None) -> list[tuple[str, str]]:
    mapped = []
    for _, name, wtype in warehouse_columns(schema):
        mapped.append((name, (dialect_types or {}).get(wtype.split("(")[0], wtype)))
    return mapped


class JdbcTarget:
    """A JDBC warehouse: URL and connection properties (user, password, driver)."""

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                 dialect_types: Mapping[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        # Replacements for warehouse types a database spells differently
        # (for example {"DOUBLE PRECISION": "DOUBLE"}).
        self.dialect_types = dict(dialect_types or {})

    def _connection(self, autocommit: bool = False):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        conn.setAutoCommit(autocommit)
        return conn

    def table_exists(self, table: str) -> bool:
        conn = self._connection(autocommit=True)
        try:
            meta = conn.getMetaData()
            for candidate in (table, table.upper(), table.lower()):
                rs = meta.getTables(None, None, candidate, None)
                found = rs.next()
                rs.close()
                if found:
                    return True
            return False
        finally:
            conn.close()

    def execute(self, statements: list[str]) -> None:
        """Run ``statements`` in one transaction; roll back on any error."""
        conn = self._connection()
        try:
            stmt = conn.createStatement()
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def create_table_sql(self, table: str, schema: T.StructType) -> str:
        cols = ", ".join(f"{_quote(n)} {t}" for n, t in _column_types(schema, self.dialect_types))
        return f"CREATE TABLE {_quote(table)} ({cols})"

    def ensure_table(self, table: str, schema: T.StructType) -> None:
        if not self.table_exists(table):
            self.execute([self.create_table_sql(table, schema)])

    def replace_rows(self, df: DataFrame, table: str, delete: str) -> None:
        """Write ``df`` to a staging table, then run ``delete`` and insert its rows in one transaction.

        ``delete`` may name the staging table as ``{staging}``. Columns are matched by name; other
        columns than the table's are an error before anything is written.
        """
        have, want = ({name.lower() for name in columns} for columns in (self.read(table).columns, df.columns))
        if have != want:
            raise SchemaDriftError(f"{table}: missing {sorted(have - want)}, new {sorted(want - have)}")
        staging = f"stg_{uuid.uuid4().hex[:16]}"
        columns = ", ".join(map(_quote, df.columns))
        self.ensure_table(staging, df.schema)
        try:
            (df.write.format("jdbc").mode("append")
             .option("url", self.url).option("dbtable", _quote(staging))
             .options(**self.properties).save())
            self.execute([delete.format(staging=_quote(staging)),
                          f"INSERT INTO {_quote(table)} ({columns}) SELECT {columns} FROM {_quote(staging)}"])
        finally:
            self.execute([f"DROP TABLE {_quote(staging)}"])

    def read(self, table: str) -> DataFrame:
        return (self.spark.read.format("jdbc").option("url", self.url)
                .option("dbtable", _quote(table)).options(**self.properties).load())


def load_dimension_jdbc(df: DataFrame, target: JdbcTarget, table: str) -> DataFrame:
    """Create the dimension table if missing, then replace its content in one transaction."""
    rows = prepare_dimension(df)
    target.ensure_table(table, rows.schema)
    target.replace_rows(rows, table, f"DELETE FROM {_quote(table)}")
    return target.read(table)


def load_fact_jdbc(df: DataFrame, target: JdbcTarget, table: str, month_column: str) -> DataFrame:
    """Replace the months present in ``df`` in the fact table, in one transaction.

    Months are validated first, in the same pass that counts the rows; an
    empty batch changes nothing. ``df`` is read twice (validation, staging
    write), so pass a stored table rather than an expensive plan.
    """
    rows = prepare_fact(df)
    counted = validate_months(rows, month_column, F.count(F.lit(1)).alias("rows"))
    target.ensure_table(table, rows.schema)
    if counted["rows"] == 0:
        return target.read(table)
    month = _quote(month_column)
    target.replace_rows(rows, table, f"DELETE FROM {_quote(table)} WHERE {month} IN (SELECT DISTINCT {month} FROM {{staging}})")
    return target.read(table)
