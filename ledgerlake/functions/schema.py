"""Schema conversions: typing text extracts by a catalog, and load-time type changes.

Text extracts are typed with explicit patterns before any cast, so the result
does not depend on the session's ANSI setting: a value either matches its
type's pattern and converts, or becomes NULL (lenient) or is reported as an
error before anything is written (strict). All conversions are built-in
column expressions in one ``select``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaConversionError(ValueError):
    """Strict typing found non-NULL values that do not convert to their declared type."""


class MissingColumnError(KeyError):
    """A column named by a transformation does not exist."""


_INTEGRAL = {"tinyint", "smallint", "int", "integer", "bigint", "long", "short", "byte"}
_TRUE = ("true", "t", "yes", "y", "1")
_FALSE = ("false", "f", "no", "n", "0")
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_text(col: Column, type_name: str) -> Column:
    """Convert a text column to ``type_name``; values that do not fit give NULL.

    Integers take an optional sign and digits in range; decimals an optional
    sign, digits and one point with at most the type's scale of decimals;
    dates only ``yyyy-MM-dd`` of a real day; booleans true/t/yes/y/1 and
    false/f/no/n/0 in any case. Strings are returned unchanged.
    """
    t = type_name.strip().lower()
    if t in ("string", "varchar", "text"):
        return col
    s = strip_white_space(col)
    if t in _INTEGRAL:
        return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast(t))
    m = _DECIMAL.fullmatch(t.replace(" ", ""))
    if m:
        scale = int(m.group(2))
        frac = rf"(\.[0-9]{{0,{scale}}})?" if scale else r"\.?"
        pattern = rf"^[+-]?([0-9]+{frac}|\.[0-9]{{1,{scale}}})$" if scale else rf"^[+-]?[0-9]+{frac}$"
        return F.when(s.rlike(pattern), s.try_cast(T.DecimalType(int(m.group(1)), scale)))
    if t == "date":
        return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), s.try_cast(T.DateType()))
    if t == "boolean":
        low = F.lower(s)
        return F.when(low.isin(*_TRUE), F.lit(True)).when(low.isin(*_FALSE), F.lit(False)) \
            .otherwise(F.lit(None).cast("boolean"))
    return s.try_cast(t)


def _match_declared(columns: Sequence[str], declared: Iterable[tuple[str, str]]) -> dict[str, str]:
    by_lower = {}
    for name, type_name in declared:
        by_lower.setdefault(name.lower(), type_name)
    return {c: by_lower[c.lower()] for c in columns if c.lower() in by_lower}


def conversion_failures(df: DataFrame, declared: Iterable[tuple[str, str]]) -> DataFrame:
    """Per typed column: non-NULL source values and those that fail conversion.

    One aggregate pass over ``df``; one output row per source column that
    matches a declared column ignoring case, in source order.
    """
    typed = _match_declared(df.columns, declared)
    aggs = []
    for c, type_name in typed.items():
        src = F.col(c)
        aggs.append(F.count(src).alias(f"n{len(aggs)}"))
        aggs.append(F.count_if(src.isNotNull() & parse_text(src, type_name).isNull()).alias(f"f{len(aggs) - 1}"))
    if not typed:
        return df.sparkSession.createDataFrame(
            [], "column_name string, declared_type string, non_null bigint, failures bigint")
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("declared_type"),
                     F.col(f"n{2 * i}").alias("non_null"), F.col(f"f{2 * i}").alias("failures"))
            for i, (c, t) in enumerate(typed.items())]
    return totals.select(F.inline(F.array(*rows)))


def conform_schema(df: DataFrame, declared: Iterable[tuple[str, str]], strict: bool = False) -> DataFrame:
    """Type text columns by the declared ``(name, type)`` list.

    Names match without regard to case; columns keep source order and
    spelling; undeclared columns stay text and declared-only columns are not
    added. Lenient mode turns unconvertible values into NULL. Strict mode
    first counts unconvertible non-NULL values (empty strings included) in one
    pass and raises :class:`SchemaConversionError` naming the columns.
    """
    declared = list(declared)
    typed = _match_declared(df.columns, declared)
    if strict:
        bad = [r for r in conversion_failures(df, declared).collect() if r["failures"]]
        if bad:
            listed = ", ".join(f"{r['column_name']} ({r['failures']} values not {r['declared_type']})"
                               for r in bad)
            raise SchemaConversionError(f"values that do not convert: {listed}")
    return df.select(*[parse_text(F.col(c), typed[c]).alias(c) if c in typed else F.col(c)
                       for c in df.columns])


def text_schema(columns: Sequence[str]) -> T.StructType:
    """All-text, nullable schema for a result set's column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


# ---------------------------------------------------------------- load-time conversions

def widen_smallint(df: DataFrame) -> DataFrame:
    """Cast every smallint column to int; other columns keep type and value."""
    return df.select(*[F.col(f.name).cast("int").alias(f.name) if isinstance(f.dataType, T.ShortType)
                       else F.col(f.name) for f in df.schema.fields])


def binary_to_string(df: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """Cast every binary column to text; for dimensions.

    ``utf-8`` decodes the bytes (valid UTF-8 gives exactly its text; other
    bytes give replacement characters); ``hex`` writes them as hexadecimal
    text, which keeps every byte value.
    """
    if encoding not in ("utf-8", "hex"):
        raise ValueError("encoding must be 'utf-8' or 'hex'")

    def convert(name: str):
        return F.hex(F.col(name)) if encoding == "hex" else F.col(name).cast("string")

    return df.select(*[convert(f.name).alias(f.name) if isinstance(f.dataType, T.BinaryType)
                       else F.col(f.name) for f in df.schema.fields])


def rename_field(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column, raising :class:`MissingColumnError` if it does not exist."""
    if old not in df.columns:
        raise MissingColumnError(f"column {old!r} not found among {df.columns}")
    return df.withColumnRenamed(old, new)


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim spaces (U+0020) at both ends of the listed columns; tabs stay."""
    return df.withColumns({c: F.trim(F.col(c)) for c in columns})


# ---------------------------------------------------------------- warehouse types

def warehouse_type(data_type: T.DataType) -> str:
    """Warehouse column type for a Spark type, as used when a target table is created."""
    if isinstance(data_type, T.BooleanType):
        return "BOOLEAN"
    if isinstance(data_type, (T.ByteType, T.ShortType)):
        return "SMALLINT"
    if isinstance(data_type, T.IntegerType):
        return "INTEGER"
    if isinstance(data_type, T.LongType):
        return "BIGINT"
    if isinstance(data_type, T.FloatType):
        return "REAL"
    if isinstance(data_type, T.DoubleType):
        return "DOUBLE PRECISION"
    if isinstance(data_type, T.DecimalType):
        return f"DECIMAL({data_type.precision},{data_type.scale})"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(data_type, T.DateType):
        return "DATE"
    if isinstance(data_type, T.BinaryType):
        return "BYTEA"
    return "VARCHAR"


def warehouse_columns(schema: T.StructType) -> list[tuple[int, str, str]]:
    """``(ordinal, column name, warehouse type)`` for each column, in frame order."""
    return [(i, f.name, warehouse_type(f.dataType)) for i, f in enumerate(schema.fields, start=1)]


def create_table_ddl(table: str, schema: T.StructType) -> str:
    """``CREATE TABLE IF NOT EXISTS`` statement with quoted names and exact types."""
    cols = ", ".join(f'"{name}" {wtype}' for _, name, wtype in warehouse_columns(schema))
    return f'CREATE TABLE IF NOT EXISTS "{table}" ({cols})'
