"""Raw file ingestion with a declared schema (CSV, JSON lines, Parquet).

Files are never read with an inferred schema: the declared ``StructType``
fixes every type, white space inside values is preserved, and rows that do
not parse stop the read (``FAILFAST``) instead of silently turning into NULLs.
CSV values with line breaks need the option ``multiLine``, which reads each file in one task.

Deliveries that may hold broken lines are read by :func:`read_checked_lines`, which keeps such
lines as text instead of stopping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DEFAULTS = {
    "csv": {"header": "true", "mode": "FAILFAST", "nullValue": "", "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "dateFormat": "yyyy-MM-dd"},
    "json": {"mode": "FAILFAST", "dateFormat": "yyyy-MM-dd"},
    "parquet": {},
}


def read_files(spark: SparkSession, path: str, file_format: str, schema: T.StructType,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read files of one format under ``path`` with the declared ``schema``."""
    fmt = file_format.lower()
    if fmt not in _DEFAULTS:
        raise ValueError(f"unsupported file format {file_format!r}; use csv, json or parquet")
    opts = {**_DEFAULTS[fmt], **(options or {})}
    return spark.read.schema(schema).format(fmt).options(**opts).load(path)


# The CSV parser gives up on longer lines; they are broken in any case.
_MOST_SEPARATORS = 20_000


def read_checked_lines(spark: SparkSession, path: str, schema: T.StructType, separator: str = ",") -> DataFrame:
    """Every line of delimited text files, typed where it is sound and kept as text where not.

    Columns: ``source_file`` (name without folders), those of ``schema`` and ``broken_line``. A
    line is broken if it has not exactly one value per column, or one that is not empty and does
    not fit its type; its columns are NULL then. Headers, lines that name the columns in order,
    are left out; a header with other names shows up as a broken line. Values may be quoted,
    but not span lines.
    """
    header = separator.join(schema.fieldNames()).lower()
    # Spark gives file names as in a URL, where a plus sign stands for itself.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines = (spark.read.text(path).select(file_name.alias("source_file"), F.col("value").alias("_line"))
             .where(F.lower("_line") != header))
    separators = F.length("_line") - F.length(F.replace("_line", F.lit(separator), F.lit("")))
    readable = (separators <= _MOST_SEPARATORS) & ((F.col("_line") != "") | F.lit(len(schema) == 1))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {k: v for k, v in _DEFAULTS["csv"].items() if k != "header"} | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken", "sep": separator}
    parsed = lines.withColumn("_row", F.from_csv(F.when(readable, F.col("_line")), f"{fields}, _broken string", options))
    sound = F.col("_row").isNotNull() & F.col("_row._broken").isNull()
    return parsed.select("source_file", *[F.when(sound, F.col("_row")[f.name]).alias(f.name) for f in schema.fields],
                         F.when(~sound, F.col("_line")).alias("broken_line"))
