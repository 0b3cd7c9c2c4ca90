"""Writes of the data lake layers: safe whole-table refresh, monthly partitions, snapshots.

Whole tables are replaced by writing the new copy beside the old one and
swapping folders only once the write has committed, so a failed run leaves
the previous copy readable and a table named ``rates`` never touches
``rates_history``. Monthly tables use Spark's dynamic partition overwrite: one
write replaces exactly the ``year=/month=`` partitions present in the batch,
after every month key was validated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.fs import HadoopFs
from ledgerlake.functions.periods import (
    is_valid_month, month_number_label, month_year_label,
)


class InvalidMonthError(ValueError):
    """A batch holds NULL month keys or keys that are not real ``yyyyMM`` months.

    ``months`` is a DataFrame of every such key with its row count.
    """

    def __init__(self, message: str, months: DataFrame):
        super().__init__(message)
        self.months = months


def _sibling(path: str, tag: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.{tag}-{uuid.uuid4().hex[:12]}"


def refresh_table(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``, keeping the old copy until done.

    The rows are first written to a hidden sibling folder. Only after that
    write has committed is the old folder moved aside, the new one moved into
    place and the moved-aside copy (created by this call) removed. A failure
    while writing leaves the previous table untouched. Only the exact folder
    ``path`` is replaced; tables whose names merely start with it are not
    touched. On object stores a folder rename is a copy, so the swap itself is
    not atomic there.
    """
    spark = df.sparkSession
    fs = HadoopFs(spark)
    incoming = _sibling(path, "incoming")
    writer = df.write.mode("errorifexists").option("compression", "snappy")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    try:
        writer.parquet(incoming)
    except Exception:
        fs.delete_own(incoming)
        raise
    fs.replace_folder(incoming, path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a lake table; with ``schema`` no type is inferred from files or folder names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stage_name(table: str) -> str:
    """Stage-layer name of a raw table: the text after the first ``_``, or the whole name."""
    head, sep, tail = table.partition("_")
    return tail if sep else table


def stage_copy(df: DataFrame, stage_root: str, table: str) -> str:
    """Whole-table stage job: copy ``df`` unchanged to ``<stage_root>/<stage_name(table)>``."""
    target = f"{stage_root.rstrip('/')}/{stage_name(table)}"
    refresh_table(df, target)
    return target


def publish_dimension(df: DataFrame, analytics_root: str, output_name: str) -> str:
    """Generic dimension job: copy ``df`` unchanged under a caller-chosen analytics name."""
    target = f"{analytics_root.rstrip('/')}/{output_name}"
    refresh_table(df, target)
    return target


# ---------------------------------------------------------------- monthly tables

PARTITION_COLUMNS = ("year", "month")


def _raise_invalid_months(df: DataFrame, month_column: str) -> None:
    bad = df.where(~is_valid_month(month_column))
    months = bad.groupBy(month_column).agg(F.count(F.lit(1)).alias("rows"))
    total = months.agg(F.count(F.lit(1)).alias("keys"), F.sum("rows").alias("rows")).first()
    examples = months.orderBy(F.col(month_column).asc_nulls_first()).limit(20).collect()
    listed = ", ".join(f"{r[month_column]!r} ({r['rows']} rows)" for r in examples)
    raise InvalidMonthError(f"{total['keys']} invalid values in month column {month_column}, in {total['rows']} rows; "
                            f"the error's months attribute holds all, the first are {listed}", months)


def validate_months(df: DataFrame, month_column: str, *extra_aggregates) -> dict:
    """Raise :class:`InvalidMonthError` if any month key is NULL or not a real month.

    One aggregate pass, which also computes ``extra_aggregates`` (named
    columns) for the caller and returns them. Only when a month is invalid
    do further queries count the offending keys for the error.
    """
    summary = df.agg(F.count_if(~is_valid_month(month_column)).alias("_invalid"), *extra_aggregates).first()
    if summary["_invalid"]:
        _raise_invalid_months(df, month_column)
    return {k: v for k, v in summary.asDict().items() if k != "_invalid"}


def with_month_partitions(df: DataFrame, month_column: str) -> DataFrame:
    """Add the ``year`` and zero-padded ``month`` partition labels of the month key."""
    clash = [c for c in PARTITION_COLUMNS if c in df.columns]
    if clash:
        raise ValueError(f"columns {clash} collide with the partition labels; rename them first")
    return df.withColumns({"year": month_year_label(month_column),
                           "month": month_number_label(month_column)})


def write_months(df: DataFrame, path: str, month_column: str, validate: bool = True) -> None:
    """Replace the months present in ``df`` at ``path``; other months stay.

    The month key is validated before anything is written, so a NULL or
    impossible month changes nothing. Rows are rebalanced by partition label
    before the write: adaptive execution packs small months into few tasks
    and splits a month holding a large share of the rows over several, so
    each month is written as a few well-sized files. The shuffle hashes the
    labels, so a task retry reproduces the same files. Spark's dynamic
    partition overwrite replaces exactly the partitions the batch contains at
    job commit; a failed write leaves every month as it was. An empty batch
    writes nothing.
    """
    if validate:
        validate_months(df, month_column)
    labelled = with_month_partitions(df, month_column)
    (labelled.hint("rebalance", *PARTITION_COLUMNS)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS)
     .parquet(path))


def monthly_schema(schema: T.StructType) -> T.StructType:
    """Schema of a monthly table on disk: the rows plus text partition labels."""
    return T.StructType([*schema.fields,
                         T.StructField("year", T.StringType()),
                         T.StructField("month", T.StringType())])


def read_months(spark: SparkSession, path: str, schema: T.StructType,
                keep_labels: bool = False) -> DataFrame:
    """Read a monthly table with an explicit schema; labels stay text (``'03'``, not 3)."""
    fs = HadoopFs(spark)
    if not fs.exists(path):
        df = spark.createDataFrame([], monthly_schema(schema))
    else:
        df = spark.read.schema(monthly_schema(schema)).parquet(path)
    return df if keep_labels else df.select(*schema.fieldNames())


def latest_batch_per_month(batches: DataFrame, month_column: str, batch_column: str) -> DataFrame:
    """The net effect of applying ordered batches one after another.

    Applying batch after batch, each replacing the months it contains, leaves
    for every month exactly the rows of the last batch that contains it. This
    computes that result in one pass: a small (month -> last batch) table from
    a partially aggregated group-by, joined back to the rows. The month table
    holds one row per calendar month, so it is broadcast; left to the planner, which takes it
    to be as large as the rows, all rows would be shuffled for it. Rows without a
    month stay, so that the check before a write still sees them.
    """
    last = batches.groupBy(F.col(month_column).alias("_month")).agg(F.max(batch_column).alias("_last_batch"))
    return (batches.join(F.broadcast(last), F.col(month_column).eqNullSafe(F.col("_month")) & (F.col(batch_column) == F.col("_last_batch")))
            .drop("_month", "_last_batch"))


def apply_batches_by_month(batches: DataFrame, path: str, month_column: str,
                           batch_column: str, ledger_path: str | None = None,
                           drop_batch_column: bool = True, reapply_from=None) -> list:
    """Apply ordered batches to a monthly table, each replacing the months it holds.

    ``batch_column`` orders the batches (for example the extraction day). The
    batches are applied as their net effect in one validated, dynamic
    partition overwrite, which yields the same table as applying them one by
    one. When ``ledger_path`` is given, batches before the last applied one
    are skipped and the last applied one is applied again with any newer
    ones: re-applying the latest batch is idempotent, and it picks up rows of
    that batch that arrived after it was first applied. The ledger is updated
    only after the write commits. ``drop_batch_column`` removes a column that
    only served to order the batches. ``reapply_from`` moves that point back
    when rows of earlier batches arrived late: every batch from it on is
    applied again from the rows given. Returns the applied batch range as
    ``[first, last]``, empty when there was nothing to apply.
    """
    spark = batches.sparkSession
    fs = HadoopFs(spark)
    pending = batches
    if ledger_path:
        done = fs.read_text(ledger_path)
        if done:
            batch_type = batches.schema[batch_column].dataType
            floor = F.lit(done).cast(batch_type)
            if reapply_from is not None:
                floor = F.least(floor, F.lit(reapply_from).cast(batch_type))
            pending = pending.where(F.col(batch_column) >= floor)
    bounds = validate_months(pending, month_column,
                             F.min(batch_column).alias("lo"), F.max(batch_column).alias("hi"))
    if bounds["hi"] is None:
        return []
    net = latest_batch_per_month(pending, month_column, batch_column)
    if drop_batch_column:
        net = net.drop(batch_column)
    write_months(net, path, month_column, validate=False)
    if ledger_path:
        fs.write_text(ledger_path, str(bounds["hi"]))
    return [bounds["lo"], bounds["hi"]]


# ---------------------------------------------------------------- catalog registration

def quote(name: str) -> str:
    """A column name or one part of a table name, quoted."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """A ``table`` or ``database.table`` name, quoted part by part."""
    return ".".join(map(quote, name.split(".")))


def release_moved_table(spark: SparkSession, name: str, path: str) -> bool:
    """Whether ``name`` stands for the dataset at ``path``; if for another one, the name is freed.

    Only the catalog entry goes. A table whose files the catalog owns is left alone, and
    an error says so.
    """
    if not spark.catalog.tableExists(name):
        return False
    details = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(name)}").collect()}
    fs = HadoopFs(spark)
    if "Location" not in details or fs.qualified(details["Location"]) == fs.qualified(path):
        return True
    if details.get("Type") != "EXTERNAL":
        raise ValueError(f"{name} is a managed table at {details['Location']}, not at {path}")
    spark.sql(f"DROP TABLE {quote_table(name)}")
    return False


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   partition_columns: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Make a written dataset queryable by ``name`` with every partition discovered.

    The table is declared with ``schema`` (partition labels included, so
    their types are never inferred) and its partitions are recovered from the
    folders, since a partitioned table registered over existing data would
    otherwise read as empty. A name that stood for another dataset follows to this one.
    """
    if not release_moved_table(spark, name, path):
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        parts = (f" PARTITIONED BY ({', '.join(quote(c) for c in partition_columns)})"
                 if partition_columns else "")
        spark.sql(f"CREATE TABLE {quote_table(name)} ({cols}) USING parquet{parts} LOCATION '{path}'")
    if partition_columns:
        spark.sql(f"ALTER TABLE {quote_table(name)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def reporting_view(spark: SparkSession, name: str, query: DataFrame) -> DataFrame:
    """Create or replace the named reporting view over ``query``.

    The view stores the query's plan, not its rows, so it shows the tables'
    current content each time it is read.
    """
    query.createOrReplaceTempView(name)
    return spark.table(name)
