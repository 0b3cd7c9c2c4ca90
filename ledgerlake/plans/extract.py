"""Extract jobs: a source result set into the raw layer as snapshot history and latest copy.

Layout under a raw-layer root::

    snapshots/<table>/year=YYYY/month=MM/day=DD/snapshot_id=YYYYMMDDTHHMMSSZ/
    latest/<table>/

A run first writes its snapshot partition (a dynamic partition overwrite of
exactly that run's partition, so a restarted run replaces its own partial
output and never touches other runs), then publishes ``latest`` by reading
that partition back, so the source is read once and ``latest`` always equals
the run's snapshot. ``latest`` is replaced by a write-aside-then-swap, so
readers see the previous complete copy until the new one is in place. An
empty result publishes an empty, typed ``latest`` and adds no snapshot rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.fs import HadoopFs
from ledgerlake.functions.periods import snapshot_labels
from ledgerlake.functions.schema import conform_schema, text_schema
from ledgerlake.session import run_folder, shared_root
from ledgerlake.sinks.lake import refresh_table
from ledgerlake.sources.catalog import declared_columns
from ledgerlake.sources.files import read_checked_lines, read_files
from ledgerlake.tables import CATALOG, CLAIM_PAYMENTS_RESULT, PRODUCTS, read_table, table_path

SNAPSHOT_LABELS = ("year", "month", "day", "snapshot_id")


@dataclass(frozen=True)
class RawLayout:
    """Paths of one table in the raw layer."""

    root: str
    table: str

    @property
    def snapshots(self) -> str:
        return f"{self.root.rstrip('/')}/snapshots/{self.table}"

    @property
    def latest(self) -> str:
        return f"{self.root.rstrip('/')}/latest/{self.table}"

    @property
    def latest_name(self) -> str:
        return f"latest_{self.table}"

    def snapshot_partition(self, labels: dict[str, str]) -> str:
        return self.snapshots + "".join(f"/{k}={labels[k]}" for k in SNAPSHOT_LABELS)


def snapshot_schema(schema: T.StructType) -> T.StructType:
    """Schema of the snapshot history: the rows plus text partition labels."""
    return T.StructType([*schema.fields, *[T.StructField(k, T.StringType()) for k in SNAPSHOT_LABELS]])


def write_snapshot(rows: DataFrame, layout: RawLayout, run_time: datetime) -> dict[str, str]:
    """Write ``rows`` as the snapshot partition of ``run_time`` (replacing only that partition)."""
    clash = [c for c in SNAPSHOT_LABELS if c in rows.columns]
    if clash:
        raise ValueError(f"source columns {clash} collide with snapshot labels; rename them first")
    labels = snapshot_labels(run_time)
    observation = Observation("snapshot")
    (rows.observe(observation, F.count(F.lit(1)).alias("rows")).withColumns({k: F.lit(v) for k, v in labels.items()})
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*SNAPSHOT_LABELS)
     .parquet(layout.snapshots))
    # A dynamic overwrite leaves a partition alone that gets no rows. If an earlier attempt
    # of this run wrote some, the partition is overwritten as an empty one.
    partition = layout.snapshot_partition(labels)
    if not observation.get.get("rows") and HadoopFs(rows.sparkSession).exists(partition):
        rows.limit(0).write.mode("overwrite").parquet(partition)
    return labels


def read_snapshots(spark: SparkSession, layout: RawLayout, schema: T.StructType) -> DataFrame:
    """The whole snapshot history with text labels (no label is reinterpreted)."""
    if not HadoopFs(spark).exists(layout.snapshots):
        return spark.createDataFrame([], snapshot_schema(schema))
    return spark.read.schema(snapshot_schema(schema)).parquet(layout.snapshots)


def extract_to_raw(result: DataFrame, raw_root: str, table: str, run_time: datetime,
                   declared: list[tuple[str, str]] | None = None, strict: bool = False) -> DataFrame:
    """Type a result set by the declared columns, archive it and publish it as latest.

    ``declared`` is the catalog's ``(name, type)`` list (names match without
    regard to case); without it the columns keep their types. ``strict``
    raises before anything is written when a value does not convert; the
    result is then checkpointed first, so the source is read only once.
    Returns the published latest table, read back.
    """
    spark = result.sparkSession
    layout = RawLayout(raw_root, table)
    if strict and declared:
        # Strict typing reads the result twice (check, then write); a reliable
        # checkpoint in the shared folder keeps the source from being called twice.
        shared_root(spark)
        result = result.checkpoint(eager=True)
    typed = conform_schema(result, declared, strict=strict) if declared else result
    labels = write_snapshot(typed, layout, run_time)
    partition = layout.snapshot_partition(labels)
    if HadoopFs(spark).exists(partition):
        snapshot = spark.read.schema(typed.schema).parquet(partition)
    else:
        snapshot = spark.createDataFrame([], typed.schema)
    refresh_table(snapshot, layout.latest)
    latest = spark.read.schema(typed.schema).parquet(layout.latest)
    latest.createOrReplaceTempView(layout.latest_name)
    return latest


def read_legacy_snapshots(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read snapshot history written as ``year=/month=/day=/time=HH:MM:SS`` folders.

    Every label is read as text through an explicit schema, so a clock-time
    folder is never inferred as a time or number. ``snapshot_id`` is rebuilt
    as ``yyyyMMddTHHmmss`` without a zone suffix, since the old times carry none.
    """
    labels = ("year", "month", "day", "time")
    full = T.StructType([*schema.fields, *[T.StructField(k, T.StringType()) for k in labels]])
    df = spark.read.schema(full).parquet(path)
    return df.withColumn("snapshot_id", F.concat(
        "year", "month", "day", F.lit("T"), F.regexp_replace("time", ":", "")))


def ingest_files(spark: SparkSession, path: str, file_format: str, schema: T.StructType,
                 raw_root: str, table: str, run_time: datetime,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Land raw files (CSV, JSON lines, Parquet) as the run's snapshot and the latest copy."""
    return extract_to_raw(read_files(spark, path, file_format, schema, options), raw_root, table, run_time)


class LostLinesError(RuntimeError):
    """Sound and broken lines together are not the lines that were read."""


def land_checked_lines(spark: SparkSession, path: str, schema: T.StructType, raw_root: str, table: str, run_time: datetime,
                       separator: str = ",") -> DataFrame:
    """Land delimited text files: sound lines as the run's snapshot and latest copy, broken ones in quarantine.

    Every line is parsed once, into the run's landing table, which is returned: the declared
    columns, ``source_file`` and, for broken lines, ``broken_line`` (see
    :func:`ledgerlake.sources.files.read_checked_lines`). The quarantine keeps each run's broken
    lines with their files. Raises :class:`LostLinesError` unless both sides add up.
    """
    run = snapshot_labels(run_time)["snapshot_id"]
    landing, quarantine = (f"{raw_root.rstrip('/')}/{layer}/{table}/{run}" for layer in ("landing", "quarantine"))
    refresh_table(read_checked_lines(spark, path, schema, separator), landing)
    landed = spark.read.parquet(landing)
    latest = extract_to_raw(landed.where("broken_line IS NULL").drop("broken_line"), raw_root, table, run_time)
    refresh_table(landed.where("broken_line IS NOT NULL").select("source_file", "broken_line"), quarantine)
    header = separator.join(schema.fieldNames()).lower()
    read = spark.read.text(path).where(F.lower("value") != header).count()
    kept = latest.count(), spark.read.parquet(quarantine).count()
    if sum(kept) != read:
        raise LostLinesError(f"{read} lines read from {path}, but {kept[0]} sound and {kept[1]} broken ones kept")
    return landed


# ---------------------------------------------------------------- result sets stored as files

def read_result_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored result set with an explicit all-text, nullable schema.

    Only the column names come from the file footer; every value is read as
    text, so an all-NULL column or a mistyped file never changes the types.
    """
    columns = spark.read.parquet(path).columns
    return spark.read.schema(text_schema(columns)).parquet(path)


DEFAULT_RUN_TIMES = (datetime(2023, 1, 2, 6, 0, 0), datetime(2023, 1, 3, 6, 30, 15))


def _claims_inputs(spark: SparkSession, source_dir: str):
    result = read_result_as_text(spark, table_path(source_dir, CLAIM_PAYMENTS_RESULT))
    declared = declared_columns(read_table(spark, source_dir, CATALOG), "raw", "latest_claim_payments")
    return result, declared


def extract_claim_payments(spark: SparkSession, source_dir: str,
                           run_time: datetime = DEFAULT_RUN_TIMES[0]) -> DataFrame:
    """Extract job for the claim-payments result: type, archive, publish latest."""
    result, declared = _claims_inputs(spark, source_dir)
    return extract_to_raw(result, f"{run_folder(spark, 'raw')}", "claim_payments", run_time, declared)


def extract_claim_payment_runs(spark: SparkSession, source_dir: str,
                               run_times: tuple[datetime, ...] = DEFAULT_RUN_TIMES) -> DataFrame:
    """Run the claim-payments extract once per run time; return the snapshot history."""
    result, declared = _claims_inputs(spark, source_dir)
    root = run_folder(spark, "raw")
    latest = None
    for run_time in sorted(run_times):
        latest = extract_to_raw(result, root, "claim_payments", run_time, declared)
    return read_snapshots(spark, RawLayout(root, "claim_payments"), latest.schema)


# ---------------------------------------------------------------- legacy calendar

_LEGACY_WRITE = {
    "spark.sql.parquet.outputTimestampType": "INT96",
    "spark.sql.parquet.int96RebaseModeInWrite": "LEGACY",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "LEGACY",
}


def write_legacy_calendar(df: DataFrame, path: str) -> None:
    """Write Parquet with dates and timestamps rebased to the hybrid Julian calendar.

    For readers that expect the legacy calendar. The rebase is a session
    setting in Spark, so it is set for this write only and restored after.
    """
    spark = df.sparkSession
    previous = {k: spark.conf.get(k, None) for k in _LEGACY_WRITE}
    try:
        for k, v in _LEGACY_WRITE.items():
            spark.conf.set(k, v)
        df.write.mode("errorifexists").parquet(path)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def read_legacy_calendar(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet written with legacy calendar rebasing, rebasing values back."""
    reader = spark.read.option("int96RebaseMode", "LEGACY").option("datetimeRebaseMode", "LEGACY")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def legacy_calendar_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product table with legacy calendar rebasing and read it back."""
    products = read_table(spark, source_dir, PRODUCTS)
    path = f"{run_folder(spark, 'raw')}/product_info"
    write_legacy_calendar(products, path)
    return read_legacy_calendar(spark, path, products.schema)
