"""Structured Streaming forms of ledger landing and monthly staging.

Ledger deliveries are read as a file stream with a declared schema. Each
micro-batch is handled in ``foreachBatch``:

* rows are first written to a landing buffer partitioned by delivery day (the
  UTC date of ``extracted_at``) and micro-batch id, with a dynamic partition
  overwrite, so a micro-batch replayed after a failure replaces its own rows
  and is never counted twice;
* a delivery day is complete once a later day has arrived (deliveries stream
  in extraction order) or the input has ended; complete days are applied in
  order, and a marker of the last applied day makes a restart skip them. If
  rows of an already applied day arrive later (a day split across runs, or
  files read out of order), every day from that one on is applied again from
  the landing buffer, so no row is lost and none is applied twice.

The stream's checkpoint records which files were consumed, so after a stop
the query resumes without losing or re-reading input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.fs import HadoopFs
from ledgerlake.functions.periods import utc_day
from ledgerlake.sinks import lake

DAY = "delivery_day"
MICRO_BATCH = "micro_batch"


def stream_source_path(path: str) -> str:
    """Path to hand to a file stream: a folder as is, a single file as a one-file glob.

    File streams watch folders; a single file is matched by a glob that can
    only match itself.
    """
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_ledger_stream(spark: SparkSession, path: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger deliveries under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


@dataclass
class StreamFolders:
    """Folders one streaming job owns under its root."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def applied_marker(self) -> str:
        return f"{self.root}/_applied_through"


def _landing_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(DAY, T.DateType()),
                         T.StructField(MICRO_BATCH, T.LongType())])


def land_micro_batch(batch: DataFrame, batch_id: int, landing: str) -> None:
    """Buffer one micro-batch by delivery day; a replay replaces its own partition."""
    (batch.withColumn(DAY, utc_day("extracted_at")).withColumn(MICRO_BATCH, F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY, MICRO_BATCH).parquet(landing))


def _newest_day(spark: SparkSession, folder: str, day_column: str) -> str | None:
    """The newest day partition of a folder, from the partitions' names; no data is read."""
    prefix = f"{day_column}="
    days = [name.removeprefix(prefix) for name in HadoopFs(spark).list_names(folder) if name.startswith(prefix)]
    return max((day for day in days if day[0].isdigit()), default=None)


def _landed(spark: SparkSession, landing: str, schema: T.StructType) -> DataFrame | None:
    if not HadoopFs(spark).exists(landing):
        return None
    return spark.read.schema(_landing_schema(schema)).parquet(landing)


def _apply_complete_days(spark: SparkSession, folders: StreamFolders, schema: T.StructType,
                         stage_path: str, through_end: bool, since=None) -> None:
    landed = _landed(spark, folders.landing, schema)
    if landed is None:
        return
    newest = _newest_day(spark, folders.landing, DAY)
    if newest is None:
        return
    complete = landed if through_end else landed.where(F.col(DAY) < F.lit(newest).cast("date"))
    lake.apply_batches_by_month(complete.drop(MICRO_BATCH), stage_path, "process_month", DAY,
                                ledger_path=folders.applied_marker, reapply_from=since)


def stage_stream_by_month(spark: SparkSession, source_path: str, schema: T.StructType,
                          stage_path: str, work_root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ledger deliveries into the monthly stage, each day replacing its months.

    Runs until the available input is consumed (``availableNow``), applies
    the last, now complete day, and returns the stage. Calling it again with
    the same ``work_root`` resumes from the checkpoint.
    """
    folders = StreamFolders(work_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_micro_batch(batch, batch_id, folders.landing)
        landed = _landed(spark, folders.landing, schema)
        # Only partition values of this micro-batch are read.
        earliest = None if landed is None else landed.where(F.col(MICRO_BATCH) == batch_id).agg(F.min(DAY)).first()[0]
        _apply_complete_days(spark, folders, schema, stage_path, through_end=False, since=earliest)

    query = (read_ledger_stream(spark, source_path, schema, max_files_per_trigger)
             .writeStream.foreachBatch(handle)
             .option("checkpointLocation", folders.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    _apply_complete_days(spark, folders, schema, stage_path, through_end=True)
    return lake.read_months(spark, stage_path, schema)


def history_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("snapshot_date", T.DateType()),
                         T.StructField(MICRO_BATCH, T.LongType())])


def land_stream_snapshots(spark: SparkSession, source_path: str, schema: T.StructType,
                          raw_root: str, table: str, work_root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive every delivery day as a snapshot and keep the latest day as the current copy.

    History partitions are ``snapshot_date=/micro_batch=``, so a day that
    spans several micro-batches accumulates and a replayed micro-batch
    replaces only itself. Once the available input is archived, the current copy is
    refreshed from the newest day's partitions. Returns the history with the
    delivery columns plus ``snapshot_date``.
    """
    history = f"{raw_root.rstrip('/')}/snapshots/{table}"
    current = f"{raw_root.rstrip('/')}/latest/{table}"
    checkpoint = f"{work_root}/_checkpoint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("snapshot_date", utc_day("extracted_at"))
         .withColumn(MICRO_BATCH, F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date", MICRO_BATCH).parquet(history))

    query = (read_ledger_stream(spark, source_path, schema, max_files_per_trigger)
             .writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not HadoopFs(spark).exists(history):
        return spark.createDataFrame([], history_schema(schema)).drop(MICRO_BATCH)
    stored = spark.read.schema(history_schema(schema)).parquet(history)
    newest = _newest_day(spark, history, "snapshot_date")
    if newest is not None:
        lake.refresh_table(stored.where(F.col("snapshot_date") == F.lit(newest).cast("date"))
                           .select(*schema.fieldNames()), current)
    return stored.drop(MICRO_BATCH)
