"""Streaming jobs over the ledger folder of a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import run_folder
from ledgerlake.streaming.ledger_stream import land_stream_snapshots, stage_stream_by_month
from ledgerlake.tables import TRANSACTIONS, RawTables, table_path


def stream_stage_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the ledger into the monthly stage, one extraction day at a time."""
    schema = RawTables(spark, source_dir).transactions.schema
    root = run_folder(spark, "stream-stage")
    return stage_stream_by_month(spark, table_path(source_dir, TRANSACTIONS), schema,
                                 f"{root}/stage/transaction_data", root)


def stream_land_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ledger deliveries into the raw layer, one snapshot per extraction day."""
    schema = RawTables(spark, source_dir).transactions.schema
    root = run_folder(spark, "stream-land")
    return land_stream_snapshots(spark, table_path(source_dir, TRANSACTIONS), schema,
                                 f"{root}/raw", TRANSACTIONS, root)
