"""Streaming landing and staging equal their batch forms, also across a restart."""

import shutil

from pyspark.sql import functions as F

from ledgerlake.plans import expected_sql
from ledgerlake.streaming.ledger_stream import land_stream_snapshots, stage_stream_by_month
from ledgerlake.tables import RawTables, table_path
from tests.helpers import assert_same_rows, normalized, scale_dir


def test_stream_stage_matches_batch_stage_and_restarts(spark, tmp_path):
    source = scale_dir("sf0.001")
    schema = RawTables(spark, source).transactions.schema
    work = str(tmp_path / "work")
    stage = str(tmp_path / "stage")
    staged = stage_stream_by_month(spark, table_path(source, "transaction_data"), schema, stage, work)
    assert_same_rows(staged, expected_sql("stage_by_month_replace"), source)
    again = stage_stream_by_month(spark, table_path(source, "transaction_data"), schema, stage, work)
    assert_same_rows(again, expected_sql("stage_by_month_replace"), source)


def test_stream_stage_from_delivery_files(spark, tmp_path):
    """Deliveries arriving as one file per day, two files per micro-batch."""
    source = scale_dir("sf0.001")
    tx = RawTables(spark, source).transactions
    incoming = tmp_path / "incoming"
    days = [r[0] for r in tx.select(F.to_date("extracted_at").alias("d")).distinct().orderBy("d").collect()]
    for i, day in enumerate(days):
        (tx.where(F.to_date("extracted_at") == day).coalesce(1)
         .write.parquet(str(tmp_path / "parts" / f"{i:03d}")))
        part = next((tmp_path / "parts" / f"{i:03d}").glob("*.parquet"))
        incoming.mkdir(exist_ok=True)
        shutil.copy(part, incoming / f"delivery-{i:03d}.parquet")
    staged = stage_stream_by_month(spark, str(incoming), tx.schema, str(tmp_path / "stage"),
                                   str(tmp_path / "work"), max_files_per_trigger=2)
    assert_same_rows(staged, expected_sql("stage_by_month_replace"), source)


def test_stream_restart_with_a_day_split_across_runs(spark, tmp_path):
    """The stream stops after part of a day's files; the restart brings the rest."""
    source = scale_dir("sf0.001")
    tx = RawTables(spark, source).transactions
    days = [r[0] for r in tx.select(F.to_date("extracted_at").alias("d")).distinct().orderBy("d").collect()]
    files = []
    for i, day in enumerate(days):
        for half, cond in enumerate((F.col("entry_id") % 2 == 0, F.col("entry_id") % 2 == 1)):
            out = tmp_path / "parts" / f"{i:03d}-{half}"
            tx.where((F.to_date("extracted_at") == day) & cond).coalesce(1).write.parquet(str(out))
            files.append(next(out.glob("*.parquet")))
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    cut = len(files) // 2 + 1          # the first run ends inside a day
    for j, part in enumerate(files[:cut]):
        shutil.copy(part, incoming / f"delivery-{j:03d}.parquet")
    work, stage = str(tmp_path / "work"), str(tmp_path / "stage")
    stage_stream_by_month(spark, str(incoming), tx.schema, stage, work, max_files_per_trigger=3)
    for j, part in enumerate(files[cut:], start=cut):
        shutil.copy(part, incoming / f"delivery-{j:03d}.parquet")
    staged = stage_stream_by_month(spark, str(incoming), tx.schema, stage, work, max_files_per_trigger=3)
    assert_same_rows(staged, expected_sql("stage_by_month_replace"), source)


def test_stream_landing_keeps_every_row_once(spark, tmp_path):
    source = scale_dir("sf0.001")
    tx = RawTables(spark, source).transactions
    work = str(tmp_path / "work")
    history = land_stream_snapshots(spark, table_path(source, "transaction_data"), tx.schema,
                                    str(tmp_path / "raw"), "transaction_data", work)
    again = land_stream_snapshots(spark, table_path(source, "transaction_data"), tx.schema,
                                  str(tmp_path / "raw"), "transaction_data", work)
    expected = normalized(tuple(r) for r in tx.withColumn("snapshot_date", F.to_date("extracted_at")).collect())
    assert normalized(tuple(r) for r in history.collect()) == expected
    assert normalized(tuple(r) for r in again.collect()) == expected
    last_day = tx.agg(F.max(F.to_date("extracted_at"))).first()[0]
    current = spark.read.parquet(str(tmp_path / "raw" / "latest" / "transaction_data"))
    assert normalized(tuple(r) for r in current.collect()) == \
        normalized(tuple(r) for r in tx.where(F.to_date("extracted_at") == last_day).collect())
