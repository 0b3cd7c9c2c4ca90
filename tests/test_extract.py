"""Extract to the raw layer: snapshots, latest, restarts, empty results, old layouts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.schema import conform_schema, text_schema
from ledgerlake.plans.extract import (
    RawLayout, extract_to_raw, read_legacy_calendar, read_legacy_snapshots, read_result_as_text,
    read_snapshots, write_legacy_calendar,
)
from ledgerlake.sources.catalog import declared_columns
from ledgerlake.tables import RawTables, table_path
from tests.helpers import normalized, scale_dir

T1 = dt.datetime(2023, 1, 2, 6, 0, 0)
T2 = dt.datetime(2023, 1, 3, 7, 8, 9, tzinfo=dt.timezone(dt.timedelta(hours=-5)))


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def _claims(spark):
    source = scale_dir("sf0.001")
    result = read_result_as_text(spark, table_path(source, "proc_claim_payments"))
    declared = declared_columns(RawTables(spark, source).catalog, "raw", "latest_claim_payments")
    return result, declared


def test_two_runs_keep_history_and_latest(spark, tmp_path):
    result, declared = _claims(spark)
    root = str(tmp_path)
    first = extract_to_raw(result, root, "claim_payments", T1, declared)
    first_rows = _rows(first)
    latest = extract_to_raw(result, root, "claim_payments", T2, declared)
    history = read_snapshots(spark, RawLayout(root, "claim_payments"), latest.schema)
    ids = {r["snapshot_id"]: r["count"] for r in history.groupBy("snapshot_id").count().collect()}
    assert ids == {"20230102T060000Z": result.count(), "20230103T120809Z": result.count()}
    labels = history.where("snapshot_id = '20230103T120809Z'").select("year", "month", "day").distinct().collect()
    assert [tuple(r) for r in labels] == [("2023", "01", "03")]
    assert _rows(history.where("snapshot_id = '20230102T060000Z'").drop("year", "month", "day", "snapshot_id")) \
        == first_rows
    second = history.where("snapshot_id = '20230103T120809Z'").drop("year", "month", "day", "snapshot_id")
    assert _rows(spark.read.parquet(f"{root}/latest/claim_payments")) == _rows(second)
    assert dict(latest.dtypes)["Paid_Amount"] == "decimal(18,2)"
    assert latest.columns[:2] == ["Claim_Number", "Policy_Number"]


def test_restart_replaces_partial_snapshot(spark, tmp_path):
    result, declared = _claims(spark)
    root = str(tmp_path)
    layout = RawLayout(root, "claim_payments")
    typed = conform_schema(result, declared)
    # A stopped attempt left some rows in the run's partition and published nothing.
    (typed.where(F.col("Process_Month") < 202101)
     .withColumns({"year": F.lit("2023"), "month": F.lit("01"), "day": F.lit("02"),
                   "snapshot_id": F.lit("20230102T060000Z")})
     .write.partitionBy("year", "month", "day", "snapshot_id").parquet(layout.snapshots))
    extract_to_raw(result, root, "claim_payments", T1, declared)
    history = read_snapshots(spark, layout, typed.schema)
    assert history.count() == result.count()
    assert _rows(history.drop("year", "month", "day", "snapshot_id")) == _rows(typed)


def test_empty_result_publishes_empty_typed_latest(spark, tmp_path):
    result, declared = _claims(spark)
    root = str(tmp_path)
    extract_to_raw(result, root, "claim_payments", T1, declared)
    empty = spark.createDataFrame([], text_schema(result.columns))
    latest = extract_to_raw(empty, root, "claim_payments", T2, declared)
    assert latest.count() == 0
    assert latest.dtypes == conform_schema(result, declared).dtypes
    history = read_snapshots(spark, RawLayout(root, "claim_payments"), latest.schema)
    assert {r["snapshot_id"] for r in history.select("snapshot_id").distinct().collect()} == {"20230102T060000Z"}


def test_legacy_calendar_round_trip(spark, tmp_path):
    products = RawTables(spark, scale_dir("sf0.001")).products
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for i, zone in enumerate(("UTC", "America/Los_Angeles")):
            spark.conf.set("spark.sql.session.timeZone", zone)
            path = str(tmp_path / f"p{i}")
            write_legacy_calendar(products, path)
            back = read_legacy_calendar(spark, path, products.schema)
            assert _rows(back) == _rows(products)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    years = {r["y"] for r in products.select(F.year("launched_at").alias("y")).distinct().collect()}
    assert {1500, 1753} <= years


def test_legacy_layout_reads_labels_as_text(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    path = str(tmp_path / "old")
    for day, clock in (("14", "07:05:09"), ("15", "18:40:00")):
        (df.withColumns({"year": F.lit("2022"), "month": F.lit("03"), "day": F.lit(day), "time": F.lit(clock)})
         .write.mode("append").partitionBy("year", "month", "day", "time").parquet(path))
    rows = read_legacy_snapshots(spark, path, df.schema).collect()
    assert {(r["month"], r["time"], r["snapshot_id"]) for r in rows} == {
        ("03", "07:05:09", "20220314T070509"), ("03", "18:40:00", "20220315T184000")}
    assert len(rows) == 4


def test_legacy_layout_with_literal_colons(spark, tmp_path):
    import os
    import shutil

    df = spark.createDataFrame([(1, "a")], "id int, v string")
    df.write.parquet(str(tmp_path / "written"))
    target = tmp_path / "old" / "year=2022" / "month=03" / "day=14" / "time=07:05:09"
    os.makedirs(target.parent)
    shutil.move(str(tmp_path / "written"), str(target))
    rows = read_legacy_snapshots(spark, str(tmp_path / "old"), df.schema).collect()
    assert [(r["time"], r["snapshot_id"]) for r in rows] == [("07:05:09", "20220314T070509")]


def test_strict_extract_of_clean_rows(spark, tmp_path):
    # Made-up procedure rows for this test that all convert.
    rows = [("5000000000000001", "202201", "2022-01-03", "10.50", " 2 ", "true", "PAID")]
    result = spark.createDataFrame(rows, "Claim_Number string, Process_Month string, Payment_Date string, "
                                         "Paid_Amount string, Qty string, Is_Capital string, Payment_Status string")
    declared = [("claim_number", "bigint"), ("process_month", "int"), ("payment_date", "date"),
                ("paid_amount", "decimal(18,2)"), ("qty", "int"), ("is_capital", "boolean"),
                ("payment_status", "string")]
    latest = extract_to_raw(result, str(tmp_path), "claims", T1, declared, strict=True)
    assert [tuple(r) for r in latest.collect()] == [
        (5000000000000001, 202201, dt.date(2022, 1, 3), Decimal("10.50"), 2, True, "PAID")]
