"""Jobs run again, over other folders or with rejected input: old rows never show through."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import quality
from ledgerlake.plans import load, quality_jobs, stage
from ledgerlake.plans.extract import extract_to_raw
from ledgerlake.sinks import lake
from tests.helpers import scale_dir

SMALL = scale_dir("sf0.001")


@pytest.fixture()
def broken_ledger(spark, tmp_path):
    """The small tables, with fifty ledger rows moved to no month or to a thirteenth one."""
    folder = tmp_path / "source"
    folder.mkdir()
    for name in os.listdir(SMALL):
        if name != "transaction_data.parquet":
            (folder / name).symlink_to(os.path.join(SMALL, name))
    ledger = spark.read.parquet(f"{SMALL}/transaction_data.parquet")
    first = F.col("entry_id").isin([row[0] for row in ledger.select("entry_id").distinct().orderBy("entry_id").limit(50).collect()])
    month = F.when(first & (F.col("entry_id") % 2 == 0), F.lit(None)).when(first, 202213).otherwise(F.col("process_month"))
    ledger.withColumn("process_month", month.cast("int")).write.parquet(f"{folder}/transaction_data.parquet")
    return str(folder)


def test_fact_load_rejects_bad_months_before_any_change(spark, broken_ledger):
    before = {table.name for table in spark.catalog.listTables()}
    with pytest.raises(lake.InvalidMonthError):
        load.load_fact_incrementally(spark, broken_ledger)
    assert {table.name for table in spark.catalog.listTables()} == before


def test_every_bad_month_is_reported(spark):
    rows = spark.createDataFrame([(month,) for month in [None, *range(202013, 202037)]], "month int")
    with pytest.raises(lake.InvalidMonthError) as caught:
        lake.validate_months(rows, "month")
    assert caught.value.months.count() == 25


def test_registered_name_follows_to_another_folder(spark):
    for scale in ("sf0.001", "sf0.01"):
        folder = scale_dir(scale)
        rows = stage.register_ledger_stage(spark, folder).agg(F.sum("rows")).first()[0]
        assert rows == spark.read.parquet(f"{folder}/transaction_data.parquet").count()


def test_gate_runs_on_one_folder_return_their_own_rows(spark, tmp_path):
    for good, bad in ((3, 1), (2, 2), (5, 1), (4, 0)):
        flagged = spark.range(good + bad).withColumn("in_range", F.col("id") < good)
        result = quality.quality_gate(flagged, f"{tmp_path}/gate", rules=("in_range",))
        assert [spark.read.parquet(result[side]).count() for side in ("validated", "rejected")] == [good, bad]


def test_repeated_extract_that_finds_nothing_publishes_nothing(spark, tmp_path):
    rows, at = spark.range(3), datetime(2023, 1, 2, 6)
    assert extract_to_raw(rows, f"{tmp_path}/raw", "claims", at).count() == 3
    assert extract_to_raw(rows.limit(0), f"{tmp_path}/raw", "claims", at).count() == 0


def test_stage_count_check_sees_a_lost_row(spark):
    ledger = spark.read.parquet(f"{SMALL}/transaction_data.parquet")
    report = quality_jobs.row_count_report(spark, SMALL, ledger, ledger.limit(ledger.count() - 1), staged_rows=ledger.count())
    assert not report.where("table_name = 'stage.transaction_data'").first()["passed"]
