"""Lake writes: safe refresh, month replacement and ordered batches."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.sinks import lake
from ledgerlake.tables import RawTables
from tests.helpers import normalized, scale_dir


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_refresh_replaces_only_the_exact_table(spark, tmp_path):
    rates = RawTables(spark, scale_dir("sf0.001")).rates
    root = str(tmp_path)
    lake.stage_copy(rates, root, "exchange_rates")
    lake.refresh_table(rates.limit(5), f"{root}/rates_history")
    history = _rows(spark.read.parquet(f"{root}/rates_history"))
    # The second refresh fails in the tasks holding currency 12.
    failing = rates.repartition(4, "currency_id").withColumn(
        "rate_month", F.when(F.col("currency_id") == 12, F.raise_error(F.lit("injected")))
        .otherwise(F.col("rate_month")))
    with pytest.raises(Exception):
        lake.stage_copy(failing, root, "exchange_rates")
    assert _rows(spark.read.parquet(f"{root}/rates")) == _rows(rates)
    assert _rows(spark.read.parquet(f"{root}/rates_history")) == history
    lake.stage_copy(rates.where("currency_id = 1"), root, "exchange_rates")
    assert _rows(spark.read.parquet(f"{root}/rates")) == _rows(rates.where("currency_id = 1"))
    assert sorted(n for n in os.listdir(root) if not n.startswith(".")) == ["rates", "rates_history"]


def test_stage_names():
    assert lake.stage_name("latest_sales_eu") == "sales_eu"
    assert lake.stage_name("sales") == "sales"
    assert lake.stage_name("exchange_rates") == "rates"


@pytest.fixture()
def months(spark):
    rows = [(1, 202201, "a"), (2, 202202, "b"), (3, 202202, "c")]
    return spark.createDataFrame(rows, "id int, m int, v string")


def test_write_months_replaces_only_present_months(spark, months, tmp_path):
    path = str(tmp_path / "t")
    lake.write_months(months, path, "m")
    batch = spark.createDataFrame([(4, 202202, "d"), (5, 202203, "e")], months.schema)
    lake.write_months(batch, path, "m")
    lake.write_months(batch, path, "m")
    stored = lake.read_months(spark, path, months.schema, keep_labels=True)
    assert _rows(stored.select("id", "m", "v")) == normalized([(1, 202201, "a"), (4, 202202, "d"), (5, 202203, "e")])
    assert {(r["year"], r["month"]) for r in stored.collect()} == {("2022", "01"), ("2022", "02"), ("2022", "03")}
    lake.write_months(spark.createDataFrame([], months.schema), path, "m")
    assert lake.read_months(spark, path, months.schema).count() == 3


@pytest.mark.parametrize("bad", [None, 202213, 202200])
def test_invalid_month_stops_before_writing(spark, months, tmp_path, bad):
    path = str(tmp_path / "t")
    lake.write_months(months, path, "m")
    batch = spark.createDataFrame([(9, 202201, "z"), (10, bad, "y")], months.schema)
    with pytest.raises(lake.InvalidMonthError):
        lake.write_months(batch, path, "m")
    assert _rows(lake.read_months(spark, path, months.schema)) == _rows(months)


def test_net_batches_equal_one_by_one(spark, tmp_path):
    """Applying all extraction days at once equals applying them one at a time."""
    tx = RawTables(spark, scale_dir("odd")).transactions
    tagged = tx.withColumn("_day", F.to_date(F.from_utc_timestamp("extracted_at", "UTC")))
    one_by_one = str(tmp_path / "one")
    days = [r["_day"] for r in tagged.select("_day").distinct().orderBy("_day").collect()]
    for day in days:
        lake.write_months(tagged.where(F.col("_day") == day).drop("_day"), one_by_one, "process_month")
    at_once = str(tmp_path / "net")
    lake.apply_batches_by_month(tagged, at_once, "process_month", "_day", ledger_path=str(tmp_path / "applied"))
    expected = _rows(lake.read_months(spark, one_by_one, tx.schema))
    assert _rows(lake.read_months(spark, at_once, tx.schema)) == expected
    # A rerun only re-applies the last batch, which changes nothing.
    assert lake.apply_batches_by_month(tagged, at_once, "process_month", "_day",
                                       ledger_path=str(tmp_path / "applied")) == [days[-1], days[-1]]
    assert _rows(lake.read_months(spark, at_once, tx.schema)) == expected


def test_register_table_discovers_partitions(spark, months, tmp_path):
    path = str(tmp_path / "t")
    lake.write_months(months, path, "m")
    table = lake.register_table(spark, "registered_months", path, lake.monthly_schema(months.schema),
                                lake.PARTITION_COLUMNS)
    counts = {(r["year"], r["month"]): r["count"] for r in table.groupBy("year", "month").count().collect()}
    assert counts == {("2022", "01"): 1, ("2022", "02"): 2}


def test_catalog_scan_prefers_the_catalog(spark, months, tmp_path):
    from ledgerlake.sources.catalog import catalog_scan

    path = str(tmp_path / "plain")
    months.write.parquet(path)
    assert catalog_scan(spark, "not_registered_anywhere", path).count() == 3
    months.createOrReplaceTempView("registered_view")
    assert catalog_scan(spark, "registered_view").count() == 3
    with pytest.raises(ValueError):
        catalog_scan(spark, "not_registered_anywhere")


def test_months_in_batch(spark, months):
    from ledgerlake.operators.reports import months_in_batch

    assert sorted(r["m"] for r in months_in_batch(months, "m").collect()) == [202201, 202202]
