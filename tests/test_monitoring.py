"""Stored monthly summaries, totals by level and validated claims. Small rows are made up for the tests."""

import itertools
import uuid
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import expected_sql, load, quality_jobs, stage
from ledgerlake.sinks import lake
from ledgerlake.tables import CONTRACT_KEY, RawTables
from tests.helpers import assert_same_rows, duckdb_rows, scale_dir


def check_period(row, amounts, contracts, entries):
    assert row.entries == entries and abs(row.contracts - len(contracts)) <= 0.05 * len(contracts)
    amounts = sorted(amounts)
    for q, value in ((0.5, row.p50_balance), (0.99, row.p99_balance)):
        if not amounts:
            assert value is None
            continue
        ranks = [i for i, amount in enumerate(amounts, 1) if amount == value]
        assert any(abs(rank - q * len(amounts)) <= max(1, 0.01 * len(amounts)) for rank in ranks)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_trailing_year_matches_the_ledger(spark, folder):
    _, rows = duckdb_rows(f"SELECT s.process_month, s.amount_balance, r.key FROM ({expected_sql('stage_by_month_replace')}) s JOIN (SELECT entry_id, extracted_at, "
                          f"({', '.join(CONTRACT_KEY)}) AS key FROM ({expected_sql('resolve_contract_key')}) k GROUP BY ALL) r USING (entry_id, extracted_at)", scale_dir(folder))
    months = defaultdict(list)
    for month, amount, key in rows:
        months[month // 100 * 12 + month % 100].append((amount, str(key)))
    found = stage.trailing_activity(spark, scale_dir(folder)).collect()
    assert len(found) == max(months) - min(months) + 1
    for row in found:
        number = row.process_month // 100 * 12 + row.process_month % 100
        period = [entry for month in range(number - 11, number + 1) for entry in months[month]]
        check_period(row, [amount for amount, _ in period if amount is not None], {key for _, key in period}, len(period))


def test_replaced_month_leaves_no_trace(spark, tmp_path):
    ledger = RawTables(spark, scale_dir("sf0.001")).transactions
    path = f"{tmp_path}/summaries"
    stage.store_month_summaries(ledger.where("process_month IN (202101, 202102, 202106)"), path)
    again = ledger.where("process_month = 202102").limit(1).withColumn("amount_balance", F.lit(Decimal("-0.07")).cast("decimal(18,2)"))
    summaries = stage.store_month_summaries(again, path)
    found = {row.process_month: row for row in stage.activity.trailing_activity(summaries, months=1).collect()}
    assert tuple(found[202102]) == (202102, 1, 1, Decimal("-0.07"), Decimal("-0.07"))
    assert tuple(found[202104]) == (202104, 0, 0, None, None)
    assert found[202101].entries == ledger.where("process_month = 202101").count()


def test_validated_claims(spark):
    for folder in ("odd", "sf0.001"):
        assert_same_rows(quality_jobs.validated_claims(spark, scale_dir(folder)), expected_sql("claims_validated_publish"), scale_dir(folder))


def test_month_that_fails_keeps_what_was_published(spark, tmp_path):
    payment = lambda month, amount: (month, amount, "note")
    delivery = lambda *rows: spark.createDataFrame(rows, "Process_Month string, Paid_Amount string, Handler_Note string")
    run = lambda rows: sorted((row.Process_Month, str(row.Paid_Amount)) for row in quality_jobs.publish_validated_claims(
        spark, rows, f"{tmp_path}/claims", "validated_claims_test", max_quarantined_share=0.5).collect())
    assert run(delivery(payment("202101", "1"), payment("202102", "2"), payment("202102", "x"), payment(None, "3"), payment("202103", "?"))) == [(202101, "1.00"), (202102, "2.00")]
    second = delivery(payment("202101", "n/a"), payment("202102", "5"), payment("202102", "6"))
    assert run(second) == run(second) == [(202101, "1.00"), (202102, "5.00"), (202102, "6.00")]
    quarantined = spark.read.parquet(f"{tmp_path}/claims/quarantined").collect()
    assert [(row.Paid_Amount, row.unreadable) for row in quarantined] == [("n/a", ["Paid_Amount"])]
    runs = spark.read.json(f"{tmp_path}/claims/runs")
    assert runs.groupBy("job").count().where("count = 3").count() == 5
    assert lake.read_months(spark, f"{tmp_path}/claims/published", second.schema).count() == 3


def test_totals_by_level_count_contracts_without_copying_rows(spark):
    """Made-up facts: contracts repeat over months and accounts, and some match no contract type."""
    facts = [(202101 + i % 3, 1602 + i % 2, None if i % 5 == 0 else 1, i % 4, i) for i in range(60)]
    key = [F.lit(1).alias(c) for c in CONTRACT_KEY[1:]]
    fact = spark.createDataFrame(facts, "process_month int, account_code int, contract_type int, k int, amount_tech int")
    spark.sql("CREATE DATABASE IF NOT EXISTS level_tests")
    table = "level_tests.fact_" + uuid.uuid4().hex[:8]
    (fact.select("process_month", "account_code", "contract_type", F.col("k").alias(CONTRACT_KEY[0]), *key, F.col("amount_tech").cast("decimal(28,2)"),
                 F.lit(None).cast("decimal(38,8)").alias("amount_national")).write.saveAsTable(table))
    load.publish_totals_view(spark, table, "level_tests.totals")
    totals, names = spark.table("level_tests.totals"), ("process_month", "account_code", "contract_type")
    expected = {}
    for chosen in itertools.product((False, True), repeat=3):
        level = ",".join(name for name, taken in zip(names, chosen) if taken) or "all"
        for row in facts:
            at = expected.setdefault((level, *(value if taken else None for value, taken in zip(row, chosen))), [0, set(), 0])
            at[0], at[2] = at[0] + 1, at[2] + row[4]
            at[1].add(row[3])
    found = {(r.level, r.process_month, r.account_code, r.contract_type): (r.fact_rows, r.contracts, int(r.amount_tech)) for r in totals.collect()}
    assert found == {place: (rows, len(contracts), amount) for place, (rows, contracts, amount) in expected.items()}
    assert "Expand" not in totals._jdf.queryExecution().executedPlan().toString()


def test_last_batches_are_found_without_shuffling_the_rows(spark):
    rows = spark.createDataFrame([(202101, 1, "old"), (202101, 2, "new"), (202102, 1, "kept")], "month int, batch int, s string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # all tables count as large
    try:
        last = lake.latest_batch_per_month(rows, "month", "batch")
        assert sorted(row.s for row in last.collect()) == ["kept", "new"]
        assert "BroadcastHashJoin" in last._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
