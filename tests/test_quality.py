"""Quality checks and the validation gate."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import quality
from ledgerlake.plans import quality_jobs
from ledgerlake.tables import RawTables
from tests.helpers import scale_dir


def test_schema_report_finds_declared_differences(spark):
    report = {(r["table_name"], r["column_name"], r["issue"]) for r in
              quality_jobs.schema_report(spark, scale_dir("sf0.001")).collect()}
    assert ("transaction_data", "claim_number", "type") in report
    assert ("transaction_data", "channel_code", "missing") in report
    assert ("latest_claim_payments", "settled_at", "missing") in report
    assert ("latest_claim_payments", "legacy_ref", "extra") in report
    assert ("latest_claim_payments", "audit_flag", "extra") in report
    with pytest.raises(quality.SchemaError):
        quality_jobs.schema_report(spark, scale_dir("sf0.001"), block=True)


def test_row_counts_and_nulls(spark):
    source = scale_dir("odd")
    counts = {r["table_name"]: r for r in quality_jobs.row_count_report(spark, source).collect()}
    tx_rows = RawTables(spark, source).transactions.count()
    assert counts["stage.transaction_data"]["rows"] == tx_rows and counts["stage.transaction_data"]["passed"]
    assert all(r["passed"] for r in counts.values())
    nulls = {r["column_name"]: r for r in quality_jobs.null_report(spark, source).collect()}
    assert len(nulls) == 38
    assert nulls["amount_balance"]["nulls"] > 0 and not nulls["amount_balance"]["passed"]
    assert nulls["claim_number"]["passed"] and nulls["entry_id"]["nulls"] == 0


def test_gate_splits_every_row_once(spark, tmp_path):
    raw = RawTables(spark, scale_dir("odd"))
    flagged = quality.with_rule_results(raw.transactions, raw.accounts, raw.rates)
    result = quality.quality_gate(flagged, str(tmp_path / "gate"), max_rejected_share=0.9)
    validated = spark.read.parquet(result["validated"])
    rejected = spark.read.parquet(result["rejected"])
    assert validated.count() + rejected.count() == raw.transactions.count() == result["rows"]
    assert rejected.where(F.size("failed_rules") == 0).count() == 0
    assert validated.where(F.size("failed_rules") > 0).count() == 0
    with pytest.raises(quality.ValidationError):
        quality.quality_gate(flagged, str(tmp_path / "strict"), max_rejected_share=0.0)
    assert not (tmp_path / "strict" / "validated").exists()
    assert not (tmp_path / "strict" / "rejected").exists()


def test_rules_count_each_row_once(spark):
    # Made-up ledger rows for this test: a lower-case nature, an unknown account, a month
    # without rates, a NULL currency and a NULL amount.
    rows = [(1, "IN", 1, 1, 202201, 1, 1, 1), (2, "in", 1, 1, 202201, 1, None, 1),
            (3, None, 9, 9, 202201, 1, 1, 1), (4, "RE", 1, 1, 201801, 1, 1, 1), (5, "CA", 1, 1, 202201, None, 1, 1)]
    tx = spark.createDataFrame(rows, "entry_id int, transaction_nature string, account_id int, account_version int, "
                                     "process_month int, balance_currency_id int, amount_tech int, amount_balance int")
    accounts = spark.createDataFrame([(1, 1, 1602), (1, 1, 1604)], "account_id int, account_version int, account_code int")
    rates = spark.createDataFrame([(202112, 1, 1.0), (202201, 1, 1.0), (202201, 1, 1.0)],
                                  "rate_month int, currency_id int, exchange_rate double")
    report = {r["rule"]: (r["violations"], r["rows"]) for r in
              quality.check_rules(quality.with_rule_results(tx, accounts, rates)).collect()}
    assert report == {"known_account": (1, 5), "both_rates": (2, 5), "known_nature": (2, 5), "has_amounts": (1, 5)}


def test_blocking_checks_raise_one_typed_error_each(spark):
    report = spark.createDataFrame(
        [("schema", "t.c", None, False), ("rule", "known_account", 3, False), ("nulls", "t.x", 0, True)],
        "check string, subject string, measured bigint, passed boolean")
    with pytest.raises(quality.QualityErrors) as group:
        quality.raise_on_failures(report)
    kinds = sorted(type(e).__name__ for e in group.value.exceptions)
    assert kinds == ["RuleViolationError", "SchemaError"]
    quality.raise_on_failures(report, blocking=("nulls",))


def test_gate_on_an_empty_ledger(spark, tmp_path):
    raw = RawTables(spark, scale_dir("sf0.001"))
    empty = raw.transactions.where("false")
    flagged = quality.with_rule_results(empty, raw.accounts, raw.rates)
    result = quality.quality_gate(flagged, str(tmp_path / "gate"))
    assert result["rows"] == 0 and result["rejected_rows"] == 0
