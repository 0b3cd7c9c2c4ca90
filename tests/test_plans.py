"""Jobs over a source folder against plain SQL, and the whole warehouse run."""

import pytest

from ledgerlake.plans import extract, load, quality_jobs, expected_sql, stage
from tests.helpers import scale_dir

JOBS = {
    "stage_by_month_replace": stage.stage_ledger_deliveries,
    "stage_transactions_by_month": stage.stage_ledger_by_month,
    "stage_copy_exchange_rates": stage.copy_rates_to_stage,
    "publish_product_dimension": stage.publish_products,
    "register_monthly_table": stage.register_ledger_stage,
    "stage_copy_claim_payments": stage.stage_claim_payments_copy,
    "rename_product_year": load.renamed_product_year,
    "widen_smallint": load.widened_products,
    "load_contract_dimension": load.load_contracts,
    "load_fact_incremental": load.load_fact_incrementally,
    "reporting_view_product_month": load.product_month_view,
    "warehouse_end_to_end": load.run_warehouse,
    "conform_schema_lenient": quality_jobs.conform_claims_lenient,
    "cast_failure_counts": quality_jobs.claim_cast_failures,
    "claims_paid_by_month": quality_jobs.claims_paid_monthly,
    "check_nulls": quality_jobs.null_report,
    "check_rules": quality_jobs.rule_report,
    "check_row_count": quality_jobs.row_count_report,
    "quality_gate_transactions": quality_jobs.gate_transactions,
    "warehouse_load_audit": load.load_audit,
    "claims_by_status_month": quality_jobs.claims_by_status_month,
}


def test_warehouse_run_twice_gives_same_rows(spark, tmp_path):
    source = scale_dir("sf0.001")
    root = str(tmp_path / "run")
    first = load.run_warehouse(spark, source, root)
    rows = sorted(map(repr, first.collect()))
    second = load.run_warehouse(spark, source, root)
    assert sorted(map(repr, second.collect())) == rows
    report = spark.read.parquet(f"{root}/quality/validation_report")
    assert {r["check"] for r in report.select("check").distinct().collect()} == {"schema", "row_count", "nulls", "rule"}


def test_extract_history_has_both_runs(spark):
    history = extract.extract_claim_payment_runs(spark, scale_dir("sf0.001"))
    counts = {r["snapshot_id"]: r["count"] for r in history.groupBy("snapshot_id").count().collect()}
    assert sorted(counts) == ["20230102T060000Z", "20230103T063015Z"]
    assert len(set(counts.values())) == 1


def test_warehouse_types_cover_both_targets(spark):
    rows = load.target_column_types(spark, scale_dir("sf0.001")).collect()
    types = {(r["target"], r["column_name"]): r["warehouse_type"] for r in rows}
    assert types[("fact", "amount_national")] == "DECIMAL(38,8)"
    assert types[("fact", "amount_tech")] == "DECIMAL(28,2)"
    assert types[("dim_product", "risk_class")] == "INTEGER"
    assert types[("dim_product", "tariff_code")] == "VARCHAR"
    assert types[("dim_product", "base_premium")] == "DECIMAL(12,4)"
    assert len([k for k in types if k[0] == "fact"]) == 31
