"""Reports and rate checks against plain SQL on the small and the odd tables."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import expected_sql
from ledgerlake.operators.reports import approx_balance_quantiles, approx_contracts_by_month
from ledgerlake.operators.star import contract_dimension, contract_totals
from ledgerlake.plans import analytics
from ledgerlake.tables import CONTRACT_KEY, RawTables
from tests.helpers import scale_dir

REPORTS = {
    "prior_month_key": analytics.prior_month_keys,
    "month_partition_labels": analytics.month_labels,
    "batch_month_scope": analytics.batch_months,
    "rate_loss_report": analytics.missing_rate_losses,
    "rate_table_checks": analytics.rate_problems,
    "account_code_conflicts": analytics.account_conflicts,
    "contract_duplicate_check": analytics.duplicate_contracts,
    "contract_coverage_by_month": analytics.coverage_by_month,
    "national_amount_by_contract_month": analytics.national_by_contract_month,
    "national_totals_by_account_month": analytics.national_by_account_month,
    "partner_national_totals": analytics.national_by_partner_year,
    "currency_exposure_by_month": analytics.exposure_by_currency_month,
    "fact_reconciliation_by_month": analytics.reconciliation_by_month,
    "late_entry_report": analytics.late_entries,
    "redelivery_differences": analytics.changed_redeliveries,
    "contract_partner_mismatch": analytics.partner_mismatches,
}


def _resolved(df):
    cur = F.coalesce(F.col("transaction_nature").isin("IN", "EX", "OT"), F.lit(False))
    keys = ["company_id", "company_version", "branch_id", "branch_version", "contract_number", "contract_year"]
    return df.select("process_month", *[F.when(cur, F.col(k)).otherwise(F.col(f"original_{k}")).alias(k)
                                        for k in keys])


def test_approx_contracts_within_five_percent(spark):
    tx = RawTables(spark, scale_dir("sf0.01")).transactions
    approx = {r["process_month"]: r for r in approx_contracts_by_month(tx).collect()}
    exact = {r["process_month"]: r["n"] for r in
             _resolved(tx).distinct().groupBy("process_month").agg(F.count(F.lit(1)).alias("n")).collect()}
    entries = {r["process_month"]: r["count"] for r in tx.groupBy("process_month").count().collect()}
    assert set(approx) == set(exact)
    for month, row in approx.items():
        assert abs(row["contracts"] - exact[month]) <= 0.05 * exact[month]
        assert row["entries"] == entries[month]


def test_approx_quantiles_rank_within_one_percent(spark):
    raw = RawTables(spark, scale_dir("odd"))
    result = approx_balance_quantiles(raw.transactions, raw.accounts).collect()
    values = (raw.transactions.where(F.col("amount_balance").isNotNull())
              .join(raw.accounts, ["account_id", "account_version"])
              .select("account_code", "amount_balance").collect())
    groups = {}
    for r in values:
        groups.setdefault(r["account_code"], []).append(r["amount_balance"])
    assert {r["account_code"] for r in result} == set(groups)
    for r in result:
        ordered = sorted(groups[r["account_code"]])
        n = len(ordered)
        assert r["n"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == r[name]]
            assert ranks, name
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_contract_rows_are_summed_before_the_contract_join(spark):
    """A contract with very many rows must not reach the join row by row."""
    raw = RawTables(spark, scale_dir("odd"))
    summary = spark.range(10).selectExpr(
        *[f"cast(id % 2 as int) {key}" for key in CONTRACT_KEY], "cast(1 as decimal(28,2)) amount_tech",
        "cast(2 as decimal(38,8)) amount_national", "202201 process_month")
    totals = contract_totals(summary, contract_dimension(raw.contracts, raw.special_contracts, raw.partners), "process_month")
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" in plan and "sum(" in plan[plan.index("Join LeftOuter"):plan.index("Range")]
    assert {(row.fact_rows, int(row.amount_national)) for row in totals.collect()} == {(5, 10)}
