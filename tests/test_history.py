"""Changes of contracts and facts over time, key metrics, and claim cleansing, against plain SQL."""

import duckdb
import pytest

from ledgerlake.operators import expected_sql
from ledgerlake.operators.claims import cleanse_claim_payments
from ledgerlake.operators.quality import QualityErrors
from ledgerlake.operators.star import contract_dimension
from ledgerlake.plans import analytics, load, quality_jobs
from ledgerlake.sinks.lake import latest_batch_per_month
from ledgerlake.tables import RawTables
from tests.helpers import assert_same_rows, normalized, scale_dir

JOBS = {
    "contract_dimension_history": analytics.contract_history,
    "contracts_in_force_by_month": analytics.in_force_by_month,
    "contract_interval_gaps": analytics.interval_gaps,
    "contract_validity_periods": analytics.validity_periods,
    "claims_development_by_month": quality_jobs.claims_triangle,
    "cleanse_claim_payments": quality_jobs.cleanse_claims,
    "claim_ledger_reconciliation": quality_jobs.reconcile_claims,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, name, folder):
    assert_same_rows(JOBS[name](spark, scale_dir(folder)), expected_sql(name), scale_dir(folder))


@pytest.fixture(scope="module")
def facts(spark, tmp_path_factory):
    """The fact of every batch, stored and read by DuckDB."""
    raw = RawTables(spark, scale_dir("odd"))
    dimension = contract_dimension(raw.contracts, raw.special_contracts, raw.partners)
    path = str(tmp_path_factory.mktemp("facts") / "batch_facts")
    load.batch_facts(raw.transactions, raw.accounts, raw.rates, dimension).withColumnRenamed(load.DELIVERY_DAY, "delivery_day").write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW batch_facts AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con, spark.read.parquet(path)


def test_month_changes(spark, facts):
    expected = facts[0].execute(expected_sql("fact_month_changes")).fetchall()
    changes = load.month_changes(spark, scale_dir("odd"))
    assert changes.columns == [column[0] for column in facts[0].description]
    assert expected and normalized(changes.collect()) == normalized(expected)


def test_key_metrics(spark, facts):
    counts = {(r.account_code, r.process_month): r["count"] for r in latest_batch_per_month(facts[1], "process_month", "delivery_day")
              .groupBy("account_code", "process_month").count().collect()}
    months = [year * 100 + month for year in range(2018, 2024) for month in range(1, 13)]
    months = [m for m in months if min(m for _, m in counts) <= m <= max(m for _, m in counts)]
    rows = load.check_key_metrics(spark, scale_dir("odd")).where("metric = 'rows'").collect()
    assert len(rows) == len({account for account, _ in counts}) * len(months)
    for row in rows:
        at = months.index(row.process_month)
        before = [counts.get((row.account_code, m), 0) for m in months[at - 12:at]] if at >= 12 else None
        assert row.value == counts.get((row.account_code, row.process_month), 0)
        assert row.baseline == (None if before is None else pytest.approx(sum(before) / 12))
        assert row.passed == (None if before is None else abs(float(row.value) - row.baseline) <= 0.5 * row.baseline)
    with pytest.raises(QualityErrors):
        load.check_key_metrics(spark, scale_dir("odd"), block=True)


def test_every_spelling_of_a_payment(spark):
    # Values made up for this test.
    texts = {"Process_Month": [" 202201 ", "202213", ""], "Payment_Date": ["31/01/2022", "20220230", "2022-01-31"],
             "Paid_Amount": ["-1,234.5", "12,34", "1.234"], "Qty": ["+7", "1.5", "99999999999"], "Is_Capital": ["y", "FALSE", "maybe"]}
    rows = spark.createDataFrame(list(zip(*texts.values())), ", ".join(f"{name} string" for name in texts))
    found = [row.unreadable for row in cleanse_claim_payments(rows).collect()]
    assert found == [[], ["Process_Month", "Payment_Date", "Paid_Amount", "Qty"], ["Paid_Amount", "Qty", "Is_Capital"]]
