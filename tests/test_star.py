"""Star schema: dimension, summary and fact against plain SQL, and a hand-made ledger."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import expected_sql, star
from ledgerlake.plans import analytics
from ledgerlake.tables import RawTables
from tests.helpers import scale_dir

STAR_QUERIES = {
    "transaction_summary": analytics.transaction_summary_report,
    "contract_dimension": analytics.contract_dimension_report,
    "fact_table": analytics.build_fact_job,
    "resolve_contract_key": analytics.resolved_contract_keys,
    "trim_customer_ids": analytics.trimmed_customer_ids,
    "convert_currency": analytics.converted_entries,
    "eligible_transactions": analytics.eligible_entries,
}


KEY = ["company_id", "company_version", "branch_id", "branch_version", "contract_number", "contract_year"]


def _ledger(spark):
    """A ledger made up for this test: contract A is regular, B regular and special, C neither."""
    keys = {"A": (1, 1, 1, 1, 100, 2020), "B": (1, 1, 1, 1, 200, 2020), "C": (1, 1, 1, 1, 300, 2020)}
    rows = [
        # id, account, month, type, nature, key, original, balance
        (1, 1602, 202201, 1, "IN", "A", "C", "10"),
        (1, 1602, 202201, 1, "IN", "A", "C", "20"),
        (2, 2125, 202201, 1, "EX", "A", "C", "10"),
        (3, 5201, 202202, 1, "OT", "A", "C", "10"),
        (4, 1706, 202202, 6, "IN", "A", "C", "10"),
        (5, 1706, 202202, 1, "IN", "A", "C", "10"),
        (6, 1602, 202202, 1, "IN", "A", "C", "10"),
        (7, 9999, 202201, 1, "IN", "A", "C", "10"),
        (8, 5201, 202112, 1, "IN", "A", "C", "10"),
        (9, 1602, 202201, 1, None, "A", "C", "10"),
        (10, 1602, 202201, 1, "RE", "A", "B", "10"),
        (11, 1602, 202201, 1, "IN", "A", "C", None),
    ]
    codes = sorted({r[1] for r in rows})
    accounts = spark.createDataFrame([(i, 1, c) for i, c in enumerate(codes)],
                                     "account_id int, account_version int, account_code int")
    account_of = {c: i for i, c in enumerate(codes)}
    ledger = []
    for n, (tid, code, month, ttype, nature, key, orig, balance) in enumerate(rows):
        ledger.append((n, tid, 1, 1, month, ttype, nature, "cash", True, 1, *keys[key],
                       *keys[orig], 1, " cust ", 1, 1, 2020, 1, 1, 1, None, 7,
                       account_of[code], 1, 1, Decimal("1.00"),
                       None if balance is None else Decimal(balance),
                       dt.datetime(2022, 3, 2, tzinfo=dt.timezone.utc)))
    schema = ("entry_id bigint, transaction_id bigint, policy_number bigint, process_number bigint, "
              "process_month int, transaction_type int, transaction_nature string, payment_method string, "
              "is_capital boolean, customer_type int, " + ", ".join(f"{k} int" for k in KEY) + ", "
              + ", ".join(f"original_{k} int" for k in KEY) + ", country_id int, customer_id string, "
              "product_id bigint, product_number int, product_year int, category_id int, subcategory_id int, "
              "currency_id int, claim_number bigint, partner_id bigint, account_id int, account_version int, "
              "balance_currency_id int, amount_tech decimal(18,2), amount_balance decimal(18,2), "
              "extracted_at timestamp")
    tx = spark.createDataFrame(ledger, schema)
    rates = spark.createDataFrame([(202112, 1, Decimal("2")), (202201, 1, Decimal("3")), (202202, 1, Decimal("5"))],
                                  "rate_month int, currency_id int, exchange_rate decimal(12,6)")
    contract = lambda k: (*keys[k], dt.date(2020, 1, 1), dt.date(9999, 12, 31))
    regular = spark.createDataFrame([(*contract("A")[:6], "x", *contract("A")[6:]),
                                     (*contract("B")[:6], "y", *contract("B")[6:])],
                                    ", ".join(f"{k} int" for k in KEY) + ", customer_id string, start_date date, end_date date")
    special = spark.createDataFrame([contract("B")], ", ".join(f"{k} int" for k in KEY) + ", start_date date, end_date date")
    partners = spark.createDataFrame([], ", ".join(f"{k} int" for k in KEY) + ", partner_id bigint")
    return tx, accounts, rates, regular, special, partners


def test_hand_made_ledger(spark):
    tx, accounts, rates, regular, special, partners = _ledger(spark)
    fact = star.build_fact(tx, accounts, rates, regular, special, partners).collect()
    by_id = {}
    for r in fact:
        by_id.setdefault(r["transaction_id"], []).append(r)
    assert sorted(by_id) == [1, 2, 3, 4, 9, 10, 11]
    assert len(fact) == 8
    assert by_id[1][0]["amount_national"] == Decimal("90")          # merged, current rate 3
    assert by_id[2][0]["amount_national"] == Decimal("20")          # prior rate across the year end
    assert by_id[3][0]["amount_national"] == Decimal("10")          # not converted, exempt
    assert by_id[4][0]["amount_national"] == Decimal("30")          # exempt by type, prior rate 3
    assert by_id[9][0]["contract_number"] == 300 and by_id[9][0]["contract_type"] is None
    assert sorted(r["contract_type"] for r in by_id[10]) == [1, 2]  # both regular and special
    assert by_id[11][0]["amount_national"] is None
    assert sum(r["amount_national"] or 0 for r in fact) == Decimal("240")
    assert all(r["transaction_customer_id"] == "cust" for r in fact)
    assert by_id[1][0]["amount_national"].as_tuple().exponent == -8


def test_fact_plan_stays_in_the_jvm(spark):
    tx, accounts, rates, regular, special, partners = _ledger(spark)
    plan = star.build_fact(tx, accounts, rates, regular, special, partners)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_summary_skips_nothing_beyond_the_rules(spark):
    tx, accounts, rates, *_ = _ledger(spark)
    converted = star.convert_currency(tx, accounts, rates)
    eligible = star.eligible_transactions(tx, accounts, rates)
    assert converted.count() == 10   # accounts and both rates found for all but ids 7 and 8
    assert eligible.count() == 8     # ids 5 and 6 fall after the cutoff
    assert eligible.where(F.col("amount_national").isNull()).count() == 1


def test_dimension_as_sql_over_frames(spark):
    from ledgerlake.operators.relational import sql_over_frames

    raw = RawTables(spark, scale_dir("odd"))
    query = """
        SELECT 1 AS customer_type, c.company_id, c.company_version, c.branch_id, c.branch_version,
               c.contract_number, c.contract_year, 0 AS offer_number, 0 AS territory_id,
               c.start_date, c.end_date, CAST(IFNULL(p.partner_id, 0) AS BIGINT) AS partner_id
        FROM {contracts} c LEFT JOIN {partners} p
          ON c.company_id = p.company_id AND c.company_version = p.company_version
         AND c.branch_id = p.branch_id AND c.branch_version = p.branch_version
         AND c.contract_number = p.contract_number AND c.contract_year = p.contract_year
        WHERE c.contract_year >= :first_year"""
    by_sql = sql_over_frames(spark, query, {"contracts": raw.contracts, "partners": raw.partners},
                             {"first_year": 0})
    by_frames = star.contract_dimension(raw.contracts, raw.special_contracts, raw.partners).where("customer_type = 1")
    assert by_sql.exceptAll(by_frames).isEmpty() and by_frames.exceptAll(by_sql).isEmpty()


def test_hot_contract_split_gives_the_same_fact(spark):
    raw = RawTables(spark, scale_dir("odd"))
    summary = star.transaction_summary(raw.transactions, raw.accounts, raw.rates)
    dimension = star.contract_dimension(raw.contracts, raw.special_contracts, raw.partners)
    hot = star.hot_contract_keys(summary, min_rows=20)
    assert hot.count() > 0
    split = star.fact_table(summary, dimension, hot_keys=hot)
    plain = star.fact_table(summary, dimension)
    assert split.exceptAll(plain).isEmpty() and plain.exceptAll(split).isEmpty()


def test_summary_plan_pushes_filters_and_prunes_columns(spark):
    raw = RawTables(spark, scale_dir("sf0.001"))
    summary = star.transaction_summary(raw.transactions, raw.accounts, raw.rates)
    plan = summary._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [In(account_code" in plan
    ledger_scan = [line for line in plan.splitlines()
                   if line.startswith("ReadSchema:") and "transaction_id" in line]
    assert ledger_scan and "extracted_at" not in ledger_scan[0] and "entry_id" not in ledger_scan[0]
    assert summary._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") == 3
