"""Analytics-layer jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw Parquet tables
and returns a DataFrame. ``build_fact_job`` is the flagship: it writes the
contract dimension and the fact as analytics datasets (each replacing its
previous version only once complete) and returns the written fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import history, reports, star
from ledgerlake.session import run_folder
from ledgerlake.sinks.lake import refresh_table
from ledgerlake.tables import RATES, RawTables, read_table


def _summary(raw: RawTables, rules: star.FactRules) -> DataFrame:
    return star.transaction_summary(raw.transactions, raw.accounts, raw.rates, rules)


def _dimension(raw: RawTables) -> DataFrame:
    return star.contract_dimension(raw.contracts, raw.special_contracts, raw.partners)


def _summary_and_dimension(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = RawTables(spark, source_dir)
    return _summary(raw, star.DEFAULT_RULES), _dimension(raw)


def fact_frame(spark: SparkSession, source_dir: str,
               rules: star.FactRules = star.DEFAULT_RULES) -> DataFrame:
    """The fact as one lazy plan over the six raw inputs (nothing written)."""
    raw = RawTables(spark, source_dir)
    return star.fact_table(_summary(raw, rules), _dimension(raw))


def publish_fact(spark: SparkSession, summary: DataFrame, dimension: DataFrame, root: str,
                 hot_key_rows: int = star.HOT_KEY_ROWS) -> DataFrame:
    """Write the summary, then the fact joined from the stored summary and dimension.

    Contracts with at least ``hot_key_rows`` summary rows, found by scanning
    only the key columns of the stored summary, are joined on their own (see
    :func:`ledgerlake.operators.star.fact_table`). Returns the stored fact.
    """
    summary_path = f"{root}/transaction_summary"
    fact_path = f"{root}/fact_table"
    refresh_table(summary, summary_path)
    stored = spark.read.parquet(summary_path)
    hot = star.hot_contract_keys(stored, hot_key_rows)
    refresh_table(star.fact_table(stored, dimension, hot_keys=hot), fact_path)
    return spark.read.parquet(fact_path)


def build_fact_job(spark: SparkSession, source_dir: str, analytics_root: str | None = None,
                   rules: star.FactRules = star.DEFAULT_RULES,
                   hot_key_rows: int = star.HOT_KEY_ROWS) -> DataFrame:
    """Build and publish the contract dimension and the fact; return the published fact.

    The dimension and the transaction summary are written first and read
    back, so the fact's plan starts from stored tables (short lineage, no
    recomputation after a lost executor). Every dataset replaces its earlier
    version only after it is complete.
    """
    root = analytics_root or run_folder(spark, "analytics")
    raw = RawTables(spark, source_dir)
    dimension_path = f"{root}/contract_dimension"
    refresh_table(_dimension(raw), dimension_path)
    dimension = spark.read.parquet(dimension_path)
    return publish_fact(spark, _summary(raw, rules), dimension, root, hot_key_rows)


def transaction_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible entries summed per resolved contract at the 26-column grain."""
    return _summary(RawTables(spark, source_dir), star.DEFAULT_RULES)


def contract_dimension_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regular and special contracts with partners, as published by the dimension job."""
    root = run_folder(spark, "analytics")
    path = f"{root}/contract_dimension"
    refresh_table(_dimension(RawTables(spark, source_dir)), path)
    return spark.read.parquet(path)


def resolved_contract_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ledger entry with the contract key its nature selects."""
    tx = RawTables(spark, source_dir).transactions
    return star.resolve_contract_key(tx).select(
        "entry_id", "extracted_at", "transaction_nature", *star.CONTRACT_KEY)


def trimmed_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger entries with the customer id trimmed of spaces at both ends."""
    tx = RawTables(spark, source_dir).transactions
    return star.trim_customer_id(tx.select("entry_id", "extracted_at", "customer_id"))


def converted_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries with account code, current and prior rate and the national amount."""
    raw = RawTables(spark, source_dir)
    return star.convert_currency(raw.transactions, raw.accounts, raw.rates)


def eligible_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converted entries that pass the cutoff rule."""
    raw = RawTables(spark, source_dir)
    return star.eligible_transactions(raw.transactions, raw.accounts, raw.rates)


def prior_month_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each process month with its previous calendar month."""
    return reports.prior_months(RawTables(spark, source_dir).transactions)


def month_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each process month with its year and month partition labels."""
    return reports.month_partition_labels(RawTables(spark, source_dir).transactions)


def batch_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months per extraction-day batch."""
    return reports.batch_month_scope(RawTables(spark, source_dir).transactions)


def missing_rate_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries lost for a missing current or prior rate, per month and currency."""
    raw = RawTables(spark, source_dir)
    return reports.rate_loss_report(raw.transactions, raw.accounts, raw.rates)


def rate_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated, NULL, non-positive and missing monthly rates."""
    return reports.rate_table_checks(RawTables(spark, source_dir).rates)


def stale_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months with an unchanged rate, in the rate table and in the rate feed."""
    checked = [reports.stale_rate_months(read_table(spark, source_dir, name)).select(F.lit(name).alias("source"), "*")
               for name in (RATES, "rate_feed")]
    return checked[0].unionByName(checked[1])


def account_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated account id and version pairs of the chart of accounts."""
    return reports.account_code_conflicts(RawTables(spark, source_dir).accounts)


def duplicate_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract keys repeated in the contract dimension."""
    return reports.contract_duplicate_check(_dimension(RawTables(spark, source_dir)))


def coverage_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, fact rows without a contract and their amounts."""
    return reports.contract_coverage_by_month(*_summary_and_dimension(spark, source_dir))


def national_by_contract_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """National amount per contract, account and month."""
    return reports.national_amount_by_contract_month(*_summary_and_dimension(spark, source_dir))


def national_by_account_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """National and technical totals per account code and month."""
    return reports.national_totals_by_account_month(*_summary_and_dimension(spark, source_dir))


def national_by_partner_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """National amount per transaction partner and year."""
    return reports.partner_national_totals(*_summary_and_dimension(spark, source_dir))


def exposure_by_currency_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance before and after conversion per balance currency and month."""
    raw = RawTables(spark, source_dir)
    return reports.currency_exposure_by_month(
        star.eligible_transactions(raw.transactions, raw.accounts, raw.rates))


def reconciliation_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Technical amount per month from ledger through summary to fact."""
    raw = RawTables(spark, source_dir)
    return reports.fact_reconciliation_by_month(raw.transactions, _summary(raw, star.DEFAULT_RULES), _dimension(raw))


def late_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, delivery days and entries that came after the first delivery."""
    return reports.late_entry_report(RawTables(spark, source_dir).transactions)


def changed_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries whose later delivery carries a different balance."""
    return reports.redelivery_differences(RawTables(spark, source_dir).transactions)


def approx_monthly_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct contracts and exact entries per month."""
    return reports.approx_contracts_by_month(RawTables(spark, source_dir).transactions)


def approx_balance_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate balance quantiles per account code."""
    raw = RawTables(spark, source_dir)
    return reports.approx_balance_quantiles(raw.transactions, raw.accounts)


def partner_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary rows whose transaction partner is not a partner of the contract."""
    return reports.contract_partner_mismatch(*_summary_and_dimension(spark, source_dir))


def contract_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The contract dimension as of each load date, with what changed since the load before."""
    snapshots = [read_table(spark, source_dir, f"{name}_snapshots") for name in ("contract", "special_contract", "partner")]
    return history.contract_dimension_history(*snapshots)


def in_force_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts in force per month and type, and how many of them have ledger entries."""
    raw = RawTables(spark, source_dir)
    return history.contracts_in_force_by_month(raw.transactions, _dimension(raw))


def interval_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a contract was in force but had no ledger entry, as unbroken runs."""
    raw = RawTables(spark, source_dir)
    return history.contract_interval_gaps(raw.transactions, raw.contracts, raw.special_contracts)


def validity_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """From when to when each contract had which type, dates and partner."""
    snapshots = [read_table(spark, source_dir, f"{name}_snapshots") for name in ("contract", "special_contract", "partner")]
    return history.contract_validity_periods(*snapshots)
