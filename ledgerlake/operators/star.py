"""Star schema of the ledger warehouse: contract dimension, transaction summary and fact.

The business rules are parameters (:class:`FactRules`); the defaults are the
rules of the insurance ledger this warehouse was built for. Every function
returns a lazy DataFrame, so the dimension, summary and fact compose into one
plan that Catalyst prunes and pushes down as a whole.

Plan shape at scale: the chart of accounts and the monthly rates are fixed,
small lookup tables and are broadcast after a row-count check, so the
ledger is never shuffled for them. The summary aggregates on 26 columns that
include the transaction id, so its groups are small and spread evenly even for
a contract holding a large share of all entries. The fact's join with the
contract dimension shuffles both sides on the contract key; contracts with
very many summary rows can be split off and joined against a broadcast of
their own dimension rows (``hot_keys``), and adaptive execution broadcasts the
dimension when it is small and splits any remaining skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.periods import prior_month_key
from ledgerlake.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small, row_counts
from ledgerlake.tables import CONTRACT_KEY


@dataclass(frozen=True)
class FactRules:
    """Account, rate and cutoff rules of the transaction summary."""

    # Account codes whose entries reach the fact.
    allowed_accounts: tuple[int, ...] = (
        1602, 1604, 1701, 1703, 1706, 1710, 2121, 2125, 3410, 5102, 5104, 5108,
        5111, 5201, 5207, 5209, 5301, 5310, 5311, 5312, 5402, 5404, 6102, 6104,
        6108, 6111, 6302, 6304, 6402, 6404, 6414, 6415, 6416, 6417,
    )
    # Accounts converted at the previous month's rate.
    prior_rate_accounts: tuple[int, ...] = (1706, 2125, 3410)
    # Accounts whose balance is already national currency.
    unconverted_accounts: tuple[int, ...] = (5201, 5207, 5209)
    # Last process month (inclusive) kept for accounts not exempt from the cutoff.
    cutoff_month: int = 202201
    # Accounts kept after the cutoff whatever the transaction type.
    cutoff_exempt_accounts: tuple[int, ...] = (2125, 3410, 5201, 5207, 5209)
    # Account kept after the cutoff only for the transaction types below.
    cutoff_exempt_typed_account: int = 1706
    cutoff_exempt_types: tuple[int, ...] = (6,)
    # Transaction natures (exact text) whose current contract key is used;
    # every other nature, NULL included, uses the original key.
    current_key_natures: tuple[str, ...] = ("IN", "EX", "OT")


DEFAULT_RULES = FactRules()

# Columns of the transaction summary, in output order.
SUMMARY_GROUP_COLUMNS = (
    "account_code", "transaction_type", "payment_method", "is_capital", "transaction_id",
    "policy_number", "process_month", "transaction_nature", "customer_type", "process_number",
    *CONTRACT_KEY,
    "country_id", "transaction_customer_id", "product_id", "product_number", "product_year",
    "category_id", "subcategory_id", "currency_id", "claim_number", "partner_id",
)
SUMMARY_COLUMNS = (*SUMMARY_GROUP_COLUMNS, "amount_tech", "amount_national")
FACT_COLUMNS = (*SUMMARY_COLUMNS, "contract_type", "start_date", "end_date")
DIMENSION_COLUMNS = (
    "customer_type", *CONTRACT_KEY, "offer_number", "territory_id",
    "start_date", "end_date", "partner_id",
)

REGULAR_CONTRACT = 1
SPECIAL_CONTRACT = 2


# ---------------------------------------------------------------- dimension

def _tag_contracts(contracts: DataFrame, partners: DataFrame, customer_type: int, extra: tuple[str, ...]) -> DataFrame:
    linked = contracts.select(*extra, *CONTRACT_KEY, "start_date", "end_date").join(
        partners.select(*extra, *CONTRACT_KEY, "partner_id"), [*extra, *CONTRACT_KEY], "left")
    return linked.select(
        *extra,
        F.lit(customer_type).cast("int").alias("customer_type"),
        *CONTRACT_KEY,
        F.lit(0).cast("int").alias("offer_number"),
        F.lit(0).cast("int").alias("territory_id"),
        "start_date", "end_date",
        F.coalesce(F.col("partner_id"), F.lit(0).cast("bigint")).alias("partner_id"),
    )


def contract_dimension(regular: DataFrame, special: DataFrame, partners: DataFrame,
                       snapshot_column: str | None = None) -> DataFrame:
    """Regular (type 1) and special (type 2) contracts, each with its partner or 0.

    Every partner row of a contract yields one row, and both parts are
    concatenated without removing anything, so a contract that is regular and
    special, repeated, or has two partners appears several times. With
    ``snapshot_column``, a column of all three inputs, each snapshot gives its own dimension.
    """
    extra = (snapshot_column,) if snapshot_column else ()
    return _tag_contracts(regular, partners, REGULAR_CONTRACT, extra).unionByName(
        _tag_contracts(special, partners, SPECIAL_CONTRACT, extra))


# ---------------------------------------------------------------- ledger rules

def uses_current_key(nature: Column | str = "transaction_nature",
                     rules: FactRules = DEFAULT_RULES) -> Column:
    """True when the entry's current contract key applies (NULL nature: false)."""
    col = F.col(nature) if isinstance(nature, str) else nature
    return F.coalesce(col.isin(*rules.current_key_natures), F.lit(False))


def resolve_contract_key(transactions: DataFrame, rules: FactRules = DEFAULT_RULES) -> DataFrame:
    """Replace the six key columns by the current or the original key, by nature.

    All six columns come from the same side; the ``original_`` columns stay.
    """
    current = uses_current_key("transaction_nature", rules)
    return transactions.withColumns(
        {k: F.when(current, F.col(k)).otherwise(F.col(f"original_{k}")) for k in CONTRACT_KEY})


def trim_customer_id(transactions: DataFrame, column: str = "customer_id") -> DataFrame:
    """Remove leading and trailing spaces (U+0020 only) from the customer id."""
    return transactions.withColumn(column, F.trim(F.col(column)))


def allowed_accounts(accounts: DataFrame, rules: FactRules = DEFAULT_RULES) -> DataFrame:
    return (accounts.where(F.col("account_code").isin(*rules.allowed_accounts))
            .select("account_id", "account_version", "account_code"))


def _rate_side(rates: DataFrame, prefix: str) -> DataFrame:
    return rates.select(
        F.col("rate_month").alias(f"{prefix}_rate_month"),
        F.col("currency_id").alias(f"{prefix}_rate_currency"),
        F.col("exchange_rate").alias(f"{prefix}_rate"),
    )


def national_amount(rules: FactRules = DEFAULT_RULES) -> Column:
    """Balance in national currency: prior rate, no conversion or current rate, by account."""
    code = F.col("account_code")
    balance = F.col("amount_balance")
    return (F.when(code.isin(*rules.prior_rate_accounts), balance * F.col("prior_rate"))
            .when(code.isin(*rules.unconverted_accounts), balance)
            .otherwise(balance * F.col("current_rate")))


def attach_rates(transactions: DataFrame, accounts: DataFrame, rates: DataFrame,
                 rules: FactRules = DEFAULT_RULES) -> DataFrame:
    """Inner-join allowed accounts, the current and the prior month's rate.

    Each matching lookup row multiplies the entry; an entry lacking either
    rate is dropped even when its account needs none. Adds ``account_code``,
    ``current_rate``, ``prior_rate`` and ``amount_national``.
    """
    acc, rate_rows = broadcast_if_small(
        allowed_accounts(accounts, rules), rates.select("rate_month", "currency_id", "exchange_rate"))
    current = _rate_side(rate_rows, "current")
    prior = _rate_side(rate_rows, "prior")
    joined = (
        transactions.withColumn("_prior_month", prior_month_key("process_month"))
        .join(acc, ["account_id", "account_version"], "inner")
        .join(current, (F.col("current_rate_month") == F.col("process_month"))
              & (F.col("current_rate_currency") == F.col("balance_currency_id")), "inner")
        .join(prior, (F.col("prior_rate_month") == F.col("_prior_month"))
              & (F.col("prior_rate_currency") == F.col("balance_currency_id")), "inner")
        .drop("_prior_month", "current_rate_month", "current_rate_currency",
              "prior_rate_month", "prior_rate_currency")
    )
    return joined.withColumn("amount_national", national_amount(rules))


def is_eligible(rules: FactRules = DEFAULT_RULES) -> Column:
    """Cutoff rule: in or before the cutoff month, or an exempt account (and type)."""
    code = F.col("account_code")
    return ((F.col("process_month") <= rules.cutoff_month)
            | code.isin(*rules.cutoff_exempt_accounts)
            | ((code == rules.cutoff_exempt_typed_account)
               & F.col("transaction_type").isin(*rules.cutoff_exempt_types)))


def convert_currency(transactions: DataFrame, accounts: DataFrame, rates: DataFrame,
                     rules: FactRules = DEFAULT_RULES) -> DataFrame:
    """Per ledger entry and matching account and rate rows: the amount in national currency."""
    return attach_rates(transactions, accounts, rates, rules).select(
        "entry_id", "extracted_at", "process_month", "transaction_type", "account_code",
        "balance_currency_id", "current_rate", "prior_rate", "amount_balance", "amount_national")


def eligible_transactions(transactions: DataFrame, accounts: DataFrame, rates: DataFrame,
                          rules: FactRules = DEFAULT_RULES) -> DataFrame:
    """Converted entries that pass the cutoff rule with its exemptions."""
    return (attach_rates(transactions, accounts, rates, rules).where(is_eligible(rules))
            .select("entry_id", "extracted_at", "process_month", "transaction_type", "account_code",
                    "balance_currency_id", "amount_balance", "amount_national"))


def transaction_summary(transactions: DataFrame, accounts: DataFrame, rates: DataFrame,
                        rules: FactRules = DEFAULT_RULES, batch_column: str | None = None) -> DataFrame:
    """Eligible entries keyed by their resolved contract, summed at a 26-column grain.

    The customer id is trimmed and renamed ``transaction_customer_id``. NULL
    keys group together; an all-NULL group sums to NULL. With
    ``batch_column`` (a column of ``transactions``) each batch is summarised
    on its own and the column is kept, which equals summarising every batch
    separately, in one pass.
    """
    rows = attach_rates(transactions, accounts, rates, rules).where(is_eligible(rules))
    rows = resolve_contract_key(rows, rules)
    rows = rows.withColumn("transaction_customer_id", F.trim(F.col("customer_id")))
    extra = (batch_column,) if batch_column else ()
    return (rows.groupBy(*SUMMARY_GROUP_COLUMNS, *extra)
            .agg(F.sum("amount_tech").alias("amount_tech"),
                 F.sum("amount_national").alias("amount_national")))


# A contract key with at least this many summary rows is joined on its own:
# beyond it one key would make one oversized join task.
HOT_KEY_ROWS = 1_000_000


def hot_contract_keys(rows: DataFrame, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Contract keys holding at least ``min_rows`` rows.

    A partially aggregated count over the six key columns; at most
    ``rows / min_rows`` keys can qualify, which bounds the result.
    """
    return (rows.groupBy(*CONTRACT_KEY).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") >= min_rows).select(*CONTRACT_KEY))


def fact_table(summary: DataFrame, dimension: DataFrame, batch_column: str | None = None,
               hot_keys: DataFrame | None = None) -> DataFrame:
    """The summary with contract type and dates from the dimension (left join).

    Each matching dimension row yields one fact row, so repeated contracts
    repeat amounts; unmatched rows get NULL type and dates. Customer type and
    partner stay those of the transaction.

    With ``hot_keys`` (see :func:`hot_contract_keys`) the rows of those
    contracts are joined separately against a broadcast of just their
    dimension rows, so no single contract forms one oversized join task; the
    other rows take the shuffle join. Both broadcasts are size-checked first
    and fall back to a shuffle beyond the limit; with no hot contract the
    plain join is used.
    """
    contracts = dimension.select(*CONTRACT_KEY, F.col("customer_type").alias("contract_type"),
                                 "start_date", "end_date")
    extra = (batch_column,) if batch_column else ()
    hot_contracts = None if hot_keys is None else contracts.join(hot_keys, list(CONTRACT_KEY), "left_semi")
    sizes = [0, 0] if hot_keys is None else row_counts(hot_keys, hot_contracts)
    if sizes[0] == 0:
        joined = summary.join(contracts, list(CONTRACT_KEY), "left")
    else:
        hot = F.broadcast(hot_keys) if sizes[0] <= BROADCAST_ROW_LIMIT else hot_keys
        if sizes[1] <= BROADCAST_ROW_LIMIT:
            hot_contracts = F.broadcast(hot_contracts)
        hot_rows = (summary.join(hot, list(CONTRACT_KEY), "left_semi")
                    .join(hot_contracts, list(CONTRACT_KEY), "left"))
        other_rows = (summary.join(hot, list(CONTRACT_KEY), "left_anti")
                      .join(contracts, list(CONTRACT_KEY), "left"))
        joined = hot_rows.unionByName(other_rows)
    return joined.select(*FACT_COLUMNS, *extra)


def contract_sums(summary: DataFrame, dimension: DataFrame, *by: str) -> DataFrame:
    """The summary's rows and amounts per contract and the columns ``by``, with how the fact repeats them.

    The summary is summed per contract first, so a contract holding a large share of all rows
    reaches the join as a few rows, and the dimension has one row per contract: how often it
    repeats fact rows (``contract_rows``, NULL when unmatched) and its smallest type.
    """
    totals = summary.groupBy(*CONTRACT_KEY, *by).agg(
        F.count(F.lit(1)).alias("summary_rows"), F.sum("amount_tech").alias("summary_tech"), F.sum("amount_national").alias("summary_national"))
    contracts = dimension.groupBy(*CONTRACT_KEY).agg(
        F.count(F.lit(1)).alias("contract_rows"), F.min("customer_type").alias("contract_type"))
    return totals.join(contracts, list(CONTRACT_KEY), "left")


def fact_amounts() -> list[Column]:
    """The fact's rows and amounts from the columns of :func:`contract_sums`."""
    repeats = F.coalesce("contract_rows", F.lit(1))
    # These precisions keep the product exact: 28 + 9 + 1 digits.
    times = lambda amount, scale: F.col(amount).cast(f"decimal(28,{scale})") * repeats.cast("decimal(9,0)")
    return [(F.col("summary_rows") * repeats).alias("fact_rows"), times("summary_tech", 2).alias("amount_tech"), times("summary_national", 8).alias("amount_national")]


def contract_totals(summary: DataFrame, dimension: DataFrame, *by: str) -> DataFrame:
    """The fact's rows and amounts per contract and the columns ``by``, without building the fact."""
    return contract_sums(summary, dimension, *by).select(*CONTRACT_KEY, *by, "contract_rows", "contract_type", *fact_amounts())


def build_fact(transactions: DataFrame, accounts: DataFrame, rates: DataFrame,
               regular: DataFrame, special: DataFrame, partners: DataFrame,
               rules: FactRules = DEFAULT_RULES) -> DataFrame:
    """Summary and fact in one plan, from the six raw inputs."""
    return fact_table(transaction_summary(transactions, accounts, rates, rules),
                      contract_dimension(regular, special, partners))
