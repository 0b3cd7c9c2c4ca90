"""Reports over the ledger, the summary and the fact.

All reports are grouped aggregates whose partial (map-side) aggregation runs
before the shuffle, so a contract or month holding a large share of the rows
never forms one oversized task. Where a report needs a month-level figure
next to an entry-level one, it aggregates twice and joins the small
month-level result back, instead of a window over a whole month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.periods import (
    month_number_label, month_year_label, prior_month_key, utc_day,
)
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.operators.star import (
    DEFAULT_RULES, FactRules, allowed_accounts, contract_sums, contract_totals, fact_amounts, uses_current_key,
)
from ledgerlake.tables import CONTRACT_KEY


def _sum_or_null(col: str, when=None):
    value = F.col(col) if when is None else F.when(when, F.col(col))
    return F.sum(value)


# ---------------------------------------------------------------- month keys

def prior_months(transactions: DataFrame) -> DataFrame:
    """Each distinct process month with the ``yyyyMM`` key of the month before."""
    return (transactions.select("process_month").distinct()
            .select("process_month", prior_month_key("process_month").alias("prior_month")))


def month_partition_labels(transactions: DataFrame, month_column: str = "process_month") -> DataFrame:
    """Each distinct month key with its partition labels: year and zero-padded month."""
    return (transactions.select(month_column).distinct()
            .select(month_column, month_year_label(month_column).alias("year"),
                    month_number_label(month_column).alias("month")))


def months_in_batch(batch: DataFrame, month_column: str = "process_month") -> DataFrame:
    """The distinct months a batch contains, kept as a DataFrame (one row per month)."""
    return batch.select(month_column).distinct()


def batch_month_scope(transactions: DataFrame) -> DataFrame:
    """Months each extraction day's batch contains, with the batch's rows per month."""
    return (transactions.groupBy(utc_day("extracted_at").alias("batch_date"), "process_month")
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- rates

def rate_loss_report(transactions: DataFrame, accounts: DataFrame, rates: DataFrame,
                     rules: FactRules = DEFAULT_RULES) -> DataFrame:
    """Entries of allowed accounts that the fact loses for a missing current or prior rate.

    One row per (process month, balance currency), NULL currency included.
    Rate lookups use distinct (month, currency) pairs, so nothing multiplies.
    """
    acc, known = broadcast_if_small(allowed_accounts(accounts, rules).select("account_id", "account_version"),
                                    rates.select("rate_month", "currency_id").distinct())
    cur = known.select(F.col("rate_month").alias("_cm"), F.col("currency_id").alias("_cc"),
                       F.lit(True).alias("_has_current"))
    pri = known.select(F.col("rate_month").alias("_pm"), F.col("currency_id").alias("_pc"),
                       F.lit(True).alias("_has_prior"))
    flagged = (
        transactions.select("account_id", "account_version", "process_month",
                            "balance_currency_id", "amount_balance")
        .join(acc, ["account_id", "account_version"], "left_semi")
        .withColumn("_prior_month", prior_month_key("process_month"))
        .join(cur, (F.col("_cm") == F.col("process_month"))
              & (F.col("_cc") == F.col("balance_currency_id")), "left")
        .join(pri, (F.col("_pm") == F.col("_prior_month"))
              & (F.col("_pc") == F.col("balance_currency_id")), "left")
        .withColumn("has_current", F.coalesce("_has_current", F.lit(False)))
        .withColumn("has_prior", F.coalesce("_has_prior", F.lit(False)))
        .where(~F.col("has_current") | ~F.col("has_prior"))
    )
    return (flagged.groupBy("process_month", "balance_currency_id")
            .agg(F.bool_or("has_current").alias("has_current"),
                 F.bool_or("has_prior").alias("has_prior"),
                 F.count(F.lit(1)).alias("entries"),
                 F.sum("amount_balance").alias("amount_balance_lost")))


def stale_rate_months(rates: DataFrame, national_currency: int = 1) -> DataFrame:
    """Months whose rate equals the previous month's, a sign of a feed that stopped updating.

    A month's rate is its one distinct value; with none or several it has no rate and ends a
    run of equal ones. ``unchanged_since`` is the run's first month. The national currency,
    always at 1, is left out.
    """
    months = (rates.where(F.col("currency_id") != national_currency).groupBy("currency_id", "rate_month")
              .agg(F.min("exchange_rate").alias("exchange_rate"), F.max("exchange_rate").alias("highest"))
              .where("exchange_rate = highest"))
    # Rates are few: one row per currency and month.
    in_order = Window.partitionBy("currency_id").orderBy("rate_month")
    same = ((F.lag("rate_month").over(in_order) == prior_month_key("rate_month"))
            & (F.lag("exchange_rate").over(in_order) == F.col("exchange_rate")))
    return (months.withColumn("same", F.coalesce(same, F.lit(False)))
            .withColumn("unchanged_since", F.last(F.when(~F.col("same"), F.col("rate_month")), ignorenulls=True).over(in_order))
            .where("same").select("currency_id", "rate_month", "exchange_rate", "unchanged_since"))


def rate_table_checks(rates: DataFrame) -> DataFrame:
    """Problems of the monthly rate table: repeated pairs, NULL and non-positive rates, gaps.

    Gaps are the calendar months between a currency's first and last month
    that have no row; they are generated per currency from the month span.
    """
    pairs = rates.groupBy("currency_id", "rate_month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("exchange_rate").isNull()).alias("n_null"),
        F.count_if(F.col("exchange_rate") <= 0).alias("n_non_positive"))
    problems = pairs.select(
        "currency_id", "rate_month",
        F.explode(F.array(
            F.struct(F.lit("repeated").alias("issue"), F.col("n").alias("rows")),
            F.struct(F.lit("null_rate").alias("issue"), F.col("n_null").alias("rows")),
            F.struct(F.lit("non_positive").alias("issue"), F.col("n_non_positive").alias("rows")),
        )).alias("p"))
    problems = problems.where(
        F.when(F.col("p.issue") == "repeated", F.col("p.rows") > 1).otherwise(F.col("p.rows") > 0)
    ).select("currency_id", "rate_month", F.col("p.issue").alias("issue"),
             F.col("p.rows").cast("bigint").alias("rows"))

    def month_start(col):
        return F.make_date(F.floor(col / 100).cast("int"), (col % 100).cast("int"), F.lit(1))

    valid = rates.where(F.col("rate_month").between(101, 999912)
                        & (F.col("rate_month") % 100).between(1, 12))
    spans = valid.groupBy("currency_id").agg(F.min("rate_month").alias("lo"),
                                             F.max("rate_month").alias("hi"))
    calendar = spans.select(
        "currency_id",
        F.explode(F.sequence(month_start(F.col("lo")), month_start(F.col("hi")),
                             F.expr("INTERVAL 1 MONTH"))).alias("d"))
    calendar = calendar.select("currency_id",
                               (F.year("d") * 100 + F.month("d")).cast("int").alias("rate_month"))
    gaps = calendar.join(pairs.select("currency_id", "rate_month"),
                         ["currency_id", "rate_month"], "left_anti")
    gaps = gaps.select("currency_id", "rate_month", F.lit("gap").alias("issue"),
                       F.lit(0).cast("bigint").alias("rows"))
    return problems.unionByName(gaps)


# ---------------------------------------------------------------- chart of accounts, contracts

def account_code_conflicts(accounts: DataFrame) -> DataFrame:
    """(account id, version) pairs with more than one row, with their distinct codes."""
    return (accounts.groupBy("account_id", "account_version")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_set("account_code")).alias("codes"))
            .where(F.col("rows") > 1)
            .withColumn("conflicting", F.size("codes") > 1))


def contract_duplicate_check(dimension: DataFrame) -> DataFrame:
    """Contract keys found in more than one dimension row, which repeat fact rows."""
    return (dimension.groupBy(*CONTRACT_KEY)
            .agg(F.count(F.lit(1)).alias("dimension_rows"),
                 F.count_if(F.col("customer_type") == 1).alias("regular_rows"),
                 F.count_if(F.col("customer_type") == 2).alias("special_rows"),
                 F.count_distinct("partner_id").alias("partners"))
            .where(F.col("dimension_rows") > 1))


# ---------------------------------------------------------------- fact reports

def contract_coverage_by_month(summary: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per month: fact rows, rows without a contract and national amounts on each side."""
    unmatched = F.col("contract_rows").isNull()
    return (contract_totals(summary, dimension, "process_month").groupBy("process_month")
            .agg(F.sum("fact_rows").alias("fact_rows"),
                 F.sum(F.when(unmatched, F.col("fact_rows")).otherwise(0)).alias("unmatched_rows"),
                 _sum_or_null("amount_national", unmatched).alias("unmatched_national"),
                 _sum_or_null("amount_national", ~unmatched).alias("matched_national")))


def national_amount_by_contract_month(summary: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each contract's national and technical amount by account and month."""
    return contract_totals(summary, dimension, "account_code", "process_month").drop("contract_rows")


def national_totals_by_account_month(summary: DataFrame, dimension: DataFrame) -> DataFrame:
    """Monthly totals per account code, with the number of distinct contracts."""
    return (contract_totals(summary, dimension, "account_code", "process_month")
            .groupBy("account_code", "process_month")
            .agg(F.sum("fact_rows").alias("fact_rows"),
                 F.expr(f"count({', '.join(CONTRACT_KEY)})").alias("contracts"),
                 F.sum("amount_tech").alias("amount_tech"),
                 F.sum("amount_national").alias("amount_national")))


def partner_national_totals(summary: DataFrame, dimension: DataFrame) -> DataFrame:
    """National amount per partner named by the transaction and per year."""
    return (contract_totals(summary, dimension, "partner_id", "process_month")
            .groupBy("partner_id", F.floor(F.col("process_month") / 100).cast("int").alias("year"))
            .agg(F.sum("fact_rows").alias("fact_rows"),
                 F.sum("amount_national").alias("amount_national")))


def currency_exposure_by_month(eligible: DataFrame) -> DataFrame:
    """Balance before and after conversion per balance currency and month."""
    return (eligible.groupBy("process_month", "balance_currency_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("amount_balance").alias("amount_balance"),
                 F.sum("amount_national").alias("amount_national")))


def fact_reconciliation_by_month(transactions: DataFrame, summary: DataFrame,
                                 dimension: DataFrame) -> DataFrame:
    """Technical amount per month through input, summary and fact.

    The summary is built once: its sums per contract and month give both its own and the fact's.
    """
    amounts = contract_sums(summary, dimension, "process_month").select("process_month", "summary_rows", "summary_tech", *fact_amounts())
    built = amounts.groupBy("process_month").agg(
        F.sum("summary_rows").alias("summary_rows"), F.sum("summary_tech").alias("summary_tech"),
        F.sum("fact_rows").alias("fact_rows"), F.sum("amount_tech").alias("fact_tech"))
    delivered = transactions.groupBy("process_month").agg(F.count(F.lit(1)).alias("input_rows"), F.sum("amount_tech").alias("input_tech"))
    none = F.lit(0).cast("bigint")
    return delivered.join(built, "process_month", "left").select(
        "process_month", "input_rows", "input_tech", F.coalesce("summary_rows", none).alias("summary_rows"), "summary_tech",
        F.coalesce("fact_rows", none).alias("fact_rows"), "fact_tech")


# ---------------------------------------------------------------- deliveries

def late_entry_report(transactions: DataFrame) -> DataFrame:
    """Per month: delivery days, and entries that arrived only after the first delivery.

    Entries are reduced to (month, first day) counts first; the month-level
    comparison then runs over that small table.
    """
    rows = transactions.select("process_month", "entry_id", utc_day("extracted_at").alias("day"))
    per_entry = rows.groupBy("process_month", "entry_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    by_first = per_entry.groupBy("process_month", "first_day").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("last_day") > F.col("first_day")).alias("redelivered"))
    month_first = Window.partitionBy("process_month")
    late = (by_first.withColumn("_month_first", F.min("first_day").over(month_first))
            .groupBy("process_month")
            .agg(F.sum(F.when(F.col("first_day") > F.col("_month_first"), F.col("entries"))
                       .otherwise(0)).cast("bigint").alias("late_entries"),
                 F.sum("redelivered").cast("bigint").alias("redelivered_entries")))
    days = (rows.select("process_month", "day").distinct().groupBy("process_month")
            .agg(F.min("day").alias("first_delivery"), F.max("day").alias("last_delivery"),
                 F.count(F.lit(1)).alias("deliveries")))
    return days.join(late, "process_month", "inner").select(
        "process_month", "first_delivery", "last_delivery", "deliveries",
        "late_entries", "redelivered_entries")


def redelivery_differences(transactions: DataFrame) -> DataFrame:
    """Entries whose earliest and latest deliveries differ in balance amount.

    ``min_by``/``max_by`` over fixed-width values keep this a hash aggregate
    with partial aggregation before the shuffle on ``entry_id``. Exact repeats
    share their delivery time and values, so ties pick equal rows.
    """
    per_entry = transactions.groupBy("entry_id").agg(
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.min_by("amount_balance", "extracted_at").alias("first_balance"),
        F.max_by("amount_balance", "extracted_at").alias("last_balance"),
        F.min_by("process_month", "extracted_at").alias("process_month"))
    changed = (F.col("first_extracted_at") != F.col("last_extracted_at")) & ~F.col(
        "first_balance").eqNullSafe(F.col("last_balance"))
    return per_entry.where(changed).select(
        "entry_id", "process_month", "first_extracted_at", "last_extracted_at",
        "first_balance", "last_balance")


# ---------------------------------------------------------------- approximate monitoring

def approx_contracts_by_month(transactions: DataFrame, rules: FactRules = DEFAULT_RULES,
                              relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct resolved contracts per month (HyperLogLog++) and exact entries."""
    current = uses_current_key("transaction_nature", rules)
    key = F.struct(*[F.when(current, F.col(k)).otherwise(F.col(f"original_{k}")).alias(k)
                     for k in CONTRACT_KEY])
    return (transactions.groupBy("process_month")
            .agg(F.approx_count_distinct(key, rsd=relative_sd).alias("contracts"),
                 F.count(F.lit(1)).alias("entries")))


def approx_balance_quantiles(transactions: DataFrame, accounts: DataFrame,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of balance amounts per account code.

    ``percentile_approx`` keeps a bounded sketch per group, so a code holding
    most rows costs no more memory than a small one.
    """
    rows = (transactions.where(F.col("amount_balance").isNotNull())
            .select("account_id", "account_version", "amount_balance")
            .join(broadcast_if_small(accounts.select("account_id", "account_version", "account_code")),
                  ["account_id", "account_version"], "inner"))
    q = F.percentile_approx("amount_balance", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (rows.groupBy("account_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("account_code", "n",
                    *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])]))


# ---------------------------------------------------------------- load and partner audits

def contract_partner_mismatch(summary: DataFrame, dimension: DataFrame) -> DataFrame:
    """Summary rows of known contracts whose partner is none of the contract's partners.

    The transaction's partner (NULL read as the dimension's default 0) is
    compared with the partners the contract dimension lists for the contract.
    Contracts missing from the dimension are left to the coverage report.
    One row per contract, partner and month with the rows and amounts.
    """
    keys = dimension.select(*CONTRACT_KEY).distinct()
    partners = dimension.select(*CONTRACT_KEY, F.col("partner_id").alias("_partner")).distinct()
    # Summed first: a contract with very many rows joins as one row per partner and month.
    totals = (summary.groupBy(*CONTRACT_KEY, "partner_id", "process_month")
              .agg(F.count(F.lit(1)).alias("summary_rows"), F.sum("amount_national").alias("amount_national"))
              .withColumn("_partner", F.coalesce(F.col("partner_id"), F.lit(0).cast("bigint"))))
    return (totals.join(keys, list(CONTRACT_KEY), "left_semi")
            .join(partners, [*CONTRACT_KEY, "_partner"], "left_anti")
            .select(*CONTRACT_KEY, "partner_id", "process_month", "summary_rows", "amount_national"))


def warehouse_load_audit(summaries: DataFrame, dimension: DataFrame, batch_column: str) -> DataFrame:
    """Per extraction day and month: fact rows loaded and the later batch that replaced them.

    The facts of all batch ``summaries`` are first reduced to one row per (day, month); the next
    loading day of each month is then found over that small table. Rows of a
    day with no later batch for the month are the ones the warehouse keeps.
    """
    per_batch = (contract_totals(summaries, dimension, batch_column, "process_month")
                 .groupBy(F.col(batch_column).alias("batch_date"), "process_month")
                 .agg(F.sum("fact_rows").alias("fact_rows"),
                      F.sum("amount_national").alias("amount_national")))
    order = Window.partitionBy("process_month").orderBy("batch_date")
    return (per_batch.withColumn("replaced_by", F.lead("batch_date").over(order))
            .withColumn("live", F.col("replaced_by").isNull()))
