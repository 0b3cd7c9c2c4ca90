"""Monitoring of the ledger from small stored monthly summaries.

A month's summary holds its number of rows, a sketch of its distinct contracts and one of its
balance amounts. Sketches merge, so any period is answered from its months' summaries, without
reading the ledger. A month that is delivered again gets a new summary in place of the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.history import month_key, month_number
from ledgerlake.operators.star import resolve_contract_key
from ledgerlake.tables import CONTRACT_KEY

MONTH = "process_month"
#: Standard error of distinct counts: about 0.8 %.
DISTINCT_SKETCH_BITS = 14
#: Rank error of quantiles: about 0.1 %.
QUANTILE_SKETCH_SIZE = 3000


def month_summaries(transactions: DataFrame) -> DataFrame:
    """One summary per month of the ledger. Sketches are built in part before the shuffle."""
    cents = (F.col("amount_balance") * 100).cast("bigint")
    return resolve_contract_key(transactions).groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("entries"), F.hll_sketch_agg(F.xxhash64(*CONTRACT_KEY), F.lit(DISTINCT_SKETCH_BITS)).alias("contracts"),
        F.kll_sketch_agg_bigint(cents, F.lit(QUANTILE_SKETCH_SIZE)).alias("balances"))


def trailing_activity(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Per calendar month: entries, distinct contracts and balance quantiles of the ``months`` up to it.

    ``contracts`` is estimated; ``p50_balance`` and ``p99_balance`` are amounts of the period
    whose rank is near the median and the 99th percentile, NULL where it has none.
    """
    number = month_number(F.col(MONTH))
    calendar = (summaries.agg(F.min(number).alias("low"), F.max(number).alias("high")).where("low IS NOT NULL")
                .select(F.explode(F.sequence("low", "high")).alias("month"), "high"))
    # At most one row per month and month of its period.
    covered = (summaries.withColumn("month", F.explode(F.sequence(number, number + months - 1))).groupBy("month")
               .agg(F.sum("entries").alias("entries"), F.hll_union_agg("contracts").alias("contracts"), F.kll_merge_agg_bigint("balances").alias("balances")))
    amount = lambda q: F.when(F.kll_sketch_get_n_bigint("balances") > 0, (F.kll_sketch_get_quantile_bigint("balances", F.lit(q)).cast("decimal(20,0)") / 100).cast("decimal(18,2)"))
    return calendar.join(covered, "month", "left").select(
        month_key(F.col("month")).alias(MONTH), F.coalesce("entries", F.lit(0)).alias("entries"),
        F.coalesce(F.hll_sketch_estimate("contracts"), F.lit(0)).alias("contracts"), amount(0.5).alias("p50_balance"), amount(0.99).alias("p99_balance"))
