"""Claim payments: cleansing of their text, and reconciliation with the ledger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.periods import is_valid_month
from ledgerlake.operators.history import month_key, month_number

WHOLE_NUMBERS = {"Claim_Number": "bigint", "Policy_Number": "bigint", "Qty": "int", "Currency_ID": "int"}


def _if_like(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), value)


def _whole_number(text: Column, kind: str) -> Column:
    return _if_like(text, "[+-]?[0-9]+", text).try_cast(kind)


def _month(text: Column) -> Column:
    month = _if_like(text, "[0-9]{6}", text).try_cast("int")
    return F.when(is_valid_month(month), month)


def _date(text: Column) -> Column:
    part = lambda start, length: F.substring(text, start, length)
    return F.coalesce(
        _if_like(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", text),
        _if_like(text, "[0-9]{2}/[0-9]{2}/[0-9]{4}", F.concat_ws("-", part(7, 4), part(4, 2), part(1, 2))),
        _if_like(text, "[0-9]{8}", F.concat_ws("-", part(1, 4), part(5, 2), part(7, 2)))).try_cast("date")


def _amount(text: Column) -> Column:
    return _if_like(text, r"[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?", F.replace(text, F.lit(","), F.lit(""))).try_cast("decimal(18,2)")


def _flag(text: Column) -> Column:
    return F.when(F.lower(text).isin("true", "1", "y"), True).when(F.lower(text).isin("false", "0", "n"), False)


def cleanse_claim_payments(payments: DataFrame) -> DataFrame:
    """Every payment typed from all its known spellings, with the columns that were ``unreadable``.

    Spaces around a value do not count and an empty value is NULL. Text that is none of a
    column's spellings, or too large for its type, becomes NULL and names the column in
    ``unreadable``; clean rows have an empty list there. Other columns stay as they are.
    """
    readers = {name: partial(_whole_number, kind=kind) for name, kind in WHOLE_NUMBERS.items()} | {
        "Process_Month": _month, "Payment_Date": _date, "Paid_Amount": _amount, "Is_Capital": _flag, "Payment_Status": F.upper}
    columns, unreadable = [], []
    for name in payments.columns:
        if name not in readers:
            columns.append(F.col(name))
            continue
        text = F.nullif(F.trim(name), F.lit(""))
        value = readers[name](text)
        columns.append(value.alias(name))
        unreadable.append(F.when(text.isNotNull() & value.isNull(), F.lit(name)))
    return payments.select(*columns, F.array_compact(F.array(*unreadable)).alias("unreadable"))


def claim_ledger_reconciliation(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per claim and currency: paid claims against ledger entries, and on which side they are found.

    ``payments`` are cleansed; only paid ones count. Both sides meet in one aggregate, whose
    partial sums run before the shuffle, so no claim or currency is too frequent.
    """
    paid = payments.where("Payment_Status = 'PAID' AND Claim_Number IS NOT NULL").select(
        F.col("Claim_Number").alias("claim_number"), F.col("Currency_ID").alias("currency_id"),
        F.col("Paid_Amount").alias("paid"), F.lit(None).cast("decimal(18,2)").alias("booked"), F.lit(True).alias("is_payment"))
    booked = ledger.where("claim_number IS NOT NULL").select(
        "claim_number", F.col("balance_currency_id").alias("currency_id"),
        F.lit(None).cast("decimal(18,2)").alias("paid"), F.col("amount_balance").alias("booked"), F.lit(False).alias("is_payment"))
    return (paid.unionByName(booked).groupBy("claim_number", "currency_id")
            .agg(F.count_if("is_payment").alias("payments"), F.sum("paid").alias("paid_total"),
                 F.count_if(~F.col("is_payment")).alias("ledger_entries"), F.sum("booked").alias("booked_total"))
            .withColumn("found_in", F.when(F.col("payments") == 0, "ledger").when(F.col("ledger_entries") == 0, "payments").otherwise("both")))


def claims_development(payments: DataFrame) -> DataFrame:
    """What was paid on the claims of each origin month after 0, 1, 2 and more months.

    ``payments`` are cleansed; paid ones with a claim and a month count. A claim belongs to the
    month of its first payment, within its currency. Each development up to the latest month of
    all payments has a row, with the running number and sum of payments.
    """
    paid = payments.where("Payment_Status = 'PAID' AND Claim_Number IS NOT NULL AND Process_Month IS NOT NULL")
    # Payments of a claim in one month are summed before its months meet.
    monthly = (paid.groupBy(F.col("Currency_ID").alias("currency_id"), "Claim_Number", month_number(F.col("Process_Month")).alias("month"))
               .agg(F.count(F.lit(1)).alias("payments"), F.sum("Paid_Amount").alias("paid")))
    origin = F.min("month").over(Window.partitionBy("currency_id", "Claim_Number"))
    cells = (monthly.withColumn("origin", origin).groupBy("currency_id", "origin", "month")
             .agg(F.count_if(F.col("month") == F.col("origin")).alias("claims"), F.sum("payments").alias("payments"), F.sum("paid").alias("paid")))
    # From here on one row per currency and pair of months.
    latest = F.max("month").over(Window.partitionBy())
    triangle = (cells.withColumn("latest", latest).where("month = origin")
                .select("currency_id", "origin", "claims", F.explode(F.sequence("origin", "latest")).alias("month")))
    so_far = Window.partitionBy("t.currency_id", "t.origin").orderBy("t.month").rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("t.currency_id").eqNullSafe(F.col("c.currency_id")) & (F.col("t.origin") == F.col("c.origin")) & (F.col("t.month") == F.col("c.month"))
    return triangle.alias("t").join(cells.alias("c"), same, "left").select(
        "t.currency_id", month_key(F.col("t.origin")).alias("origin_month"), (F.col("t.month") - F.col("t.origin")).cast("int").alias("development"),
        "t.claims", F.sum(F.coalesce("c.payments", F.lit(0))).over(so_far).alias("payments"),
        F.sum("c.paid").over(so_far).cast("decimal(28,2)").alias("paid_to_date"))
