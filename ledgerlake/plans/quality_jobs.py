"""Validation jobs of the raw layer: schema, completeness, NULL and rule checks.

Each job reads a folder of raw tables and returns its report; the report
rows are the figures a data team reviews before publishing the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.fs import HadoopFs
from ledgerlake.functions.schema import conform_schema, conversion_failures
from ledgerlake.joblog import JobLog
from ledgerlake.operators import claims, quality
from ledgerlake.plans.stage import DELIVERY_DAY, with_delivery_day
from ledgerlake.session import run_folder
from ledgerlake.sinks import lake
from ledgerlake.sources.catalog import declared_columns, declared_database
from ledgerlake.tables import (
    ACCOUNTS, CONTRACTS, PARTNERS, PRODUCTS, RATES, SPECIAL_CONTRACTS, TRANSACTIONS, RawTables,
)

RAW_DATABASE = "raw"
CLAIMS_LATEST = "latest_claim_payments"
COUNTED_TABLES = (TRANSACTIONS, CONTRACTS, SPECIAL_CONTRACTS, PARTNERS, ACCOUNTS, RATES, PRODUCTS)


def typed_claim_payments(raw: RawTables, strict: bool = False) -> DataFrame:
    """The claim-payment procedure result typed by its catalog entry."""
    declared = declared_columns(raw.catalog, RAW_DATABASE, CLAIMS_LATEST)
    return conform_schema(raw.claim_payments_result, declared, strict=strict)


def conform_claims_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim payments typed by the catalog; unconvertible values become NULL."""
    return typed_claim_payments(RawTables(spark, source_dir))


def conform_claims_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim payments typed strictly: raises when any value does not convert."""
    return typed_claim_payments(RawTables(spark, source_dir), strict=True)


def claim_cast_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per typed claim-payment column, values that would silently become NULL."""
    raw = RawTables(spark, source_dir)
    declared = declared_columns(raw.catalog, RAW_DATABASE, CLAIMS_LATEST)
    return conversion_failures(raw.claim_payments_result, declared)


def claims_paid_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly claim payment totals from the typed extract, with unreadable amounts."""
    typed = typed_claim_payments(RawTables(spark, source_dir))
    return (typed.groupBy("Process_Month")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("Claim_Number").alias("claims"),
                 F.sum("Paid_Amount").alias("paid_total"),
                 F.count_if(F.col("Paid_Amount").isNull()).alias("unreadable_amounts")))


def claims_by_status_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed claim payments per month and payment status (trimmed, upper case)."""
    typed = typed_claim_payments(RawTables(spark, source_dir))
    status = F.upper(F.trim(F.col("Payment_Status")))
    return (typed.groupBy("Process_Month", status.alias("payment_status"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("Claim_Number").alias("claims"),
                 F.sum("Paid_Amount").alias("paid_total"),
                 F.count_if(F.col("Paid_Amount").isNull()).alias("unreadable_amounts")))


def _schema_subjects(raw: RawTables) -> tuple[dict, dict]:
    declared = declared_database(raw.catalog, RAW_DATABASE)
    subjects = {}
    for t, columns in declared.items():
        if t == CLAIMS_LATEST:
            subjects[t] = conform_schema(raw.claim_payments_result, columns).schema
        else:
            subjects[t] = raw[t].schema
    return subjects, declared


def schema_report(spark: SparkSession, source_dir: str, block: bool = False) -> DataFrame:
    """Missing, extra and mistyped columns of every raw table against the catalog."""
    raw = RawTables(spark, source_dir)
    subjects, declared = _schema_subjects(raw)
    return quality.check_schema(spark, subjects, declared, block=block)


def row_count_report(spark: SparkSession, source_dir: str, transactions: DataFrame | None = None,
                     staged: DataFrame | None = None, staged_rows: int | None = None) -> DataFrame:
    """Row counts of the raw tables, and of the monthly stage against its source.

    Without ``staged``, the ledger (or ``transactions``) is staged by month
    into a fresh folder and counted back. The stage passes only when it holds
    exactly ``staged_rows`` rows, by default as many as the source.
    """
    raw = RawTables(spark, source_dir)
    tables = {name: raw[name] for name in COUNTED_TABLES}
    source = transactions if transactions is not None else raw.transactions
    if staged is None:
        stage_path = f"{run_folder(spark, 'stage')}/transaction_data"
        lake.write_months(source, stage_path, "process_month")
        staged = lake.read_months(spark, stage_path, source.schema)
    expected = source.count() if staged_rows is None else staged_rows
    tables["stage.transaction_data"] = staged
    return quality.check_row_count(tables, {"stage.transaction_data": (expected, expected)})


def null_report(spark: SparkSession, source_dir: str, transactions: DataFrame | None = None) -> DataFrame:
    """NULL counts and shares of every ledger column against its limit."""
    tx = transactions if transactions is not None else RawTables(spark, source_dir).transactions
    return quality.check_nulls(tx, quality.ledger_null_limits(tx.columns))


def _flagged(raw: RawTables, transactions: DataFrame | None) -> DataFrame:
    tx = transactions if transactions is not None else raw.transactions
    return quality.with_rule_results(tx, raw.accounts, raw.rates)


def rule_report(spark: SparkSession, source_dir: str, transactions: DataFrame | None = None) -> DataFrame:
    """Violations of each ledger business rule."""
    return quality.check_rules(_flagged(RawTables(spark, source_dir), transactions))


def gate_transactions(spark: SparkSession, source_dir: str, max_rejected_share: float = 0.5) -> DataFrame:
    """Split the ledger into validated and rejected rows; return each row's verdict.

    Raises :class:`ledgerlake.operators.quality.ValidationError` (publishing
    nothing) when more than ``max_rejected_share`` of the rows are rejected.
    """
    root = run_folder(spark, "quality")
    flagged = _flagged(RawTables(spark, source_dir), None)
    result = quality.quality_gate(flagged, root, max_rejected_share)
    verdicts = []
    for name, valid in (("validated", True), ("rejected", False)):
        if HadoopFs(spark).exists(result[name]):
            verdicts.append(spark.read.parquet(result[name])
                            .select("entry_id", "extracted_at", "failed_rules", F.lit(valid).alias("valid")))
    if not verdicts:
        return spark.createDataFrame(
            [], "entry_id bigint, extracted_at timestamp, failed_rules array<string>, valid boolean")
    out = verdicts[0]
    for v in verdicts[1:]:
        out = out.unionByName(v)
    return out


def validation_run(spark: SparkSession, source_dir: str, transactions: DataFrame | None = None,
                   report_path: str | None = None, staged: DataFrame | None = None,
                   staged_rows: int | None = None) -> DataFrame:
    """The validation job: schema, row-count, NULL and rule checks in one written report.

    ``transactions`` replaces the raw ledger as the checked rows (for example
    the monthly stage); ``staged`` is an existing stage of those rows to count,
    which should hold ``staged_rows`` rows.
    """
    report = quality.validation_report(
        schema_report(spark, source_dir),
        row_count_report(spark, source_dir, transactions, staged, staged_rows),
        null_report(spark, source_dir, transactions),
        rule_report(spark, source_dir, transactions))
    path = report_path or f"{run_folder(spark, 'quality')}/validation_report"
    lake.refresh_table(report, path)
    return spark.read.parquet(path)


def cleanse_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse the claim payments; write the clean rows, and the unreadable ones with their original text.

    Returns every payment as it was read, with its unreadable columns.
    """
    payments = RawTables(spark, source_dir).claim_payments_result
    cleansed = claims.cleanse_claim_payments(payments)
    root = run_folder(spark, "claims")
    lake.refresh_table(cleansed.where(F.size("unreadable") == 0).drop("unreadable"), f"{root}/claim_payments")
    original = payments.select("*", F.struct(*payments.columns).alias("_text"))
    rejected = claims.cleanse_claim_payments(original).where(F.size("unreadable") > 0)
    lake.refresh_table(rejected.select("_text.*", "unreadable"), f"{root}/quarantined_claim_payments")
    return cleansed


def reconcile_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid claims against the ledger entries of each month's last delivery."""
    raw = RawTables(spark, source_dir)
    ledger = lake.latest_batch_per_month(with_delivery_day(raw.transactions), "process_month", DELIVERY_DAY)
    return claims.claim_ledger_reconciliation(claims.cleanse_claim_payments(raw.claim_payments_result), ledger)


def claims_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims development: payments on each origin month's claims, month by month."""
    return claims.claims_development(claims.cleanse_claim_payments(RawTables(spark, source_dir).claim_payments_result))


def publish_validated_claims(spark: SparkSession, payments: DataFrame, root: str, table: str, max_quarantined_share: float = 0.03) -> DataFrame:
    """Land, cleanse and check claim payments, and publish the months that are clean enough.

    Below ``root``: the text as it came (``landed``), rows with unreadable columns
    (``quarantined``, with their original text), each month's counts and verdict (``verdicts``),
    the published rows by month (``published``, queryable as ``table``) and one JSON record per
    step (``runs``). A month passes if at most ``max_quarantined_share`` of its rows are
    quarantined; its clean rows then replace what was published for it. Other months keep what
    they had. Rows without a month are never published. Returns the published table.
    """
    log = JobLog(spark, f"{root}/runs")
    with log.job("land", target="landed") as record:
        lake.refresh_table(payments, f"{root}/landed")
        landed = spark.read.schema(payments.schema).parquet(f"{root}/landed")
        record["rows"] = landed.count()
    with log.job("cleanse", "landed", "cleansed") as record:
        cleansed = claims.cleanse_claim_payments(landed.select("*", F.struct(*landed.columns).alias("_text")))
        lake.refresh_table(cleansed, f"{root}/cleansed")
        cleansed = spark.read.parquet(f"{root}/cleansed").withColumn("_clean", F.size("unreadable") == 0)
        record["rows"] = cleansed.count()
    with log.job("quarantine", "cleansed", "quarantined") as record:
        lake.refresh_table(cleansed.where("NOT _clean").select("_text.*", "unreadable"), f"{root}/quarantined")
        record["rows"] = spark.read.parquet(f"{root}/quarantined").count()
    with log.job("judge", "cleansed", "verdicts") as record:
        counts = cleansed.groupBy("Process_Month").agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("_clean")).alias("quarantined"))
        passed = F.col("Process_Month").isNotNull() & (F.col("quarantined") / F.col("rows") <= max_quarantined_share)
        lake.refresh_table(counts.withColumn("passed", passed), f"{root}/verdicts")
        verdicts = spark.read.parquet(f"{root}/verdicts")
        record["rows"] = verdicts.count()
    with log.job("publish", "cleansed", "published") as record:
        months = F.broadcast(verdicts.where("passed").select("Process_Month"))  # one row per calendar month
        rows = cleansed.where("_clean").join(months, "Process_Month", "left_semi").select(*payments.columns)
        lake.write_months(rows, f"{root}/published", "Process_Month")
        lake.register_table(spark, table, f"{root}/published", lake.monthly_schema(rows.schema), lake.PARTITION_COLUMNS)
        record["rows"] = rows.count()
    return spark.table(table).select(*payments.columns)


def validated_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first whole run for claim payments: months with too many unreadable rows are held back."""
    return publish_validated_claims(spark, RawTables(spark, source_dir).claim_payments_result, run_folder(spark, "validated-claims"), "validated_claim_payments")
