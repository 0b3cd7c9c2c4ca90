"""Stage-layer jobs: whole-table copies and monthly partitioned tables.

Raw tables are staged either whole (replaced as a unit under the name after
the first underscore) or by month (``year=/month=`` partitions, each run
replacing only the months its batch contains). Ledger deliveries arrive as
extraction-day batches; applying them in order is computed as one net write.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.periods import utc_day
from ledgerlake.functions.schema import conform_schema
from ledgerlake.operators import activity
from ledgerlake.plans.extract import extract_to_raw
from ledgerlake.session import run_folder
from ledgerlake.sinks import lake
from ledgerlake.sources.catalog import declared_columns
from ledgerlake.tables import RawTables

DELIVERY_DAY = "_delivery_day"


def with_delivery_day(transactions: DataFrame) -> DataFrame:
    """Tag each ledger row with its batch: the UTC calendar day it was extracted."""
    return transactions.withColumn(DELIVERY_DAY, utc_day("extracted_at"))


def stage_deliveries(transactions: DataFrame, stage_path: str, ledger_path: str | None = None) -> list:
    """Apply the ledger's extraction-day batches in day order to the monthly stage.

    Each batch replaces every staged month it contains; the net effect is
    written once (see :func:`ledgerlake.sinks.lake.apply_batches_by_month`).
    """
    return lake.apply_batches_by_month(with_delivery_day(transactions), stage_path,
                                       "process_month", DELIVERY_DAY, ledger_path=ledger_path)


def redelivered_months(transactions: DataFrame) -> list[int]:
    """Months that were delivered on more than one extraction day."""
    days = with_delivery_day(transactions).groupBy("process_month").agg(F.count_distinct(DELIVERY_DAY).alias("days"))
    return sorted(row[0] for row in days.where("days > 1").select("process_month").collect())  # bounded by the calendar


def replace_extracted_months(extract: Callable[[list[int]], DataFrame], months: list[int], path: str, month_column: str,
                             schema: T.StructType) -> None:
    """Extract only ``months`` from the source and replace just these in a monthly table.

    ``extract`` returns the text result of the procedure calls for the months it is given (see
    :func:`ledgerlake.sources.procedure.read_procedure`). The result is stored before it is typed
    as ``schema`` and checked, so each call runs once.
    """
    if not months:
        return
    source = extract(months)
    landing = f"{run_folder(source.sparkSession, 'extracted-months')}/result"
    lake.refresh_table(source, landing)
    declared = [(field.name, field.dataType.simpleString()) for field in schema.fields]
    lake.write_months(conform_schema(source.sparkSession.read.parquet(landing), declared, strict=True), path, month_column)


def copy_rates_to_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the exchange rates whole as ``rates`` and return the staged table."""
    root = run_folder(spark, "stage")
    path = lake.stage_copy(RawTables(spark, source_dir).rates, root, "exchange_rates")
    return spark.read.parquet(path)


def stage_ledger_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all ledger rows as one batch into monthly partitions; return the stage."""
    tx = RawTables(spark, source_dir).transactions
    path = f"{run_folder(spark, 'stage')}/transaction_data"
    lake.write_months(tx, path, "process_month")
    return lake.read_months(spark, path, tx.schema)


def stage_ledger_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every extraction-day batch in order to an empty monthly stage; return it."""
    tx = RawTables(spark, source_dir).transactions
    root = run_folder(spark, "stage")
    path = f"{root}/transaction_data"
    stage_deliveries(tx, path, ledger_path=f"{root}/_applied_transaction_data")
    return lake.read_months(spark, path, tx.schema)


def register_ledger_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the ledger by month, register it by name and count rows per partition.

    Partition labels are declared as text, so ``month`` stays ``'03'``.
    """
    tx = RawTables(spark, source_dir).transactions
    root = run_folder(spark, "stage")
    path = f"{root}/transaction_data"
    lake.write_months(tx, path, "process_month")
    name = "stage_transaction_data"
    lake.register_table(spark, name, path, lake.monthly_schema(tx.schema), lake.PARTITION_COLUMNS)
    return (spark.table(name).groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("rows")))


def publish_products(spark: SparkSession, source_dir: str, output_name: str = "dim_product") -> DataFrame:
    """Publish the product table unchanged as an analytics dimension."""
    root = run_folder(spark, "analytics")
    path = lake.publish_dimension(RawTables(spark, source_dir).products, root, output_name)
    return spark.read.parquet(path)


def stage_claim_payments_copy(spark: SparkSession, source_dir: str,
                              run_time: datetime = datetime(2023, 1, 2, 6, 0, 0)) -> DataFrame:
    """Extract the claim payments to the raw layer, then stage ``latest_claim_payments`` whole."""
    raw = RawTables(spark, source_dir)
    root = run_folder(spark, "lake")
    declared = declared_columns(raw.catalog, "raw", "latest_claim_payments")
    latest = extract_to_raw(raw.claim_payments_result, f"{root}/raw", "claim_payments",
                            run_time, declared)
    path = lake.stage_copy(latest, f"{root}/stage", "latest_claim_payments")
    return spark.read.parquet(path)


def stage_typed_claims_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the typed claim payments by ``Process_Month``; invalid months stop the job.

    Validation runs before any write, so when a month is NULL or not a real
    month no partition is created or changed and the error lists the months.
    """
    raw = RawTables(spark, source_dir)
    declared = declared_columns(raw.catalog, "raw", "latest_claim_payments")
    typed = conform_schema(raw.claim_payments_result, declared)
    path = f"{run_folder(spark, 'stage')}/claim_payments"
    lake.write_months(typed, path, "Process_Month")
    return lake.read_months(spark, path, typed.schema)


def store_month_summaries(transactions: DataFrame, path: str) -> DataFrame:
    """Replace the stored summaries of the months in ``transactions``; returns those of all months."""
    summaries = activity.month_summaries(transactions)
    lake.write_months(summaries, path, "process_month")
    return lake.read_months(transactions.sparkSession, path, summaries.schema)


def trailing_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts and balances of the twelve months up to each month, from stored monthly summaries."""
    ledger = with_delivery_day(RawTables(spark, source_dir).transactions)
    newest = lake.latest_batch_per_month(ledger, "process_month", DELIVERY_DAY)
    return activity.trailing_activity(store_month_summaries(newest, f"{run_folder(spark, 'monitoring')}/month_summaries"))
