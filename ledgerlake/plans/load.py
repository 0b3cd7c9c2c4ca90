"""Warehouse jobs: dimension refreshes, fact loads by month and the whole layered run.

Ledger deliveries are extraction-day batches. Loading them in day order, each
replacing the months its fact contains, leaves for every month the fact rows
of the last batch whose fact holds that month. The jobs below compute every
batch's fact in one pass (the batch day is an extra grouping key, so batches
never merge) and load that net result with one validated month replacement,
instead of one Spark job per batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.schema import (
    binary_to_string, rename_field, warehouse_columns, widen_smallint,
)
from ledgerlake.operators import history, star
from ledgerlake.operators.quality import raise_on_failures
from ledgerlake.operators.reports import warehouse_load_audit
from ledgerlake.plans.analytics import contract_dimension_report, fact_frame, publish_fact
from ledgerlake.plans.quality_jobs import validation_run
from ledgerlake.plans.stage import DELIVERY_DAY, stage_deliveries, with_delivery_day
from ledgerlake.session import run_folder
from ledgerlake.sinks import lake, warehouse
from ledgerlake.tables import CONTRACT_KEY, RawTables


def _suffix(root: str) -> str:
    """Short, stable tag of a run folder, used to name its warehouse tables."""
    return hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]


def batch_summaries(transactions: DataFrame, accounts: DataFrame, rates: DataFrame,
                    rules: star.FactRules = star.DEFAULT_RULES) -> DataFrame:
    """The transaction summary of every extraction-day batch, tagged with the batch day."""
    return star.transaction_summary(with_delivery_day(transactions), accounts, rates, rules,
                                    batch_column=DELIVERY_DAY)


def batch_facts(transactions: DataFrame, accounts: DataFrame, rates: DataFrame,
                dimension: DataFrame, rules: star.FactRules = star.DEFAULT_RULES) -> DataFrame:
    """The fact of every extraction-day batch, tagged with the batch day (one lazy plan)."""
    return star.fact_table(batch_summaries(transactions, accounts, rates, rules), dimension,
                           batch_column=DELIVERY_DAY)


def stored_batch_facts(transactions: DataFrame, accounts: DataFrame, rates: DataFrame,
                       dimension: DataFrame, scratch: str,
                       hot_key_rows: int = star.HOT_KEY_ROWS) -> DataFrame:
    """Facts of each month's last batch from a stored summary, with hot contracts joined on their own.

    NULL or impossible months of the ledger stop the job before anything is written; the
    summary's joins would drop such rows.

    The summary is written under ``scratch`` (a folder of this run) and read
    back; contracts with at least ``hot_key_rows`` rows are found from its key
    columns and joined against a broadcast of their own dimension rows.
    """
    spark = transactions.sparkSession
    lake.validate_months(transactions, "process_month")
    lake.refresh_table(batch_summaries(transactions, accounts, rates), f"{scratch}/batch_summary")
    # A replaced delivery's rows never reach the warehouse, so they need no contract.
    summary = lake.latest_batch_per_month(spark.read.parquet(f"{scratch}/batch_summary"), "process_month", DELIVERY_DAY)
    hot = star.hot_contract_keys(summary, hot_key_rows)
    return star.fact_table(summary, dimension, batch_column=DELIVERY_DAY, hot_keys=hot)


def load_fact_batches(facts: DataFrame, table: str, location: str, scratch: str) -> DataFrame:
    """Load day-tagged batch facts in day order, each replacing the months it holds.

    Months whose batch rows were all filtered out are in no batch fact and
    are therefore not replaced. The net rows are first written to
    ``scratch`` (a folder of this run), so the month validation reads one
    stored column and the load starts from a stored table instead of
    computing the fact twice.
    """
    spark = facts.sparkSession
    net = lake.latest_batch_per_month(facts, "process_month", DELIVERY_DAY).drop(DELIVERY_DAY)
    lake.refresh_table(net, scratch)
    return warehouse.load_fact_by_month(spark.read.parquet(scratch), table, location, "process_month")


def load_fact_incrementally(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact load job over every extraction batch of the ledger; returns the warehouse fact."""
    raw = RawTables(spark, source_dir)
    root = run_folder(spark, "warehouse")
    dimension = star.contract_dimension(raw.contracts, raw.special_contracts, raw.partners)
    facts = stored_batch_facts(raw.transactions, raw.accounts, raw.rates, dimension, f"{root}/scratch")
    table = f"wh_fact_{_suffix(root)}"
    load_fact_batches(facts, table, f"{root}/fact", f"{root}/batch_fact")
    return warehouse.read_fact(spark, table, list(star.FACT_COLUMNS))


def load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension load of the product table: widen smallint, binary to text, refresh."""
    root = run_folder(spark, "warehouse")
    table = f"wh_dim_product_{_suffix(root)}"
    return warehouse.load_dimension(RawTables(spark, source_dir).products, table, f"{root}/dim_product")


def load_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension load of the contract dimension published by the fact job."""
    root = run_folder(spark, "warehouse")
    published = contract_dimension_report(spark, source_dir)
    table = f"wh_dim_contract_{_suffix(root)}"
    return warehouse.load_dimension(published, table, f"{root}/dim_contract")


def widened_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product table with every smallint column widened to int."""
    return widen_smallint(RawTables(spark, source_dir).products)


def products_with_text_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product table with every binary column cast to text."""
    return binary_to_string(RawTables(spark, source_dir).products)


def renamed_product_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product table with ``product_year`` renamed ``product_annum``."""
    return rename_field(RawTables(spark, source_dir).products, "product_year", "product_annum")


def target_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse column types of the fact and of the loaded product dimension."""
    fact_schema = fact_frame(spark, source_dir).schema
    product_schema = warehouse.prepare_dimension(RawTables(spark, source_dir).products).schema
    rows = [("fact", *col) for col in warehouse_columns(fact_schema)]
    rows += [("dim_product", *col) for col in warehouse_columns(product_schema)]
    return spark.createDataFrame(
        rows, "target string, ordinal int, column_name string, warehouse_type string")


def product_month_view(spark: SparkSession, source_dir: str,
                       view_name: str = "report_product_month") -> DataFrame:
    """Named reporting view: national amount per product and month over the loaded fact."""
    raw = RawTables(spark, source_dir)
    root = run_folder(spark, "warehouse")
    suffix = _suffix(root)
    dimension = star.contract_dimension(raw.contracts, raw.special_contracts, raw.partners)
    fact_table = f"wh_fact_{suffix}"
    load_fact_batches(stored_batch_facts(raw.transactions, raw.accounts, raw.rates, dimension,
                                         f"{root}/scratch"),
                      fact_table, f"{root}/fact", f"{root}/batch_fact")
    product_table = f"wh_dim_product_{suffix}"
    warehouse.load_dimension(raw.products, product_table, f"{root}/dim_product")
    fact = spark.table(fact_table)
    products = spark.table(product_table).select("product_id", "product_name")
    query = (fact.join(products, "product_id", "left")
             .groupBy("process_month", "product_id")
             .agg(F.min("product_name").alias("product_name"),
                  F.count(F.lit(1)).alias("fact_rows"),
                  F.sum("amount_national").alias("amount_national")))
    return lake.reporting_view(spark, view_name, query)


#: Totals of the fact at every selection of month, account and contract type. Rows are summed per
#: contract first and then placed by contract, so that each level counts its contracts where they
#: lie: the eight copies of every row are never shuffled, only their totals.
TOTALS_BY_LEVEL = """
WITH contracts AS (
    SELECT process_month, account_code, contract_type, {key}, count(*) AS fact_rows,
        sum(amount_tech) AS amount_tech, sum(amount_national) AS amount_national
    FROM {fact} GROUP BY process_month, account_code, contract_type, {key}),
placed AS (SELECT /*+ REPARTITION({key}) */ * FROM contracts),
levelled AS (
    SELECT level, IF(level LIKE '%process_month%', process_month, NULL) AS process_month, IF(level LIKE '%account_code%', account_code, NULL) AS account_code,
        IF(level LIKE '%contract_type%', contract_type, NULL) AS contract_type, {key}, fact_rows, amount_tech, amount_national
    FROM placed LATERAL VIEW explode(array('all', 'process_month', 'account_code', 'contract_type', 'process_month,account_code',
        'process_month,contract_type', 'account_code,contract_type', 'process_month,account_code,contract_type')) levels AS level),
per_contract AS (
    SELECT level, process_month, account_code, contract_type, sum(fact_rows) AS fact_rows, sum(amount_tech) AS amount_tech, sum(amount_national) AS amount_national
    FROM levelled GROUP BY level, process_month, account_code, contract_type, {key})
SELECT level, process_month, account_code, contract_type, sum(fact_rows) AS fact_rows, count(*) AS contracts,
    CAST(sum(amount_tech) AS decimal(38,2)) AS amount_tech, CAST(sum(amount_national) AS decimal(38,8)) AS amount_national
FROM per_contract GROUP BY level, process_month, account_code, contract_type"""


def publish_totals_view(spark: SparkSession, fact: str, view: str) -> None:
    """Create or replace a stored view of the fact's totals by level.

    ``fact`` and ``view`` are ``database.table`` names. The view is kept in the catalog, so
    reporting tools in other sessions open it by name and see the fact as it is then.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {lake.quote_table(view)} AS " + TOTALS_BY_LEVEL.format(fact=lake.quote_table(fact), key=", ".join(CONTRACT_KEY)))


def totals_by_level(spark: SparkSession, source_dir: str, database: str = "reporting") -> DataFrame:
    """Load the fact into a named database and return the stored view of its totals at every level."""
    raw = RawTables(spark, source_dir)
    root = run_folder(spark, "reporting")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.quote(database)}")
    dimension = star.contract_dimension(raw.contracts, raw.special_contracts, raw.partners)
    load_fact_batches(stored_batch_facts(raw.transactions, raw.accounts, raw.rates, dimension, f"{root}/scratch"),
                      f"{database}.ledger_fact", f"{root}/fact", f"{root}/batch_fact")
    publish_totals_view(spark, f"{database}.ledger_fact", f"{database}.totals_by_level")
    return spark.table(f"{database}.totals_by_level")


def run_warehouse(spark: SparkSession, source_dir: str, root: str | None = None,
                  block_on_quality: bool = False) -> DataFrame:
    """Whole layered run: stage batches by month, rebuild analytics, check, load.

    1. Apply the ledger's extraction-day batches to the monthly stage.
    2. Build the contract dimension and the fact from the whole stage and
       publish both to the analytics layer.
    3. Write the quality report (failing checks stop the run only when
       ``block_on_quality`` is set).
    4. Reload the warehouse contract dimension and load the fact by month.

    Every step replaces its target, so running the sequence again leaves the
    same rows. Returns the warehouse fact.
    """
    raw = RawTables(spark, source_dir)
    root = root or run_folder(spark, "warehouse-run")
    suffix = _suffix(root)
    stage_path = f"{root}/stage/transaction_data"
    stage_deliveries(raw.transactions, stage_path, ledger_path=f"{root}/stage/_applied_transaction_data")
    staged = lake.read_months(spark, stage_path, raw.transactions.schema)

    analytics = f"{root}/analytics"
    dimension = star.contract_dimension(raw.contracts, raw.special_contracts, raw.partners)
    lake.refresh_table(dimension, f"{analytics}/contract_dimension")
    dimension = spark.read.parquet(f"{analytics}/contract_dimension")
    fact = publish_fact(spark, star.transaction_summary(staged, raw.accounts, raw.rates),
                        dimension, analytics)

    delivered = with_delivery_day(raw.transactions).select("process_month", DELIVERY_DAY)
    expected = lake.latest_batch_per_month(delivered, "process_month", DELIVERY_DAY).count()
    report = validation_run(spark, source_dir, transactions=staged, staged=staged, staged_rows=expected,
                            report_path=f"{root}/quality/validation_report")
    if block_on_quality:
        raise_on_failures(report)

    warehouse.load_dimension(dimension, f"wh_dim_contract_{suffix}", f"{root}/warehouse/dim_contract")
    table = f"wh_fact_{suffix}"
    warehouse.load_fact_by_month(fact, table, f"{root}/warehouse/fact", "process_month")
    return warehouse.read_fact(spark, table, list(star.FACT_COLUMNS))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which extraction day's fact rows each month keeps, and which batches were replaced."""
    raw = RawTables(spark, source_dir)
    dimension = star.contract_dimension(raw.contracts, raw.special_contracts, raw.partners)
    return warehouse_load_audit(batch_summaries(raw.transactions, raw.accounts, raw.rates), dimension, DELIVERY_DAY)


def month_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each load of a month changed, per contract, against the month's load before."""
    raw = RawTables(spark, source_dir)
    dimension = star.contract_dimension(raw.contracts, raw.special_contracts, raw.partners)
    # Stored first, since the list of loads and the totals both come from it.
    path = f"{run_folder(spark, 'month-changes')}/batch_summary"
    lake.refresh_table(batch_summaries(raw.transactions, raw.accounts, raw.rates), path)
    return history.fact_month_changes(spark.read.parquet(path), dimension, DELIVERY_DAY)


def check_key_metrics(spark: SparkSession, source_dir: str, max_change: float = 0.5, block: bool = False) -> DataFrame:
    """Check the warehouse fact's rows and amounts per account against the twelve months before.

    The report is written before anything is raised; with ``block`` every failed check then
    raises one error.
    """
    raw = RawTables(spark, source_dir)
    dimension = star.contract_dimension(raw.contracts, raw.special_contracts, raw.partners)
    root = run_folder(spark, "quality")
    # Stored first, as the newest batch of each month is found from the summary itself.
    lake.refresh_table(batch_summaries(raw.transactions, raw.accounts, raw.rates), f"{root}/batch_summary")
    loaded = lake.latest_batch_per_month(spark.read.parquet(f"{root}/batch_summary"), "process_month", DELIVERY_DAY)
    path = f"{root}/key_metrics"
    lake.refresh_table(history.key_metric_checks(loaded, dimension, max_change), path)
    report = spark.read.parquet(path)
    if block:
        subject = F.concat_ws(".", "metric", "account_code", "process_month").alias("subject")
        raise_on_failures(report.select(F.lit("metric").alias("check"), subject, F.col("value").alias("measured"), "passed"), ["metric"])
    return report
