"""All layers over named databases: every job finds its input by database and table name.

The raw, stage, analytics and warehouse databases are the only link between the jobs. Each job
publishes its output as a complete version behind its name, so a run on other data, or at
another place, replaces what the names return as a whole, and a failed job leaves its names as
they were. Every job's run is logged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.joblog import JobLog
from ledgerlake.operators import star
from ledgerlake.plans.quality_jobs import typed_claim_payments
from ledgerlake.session import run_folder, shared_root
from ledgerlake.sinks import lake, warehouse
from ledgerlake.sinks.versions import VersionedTable
from ledgerlake.tables import (
    ACCOUNTS, CONTRACTS, PARTNERS, PRODUCTS, RATES, SPECIAL_CONTRACTS, TRANSACTIONS, RawTables,
)

CLAIMS = "claim_payments"
EXTRACTED = (TRANSACTIONS, ACCOUNTS, RATES, CONTRACTS, SPECIAL_CONTRACTS, PARTNERS, PRODUCTS, CLAIMS)
DIMENSION, FACT, PRODUCT_DIMENSION = "contract_dimension", "fact_table", "product_dimension"
MONTH = "process_month"


@dataclass(frozen=True)
class Databases:
    """Names of the layers' databases. The catalog has no hyphens; they become underscores there."""

    raw: str = "raw"
    stage: str = "stage"
    analytics: str = "analytics"
    warehouse: str = "warehouse"
    log: str = "operations"


class Layers:
    """The layers' jobs, writing below ``root`` and reading by name."""

    def __init__(self, spark: SparkSession, root: str, databases: Databases = Databases()):
        self.spark, self.root, self.databases = spark, root.rstrip("/"), databases
        layers = (databases.raw, databases.stage, databases.analytics, databases.warehouse, databases.log)
        if len({self.table(name, "t") for name in layers}) < len(layers):
            raise ValueError(f"the layers need databases of their own, not {layers}")
        for name in layers:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.quote(name.replace('-', '_'))}")
        self.log = JobLog(spark, f"{shared_root(spark)}/ledgerlake/job-runs-{databases.log}", self.table(databases.log, "job_runs"))
        self.published: list[tuple[str, str]] = []

    @staticmethod
    def table(database: str, name: str) -> str:
        """A table's name in the catalog."""
        return f"{database.replace('-', '_')}.{name}"

    def read(self, database: str, name: str) -> DataFrame:
        return self.spark.table(self.table(database, name))

    def publish(self, job: str, database: str, name: str, rows, source: str, partition_by: tuple[str, ...] = ()) -> None:
        """Run one job: build ``rows()`` and show them as ``name``."""
        with self.log.job(job, source, f"{database}.{name}") as record:
            version = VersionedTable(self.spark, self.table(database, name), f"{self.root}/{database}/{name}").publish(rows(), partition_by=partition_by)
            record["rows"] = version.rows
        self.published.append((database, name))

    def extract(self, source_dir: str) -> None:
        """Register every source table as the raw layer's latest copy, claim payments typed by the catalog."""
        source = RawTables(self.spark, source_dir)
        for name in EXTRACTED:
            self.publish("extract", self.databases.raw, f"latest_{name}",
                         lambda: typed_claim_payments(source) if name == CLAIMS else source[name], source_dir)

    def stage(self) -> None:
        """Copy the raw layer, the ledger by month. NULL or impossible months stop its job before any write."""
        for name in EXTRACTED:
            raw = f"latest_{name}"
            monthly = name == TRANSACTIONS

            def rows() -> DataFrame:
                latest = self.read(self.databases.raw, raw)
                if monthly:
                    lake.validate_months(latest, MONTH)
                    latest = lake.with_month_partitions(latest, MONTH)
                return latest
            self.publish("stage", self.databases.stage, lake.stage_name(raw), rows, f"{self.databases.raw}.{raw}",
                         lake.PARTITION_COLUMNS if monthly else ())

    def build_analytics(self, hot_key_rows: int = star.HOT_KEY_ROWS) -> None:
        """Build the contract dimension, the fact and the product dimension from the stage."""
        stage, analytics = self.databases.stage, self.databases.analytics
        self.publish("build_dimension", analytics, DIMENSION, lambda: star.contract_dimension(
            *(self.read(stage, name) for name in (CONTRACTS, SPECIAL_CONTRACTS, PARTNERS))), f"{stage}.{CONTRACTS}")

        def fact() -> DataFrame:
            summary = star.transaction_summary(*(self.read(stage, name) for name in (TRANSACTIONS, ACCOUNTS, RATES)))
            path = f"{self.root}/scratch/transaction_summary"
            lake.refresh_table(summary, path)
            stored = self.spark.read.parquet(path)
            return star.fact_table(stored, self.read(analytics, DIMENSION), hot_keys=star.hot_contract_keys(stored, hot_key_rows))
        self.publish("build_fact", analytics, FACT, fact, f"{stage}.{TRANSACTIONS}")
        self.publish("build_dimension", analytics, PRODUCT_DIMENSION, lambda: self.read(stage, PRODUCTS), f"{stage}.{PRODUCTS}")

    def load_warehouse(self) -> None:
        """Load the analytics tables with the warehouse's column types, the fact by month."""
        analytics, target = self.databases.analytics, self.databases.warehouse
        for name in (DIMENSION, PRODUCT_DIMENSION):
            self.publish("load_dimension", target, name, lambda: warehouse.prepare_dimension(self.read(analytics, name)), f"{analytics}.{name}")
        self.publish("load_fact", target, FACT, lambda: warehouse.prepare_fact(self.read(analytics, FACT)), f"{analytics}.{FACT}", (MONTH,))

    def report(self) -> DataFrame:
        """Rows and months of every published name, as a session that wrote none of them reads it."""
        reader = self.spark.newSession()
        counts = []
        for database, name in self.published:
            rows = reader.table(self.table(database, name))
            month = next((F.col(c) for c in rows.columns if c.lower() == MONTH), None)
            counts.append(rows.agg(F.count(F.lit(1)).alias("rows"), (F.lit(None).cast("long") if month is None else F.count_distinct(month)).alias("months"))
                          .select(F.lit(database).alias("database_name"), F.lit(name).alias("table_name"), "rows", "months"))
        found = reduce(DataFrame.unionByName, counts).collect()  # one row per table
        return self.spark.createDataFrame(found, "database_name string, table_name string, rows bigint, months bigint")


def run_layers(spark: SparkSession, source_dir: str, root: str | None = None, databases: Databases = Databases()) -> DataFrame:
    """Run all layers over a source folder and report what every name returns."""
    layers = Layers(spark, root or run_folder(spark, "layers"), databases)
    layers.extract(source_dir)
    layers.stage()
    layers.build_analytics()
    layers.load_warehouse()
    return layers.report()
