"""Names and readers of the raw input tables of the ledger warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six columns that identify a contract.
CONTRACT_KEY = (
    "company_id", "company_version", "branch_id", "branch_version",
    "contract_number", "contract_year",
)

TRANSACTIONS = "transaction_data"
CONTRACTS = "contract_data"
SPECIAL_CONTRACTS = "special_contract_data"
PARTNERS = "partner_info"
ACCOUNTS = "account_info"
RATES = "exchange_rates"
PRODUCTS = "product_info"
CLAIM_PAYMENTS_RESULT = "proc_claim_payments"
CATALOG = "catalog_columns"

RAW_TABLES = (TRANSACTIONS, CONTRACTS, SPECIAL_CONTRACTS, PARTNERS, ACCOUNTS, RATES,
              PRODUCTS, CLAIM_PAYMENTS_RESULT, CATALOG)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


class RawTables:
    """Lazy access to the raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]

    @property
    def transactions(self) -> DataFrame:
        return self[TRANSACTIONS]

    @property
    def contracts(self) -> DataFrame:
        return self[CONTRACTS]

    @property
    def special_contracts(self) -> DataFrame:
        return self[SPECIAL_CONTRACTS]

    @property
    def partners(self) -> DataFrame:
        return self[PARTNERS]

    @property
    def accounts(self) -> DataFrame:
        return self[ACCOUNTS]

    @property
    def rates(self) -> DataFrame:
        return self[RATES]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def claim_payments_result(self) -> DataFrame:
        return self[CLAIM_PAYMENTS_RESULT]

    @property
    def catalog(self) -> DataFrame:
        return self[CATALOG]
