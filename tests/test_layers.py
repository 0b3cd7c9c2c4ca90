"""Layers linked by names alone, and tables published as versions."""

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans.layers import Databases, Layers, run_layers
from ledgerlake.plans import expected_sql
from ledgerlake.operators import expected_sql as operator_sql
from tests.helpers import duckdb_rows

# The log keeps the records of all runs under one name, so these tests use a name of their own.
NAMES = Databases("raw-test", "stage-test", "analytics_test", "warehouse_test", f"operations_{uuid.uuid4().hex}")


def expected_counts(folder):
    sources = {"transaction_data", "account_info", "exchange_rates", "contract_data", "special_contract_data", "partner_info", "product_info"}
    sql = {name: f"SELECT * FROM {name}" for name in sources} | {"claim_payments": expected_sql("conform_schema_lenient")}
    built = {"contract_dimension": operator_sql("contract_dimension"), "fact_table": operator_sql("fact_table"), "product_dimension": "SELECT * FROM product_info"}
    counts = {}
    for name, query in (sql | built).items():
        columns, rows = duckdb_rows(query, folder)
        months = [i for i, column in enumerate(columns) if column.lower() == "process_month"]
        counts[name] = len(rows), len({row[months[0]] for row in rows} - {None}) if months else None
    return {("raw-test", f"latest_{name}", *counts[name]) for name in sql} | {("stage-test", name, *counts[name]) for name in sql} | {
        (database, name, *counts[name]) for database in ("analytics_test", "warehouse_test") for name in built}


def test_failed_job_is_logged_and_changes_no_name(spark, tmp_path):
    layers = Layers(spark, f"{tmp_path}/layers", NAMES)
    layers.publish("load", "warehouse_test", "steady", lambda: spark.range(3), "made up")
    failing = lambda: spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")).cast("long")))
    with pytest.raises(Exception, match="made to fail"):
        layers.publish("load", "warehouse_test", "steady", failing, "made up")
    assert spark.table("warehouse_test.steady").count() == 3
    assert [row.status for row in layers.log.records().where(F.col("run_id") == layers.log.run_id).orderBy("started_at").collect()] == ["succeeded", "failed"]
