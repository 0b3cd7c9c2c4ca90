"""JDBC warehouse loads against an embedded Derby database inside the Spark JVM."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.sinks.jdbc import JdbcTarget, load_dimension_jdbc, load_fact_jdbc
from ledgerlake.sinks.lake import InvalidMonthError
from tests.helpers import normalized

# Derby spells some warehouse types differently, and Spark binds NULL text as CLOB.
DERBY_TYPES = {"DOUBLE PRECISION": "DOUBLE", "BYTEA": "BLOB", "VARCHAR": "CLOB"}


@pytest.fixture()
def target(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/warehouse;create=true"
    return JdbcTarget(spark, url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}, DERBY_TYPES)


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_dimension_refresh(spark, target):
    schema = "id bigint, level smallint, code binary, price decimal(12,4), since date"
    three = spark.createDataFrame([(1, 1, bytearray(b"A"), Decimal("1.5"), dt.date(1753, 1, 1)),
                                   (2, None, None, None, None), (3, 3, bytearray(b"C"), Decimal("2"), None)], schema)
    two = spark.createDataFrame([(4, 4, bytearray(b"D"), Decimal("4.25"), dt.date(2020, 2, 29)),
                                 (5, 5, bytearray(b"E"), None, None)], schema)
    load_dimension_jdbc(three, target, "dim_product")
    loaded = load_dimension_jdbc(two, target, "dim_product")
    assert [c.lower() for c in loaded.columns] == ["id", "level", "code", "price", "since"]
    assert _rows(loaded) == normalized([(4, 4, "D", Decimal("4.25"), dt.date(2020, 2, 29)),
                                        (5, 5, "E", None, None)])


def test_fact_replaces_months_in_one_transaction(spark, target):
    schema = "id int, process_month int, amount decimal(31,8)"
    first = spark.createDataFrame([(1, 202201, Decimal(1)), (2, 202202, Decimal(2)), (3, 202202, Decimal(3))], schema)
    batch = spark.createDataFrame([(4, 202202, Decimal(4)), (5, 202203, Decimal(5))], schema)
    load_fact_jdbc(first, target, "fact", "process_month")
    load_fact_jdbc(batch, target, "fact", "process_month")
    loaded = load_fact_jdbc(batch, target, "fact", "process_month")
    expected = normalized([(1, 202201, Decimal(1)), (4, 202202, Decimal(4)), (5, 202203, Decimal(5))])
    assert _rows(loaded) == expected
    with pytest.raises(InvalidMonthError):
        load_fact_jdbc(spark.createDataFrame([(6, 202213, Decimal(6))], schema), target, "fact", "process_month")
    assert _rows(load_fact_jdbc(spark.createDataFrame([], schema), target, "fact", "process_month")) == expected
    # An insert that fails inside the transaction leaves the previous rows.
    with pytest.raises(Exception):
        target.execute(['DELETE FROM "fact"', 'INSERT INTO "fact" SELECT * FROM "no_such_table"'])
    assert _rows(target.read("fact")) == expected


def test_columns_are_matched_by_name(spark, target):
    load_dimension_jdbc(spark.createDataFrame([(1, 2)], "id int, level int"), target, "dim_order")
    loaded = load_dimension_jdbc(spark.createDataFrame([(3, 4)], "level int, id int"), target, "dim_order")
    assert _rows(loaded) == normalized([(4, 3)])


def test_failed_write_leaves_no_staging_table(spark, target):
    rows = spark.createDataFrame([(1,)], "id int")
    load_dimension_jdbc(rows, target, "dim_failed")
    with pytest.raises(Exception, match="made to fail"):
        load_dimension_jdbc(rows.withColumn("id", F.raise_error(F.lit("made to fail")).cast("int")), target, "dim_failed")
    tables = (spark.read.format("jdbc").option("url", target.url).option("query", "SELECT TABLENAME FROM SYS.SYSTABLES")
              .options(**target.properties).load())
    assert tables.where("lower(TABLENAME) like 'stg_%'").isEmpty()
    assert _rows(target.read("dim_failed")) == normalized([(1,)])
