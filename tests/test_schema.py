"""Typing text by a catalog, and load-time type conversions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from ledgerlake.functions.schema import (
    MissingColumnError, SchemaConversionError, binary_to_string, conform_schema,
    conversion_failures, create_table_ddl, rename_field, trim_columns, warehouse_columns,
    widen_smallint,
)

DECLARED = [("qty", "int"), ("amount", "decimal(18,2)"), ("paid_on", "date"),
            ("flag", "boolean"), ("big", "bigint"), ("note", "string"), ("settled_at", "timestamp")]


@pytest.fixture()
def text_rows(spark):
    # Made-up procedure output for this test, with deliberately malformed values.
    rows = [
        (" 7 ", "1234.50", "2021-02-28", "TRUE", "+12", " keep ", "x1"),
        ("x", "1,234.50", "28/02/2021", "Y", "99999999999999999999", "a", "x2"),
        ("1.5", "n/a", "20210228", "no", "-3", None, "x3"),
        (None, "-0.5", "2021-02-30", "maybe", "", "b", "x4"),
        ("", "12.345", None, "0", "7", "c", "x5"),
    ]
    return spark.createDataFrame(rows, "Qty string, Amount string, Paid_On string, Flag string, "
                                       "Big string, Note string, Extra string")


def test_lenient_conversion(spark, text_rows):
    out = conform_schema(text_rows, DECLARED)
    assert out.columns == ["Qty", "Amount", "Paid_On", "Flag", "Big", "Note", "Extra"]
    types = dict(out.dtypes)
    assert types == {"Qty": "int", "Amount": "decimal(18,2)", "Paid_On": "date", "Flag": "boolean",
                     "Big": "bigint", "Note": "string", "Extra": "string"}
    rows = [tuple(r) for r in out.collect()]
    assert [r[0] for r in rows] == [7, None, None, None, None]
    assert [r[1] for r in rows] == [Decimal("1234.50"), None, None, Decimal("-0.50"), None]
    assert [r[2] for r in rows] == [dt.date(2021, 2, 28), None, None, None, None]
    assert [r[3] for r in rows] == [True, True, False, None, False]
    assert [r[4] for r in rows] == [12, None, -3, None, 7]
    assert [r[5] for r in rows] == [" keep ", "a", None, "b", "c"]


def test_strict_conversion_names_columns(spark, text_rows):
    with pytest.raises(SchemaConversionError) as err:
        conform_schema(text_rows, DECLARED, strict=True)
    for column in ("Qty", "Amount", "Paid_On", "Flag", "Big"):
        assert column in str(err.value)
    clean = text_rows.where("Extra = 'x1'")
    assert conform_schema(clean, DECLARED, strict=True).count() == 1


def test_failure_counts(spark, text_rows):
    counts = {r["column_name"]: (r["non_null"], r["failures"]) for r in
              conversion_failures(text_rows, DECLARED).collect()}
    assert counts == {"Qty": (4, 3), "Amount": (5, 3), "Paid_On": (4, 3), "Flag": (5, 1),
                      "Big": (5, 2), "Note": (4, 0)}


def test_load_conversions(spark):
    df = spark.createDataFrame([(1, 2, bytearray(b"TRF-00012"), Decimal("1.2345")),
                                (None, None, bytearray(b"\xff\xfe"), None),
                                (3, None, None, None)],
                               "a smallint, b tinyint, code binary, p decimal(12,4)")
    widened = widen_smallint(df)
    assert widened.dtypes == [("a", "int"), ("b", "tinyint"), ("code", "binary"), ("p", "decimal(12,4)")]
    assert [r["a"] for r in widened.collect()] == [1, None, 3]
    text = binary_to_string(df).collect()
    assert text[0]["code"] == "TRF-00012" and text[1]["code"] is not None and text[2]["code"] is None
    assert widen_smallint(df.select("b", "p")).dtypes == df.select("b", "p").dtypes


def test_rename_and_trim(spark):
    df = spark.createDataFrame([("  a\t ", 1), ("   ", 2), (None, 3)], "c string, product_year int")
    assert rename_field(df, "product_year", "product_annum").columns == ["c", "product_annum"]
    with pytest.raises(MissingColumnError):
        rename_field(df, "missing", "x")
    assert [r["c"] for r in trim_columns(df, ["c"]).collect()] == ["a\t", "", None]


def test_warehouse_types():
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("Flag", T.BooleanType()), ("tiny", T.ByteType()), ("small", T.ShortType()), ("i", T.IntegerType()),
        ("l", T.LongType()), ("f", T.FloatType()), ("d", T.DoubleType()), ("m", T.DecimalType(38, 8)),
        ("ts", T.TimestampType()), ("day", T.DateType()), ("s", T.StringType()), ("b", T.BinaryType()),
        ("arr", T.ArrayType(T.IntegerType()))]])
    assert [t for _, _, t in warehouse_columns(schema)] == [
        "BOOLEAN", "SMALLINT", "SMALLINT", "INTEGER", "BIGINT", "REAL", "DOUBLE PRECISION",
        "DECIMAL(38,8)", "TIMESTAMP", "DATE", "VARCHAR", "BYTEA", "VARCHAR"]
    assert warehouse_columns(schema)[0] == (1, "Flag", "BOOLEAN")
    assert create_table_ddl("fact", schema).startswith('CREATE TABLE IF NOT EXISTS "fact" ("Flag" BOOLEAN')


def test_binary_as_hex(spark):
    df = spark.createDataFrame([(bytearray(b"\xff\x00A"),), (None,)], "code binary")
    assert [r["code"] for r in binary_to_string(df, encoding="hex").collect()] == ["FF0041", None]
