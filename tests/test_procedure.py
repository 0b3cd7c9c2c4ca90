"""Stored-procedure results read in parallel, one partition per call."""

import uuid

import duckdb

from ledgerlake.plans.stage import replace_extracted_months
from ledgerlake.sinks import lake
from ledgerlake.sources.procedure import read_procedure


class ReadOnly:
    def __init__(self, path):
        self.path = path

    def __call__(self):
        return duckdb.connect(self.path, read_only=True)


def test_calls_run_as_partitions(spark, tmp_path):
    database = str(tmp_path / "source.duckdb")
    with duckdb.connect(database) as con:
        con.execute("CREATE TABLE t AS SELECT * FROM (VALUES (1, 'a', NULL), (2, 'b', NULL), (3, NULL, NULL)) v(id, s, n)")
        con.execute("CREATE MACRO rows_of(lo, hi) AS TABLE SELECT id, s, n FROM t WHERE id BETWEEN lo AND hi")
    calls = ["SELECT * FROM rows_of(1, 2)", "SELECT * FROM rows_of(3, 3)", "SELECT * FROM rows_of(9, 9)"]
    df = read_procedure(spark, ReadOnly(database), calls, ["id", "s", "n"], fetch_size=1,
                        source_name="test_procedure")
    assert df.rdd.getNumPartitions() == 3
    assert df.dtypes == [("id", "string"), ("s", "string"), ("n", "string")]
    assert sorted(tuple(r) for r in df.collect()) == [("1", "a", None), ("2", "b", None), ("3", None, None)]


class Counted(ReadOnly):
    """Connections whose calls each leave a file."""

    def __init__(self, path, folder):
        super().__init__(path)
        self.folder = folder

    def __call__(self):
        connection = super().__call__()
        return type("Connection", (), {
            "cursor": lambda self: self, "fetchmany": lambda self, size: connection.fetchmany(size), "close": lambda self: connection.close(),
            "execute": lambda _, statement: (open(f"{self.folder}/{uuid.uuid4().hex}", "w").write(statement), connection.execute(statement))})()


def test_only_wanted_months_are_called_and_replaced(spark, tmp_path):
    """Months and texts are made up for the test."""
    database, made = str(tmp_path / "source.duckdb"), tmp_path / "calls"
    made.mkdir()
    with duckdb.connect(database) as con:
        con.execute("CREATE TABLE t AS SELECT * FROM (VALUES (202101, 'new a'), (202101, ' b '), (202102, 'new c'), (202103, NULL)) v(process_month, s)")
        con.execute("CREATE MACRO of_month(m) AS TABLE SELECT * FROM t WHERE process_month = m")
    stored = spark.createDataFrame([(202101, "old"), (202102, "old"), (202103, "old")], "process_month int, s string")
    lake.write_months(stored, f"{tmp_path}/ledger", "process_month")
    extract = lambda months: read_procedure(spark, Counted(database, str(made)), [f"SELECT * FROM of_month({month})" for month in months], stored.columns, source_name="test_months")
    for months, calls in (([], 0), ([202101, 202103], 2)):
        replace_extracted_months(extract, months, f"{tmp_path}/ledger", "process_month", stored.schema)
        assert len(list(made.iterdir())) == calls
    found = lake.read_months(spark, f"{tmp_path}/ledger", stored.schema).collect()
    assert sorted(map(tuple, found), key=str) == [(202101, " b "), (202101, "new a"), (202102, "old"), (202103, None)]


def test_no_calls_no_rows(spark, tmp_path):
    assert read_procedure(spark, ReadOnly("never opened"), [], ["a"], source_name="test_no_calls").collect() == []
