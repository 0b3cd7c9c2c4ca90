"""Stored-procedure results read in parallel on executors.

A procedure call cannot be split, so parallelism comes from several calls
(for example one per month): each call is one input partition, executed by a
task that opens its own DB-API connection, runs the call and streams the rows
in ``fetchmany`` batches, which reach Spark as Arrow batches. Every value arrives
as nullable text, as a result set fetched column by column would; typing happens
afterwards against the catalog (:func:`ledgerlake.functions.schema.conform_schema`).

Where a procedure takes a value, such as a month, the calls given decide what the source is
asked for; filters on the result run in Spark. (Spark keeps a Python source's pushed filters
per table, not per query, so two reads of one source would get each other's calls.)

A failed task is retried by Spark and repeats its call, so the procedures
must be read-only. The connection factory is pickled to the executors, so
the modules it uses must be importable there.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType


class CallPartition(InputPartition):
    """One procedure call, executed by one task."""

    def __init__(self, index: int, statement: str):
        super().__init__(index)
        self.statement = statement


class _ProcedureReader(DataSourceReader):
    def __init__(self, connect: Callable, options: dict, schema: StructType):
        self.connect = connect
        self.calls = json.loads(options["calls"])
        self.fetch_size = int(options.get("fetch_size", "10000"))
        self.names = schema.fieldNames()

    def partitions(self) -> list[CallPartition]:
        return [CallPartition(i, call) for i, call in enumerate(self.calls)]

    def read(self, partition: CallPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark reads once even where there is no call
            return
        conn = self.connect()
        try:
            cursor = conn.cursor()
            cursor.execute(partition.statement)
            while True:
                batch = cursor.fetchmany(self.fetch_size)
                if not batch:
                    break
                if len(batch[0]) != len(self.names):
                    raise ValueError(f"call {partition.statement!r} returned {len(batch[0])} columns, expected {len(self.names)}")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None if v is None else str(v) for v in column], pa.string()) for column in zip(*batch)], self.names)
        finally:
            conn.close()


class ProcedureSource(DataSource):
    """Spark data source running procedure calls; see :func:`read_procedure`.

    Options: ``columns`` (JSON list of result column names), ``calls`` (JSON
    list of statements, one partition each), ``fetch_size``.
    """

    connect: Callable | None = None

    @classmethod
    def name(cls) -> str:
        return "stored_procedure"

    def schema(self) -> StructType:
        return StructType([StructField(c, StringType(), True) for c in json.loads(self.options["columns"])])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ProcedureReader(type(self).connect, self.options, schema)


def read_procedure(spark: SparkSession, connect: Callable, calls: Sequence[str],
                   columns: Sequence[str], fetch_size: int = 10000,
                   source_name: str = "stored_procedure") -> DataFrame:
    """Run ``calls`` in parallel (one partition each) and return their rows as text.

    ``connect`` is a picklable function returning a DB-API connection;
    ``columns`` names the result columns, which every call must return.
    """
    # The reader runs in Python workers; ship this module with it so the
    # executors need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    source = type(f"ProcedureSource_{source_name}", (ProcedureSource,), {
        "connect": staticmethod(connect),
        "name": classmethod(lambda cls: source_name),
    })
    spark.dataSource.register(source)
    return (spark.read.format(source_name)
            .option("columns", json.dumps(list(columns)))
            .option("calls", json.dumps(list(calls)))
            .option("fetch_size", str(fetch_size))
            .load())
