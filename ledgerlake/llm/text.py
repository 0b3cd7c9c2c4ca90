"""Reading text columns inside tasks as Arrow batches of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def utf8_values(column: pa.Array) -> list[bytes]:
    """The column's strings as UTF-8 bytes; null counts as the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: int, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts in ``column`` hold about ``slice_bytes`` each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes + 16, dtype=np.int64) // slice_bytes
    starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              scan: Callable[[list[int], list[bytes]], dict[str, list]], slice_bytes: int = 2 << 20) -> DataFrame:
    """Apply ``scan(ids, texts)`` to slices of every task's rows, without a shuffle.

    Only the two named columns are read, so other columns of ``docs`` cannot clash
    with the result's. ``scan`` returns the result's columns by name; a slice ends at
    about ``slice_bytes`` of text, which bounds memory when texts are long.
    """
    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    fields = docs.sparkSession.createDataFrame([], schema).schema
    types = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, slice_bytes):
                columns = scan(part.column(0).to_pylist(), utf8_values(part.column(1)))
                yield pa.RecordBatch.from_arrays([pa.array(columns[field.name], field.type) for field in types], schema=types)

    return source.mapInArrow(run, schema)
