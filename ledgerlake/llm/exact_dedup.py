"""Exact deduplication by grace hashing: equal texts are found by comparing whole contents.

Every task first merges the copies it meets, so a text repeated in a third of all
rows reaches the shuffle once per table of a task, not once per row. After the shuffle
on the digest, each task merges the rest in an open-addressing table; when the table
outgrows its memory, its entries and all further ones are split by digest over spill
files, which are merged one at a time, and split again if need be.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.llm.text import slices, utf8_values

WHITE_SPACE = " \t\n\x0b\f\r"
TABLE_BYTES = 48 << 20
FAN_OUT = 16

_CLASSES = "text_sha256 string, keep_id long, group_size long"
_PARTIAL = "digest binary, content binary, chars long, keep_id long, group_size long"

# One class of equal texts: digest, content, code points and id of the row that stays, rows;
# and, where whole rows are kept, that row.
Entry = tuple


def _precedence(entry: Entry) -> tuple[int, bool, int]:
    """The longest text stays, then the smallest id; null comes last."""
    return entry[2], entry[3] is not None, -(entry[3] or 0)


class ContentTable:
    """Open-addressing hash table of text classes, keyed by complete content."""

    def __init__(self) -> None:
        self._slots: list[Entry | None] = [None] * 1024
        self.used = 0
        self.bytes = 0

    def add(self, entry: Entry) -> None:
        """Merge an entry into the class with the same content, or start one."""
        at = self._find(entry)
        known = self._slots[at]
        if known is None:
            self._slots[at] = entry
            self.used += 1
            self.bytes += len(entry[1]) + sum(map(len, entry[5:])) + 300
            if 3 * self.used > 2 * len(self._slots):
                self._grow()
        else:
            stays = max(known, entry, key=_precedence)
            self._slots[at] = (*known[:2], *stays[2:4], known[4] + entry[4], *stays[5:])

    def _find(self, entry: Entry) -> int:
        mask = len(self._slots) - 1
        at = int.from_bytes(entry[0][-8:]) & mask
        while (known := self._slots[at]) is not None and known[1] != entry[1]:
            at = (at + 1) & mask
        return at

    def _grow(self) -> None:
        entries = list(self)
        self._slots = [None] * (2 * len(self._slots))
        for entry in entries:
            self._slots[self._find(entry)] = entry

    def __iter__(self) -> Iterator[Entry]:
        return (entry for entry in self._slots if entry is not None)


def merge_entries(entries: Iterable[Entry], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Entry]:
    """One entry per distinct content, holding at most about ``table_bytes`` in memory.

    ``level`` counts the splits so far; each takes other bits of the digest. Spill files
    lie in the task's own temporary folder and go when it has read them.
    """
    table, entries = ContentTable(), iter(entries)
    for entry in entries:
        table.add(entry)
        if table.bytes > table_bytes and level < 32:
            break
    else:
        yield from table
        return
    with tempfile.TemporaryDirectory(prefix="text-classes-") as folder:
        names = [f"{folder}/{bucket}" for bucket in range(FAN_OUT)]
        files = [open(name, "wb") for name in names]
        for source in (table, entries):
            for entry in source:
                pickle.dump(entry, files[(entry[0][level // 2] >> 4 * (level % 2)) % FAN_OUT])
        for file in files:
            file.close()
        del table
        for name in names:
            yield from merge_entries(_read(name), table_bytes, level + 1)


def _read(name: str) -> Iterator[Entry]:
    with open(name, "rb") as file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def _local_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the copies within a task, passing the table on whenever it is full."""
    white = WHITE_SPACE.encode()
    table = ContentTable()
    for batch in batches:
        for part in slices(batch, 1, 4 << 20):
            for row_id, text, chars in zip(part.column(0).to_pylist(), utf8_values(part.column(1)),
                                           part.column(2).to_pylist(), strict=True):
                content = text.translate(None, white)
                table.add((hashlib.sha256(content).digest(), content, chars, row_id, 1))
            if table.bytes > TABLE_BYTES // 2:
                yield from _to_batches(table)
                table = ContentTable()
    yield from _to_batches(table)


def _to_batches(entries: Iterable[Entry]) -> Iterator[pa.RecordBatch]:
    names = ["digest", "content", "chars", "keep_id", "group_size"]
    types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    rows: list[Entry] = []
    size = 0
    for entry in entries:
        rows.append(entry)
        size += len(entry[1])
        if size > 8 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names)


def _final_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def entries() -> Iterator[Entry]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                yield from zip(*(column.to_pylist() for column in batch.slice(start, 512).columns), strict=True)

    rows: list[tuple[str, int, int]] = []
    for digest, _, _, keep_id, size in merge_entries(entries()):
        rows.append((digest.hex(), keep_id, size))
        if len(rows) == 10_000:
            yield _class_batch(rows)
            rows = []
    if rows:
        yield _class_batch(rows)


def _class_batch(rows: list[tuple[str, int, int]]) -> pa.RecordBatch:
    digests, ids, sizes = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(digests), pa.array(ids, pa.int64()), pa.array(sizes)], ["text_sha256", "keep_id", "group_size"])


def text_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: its SHA-256, the id of the row that stays and the rows it has.

    Texts are equal when they agree in everything but white space; null counts as empty.
    The row with the most code points stays, then the one with the smallest id, null last.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(docs[id_col].cast("long").alias("id"), text.alias("text"), F.length(text).cast("long").alias("chars"))
    return (rows.mapInArrow(_local_copies, _PARTIAL)
            .repartition("digest").mapInArrow(_final_classes, _CLASSES))


def text_digest(text: F.Column | str) -> F.Column:
    """SHA-256 of a text without its white space."""
    return F.sha2(F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), WHITE_SPACE, ""), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id that stays for its text, how many rows share it, and whether this row stays.

    Rows that repeat the id and text of the row that stays are all marked as staying. A null
    id stays if its text is the longest, or if the class has no other; ``keep_id`` is null then.
    An empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    copies = (text_classes(docs, id_col, text_col).where("group_size > 1")
              .withColumnRenamed("keep_id", "class_keep_id").withColumnRenamed("group_size", "class_size"))
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), text_digest(docs[text_col].cast("string")).alias("text_sha256"))
    keep = F.when(F.col("class_size").isNotNull(), F.col("class_keep_id")).otherwise(F.col("doc_id"))
    return rows.join(copies, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("class_size", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each text, with all its columns: that with the most code points, then the smallest id.

    Decided per row, not per id: repeated rows go, other texts under the same id stay, and so
    do texts without an id. Whole rows go through the merge, so no text is joined again.
    """
    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)
    schema = to_arrow_schema(docs.schema)
    white = WHITE_SPACE.encode()

    def entry(row: tuple, rows: int) -> Entry:
        text = row[text_at] or ""
        content = text.encode("utf-8", "surrogatepass").translate(None, white)
        return hashlib.sha256(content).digest(), content, len(text), row[id_at], rows, pickle.dumps(row)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable()
        for batch in batches:
            for part in slices(batch, text_at, 4 << 20):
                for row in zip(*(column.to_pylist() for column in part.columns), strict=True):
                    table.add(entry(row, 1))
                if table.bytes > TABLE_BYTES // 2:
                    yield from packed(table)
                    table = ContentTable()
        yield from packed(table)

    def packed(table: ContentTable) -> Iterator[pa.RecordBatch]:
        # The content is made again from the row, so every text is sent once.
        for chunk in _chunks(table, 8 << 20):
            yield pa.RecordBatch.from_arrays([pa.array([e[0] for e in chunk]), pa.array([e[4] for e in chunk]), pa.array([e[5] for e in chunk])],
                                             ["digest", "group_size", "row"])

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry(pickle.loads(row), size) for batch in batches for part in slices(batch, 2, 4 << 20)
                   for size, row in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True))
        for chunk in _chunks(merge_entries(entries), 8 << 20):
            columns = zip(*(pickle.loads(e[5]) for e in chunk), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)], schema=schema)

    return (docs.mapInArrow(local, "digest binary, group_size long, row binary")
            .repartition("digest").mapInArrow(final, docs.schema))


def _chunks(entries: Iterable[Entry], most_bytes: int) -> Iterator[list[Entry]]:
    """Entries with whole rows, in lists of about ``most_bytes``."""
    chunk: list[Entry] = []
    size = 0
    for entry in entries:
        chunk.append(entry)
        size += len(entry[5])
        if size > most_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
