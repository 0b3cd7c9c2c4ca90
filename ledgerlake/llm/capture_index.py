"""WARC archives with a two-level index of their captures.

Archives are written where the pages are: every record is a gzip member of its own, and
a payload stored before is only referred to. The index sorts all captures by their URL
with the host reversed (``org,example)/page``), so a site's pages stand together. It keeps
them in compressed blocks, and in a sparse directory the first and last key of each block.
A lookup searches the directory, reads the blocks that may hold its keys, and then just
the bytes of the records found.

All files lie below one folder that every machine reaches, and are opened through
``pyarrow.fs``. A task that is run again writes new files; those of lost attempts are
never referred to.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.text import slices, utf8_values

#: Payloads from this size on are stored once and referred to by their copies.
REFER_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 3000

_ENTRY = "capture_key string, record_id long, archive string, start long, length long"
_DIRECTORY = "first_key string, last_key string, file string, start long, length long"
_CAPTURE = ("url string, record_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def capture_key(url: str | None) -> str:
    """The URL's sort key: host labels reversed, then path and query, in lower case.

    A missing URL has the empty key; one that cannot be split is its own key.
    """
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.lower()
    if not host:
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){parts.path or '/'}{query}".lower()


def _record(kind: str, record_id: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:capture:{record_id}>", *(f"{name}: {value}" for name, value in headers),
             f"Content-Length: {len(block)}", "", ""]
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + pack.flush()


def _page_record(record_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    headers = [("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if url is not None:
        headers.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        return _record("response", str(record_id), headers, http + payload)
    headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                ("WARC-Refers-To", f"<urn:capture:{refers_to}>")]
    return _record("revisit", str(record_id), headers, http)


def _open(folder: str) -> tuple[FileSystem, str]:
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    return files, path


def _write_pages(folder: str, date: str):
    """Task function: write the rows to archives, and return where each record lies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        out, name, start = None, "", 0
        for batch in batches:
            for part in slices(batch, 2, 4 << 20):
                entries = []
                ids, urls, digests, refers = (part.column(i).to_pylist() for i in (0, 1, 3, 4))
                for record_id, url, payload, digest, refers_to in zip(ids, urls, utf8_values(part.column(2)), digests, refers, strict=True):
                    if out is None:
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out, start = files.open_output_stream(f"{path}/{name}", compression=None), 0
                        start += out.write(_record("warcinfo", name, [("WARC-Date", date), ("Content-Type", "application/warc-fields")],
                                                   b"format: WARC File Format 1.1\r\n"))
                    record = _page_record(record_id, url, payload, digest, refers_to, date)
                    out.write(record)
                    entries.append((capture_key(url), record_id, name, start, len(record)))
                    start += len(record)
                    if start >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*entries, strict=True)],
                                                 ["capture_key", "record_id", "archive", "start", "length"])
        if out is not None:
            out.close()
    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page below ``folder``, with a table of where each lies.

    Of pages with equal payloads of ``REFER_BYTES`` or more, the one with the largest id
    stores it and the others refer to it; a page without an id stores its own. A null payload is empty; a null URL is left out
    of the record. ``date`` is the time of capture that records carry.
    """
    payload = F.coalesce(pages[payload_col].cast("string"), F.lit(""))
    rows = pages.select(pages[id_col].cast("long").alias("record_id"), pages[url_col].cast("string").alias("url"), payload.alias("payload"),
                        F.sha1(payload.cast("binary")).alias("digest"))
    stored = (rows.where(F.octet_length("payload") >= REFER_BYTES).groupBy("digest")
              .agg(F.max("record_id").alias("stored_id"), F.count("*").alias("pages")).where("pages > 1"))
    (rows.join(stored, "digest", "left")
     .select("record_id", "url", "payload", "digest", F.when(F.col("stored_id") != F.col("record_id"), F.col("stored_id")).alias("refers_to"))
     .mapInArrow(_write_pages(f"{folder}/archives", date), _ENTRY).write.parquet(f"{folder}/entries"))


def _write_blocks(folder: str, block_lines: int):
    """Task function: pack sorted entries into compressed blocks; return a directory row for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        name, start, lines, directory = f"{uuid.uuid4().hex}.cdx.gz", 0, [], []
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            def close_block() -> None:
                nonlocal start
                pack = zlib.compressobj(6, wbits=31)
                block = pack.compress("".join(json.dumps(line) + "\n" for line in lines).encode()) + pack.flush()
                out.write(block)
                directory.append((lines[0][0], lines[-1][0], name, start, len(block)))
                start += len(block)
                lines.clear()

            for batch in batches:
                for line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    lines.append(line)
                    if len(lines) == block_lines:
                        close_block()
            if lines:
                close_block()
        if directory:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*directory, strict=True)],
                                             ["first_key", "last_key", "file", "start", "length"])
    return run


def build_index(spark: SparkSession, folder: str, block_lines: int = BLOCK_LINES) -> None:
    """Sort the captures of the archives below ``folder`` into blocks and write their directory.

    Captures are dealt out by ranges of key and id, so one host or one URL may fill many blocks.
    """
    (spark.read.parquet(f"{folder}/entries").repartitionByRange("capture_key", "record_id")
     .sortWithinPartitions("capture_key", "record_id")
     .mapInArrow(_write_blocks(f"{folder}/blocks", block_lines), _DIRECTORY).write.parquet(f"{folder}/directory"))


def _search_directory(folder: str):
    """Task function over sorted keys: the blocks that may hold each key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(f"{folder}/directory")
        table = ds.dataset(path, filesystem=files, format="parquet")
        for batch in batches:
            keys = batch.column(0).to_pylist()
            if not keys:
                continue
            # Only the part of the directory that this batch's keys span.
            blocks = table.to_table(filter=(pc.field("last_key") >= min(keys)) & (pc.field("first_key") <= max(keys))).to_pylist()
            blocks.sort(key=lambda block: (block["first_key"], block["last_key"]))
            firsts, lasts = ([block[name] for block in blocks] for name in ("first_key", "last_key"))
            found = [(key, *(blocks[at][name] for name in ("file", "start", "length")))
                     for key in keys for at in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found, strict=True)],
                                                 ["capture_key", "file", "start", "length"])
    return run


def _search_blocks(folder: str):
    """Task function over keys sorted by block: the entries of each key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        block, lines, keys = None, [], []
        for batch in batches:
            found = []
            for key, file, start, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if block != (file, start):
                    with files.open_input_file(f"{path}/{file}") as source:
                        data = zlib.decompress(source.read_at(length, start), wbits=31)
                    lines = [json.loads(line) for line in data.splitlines()]
                    keys, block = [line[0] for line in lines], (file, start)
                found += lines[bisect_left(keys, key):bisect_right(keys, key)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found, strict=True)],
                                                 ["capture_key", "record_id", "archive", "start", "length"])
    return run


def parse_record(data: bytes) -> dict:
    """A page's record from its gzip member; the payload of a stored one is checked against its digest."""
    head, block = zlib.decompress(data, wbits=31).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    named = lambda name: fields.get(name, "").removeprefix("<urn:capture:").removesuffix(">")
    number = lambda name: int(named(name)) if named(name) not in ("", str(None)) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return {"url": fields.get("WARC-Target-URI"), "record_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]), "payload_digest": digest,
            "payload": None if revisit else payload}


def _read_records(folder: str, payloads: bool):
    """Task function: range-read each entry's record from its archive."""
    names = [field.strip().split(" ")[0] for field in _CAPTURE.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        archive, source = None, None
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part, records = batch.slice(first, 256), []
                for name, start, length in zip(*(part.column(column).to_pylist() for column in ("archive", "start", "length")), strict=True):
                    if name != archive:
                        if source is not None:
                            source.close()
                        archive, source = name, files.open_input_file(f"{path}/{name}")
                    record = parse_record(source.read_at(length, start))
                    records.append(record if payloads else record | {"payload": None})
                types = {"payload": pa.binary(), "refers_to": pa.int64(), "url": pa.string()}
                yield pa.RecordBatch.from_arrays([pa.array([record[name] for record in records], types.get(name)) for name in names], names)
        if source is not None:
            source.close()
    return run


def find_captures(spark: SparkSession, folder: str, urls: DataFrame, url_col: str = "url", payloads: bool = True) -> DataFrame:
    """All captures of the given URLs, read from the archives below ``folder``.

    URLs with equal keys count once; a null URL finds the captures without one. Copies carry
    the size and digest of the payload they refer to, but no payload. Without ``payloads``,
    records are read and checked, but their content is not returned.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([capture_key(url) for url in batch.column(0).to_pylist()], pa.string())], ["capture_key"])

    wanted = urls.select(urls[url_col].cast("string").alias("url")).mapInArrow(keys, "capture_key string").distinct()
    blocks = (wanted.repartitionByRange("capture_key").sortWithinPartitions("capture_key")
              .mapInArrow(_search_directory(folder), "capture_key string, file string, start long, length long"))
    entries = (blocks.repartition("file", "start").sortWithinPartitions("file", "start", "capture_key")
               .mapInArrow(_search_blocks(f"{folder}/blocks"), _ENTRY))
    # Neighbouring records are read by one task, about a megabyte at a time.
    return (entries.repartition("archive", F.floor(F.col("start") / (1 << 20))).sortWithinPartitions("archive", "start")
            .mapInArrow(_read_records(f"{folder}/archives", payloads), _CAPTURE))
