"""SimHash near-duplicates through deletion-variant signatures.

Two fingerprints within ``max_distance`` bits that are cut into ``max_distance // 2 + 1``
segments differ by at most one bit in one of them. So each segment is indexed once per
bit with that bit left out: equal variants are the candidates, and the distance over
all 64 bits verifies them. Within a bucket of equal variants only enough links are
kept to connect what is connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.text import map_texts
from ledgerlake.session import shared_root

BITS = 64
SEED = 42
#: Buckets above this many fingerprints are cut again by their other bits.
BUCKET_ROWS = 50_000


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Majority bits of the XXH64 of all word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], SEED) for start, end
                       in zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)],
                      dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``doc_id``, the 64-bit ``fingerprint`` (as a signed long) of every whole text, and the text's own ``text_hash``."""
    def scan(ids: list[int], texts: list[bytes]) -> dict[str, list]:
        values, hashes = (np.array([f(text) for text in texts], dtype=np.uint64)
                          for f in (lambda text: fingerprint(text, shingle_words), lambda text: xxhash.xxh64_intdigest(text, SEED)))
        return {"doc_id": ids, "fingerprint": values.view(np.int64), "text_hash": hashes.view(np.int64)}

    return map_texts(docs, id_col, text_col, "doc_id long, fingerprint long, text_hash long", scan)


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    count = max_distance // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:], strict=False)]


def _variants(max_distance: int):
    """Task function: a row per fingerprint and left-out bit, keyed by the rest of its segment."""
    segments = _segments(max_distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                nodes = batch.column("node").to_numpy(zero_copy_only=False)[start:start + 4096]
                prints = batch.column("fingerprint").to_numpy(zero_copy_only=False)[start:start + 4096].view(np.uint64)
                keys = []
                for low, width in segments:
                    segment = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
                    for bit in range(width):
                        rest = segment & ~np.uint64(1 << bit)
                        # A segment of all 64 bits has its left-out bit mixed in; verification sorts out clashes.
                        keys.append(rest << np.uint64(6) | np.uint64(low + bit) if width <= 58
                                    else rest ^ np.uint64((low + bit + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.tile(prints.view(np.int64), len(keys))),
                     pa.array(np.tile(nodes, len(keys)))], ["bucket", "fingerprint", "node"])
    return run


def _spanning_links(prints: np.ndarray, nodes: np.ndarray, max_distance: int) -> tuple[list, list]:
    """Links that connect whatever the rows' distances connect: one fewer than rows at most."""
    left, right = [], []
    order = np.argsort(nodes, kind="stable")
    prints, nodes = prints[order], nodes[order]
    while len(nodes) > 1:
        frontier = [(prints[0], nodes[0])]
        prints, nodes = prints[1:], nodes[1:]
        while frontier and len(nodes):
            value, node = frontier.pop()
            near = np.bitwise_count(prints ^ value) <= max_distance
            if near.any():
                left += [node] * int(near.sum())
                right += nodes[near].tolist()
                frontier += zip(prints[near], nodes[near], strict=True)
                prints, nodes = prints[~near], nodes[~near]
    return left, right


def _link_buckets(max_distance: int, bucket_rows: int):
    """Task function over rows sorted by bucket: links (``kind`` 0), and the rows of
    oversized buckets unchanged (``kind`` 1: node, fingerprint, bucket)."""
    def batch_of(kind: int, a, b, bucket) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(a), kind, dtype=np.int32)), pa.array(np.asarray(a, dtype=np.int64)),
             pa.array(np.asarray(b, dtype=np.int64)), pa.array(np.asarray(bucket, dtype=np.int64))],
            ["kind", "a", "b", "bucket"])

    def links(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        values, left, right = prints.view(np.uint64), [], []
        for size in range(2, 17):  # most buckets: compare all of a size at once
            at = starts[sizes == size]
            if not len(at):
                continue
            for i in range(size):
                for j in range(i + 1, size):
                    near = np.bitwise_count(values[at + i] ^ values[at + j]) <= max_distance
                    left += nodes[at[near] + i].tolist()
                    right += nodes[at[near] + j].tolist()
        for start, size in zip(starts[sizes > 16].tolist(), sizes[sizes > 16].tolist(), strict=True):
            found = _spanning_links(values[start:start + size], nodes[start:start + size], max_distance)
            left += found[0]
            right += found[1]
        return batch_of(0, left, right, np.zeros(len(left)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, dtype=np.int64)] * 3
        oversized = None
        for batch in batches:
            keys, prints, nodes = (np.concatenate((old, batch.column(name).to_numpy(zero_copy_only=False)))
                                   for old, name in zip(held, ("bucket", "fingerprint", "node"), strict=True))
            if oversized is not None:
                more = int(np.searchsorted(keys, oversized, side="right"))
                yield batch_of(1, nodes[:more], prints[:more], keys[:more])
                keys, prints, nodes = keys[more:], prints[more:], nodes[more:]
            if len(keys):  # the last bucket may go on in the next batch
                oversized = None
                last = int(np.searchsorted(keys, keys[-1]))
                if last:
                    yield links(keys[:last], prints[:last], nodes[:last])
                keys, prints, nodes = keys[last:], prints[last:], nodes[last:]
                if len(keys) > bucket_rows:
                    oversized = keys[0]
                    yield batch_of(1, nodes, prints, keys)
                    keys, prints, nodes = keys[:0], prints[:0], nodes[:0]
            held = [keys, prints, nodes]
        if len(held[0]):
            yield links(*held)
    return run


def _exact_pieces(max_distance: int):
    """Task function: cut an oversized bucket by equal pieces of the fingerprint. Of
    ``max_distance + 1`` pieces, one is equal in any two linked fingerprints."""
    edges = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, prints, buckets = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("a", "b", "bucket"))
            keys = []
            for piece, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
                bits = (prints.view(np.uint64) >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
                mixed = (bits + np.uint64(piece << 56)) * np.uint64(0x9E3779B97F4A7C15) ^ buckets.view(np.uint64)
                keys.append(mixed * np.uint64(0xC2B2AE3D27D4EB4F))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.tile(prints, len(keys))),
                 pa.array(np.tile(nodes, len(keys)))], ["bucket", "fingerprint", "node"])
    return run


def near_links(prints: DataFrame, max_distance: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links between distinct fingerprints (columns ``fingerprint``, ``node``) that connect all
    fingerprints within ``max_distance`` bits: columns ``a`` and ``b`` hold nodes."""
    def linked(rows: DataFrame, limit: int) -> DataFrame:
        return (rows.repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(_link_buckets(max_distance, limit), "kind int, a long, b long, bucket long"))

    found = linked(prints.select("fingerprint", "node")
                   .mapInArrow(_variants(max_distance), "bucket long, fingerprint long, node long"),
                   bucket_rows).distinct().checkpoint()
    links, oversized = found.where("kind = 0"), found.where("kind = 1")
    if not oversized.isEmpty():
        again = linked(oversized.mapInArrow(_exact_pieces(max_distance), "bucket long, fingerprint long, node long"), 1 << 62)
        links = links.unionByName(again)
    return links.select("a", "b").distinct()


def _groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each distinct ``fingerprint`` with its ``group``: all that it is linked to."""
    distinct = prints.select("fingerprint").distinct().withColumn("node", F.col("fingerprint"))
    components = connected_components(near_links(distinct, max_distance))
    return distinct.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("group"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Per row: its ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    reachable over fingerprints that differ by ``max_distance`` bits or fewer.

    Texts without words (null, empty, white space) have fingerprint zero and are linked
    like any other. Rows with equal ids or texts each get their row. Null ids link texts
    too, but are a group's ``component_id`` only where it has no other. An empty table
    gives an empty result.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    groups = _groups(prints, max_distance)
    # Grouped by fingerprint first, so that many copies of a text meet as one row.
    lowest = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")).join(groups, "fingerprint")
              .groupBy("group").agg(F.min("lowest").alias("component_id")))
    named = groups.join(lowest, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one text of each near-duplicate group, that of the smallest id (null last).

    Decided per id and text, so other texts under a dropped id stay. Rows that repeat both
    stay together: drop exact copies first.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    groups = _groups(prints, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    best = (prints.groupBy("fingerprint").agg(first.alias("best")).join(groups, "fingerprint")
            .groupBy("group").agg(F.min("best").alias("best")))
    named = groups.join(best, "group").select("fingerprint", "best")
    stays = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_hash") == F.col("best.text_hash"))
    dropped = prints.join(named, "fingerprint").where(~stays).select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"))
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["dropped_id"]) & (F.xxhash64(text) == dropped["dropped_hash"]), "left_anti")
