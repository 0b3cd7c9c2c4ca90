"""Packing tokenised documents into sequences by bin completion.

A document longer than a sequence is cut into full pieces behind one shorter first piece.
Only the lengths matter for packing, so the search works on the number of pieces of each
length: at most one count per token of a sequence, however many documents there are.
It completes the longest piece left with the fillings that waste least (branch and
bound) and applies a filling as often as its lengths last. The best-fit packing is the
incumbent: it stays unless the search needs fewer sequences. The pieces then find their
places by their number within their length.
"""

from __future__ import annotations

import json
import math
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.text import map_texts
from ledgerlake.session import shared_root

SEQUENCE_TOKENS = 2048
END_ID = 0
SEARCH_STEPS = 2000
#: Pieces of one length are dealt over so many groups, to number them in parallel.
SPREAD = 256

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordTokenizer:
    """Token ids of a byte-level BPE file, made once per distinct word of a batch.

    Such a tokenizer never joins what stands before a single space with what follows, so
    a text's ids are those of its space-separated words. Texts where white space meets a
    space, or that spell a special token, are encoded whole by the tokenizer itself.
    """

    def __init__(self, path: str):
        self._whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        special = [token["content"] for token in settings["added_tokens"]]
        # Byte-level vocabularies write bytes without a printable character as those from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
        ranks = {bytes(byte_of[char] for char in token): number for token, number in settings["model"]["vocab"].items()
                 if token not in special}
        self._words = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._opens_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self._opens_word[[number for token, number in ranks.items() if token.startswith(b" ")]] = True
        space = r"[\pZ\t-\r\x{85}]"
        self._whole_only = "|".join([f" {space}", f"{space} $", *map(re.escape, special)])

    def batch_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after the other, without special tokens added, and where each text ends."""
        column = pa.array(texts, pa.large_string())
        whole = np.flatnonzero(pc.match_substring_regex(column, self._whole_only).to_numpy(zero_copy_only=False)).tolist()
        if whole:
            column = pa.array(["" if i in set(whole) else text for i, text in enumerate(texts)], pa.large_string())
        split = pc.split_pattern(column, " ")
        firsts = split.offsets.to_numpy()[:-1]
        coded = split.flatten().dictionary_encode()
        words, index = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        # A pool of ids: every distinct word behind a space, then each text's first word or the text encoded whole.
        pool = np.array(self._words.encode_ordinary(" " + " ".join(words)), dtype="<u4")
        heads = [np.array(self._words.encode_ordinary(words[at]), dtype="<u4") for at in index[firsts].tolist()]
        for i in whole:
            heads[i] = np.array(self._whole.encode(texts[i], add_special_tokens=False).ids, dtype="<u4")
        head_sizes = np.array([len(head) for head in heads], dtype=np.int64)
        word_starts = np.flatnonzero(self._opens_word[pool])  # a word's first token opens with its space
        starts = np.concatenate((word_starts, len(pool) + np.cumsum(head_sizes) - head_sizes))
        sizes = np.concatenate((np.diff(np.append(starts[:len(words)], len(pool))), head_sizes))
        index[firsts] = len(words) + np.arange(len(texts))
        lengths = sizes[index]
        ends = np.cumsum(lengths)
        ids = np.concatenate([pool, *heads])[np.repeat(starts[index] - ends + lengths, lengths) + np.arange(ends[-1])]
        return ids, ends[np.append(firsts[1:], len(index)) - 1]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def cut_pieces(ids: np.ndarray, sequence_tokens: int) -> list[tuple[int, int]]:
    """Start and length of each piece: full ones, behind a shorter first one if need be."""
    first = len(ids) % sequence_tokens or min(len(ids), sequence_tokens)
    starts = [0, *range(first, len(ids), sequence_tokens)]
    return [(start, end - start) for start, end in zip(starts, [*starts[1:], len(ids)], strict=True)]


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces with their lengths and the CRC-32 of their ids.

    A document is its text's ids and an end id of 0; a null or empty text is the end id alone.
    """
    def scan(doc_ids: list[int], texts: list[bytes]) -> dict[str, list]:
        tokenizer = _TOKENIZERS.get(tokenizer_path) or _TOKENIZERS.setdefault(tokenizer_path, WordTokenizer(tokenizer_path))
        ids, ends = tokenizer.batch_ids([text.decode("utf-8", "replace") for text in texts])
        rows = []
        for doc_id, text_ids in zip(doc_ids, np.split(ids, ends[:-1]), strict=True):
            text_ids = np.append(text_ids, np.uint32(END_ID))
            rows += [(doc_id, piece, start, length, zlib.crc32(text_ids[start:start + length].tobytes()))
                     for piece, (start, length) in enumerate(cut_pieces(text_ids, sequence_tokens))]
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows, strict=True), strict=True))

    return map_texts(docs, id_col, text_col, "doc_id long, piece int, start long, length long, ids_crc32 long", scan, slice_bytes=12 << 20)


def complete_sequence(room: int, counts: np.ndarray, steps: int = SEARCH_STEPS) -> list[int]:
    """Lengths, longest first, that fill ``room`` with the least waste the search finds.

    Fillings are tried from the longest length down, so one that another dominates (a
    longer length in place of a shorter) comes after it. A branch ends when even all
    lengths left could not beat the incumbent; no waste ends the search.
    """
    lengths = np.flatnonzero(counts[:room + 1])[::-1].tolist()
    available = [int(counts[length]) for length in lengths]
    behind = np.cumsum([length * count for length, count in zip(lengths, available, strict=True)][::-1])[::-1].tolist() + [0]
    best: tuple[int, list[int]] = (room, [])
    left = steps
    # Depth first: (next length, its uses so far, room left, chosen lengths).
    stack: list[tuple[int, int, int, list[int]]] = [(0, 0, room, [])]
    while stack and best[0] and left:
        at, uses, free, chosen = stack.pop()
        left -= 1
        if free < best[0]:
            best = (free, chosen)
        while at < len(lengths) and (lengths[at] > free or uses >= available[at]):
            at, uses = at + 1, 0
        if at == len(lengths) or free - behind[at] >= best[0]:
            continue
        stack.append((at + 1, 0, free, chosen))
        stack.append((at, uses + 1, free - lengths[at], [*chosen, lengths[at]]))
    return best[1]


# (length, first number, first sequence, uses, offset, count): of the pieces of that length, ``count``
# from the first number on fill sequences from the first on, ``uses`` in each, side by side from the offset.
Places = list[tuple[int, int, int, int, int, int]]


def best_fit(counts: np.ndarray, sequence_tokens: int = SEQUENCE_TOKENS) -> Places:
    """Pieces from the longest down, each in the fullest sequence that has room for it.

    Sequences with equal room are handled together, so the work grows with the number of
    lengths, not of pieces.
    """
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(sequence_tokens + 1)]  # first sequence and how many
    places, sequences = [], 0
    for length in np.flatnonzero(counts)[::-1].tolist():
        left, number, room = int(counts[length]), 0, length
        while left:
            while room < sequence_tokens and not rooms[room]:
                room += 1
            if not rooms[room]:
                new = math.ceil(left / (sequence_tokens // length))
                rooms[room].append((sequences, new))
                sequences += new
            first, alike = rooms[room].pop()
            uses = min(room // length, left)
            filled = min(alike, left // uses)
            places.append((length, number, first, uses, sequence_tokens - room, uses * filled))
            rooms[room - uses * length].append((first, filled))
            if alike > filled:
                rooms[room].append((first + filled, alike - filled))
            number, left = number + uses * filled, left - uses * filled
    return places


def count_sequences(places: Places) -> int:
    return max((first + count // uses for _, _, first, uses, _, count in places), default=0)


def pack_lengths(counts: np.ndarray, sequence_tokens: int = SEQUENCE_TOKENS) -> Places:
    """Places for ``counts[n]`` pieces of each length n, never in more sequences than best fit takes."""
    return min(best_fit(counts, sequence_tokens), complete_lengths(counts, sequence_tokens), key=count_sequences)


def complete_lengths(counts: np.ndarray, sequence_tokens: int = SEQUENCE_TOKENS) -> Places:
    """Places by filling up the longest piece left, again and again."""
    counts = counts.copy()
    taken = np.zeros_like(counts)
    places, sequence = [], 0
    for longest in range(sequence_tokens, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            chosen = [longest, *complete_sequence(sequence_tokens - longest, counts)]
            counts[longest] += 1
            lengths, uses = np.unique(chosen, return_counts=True)
            times = int((counts[lengths] // uses).min())
            offset = 0
            for length, used in zip(lengths.tolist(), uses.tolist(), strict=True):
                places.append((length, int(taken[length]), sequence, used, offset, times * used))
                offset += length * used
            counts[lengths] -= times * uses
            taken[lengths] += times * uses
            sequence += times
    return places


def _place(places: Places):
    """Task function: sequence and offset of pieces, from their number within their length."""
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 6)
    # Numbers from 0 within all lengths: where each length's pieces begin.
    begins = np.concatenate(([0], np.cumsum(table[:, 5])))[:-1]
    lengths, first = np.unique(table[:, 0], return_index=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "number"))
            at = np.searchsorted(begins, begins[first[np.searchsorted(lengths, length)]] + number, side="right") - 1
            row = table[at]
            index = number - row[:, 1]
            columns = [batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(row[:, 2] + index // row[:, 3]), pa.array(row[:, 4] + index % row[:, 3] * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece of a document: where it starts there, its length, and its sequence and offset.

    Sequences hold at most ``sequence_tokens`` tokens, without gaps. Repeated rows are packed
    as often as they stand in the table; an empty table gives an empty result. The tokenizer
    is a byte-level BPE file in JSON form, by default ``byte_bpe_50k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    shared_root(docs.sparkSession)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = (token_pieces(docs, path, id_col, text_col, sequence_tokens)
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SPREAD)).cast("int")).checkpoint())
    groups = pieces.groupBy("length", "part").agg(F.count("*").alias("rows"))
    counts = np.zeros(sequence_tokens + 1, dtype=np.int64)
    for row in groups.groupBy("length").agg(F.sum("rows").alias("rows")).collect():  # one row per length
        counts[row["length"]] = row["rows"]
    before = groups.select(
        F.col("length").alias("group_length"), F.col("part").alias("group_part"),
        F.coalesce(F.sum("rows").over(W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    number = F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1 + F.col("before")
    return (pieces.join(before, (F.col("length") == F.col("group_length")) & (F.col("part") == F.col("group_part")))
            .withColumn("number", number.cast("long"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "number")
            .mapInArrow(_place(pack_lengths(counts, sequence_tokens)),
                        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
