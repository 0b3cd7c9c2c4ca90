"""Packing tokenised documents into sequences of about equal training cost, without padding.

Training on a piece of n tokens costs n plus a share of n squared, for attention. Each task packs
the documents it reads, a window of whole sequences at a time: the longest piece left goes to the
cheapest sequence that has room for it. Where none has, the emptiest sequence is filled and the
rest of the piece goes on. Since a window holds exactly as many tokens as its sequences, all
become full. Tokens left at a task's end fill shorter sequences, whose lengths are powers of two.
Nothing is shuffled, and memory is bounded by a window and the longest document.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlake.llm.text import slices, utf8_values

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Cost of attention for a token pair, against 1 for a token: 1 / (6 x width) in a model of width 1024.
ATTENTION_COST = 1 / 6144
WINDOW_SEQUENCES = 1024
#: Sequence numbers that each task has for itself.
TASK_SEQUENCES = 1 << 38


class WordEndTokenizer:
    """Token ids of a BPE file whose words end in ``</w>``, made once per distinct word of a batch.

    White space only separates words in such a vocabulary, so a text's ids are those of its
    words. Words of ASCII and Latin letters are encoded together by ``tiktoken``, which gets a
    zero byte for the word end; all others, control characters included, by the tokenizer itself.
    """

    PLAIN = r"^[!-~\x{A1}-\x{12F}\x{131}-\x{17F}]*$"
    # The vocabulary's own word pattern, white space left out.
    WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\pL+|\pN|[^\pL\pN]+"

    def __init__(self, path: str):
        self._whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self._special = "|".join(token["content"].replace("|", r"\|") for token in settings["added_tokens"])
        special = {token["content"] for token in settings["added_tokens"]}
        # Byte-level vocabularies write bytes without a printable character as those from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
        ranks = {}
        for token, number in settings["model"]["vocab"].items():
            if token not in special:
                word, end = (token[:-4], b"\0") if token.endswith("</w>") and len(token) > 4 else (token, b"")
                ranks[bytes(byte_of[char] for char in word) + end] = number
        self._between = ranks[b"\1"]
        self._words = tiktoken.Encoding("word-end", pat_str=r"[^\x00\x01]+\x00|\x01", mergeable_ranks=ranks, special_tokens={})

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids one after the other, and how many each word has."""
        plain = pc.match_substring_regex(words, self.PLAIN)
        if self._special:
            plain = pc.and_not(plain, pc.match_substring_regex(words, self._special))
        marked = pc.replace_substring_regex(pc.utf8_lower(pc.if_else(plain, words, "")), pattern=self.WORD, replacement="\\0\0")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(marked)], marked), pa.scalar("\1", marked.type))[0].as_py()
        ids = np.array(self._words.encode_ordinary(joined), dtype=np.uint32)
        between = np.flatnonzero(ids == self._between)
        sizes = np.diff(np.concatenate(([-1], between, [len(ids)]))) - 1
        ids = np.delete(ids, between)
        other = np.flatnonzero(~plain.to_numpy(zero_copy_only=False))
        if len(other):
            encoded = [np.array(e.ids, dtype=np.uint32) for e in self._whole.encode_batch(words.take(pa.array(other)).to_pylist(), add_special_tokens=False)]
            ids = np.insert(ids, np.repeat((np.cumsum(sizes) - sizes)[other], [len(e) for e in encoded]), np.concatenate(encoded))
            sizes[other] = [len(e) for e in encoded]
        return ids, sizes

    def batch_ids(self, texts: list[str]) -> list[np.ndarray]:
        """Every text's ids, without special tokens added."""
        column = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
        split = pc.split_pattern(column, " ")
        coded = split.flatten().dictionary_encode()
        pool, sizes = self.word_ids(coded.dictionary)
        starts = np.cumsum(sizes) - sizes
        index = coded.indices.to_numpy()
        lengths = sizes[index]
        ends = np.cumsum(lengths)
        ids = pool[np.repeat(starts[index] - ends + lengths, lengths) + np.arange(ends[-1])]
        return np.split(ids, ends[split.offsets.to_numpy()[1:-1] - 1])


_TOKENIZERS: dict[str, WordEndTokenizer] = {}


def sequence_sizes(tokens: int, sequence_tokens: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Sizes of the sequences that ``tokens`` fill exactly: full ones, then falling powers of two."""
    rest = tokens % sequence_tokens
    return np.array([sequence_tokens] * (tokens // sequence_tokens) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1], dtype=np.int64)


def balance(lengths: list[int], room: np.ndarray, attention_cost: float = ATTENTION_COST) -> list[tuple[int, int, int, int, int]]:
    """Deal documents over sequences with ``room``, which together hold exactly their tokens.

    Rows (document, start, length, sequence, offset). The longest piece comes first and goes to
    the cheapest sequence with room for all of it; without one, it fills the emptiest sequence.
    """
    size, room, cost = room, room.copy(), np.zeros(len(room))
    pieces = [(-length, document, 0) for document, length in enumerate(lengths)]
    heapq.heapify(pieces)
    rows = []
    while pieces:
        length, document, start = heapq.heappop(pieces)
        length = -length
        sequence = int(np.where(room >= length, cost, np.inf).argmin())
        if room[sequence] < length:
            sequence = int(room.argmax())
            heapq.heappush(pieces, (int(room[sequence]) - length, document, start + int(room[sequence])))
            length = int(room[sequence])
        rows.append((document, start, length, sequence, int(size[sequence] - room[sequence])))
        room[sequence] -= length
        cost[sequence] += length + attention_cost * length * length
    return rows


def pack_balanced(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                  sequence_tokens: int = SEQUENCE_TOKENS, attention_cost: float = ATTENTION_COST, with_ids: bool = False) -> DataFrame:
    """Per piece of a document: where it starts there, its length, and its sequence and offset.

    A document is its text's ids and an end id of 1; a null or empty text is the end id alone.
    Sequences hold ``sequence_tokens`` tokens or a smaller power of two, without gaps or padding.
    Null ids are kept, repeated rows are packed as often as they stand in the table and an empty
    table gives an empty result. Only the two named columns are read. ``with_ids`` adds each
    piece's token ids. Documents of one file part are packed together, so mix sources before.
    The tokenizer is by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    window = WINDOW_SEQUENCES * sequence_tokens

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _TOKENIZERS.get(path) or _TOKENIZERS.setdefault(path, WordEndTokenizer(path))
        sequences = TaskContext.get().partitionId() * TASK_SEQUENCES
        # Documents that wait: id, all its ids, and how many of them are packed.
        waiting: list[tuple[int | None, np.ndarray, int]] = []
        tokens = 0

        def packed(size: int) -> pa.RecordBatch:
            """Pack the first ``size`` tokens that wait; a document at the border is cut there."""
            nonlocal waiting, sequences, tokens
            taken, left = [], size
            while left:
                doc_id, ids, start = waiting[len(taken)]
                taken.append((doc_id, ids, start, min(left, len(ids) - start)))
                left -= taken[-1][3]
            doc_id, ids, start, length = taken[-1]
            rest = [(doc_id, ids, start + length)] if start + length < len(ids) else []
            waiting, tokens = rest + waiting[len(taken):], tokens - size
            room = sequence_sizes(size, sequence_tokens)
            rows, pieces = [], []
            for document, start, length, sequence, offset in balance([doc[3] for doc in taken], room, attention_cost):
                doc_id, ids, begin, _ = taken[document]
                piece = ids[begin + start:begin + start + length]
                rows.append((doc_id, begin + start, length, zlib.crc32(piece.tobytes()), len(ids), sequences + sequence, offset))
                pieces.append(piece)
            sequences += len(room)
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
            return pa.RecordBatch.from_arrays(columns + [pa.array(pieces, pa.list_(pa.int32()))] * with_ids, names + ["ids"] * with_ids)

        for batch in batches:
            for part in slices(batch, 1, 12 << 20):
                texts = [text.decode("utf-8", "replace") for text in utf8_values(part.column(1))]
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.batch_ids(texts), strict=True):
                    waiting.append((doc_id, np.append(ids, END_ID).astype("<u4"), 0))
                    tokens += len(ids) + 1
                while tokens >= window:
                    yield packed(window)
        if tokens:
            yield packed(tokens)

    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    return source.mapInArrow(pack, ", ".join(f"{name} long" for name in names) + ", ids array<int>" * with_ids)
