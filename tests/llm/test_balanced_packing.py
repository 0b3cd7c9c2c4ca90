"""Balanced packing: exact round trip of all ids, no padding, even cost. Texts are made up or from the sample tables."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerlake.llm import balanced_packing as packing
from tests.helpers import scale_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_id_lies_in_one_place(spark):
    whole = Tokenizer.from_file(VOCABULARY)
    odd = [(None, "no id"), (3, None), (3, None), (4, ""), (5, "word " * 9000), (6, "x" * 50_000), (7, "<|endoftext|> Σίγουρος İ \t tab\r\n"), (8, " \n ")]
    docs = spark.read.parquet(f"{scale_dir('odd')}/documents.parquet").select("doc_id", "text")
    table = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string")).selectExpr("*", "1 AS length", "2 AS sequence_id").coalesce(3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_balanced(table, with_ids=True).collect():
        assert row.length == len(row.ids) and row.ids_crc32 == zlib.crc32(np.array(row.ids, dtype="<u4").tobytes())
        pieces[row.doc_id, row.doc_tokens].append((row.start, row.ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and ends[-1].bit_count() == 1  # nothing to pad
    expected = defaultdict(list)
    for row in table.collect():
        ids = [*whole.encode(row.text or "", add_special_tokens=False).ids, 1]
        expected[row.doc_id, len(ids)] += enumerate(ids)
    found = {key: [(start + i, token) for start, ids in found for i, token in enumerate(ids)] for key, found in pieces.items()}
    assert {key: sorted(ids) for key, ids in found.items()} == {key: sorted(ids) for key, ids in expected.items()}


def test_words_are_encoded_as_the_tokenizer_does():
    draw = random.Random(1)
    whole, fast = Tokenizer.from_file(VOCABULARY), packing.WordEndTokenizer(VOCABULARY)
    parts = [*whole.get_vocab(), *"abcXYZ019'-.,éÀßſªµ²Σς中ะ́ \u0085\0\1\t\r\n ", "'re", "'S"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))).replace("</w>", " ") for _ in range(3000)]
    assert [ids.tolist() for ids in fast.batch_ids(texts)] == [found.ids for found in whole.encode_batch(texts, add_special_tokens=False)]


def test_cost_is_more_even_than_by_first_fit():
    draw = np.random.default_rng(1)
    lengths = np.minimum(draw.lognormal(5, 1.2, 9000).astype(int) + 1, 700).tolist()
    room = packing.sequence_sizes(sum(lengths))
    assert sum(room) == sum(lengths) and all(size == 2048 for size in room[:sum(lengths) // 2048])
    full = room == 2048
    cost_of = lambda length: length + packing.ATTENTION_COST * length**2
    cost, first_fit, left = np.zeros(len(room)), np.zeros(len(room) + 99), np.full(len(room) + 99, 2048)
    for _, _, length, sequence, _ in packing.balance(lengths, room):
        cost[sequence] += cost_of(length)
    for length in sorted(lengths, reverse=True):
        sequence = int((left >= length).argmax())
        first_fit[sequence] += cost_of(length)
        left[sequence] -= length
    assert cost[full].std() < first_fit[left == 0].std() / 4


def test_empty_table(spark):
    assert packing.pack_balanced(spark.createDataFrame([], "doc_id long, text string")).collect() == []
