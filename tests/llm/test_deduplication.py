"""Copies, near-copies and shared passages, compared with plain searches over small made-up rows."""

import hashlib
import random

import numpy as np
import pytest

from ledgerlake.llm import exact_dedup, simhash, source_mixing, toxicity
from ledgerlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, keep_id long, bucket string"
# Invented texts: repeated, null, empty, white space only, accents, very long.
TEXTS = ["a b  c", "abc", "a\tb c\n", None, "", " \n", "é è", "éè ", "word " * 30_000, "word " * 30_000 + " ", "other"]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, text, 7, "x") for i, text in enumerate(TEXTS)], SCHEMA)


def test_exact_duplicates(docs):
    content = ["".join((text or "").split()) for text in TEXTS]
    keep = {c: min((-len(t or ""), i) for i, t in enumerate(TEXTS) if content[i] == c)[1] for c in content}
    expected = {(i, keep[c], content.count(c), keep[c] == i, hashlib.sha256(c.encode()).hexdigest()) for i, c in enumerate(content)}
    assert {tuple(row) for row in exact_dedup.exact_duplicates(docs).collect()} == expected
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == set(keep.values())


def test_spilled_classes_equal_those_in_memory():
    rng = random.Random(3)
    entries = [(hashlib.sha256(c).digest(), c, len(c), i, 1) for i, c in enumerate(rng.choices([b"%d" % n * 50 for n in range(300)], k=2000))]
    assert sorted(exact_dedup.merge_entries(entries, table_bytes=5000)) == sorted(exact_dedup.merge_entries(entries))


def test_near_duplicates_follow_chains_of_close_fingerprints(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for value in prints[:20]:  # chains of copies, each some bits from the one before
        for _ in range(6):
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5])):
                value ^= 1 << bit
            prints.append(value)
    prints = sorted(set(prints))
    rows = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(prints)], "fingerprint long, node long")
    lowest = list(range(len(prints)))
    for _ in prints:
        lowest = [min(lowest[j] for j, other in enumerate(prints) if (value ^ other).bit_count() <= 4) for value in prints]
    for bucket_rows in (50_000, 2):  # the second cuts every larger bucket again
        found = {row.node: row.component for row in connected_components(simhash.near_links(rows, 4, bucket_rows)).collect()}
        assert [found.get(i, i) for i in range(len(prints))] == lowest


def test_texts_without_words_are_near_each_other(docs):
    groups = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash.near_duplicates(docs).collect()}
    assert groups[3] == groups[4] == groups[5] == ("0" * 16, 3)
    assert len(groups) == len(TEXTS)


# Made-up rows whose ids say little: repeated, shared by different texts, or missing.
LOOSE = [(1, "a b"), (1, "a b"), (2, "x y"), (2, "a b"), (None, "no id"), (None, "no id"), (None, "x  y"), (None, None), (3, ""), (4, "zz")]


@pytest.fixture()
def loose(spark):
    return spark.createDataFrame([(i, text, "s" if i else None, "extra") for i, text in LOOSE], "doc_id long, text string, source string, copies string")


def test_every_stage_keeps_one_row_of_each_text(loose):
    once = exact_dedup.drop_exact_duplicates(loose)
    assert once.schema == loose.schema
    assert sorted(map(repr, ((row.doc_id, row.text) for row in once.collect()))) == sorted(map(repr, [(1, "a b"), (None, "x  y"), (None, "no id"), (3, ""), (4, "zz")]))
    near = simhash.keep_one_per_group(once.unionByName(loose.where("text = 'zz'").selectExpr("9L AS doc_id", "'ZZ' AS text", "source", "copies")))
    assert {row.text for row in near.collect()} == {"a b", "x  y", "no id", "", "zz"} and near.count() == 5


def test_rows_without_ids_are_grouped(loose):
    rows = {(row.doc_id, row.keep_id, row.group_size, row.kept) for row in exact_dedup.exact_duplicates(loose).collect()}
    assert rows == {(1, 1, 3, True), (2, 1, 3, False), (2, None, 2, False), (None, None, 2, True), (None, 3, 2, False), (3, 3, 2, True), (4, 4, 1, True)}
    near = [(row.doc_id, row.component_id) for row in simhash.near_duplicates(loose).collect()]
    assert len(near) == len(LOOSE) and near.count((None, None)) == 2 and (None, 2) in near and (None, 3) in near


def test_mixing_takes_rows_as_often_as_counted(loose):
    taken = source_mixing.mix_copies(loose).agg({"copies": "sum"}).first()[0]
    mixed = source_mixing.mix_sources(loose)
    assert mixed.columns == loose.columns and mixed.count() == taken


def test_toxic_rows_go_whatever_their_id(spark):
    """Labelled texts made up of harmless stand-in words."""
    texts = [f"{'vile ' * 3 if i % 3 == 0 else 'fine '}word{i % 7} and more" for i in range(300)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    extra = spark.createDataFrame([(None, "vile vile vile"), (None, "fine"), (1, "vile vile vile"), (None, None)], "doc_id long, text string")
    kept = [row.text for row in toxicity.drop_toxic(docs.unionByName(extra), labels).collect()]
    assert sorted(kept, key=str) == sorted([text for text in texts if "vile" not in text] + ["fine", None], key=str)
