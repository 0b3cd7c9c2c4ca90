"""Capture index, nearest neighbours, source mixing, packing and the pipeline, over small made-up rows."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import capture_index, neighbours, packing, source_mixing
from ledgerlake.session import run_folder
from tests.helpers import scale_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_archive_round_trip(spark):
    long = "é" * 600
    pages = [(1, "http://A.example/x", long), (2, "http://b.example:80/", long), (3, None, None), (4, "no url", ""), (5, "http://a.example/x", "short"),
             (6, "http://[bad", "short"), (7, "http://a.example/y?q=1 2\n", "x" * 300_000)]
    table, folder = spark.createDataFrame(pages, "page_id long, url string, html string"), run_folder(spark, "archives")
    capture_index.write_archives(table, folder)
    capture_index.build_index(spark, folder, block_lines=2)
    found = {row.record_id: row for row in capture_index.find_captures(spark, folder, table).collect()}
    assert {i: (row.payload_bytes, row.refers_to) for i, row in found.items()} == {i: (len((html or "").encode()), 2 if i == 1 else None) for i, _, html in pages}
    assert all(bytes(found[i].payload).decode() == (html or "") for i, _, html in pages if i != 1)
    one = capture_index.find_captures(spark, folder, table.where("page_id = 5")).collect()
    assert {row.record_id for row in one} == {1, 5}  # hosts are the same in either case
    assert capture_index.find_captures(spark, folder, spark.createDataFrame([("http://c.example/",)], "url string")).count() == 0


def test_pages_without_id_store_their_payload(spark):
    pages = [(None, "http://a.example/", "é" * 600), (None, None, None), (3, "http://a.example/", "é" * 600), (2, "http://b.example/", "é" * 600)]
    table, folder = spark.createDataFrame(pages, "page_id long, url string, html string"), run_folder(spark, "archives")
    capture_index.write_archives(table, folder)
    capture_index.build_index(spark, folder)
    found = [(row.record_id, row.payload_bytes, row.record_type, row.refers_to) for row in capture_index.find_captures(spark, folder, table).collect()]
    assert sorted(found, key=str) == sorted([(None, 1200, "response", None), (None, 0, "response", None), (3, 1200, "response", None),
                                             (2, 1200, "revisit", 3)], key=str)


def test_vectors_without_id_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1]), (2, [1.0, 0.1]), (None, [1.0, 0.0]), (3, [0.0, 1.0]), (1, [1.0, 0.0])],
                                 "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, rows.where("vec_id = 1 or vec_id is null")).collect()
    assert sorted((row.query_id, row.rank, row.vec_id) for row in found) == [(1, 1, 2), (1, 2, 3)]


def test_neighbours_of_few_rows_are_exact(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.standard_normal(8).tolist() for _ in range(40)]
    vectors += [vectors[0]] * 10 + [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in neighbours.nearest_neighbours(rows, rows.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in vectors[:50]])
    assert set(found) == {0, 10, 20, 30, 40}
    for query, ids in found.items():
        order = sorted((i for i in range(50) if i != query), key=lambda i: (-round(float(unit[i] @ unit[query]), 9), i))
        assert ids == order[:5]
    assert neighbours.nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


def test_neighbours_over_several_leaves_are_nine_in_ten(spark):
    vectors = np.random.default_rng(3).standard_normal((1500, 64))
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {(row.query_id, row.vec_id) for row in neighbours.nearest_neighbours(rows, rows.where("vec_id % 5 = 0")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit @ unit.T
    np.fill_diagonal(scores, -1)
    nearest = {(query, int(i)) for query in range(0, 1500, 5) for i in np.argsort(-scores[query])[:5]}
    assert len(found & nearest) >= 0.9 * len(nearest)


def test_query_copies_stay_bounded_in_large_tables(spark, monkeypatch):
    """Small leaves stand in for a large table: a query reaches no more leaves, in batches of bounded size."""
    monkeypatch.setattr(neighbours, "SPREAD_ROWS", 1000)
    visits, search = [], neighbours._to_leaves

    def spread(forest, leaves):
        visits.append(leaves)
        return search(forest, leaves)

    monkeypatch.setattr(neighbours, "_to_leaves", spread)
    vectors = np.random.default_rng(5).standard_normal((1200, 8))
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(rows, rows.where("vec_id % 50 = 0"), leaf_rows=1).count() == 24 * 5
    assert visits == [None, 154]
    forest = neighbours.ProjectionForest.fit(vectors, 6, 7)
    batch = pa.RecordBatch.from_arrays([pa.array(range(1200)), pa.array(vectors.tolist())], ["id", "vector"])
    sizes = [part.num_rows for part in search(forest, 154)(iter([batch]))]
    assert max(sizes) <= 1000 and sum(sizes) == 1200 * 154


def test_ranked_rows_equal_a_full_sort(monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_SCORES", 700)
    vectors = neighbours._unit(np.random.default_rng(6).integers(-1, 2, (300, 5)) + np.array([0, 0, 0, 0, 1.5]))  # many equal scores
    ids = np.random.default_rng(7).permutation(300)
    for count in (3, 300):
        found = [tuple(map(int, pair)) for asked, near, _ in neighbours.rank_rows(ids[:count], vectors[:count], vectors[:50], 6) for pair in zip(asked, near)]
        assert found == [(query, int(row)) for query in range(50) for row in np.lexsort((ids[:count], -(vectors[:count] * vectors[query]).sum(axis=1)))[:6]]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    docs = [(i, " ".join(["w"] * rng.randrange(1, 50)), rng.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(3000)] + [(3000, None, "a", 1), (3001, "", None, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, copies int")
    rows, taken = source_mixing.mix_copies(table).collect(), defaultdict(int)
    for row in rows:
        taken[row.source] += row.size * row.copies
        assert 0 <= row.copies <= 3
    targets = {row.source: (row.source_size, row.target) for row in rows}
    assert sum(target for _, target in targets.values()) == pytest.approx(sum(size for size, _ in targets.values()))
    assert all(abs(taken[source] - target) < 0.005 * target + 5 and target <= 3 * size for source, (size, target) in targets.items())
    mixed = source_mixing.mix_sources(table)
    assert mixed.columns == table.columns and mixed.count() == sum(row.copies for row in rows)
    assert source_mixing.mix_copies(table.limit(0)).count() == 0


def test_targets_share_what_limited_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 100)], "source string, size long")
    targets = {row.source: row.target for row in source_mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 30, "b": 780, None: 300})


def test_word_tokenizer_equals_the_tokenizer():
    texts = ["", " ", "a  b", "a \n b", "x\n\n y ", "end ", "it's <|endoftext|> ok", "tab\t x", "\n a", "naïve ß 漢字 🙂 x", "a  b", "b\u0085 c", "12 ab12 don't"]
    ids, ends = packing.WordTokenizer(TOKENIZER).batch_ids(texts)
    whole = Tokenizer.from_file(TOKENIZER)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [whole.encode(text, add_special_tokens=False).ids for text in texts]


def _plain_best_fit(lengths, room_of_sequence):
    free = []
    for length in sorted(lengths, reverse=True):
        fitting = min((room for room in free if room >= length), default=None)
        if fitting is not None:
            free.remove(fitting)
        free.append((room_of_sequence if fitting is None else fitting) - length)
    return len(free)


@pytest.mark.parametrize("low, high, size", [(680, 1030, 2048), (500, 700, 2048), (1, 2048, 2048), (1, 60, 128), (100, 101, 2048)])
def test_packing_takes_no_more_sequences_than_best_fit(low, high, size):
    rng = random.Random(low)
    lengths = [rng.randint(low, min(high, size)) for _ in range(1500)]
    counts = np.bincount(lengths, minlength=size + 1)
    plain = _plain_best_fit(lengths, size)
    assert packing.count_sequences(packing.best_fit(counts, size)) == plain
    assert packing.count_sequences(packing.pack_lengths(counts, size)) <= plain
    for places in (packing.best_fit(counts, size), packing.complete_lengths(counts, size)):
        filled, placed = defaultdict(list), defaultdict(int)
        for length, number, first, uses, offset, count in places:
            assert placed[length] == number and count % uses == 0
            placed[length] += count
            for sequence in range(first, first + count // uses):
                filled[sequence].append((offset, offset + uses * length))
        assert dict(placed) == {length: int(counts[length]) for length in set(lengths)}
        for spans in filled.values():
            ends = [end for _, end in sorted(spans)]
            assert [start for start, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= size


def test_packed_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["some", "words", "tokeniser"], k=rng.randrange(1, 90))) for _ in range(300)] + [None, "", "long " * 1000] + ["same"] * 3
    rows = spark.createDataFrame([(min(i, 303), text) for i, text in enumerate(texts)], "doc_id long, text string")
    pieces = packing.pack_documents(rows, TOKENIZER, sequence_tokens=128).collect()
    whole, sequences = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    for piece in pieces:
        ids = np.array([*whole.encode(texts[piece.doc_id] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes()) == piece.ids_crc32
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(sequences) <= _plain_best_fit([piece.length for piece in pieces], 128)
    assert packing.pack_documents(rows.limit(0), TOKENIZER).count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark):
    folder = scale_dir("sf0.001")
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == source.columns, name
    assert corpus_pipeline.run(spark, folder).count() > 0
