"""The tree of conversation beginnings against one built from whole texts. All turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, x string"


def _digest(role, text):
    return hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).digest()[:16]


def plain_trie(rows, base, head):
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, _digest(role or "", text or ""), role or "", text or ""))
    texts = {conv_id: [turn[3:] for turn in sorted(found)] for conv_id, found in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(texts):
        n = head(conv_id)
        whole = tuple(texts.get(base(conv_id), [])[:n] + texts[conv_id][n:])
        ends[whole].append(str(conv_id))
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    below = lambda node: [other for other in members if other[:len(node)] == node]
    return Counter((found[0], len(node), members[node[:-1]][0] if node else None, len(found), children[node],
                    sum(not children[other] for other in below(node)),
                    sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below(node) if other),
                    hashlib.sha256(",".join(ends[node]).encode()).hexdigest()) for node, found in members.items())


def conversations(seed):
    draw = random.Random(seed)
    rows = [(conv_id, turn, draw.choice(["user", "assistant", None]), draw.choice(["yes", "no", "é" * 9, "", None]), "extra", "column")
            for conv_id in range(60) for turn in range(draw.choice([1, 2, 3, 9]))]
    return rows + draw.choices(rows, k=9) + [(7, None, "user", "before all", None, None), (None, 1, "user", "of no conversation", None, None),
                                             *((1000, turn, "user", str(turn % 7), None, None) for turn in range(400))]


@pytest.mark.parametrize("seed", range(2))
def test_same_nodes_as_from_whole_texts(spark, seed):
    rows = conversations(seed)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    alone = prefix_trie.prefix_trie(table)
    assert Counter(map(tuple, alone.collect())) == plain_trie(rows, lambda c: c, lambda c: 0)
    branched = prefix_trie.prefix_trie(table, F.col("conv_id") % 4 * 30, F.col("conv_id") % 6)
    assert Counter(map(tuple, branched.collect())) == plain_trie(rows, lambda c: c % 4 * 30, lambda c: c % 6)


def test_equal_fingerprints_of_different_turns_are_found(spark, monkeypatch):
    """The first multipliers make all turns look alike at every depth; the next ones tell them apart."""
    tried = []

    def weak_first(attempt, strong=prefix_trie.multipliers):
        tried.append(attempt)
        return [1] * prefix_trie.LANES if attempt == 0 else strong(attempt)

    monkeypatch.setattr(prefix_trie, "multipliers", weak_first)
    rows = [(1, 0, "user", "a", "", ""), (1, 1, "user", "b", "", ""), (2, 0, "user", "b", "", ""), (2, 1, "user", "a", "", "")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert Counter(map(tuple, found.collect())) == plain_trie(rows, lambda c: c, lambda c: 0)
    assert tried == [0, 1]


def test_empty_table_has_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_conversation_spans_tasks(spark, monkeypatch):
    """Products composed over task borders equal those of one task."""
    rows = [(conv_id, turn, "user", str(turn * conv_id % 11), "", "") for conv_id, n in ((1, 3), (2, 200), (3, 5)) for turn in range(n)]
    table = spark.createDataFrame(rows, SCHEMA)
    role, text = F.col("role"), F.col("text")
    digest = F.unhex(F.left(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), F.lit(32)))
    small = table.select("conv_id", digest.alias("digest"), F.octet_length("text").cast("long").alias("size"), "turn")
    bases = prefix_trie.multipliers(0)
    stored = lambda parts: (small.repartitionByRange(parts, "conv_id", "turn").sortWithinPartitions("conv_id", "turn")
                            .drop("turn").checkpoint())
    many, one = (prefix_trie._stored_turns(stored(parts), bases).collect() for parts in (9, 1))
    assert sorted(many) == sorted(one) and len(one) == 208
