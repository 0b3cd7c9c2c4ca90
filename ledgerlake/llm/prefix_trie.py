"""The tree of shared conversation beginnings, built from fingerprints instead of texts.

A conversation may branch off another one: it then begins with that one's first turns and goes
on with its own later ones. Each sequence of turns has a fingerprint that composes: that of two
sequences, one after the other, follows from theirs (``H(xy) = H(x) * B^|y| + H(y)`` modulo a
prime, for several B at once). So the beginnings of a branched conversation get their fingerprints
from those of its two parts, and no text is ever put together.

Conversations with equal fingerprints at a depth form a node. Every member refers to its last
stored turn; the references of a node must all have the same content, else the tree is built
again with other multipliers. As that holds on every level, a node's members are equal throughout.

Sums over subtrees need no walk through the tree. Every node belongs to its smallest member, and
that member owns all later nodes of its path too. What a member adds to a node's sum therefore
follows from the depth at which it begins to own, and the sum over members is a plain aggregate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_root

PRIME = 2**31 - 1
LANES = 4
#: Ids that are joined into one text before a node's texts are put in order and hashed.
IDS_TOGETHER = 4096

P, W = ([f"{name}{lane}" for lane in range(LANES)] for name in "pw")


def multipliers(attempt: int) -> list[int]:
    """The fingerprint's multipliers, one for each lane."""
    return np.random.default_rng(attempt).integers(1 << 20, PRIME - 1, LANES).tolist()


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n, modulo the prime."""
    powers = np.ones(1, dtype=np.int64)
    while len(powers) <= n:
        powers = np.concatenate((powers, powers * pow(base, len(powers), PRIME) % PRIME))
    return powers[:n + 1]


class _Product:
    """The fingerprint of a conversation's turns so far: what one task hands to the next."""

    def __init__(self, conv_id: int | None = None, turns: int = 0, size: int = 0, lanes: tuple[int, ...] = (0,) * LANES):
        self.conv_id, self.turns, self.size, self.lanes = conv_id, turns, size, lanes

    def then(self, later: _Product, bases: list[int]) -> _Product:
        lanes = tuple((a * pow(base, later.turns, PRIME) + b) % PRIME for a, b, base in zip(self.lanes, later.lanes, bases))
        return _Product(later.conv_id, self.turns + later.turns, self.size + later.size, lanes)


def _scan(batches: Iterator[pa.RecordBatch], bases: list[int], state: _Product) -> Iterator[tuple[_Product, pa.RecordBatch]]:
    """Number sorted turns within their conversations and fingerprint every beginning."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        conv = batch.column(0).to_numpy()
        halves = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=">i8").reshape(n, 2).astype(np.int64)
        size = batch.column(2).to_numpy()
        row = np.arange(n)
        begins = np.concatenate(([True], conv[1:] != conv[:-1]))
        start = np.maximum.accumulate(np.where(begins, row, 0))
        goes_on = (start == 0) & (conv[0] == state.conv_id)
        at = row - start + 1 + goes_on * state.turns
        sums = np.cumsum(size)
        total = sums - (sums - size)[start] + goes_on * state.size
        lanes, weights = [], []
        for base, before, turn in zip(bases, state.lanes, turn_lanes(halves)):
            powers, inverse = _powers(base, n), _powers(pow(base, -1, PRIME), n)
            terms = turn * inverse[:n] % PRIME
            sums = np.cumsum(terms)
            own = (sums - (sums - terms)[start]) % PRIME * powers[:n] % PRIME
            lanes.append((own + goes_on * (before * powers[1:] % PRIME)) % PRIME)
            weights.append(powers[row - start + 1] * np.where(goes_on, pow(base, state.turns, PRIME), 1) % PRIME)
        state = _Product(int(conv[-1]), int(at[-1]), int(total[-1]), tuple(int(lane[-1]) for lane in lanes))
        columns = [conv, at, halves[:, 0], halves[:, 1], size, total, *lanes, *weights]
        yield state, pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["conv_id", "at", "turn_a", "turn_b", "size", "total", *P, *W])


def turn_lanes(halves: np.ndarray) -> list[np.ndarray]:
    """Four numbers below the prime from the two halves of each turn's digest."""
    return [(halves[:, half] >> shift & PRIME) % PRIME for half in (0, 1) for shift in (0, 31)]


def _turn_lane(lane: int) -> Column:
    half = F.col("turn_a" if lane < 2 else "turn_b")
    return F.shiftright(half, 31 * (lane % 2)).bitwiseAND(F.lit(PRIME)) % PRIME


def _stored_turns(ordered: DataFrame, bases: list[int]) -> DataFrame:
    """Each turn's number, digest, size and the fingerprint of its conversation up to it.

    ``ordered`` is stored and sorted, and a long conversation may span tasks. A first pass takes
    each task's last product; composed in order, they are what the next tasks begin with.
    """
    def last_product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, state = None, _Product()
        for state, rows in _scan(batches, bases, _Product()):
            first = rows.column(0)[0].as_py() if first is None else first
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "first": first, "conv_id": state.conv_id,
                                               "turns": state.turns, "size": state.size, "lanes": list(state.lanes)}])

    before, state = {}, _Product()
    # One row for each task that has turns.
    ends = ordered.mapInArrow(last_product, "part long, first long, conv_id long, turns long, size long, lanes array<long>").collect()
    for row in sorted(ends, key=lambda row: row["part"]):
        before[row["part"]] = state
        own = _Product(row["conv_id"], row["turns"], row["size"], tuple(row["lanes"]))
        state = state.then(own, bases) if row["first"] == row["conv_id"] == state.conv_id else own

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _scan(batches, bases, before.get(TaskContext.get().partitionId(), _Product())):
            yield rows

    columns = ["conv_id", "at", "turn_a", "turn_b", "size", "total", *P, *W]
    return ordered.mapInArrow(fingerprint, ", ".join(f"{name} long" for name in columns))


def _paths(turns: DataFrame, base: Column, head: Column, bases: list[int]) -> DataFrame:
    """A row for each conversation and depth: its node's key and its parent's, and the last turn there."""
    longest = turns.select("conv_id").distinct().agg(F.max(head)).first()[0] or 0
    in_head = F.when(F.col("at") <= longest, F.struct("at", "turn_a", "turn_b", "size", "total", *P))
    openings = turns.groupBy("conv_id").agg(F.max("at").alias("turns"), F.max("total").alias("total"),
                                            F.array_sort(F.collect_list(in_head)).alias("opening")).checkpoint()
    convs = openings.withColumns({"base": base, "head": head.cast("long")})
    convs = (convs.join(openings.select(F.col("conv_id").alias("base"), F.col("opening").alias("shared")), "base", "left")
             .withColumn("shared", F.slice(F.coalesce("shared", F.array().cast(openings.schema["opening"].dataType)), F.lit(1), F.col("head").cast("int")))
             .withColumn("joint", F.size("shared").cast("long")))
    end_of = lambda turns, n, field: F.coalesce(F.try_element_at(turns, F.greatest(n, F.lit(1)).cast("int"))[field] * F.when(n > 0, 1).otherwise(0), F.lit(0))
    shared_end = lambda field: end_of(F.col("shared"), F.col("joint"), field)
    own_end = lambda field: end_of(F.col("opening"), F.least("head", "turns"), field)
    # What the own turns' fingerprints lack: the shared beginning in place of the own one.
    back = [F.element_at(F.lit(_powers(pow(b, -1, PRIME), longest).tolist()), (F.col("head") + 1).cast("int")) for b in bases]
    convs = convs.select(
        "conv_id", "head", "joint", "shared", (F.col("joint") + F.greatest(F.col("turns") - F.col("head"), F.lit(0))).alias("depths"),
        (shared_end("total") - own_end("total")).alias("size_before"), (shared_end("total") + F.col("total") - own_end("total")).alias("whole"),
        *[((shared_end(p) - own_end(p) + PRIME) % PRIME * back[lane] % PRIME).alias(f"d{lane}") for lane, p in enumerate(P)]).checkpoint()
    ends = (F.col("depth") == F.col("depths")).alias("ends")
    shared = (convs.select("conv_id", "depths", "whole", F.explode("shared").alias("turn"))
              .select("conv_id", F.col("turn.at").alias("depth"), "depths", "whole", "turn.*").select(
                  "conv_id", "depth", ends, "whole", "turn_a", "turn_b", "size", (F.col("total") - F.col("size")).alias("before"), *P))
    own = (turns.join(convs.drop("shared"), "conv_id").where("at > head").withColumn("depth", F.col("joint") + F.col("at") - F.col("head"))
           .select("conv_id", "depth", ends, "whole", "turn_a", "turn_b", "size", (F.col("total") - F.col("size") + F.col("size_before")).alias("before"),
                   *[((F.col(P[lane]) + F.col(f"d{lane}") * F.col(W[lane])) % PRIME).alias(P[lane]) for lane in range(LANES)]))
    zero = F.lit(0).cast("long")
    root = convs.select("conv_id", zero.alias("depth"), (F.col("depths") == 0).alias("ends"), "whole",
                        *[zero.alias(name) for name in ("turn_a", "turn_b", "size", "before", *P)])
    pair = lambda lanes: F.shiftleft(lanes[0], 31) + lanes[1]
    lanes = [F.col(p) for p in P]
    # Undo the last turn: (H - turn) / B.
    above = [(F.col(p) - _turn_lane(lane) + PRIME) % PRIME * pow(bases[lane], -1, PRIME) % PRIME for lane, p in enumerate(P)]
    return shared.unionByName(own).unionByName(root).select(
        "conv_id", "depth", pair(lanes[:2]).alias("x"), pair(lanes[2:]).alias("y"), pair(above[:2]).alias("up_x"), pair(above[2:]).alias("up_y"),
        "ends", "whole", "turn_a", "turn_b", "size", "before")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the SHA-256 of each node's texts, sorted by node and place, joined by commas."""
    node, digest = None, None
    done: list[tuple] = []
    for batch in batches:
        for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["depth", "x", "y", "ends_sha256"])
            done = []
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*node, digest.hexdigest())], ["depth", "x", "y", "ends_sha256"])


def prefix_trie(conversations: DataFrame, base: Column | None = None, head: Column | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, as nodes of a tree.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are in order of
    their number, null first, and those of one number in order of their digest. ``base`` and
    ``head``, expressions of ``conv_id``, say that a conversation begins with the first ``head``
    turns of conversation ``base`` (all, if it has fewer; none, if it is absent), followed by
    its own turns after its first ``head``. By default it has its own turns only.

    Per node: ``conv_id``, its smallest conversation; ``depth``, its number of turns; the
    parent's ``parent_conv_id``; ``n_convs``, conversations that begin so; ``n_children``;
    ``n_leaves``, childless nodes in its subtree; ``saved_bytes``, bytes of text that the subtree
    holds once instead of once per conversation; ``ends_sha256``, the digest of the ascending
    ids of conversations that end here. Null roles and texts count as empty, rows without
    ``conv_id`` belong to no conversation, repeated rows are turns of their own and an empty
    table has no nodes. Other columns are not read.
    """
    shared_root(conversations.sparkSession)
    role, text = (F.coalesce(conversations[name].cast("string"), F.lit("")) for name in ("role", "text"))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    turns = conversations.where(conversations["conv_id"].isNotNull()).select(
        conversations["conv_id"].cast("long").alias("conv_id"), conversations["turn"].alias("turn"),
        F.unhex(F.left(content, F.lit(32))).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    order = ("conv_id", "turn", "digest")
    # Sorted by whole rows, so that one very long conversation is spread over tasks.
    ordered = (turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "digest", "size").checkpoint())
    base, head = (F.col("conv_id") if base is None else base), (F.lit(0) if head is None else head)
    key = ["depth", "x", "y"]
    for attempt in count():
        bases = multipliers(attempt)
        paths = _paths(_stored_turns(ordered, bases).checkpoint(), base, head, bases).checkpoint()
        nodes = paths.groupBy(*key).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("up_x").alias("up_x"), F.min("up_y").alias("up_y"),
            F.min("before").alias("before"), *[f(half).alias(f"{f.__name__}_{half}") for half in ("turn_a", "turn_b") for f in (F.min, F.max)]).checkpoint()
        if nodes.where("min_turn_a != max_turn_a OR min_turn_b != max_turn_b").isEmpty():
            break

    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y"))
                .agg(F.count("*").alias("n_children")))
    nodes = nodes.join(children, key, "left").fillna(0, ["n_children"]).checkpoint()
    # From ``alone`` on, a conversation's nodes have no other member: one leaf, nothing saved.
    owners = nodes.groupBy("conv_id").agg(F.min("before").alias("owns_from"), F.count_if(F.col("n_children") == 0).alias("leaves"),
                                          F.min(F.when(F.col("n_convs") == 1, F.col("depth"))).alias("alone"))
    below = (paths.join(owners, "conv_id", "left").where("alone IS NULL OR depth < alone").groupBy(*key)
             .agg(F.sum(F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
                  F.sum(F.greatest(F.coalesce("owns_from", "whole") - F.col("before"), F.lit(0))).alias("saved_bytes")))
    together = F.floor(F.col("conv_id") / IDS_TOGETHER)
    ends = (paths.where("ends").groupBy(*key, together.alias("place"))
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
            .repartition(*key).sortWithinPartitions(*key, "place").select(*key, "ids")
            .mapInArrow(_hash_ids, "depth long, x long, y long, ends_sha256 string"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    described = reduce(lambda left, right: left.join(right, key, "left"), (below, ends), nodes)
    return described.join(parents, ["depth", "up_x", "up_y"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_bytes", F.lit(0)).alias("saved_bytes"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
