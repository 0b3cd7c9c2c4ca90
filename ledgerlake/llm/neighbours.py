"""Nearest neighbours by cosine, through a forest of random-projection trees.

The trees split at medians of random projections; all nodes of a level share one
direction, so a forest is small however many leaves it has. A query walks all trees
through one priority queue, which always goes on at the split that it is nearest to, and
visits a fixed share of leaves. Each leaf ranks its rows exactly against the queries
that reach it. A query is copied to every leaf it visits, so the number of leaves is
bounded: beyond that, larger tables have larger leaves, and copies grow with the table.

Equal vectors are indexed once. Of each, the smallest ids are kept that can appear in a
result, so no row is lost when one vector fills a large part of the table.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.session import shared_root

TREES = 6
LEAF_ROWS = 512
#: Share of all trees' leaves that a query visits. Vectors without any clusters need this
#: much for nine in ten neighbours, most of all in small tables with few leaves; clustered
#: ones need far less.
VISIT_SHARE = 0.2
#: Most vectors that the splits are fitted on.
SAMPLE_ROWS = 20_000
#: Levels of a tree at most: with a fifth of the leaves visited, a query has no more than 154 copies.
MOST_DEPTH = 7
#: Most rows that a batch of vectors with their leaves holds.
SPREAD_ROWS = 1 << 15
#: Most scores of a leaf that are held at once.
BLOCK_SCORES = 1 << 21
#: By how much a matrix product may differ from the exact score.
ROUNDING = 1e-12


@dataclass
class ProjectionForest:
    """Directions by tree and level, and every tree's split values level after level."""

    directions: np.ndarray  # trees, depth, dimensions
    splits: np.ndarray      # trees, 2 ** depth - 1

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int = 0) -> ProjectionForest:
        """Split at the median of the sample's rows in each node, or of those in the node above if it has none."""
        directions = np.random.default_rng(seed).standard_normal((trees, depth, sample.shape[1]))
        splits = np.zeros((trees, (1 << depth) - 1))
        for tree in range(trees):
            node = np.zeros(len(sample), dtype=np.int64)
            for level in range(depth):
                values = sample @ directions[tree, level]
                first = (1 << level) - 1
                splits[tree, first:2 * first + 1] = np.median(values)
                order = np.lexsort((values, node))
                present, starts, counts = np.unique(node[order], return_index=True, return_counts=True)
                middle = starts + counts // 2
                splits[tree, first + present] = (values[order][middle] + values[order][np.maximum(middle - 1, starts)]) / 2
                node = 2 * node + (values > splits[tree, first + node])
        return cls(directions, splits)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leaf in every tree: rows, trees."""
        values = np.einsum("tld,nd->ntl", self.directions, vectors, optimize=True)
        node = np.zeros(values.shape[:2], dtype=np.int64)
        trees = np.arange(len(self.splits))
        for level in range(self.depth):
            node = 2 * node + (values[:, :, level] > self.splits[trees, (1 << level) - 1 + node])
        return node + (trees << self.depth)

    def search(self, vector: np.ndarray, visits: int) -> list[int]:
        """The leaves that the query visits, nearest splits first, over all trees."""
        values = (self.directions @ vector).tolist()
        queue = [(0.0, tree, 0, 0) for tree in range(len(self.splits))]
        found: list[int] = []
        while queue and len(found) < visits:
            distance, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                margin = values[tree][level] - self.splits[tree, (1 << level) - 1 + node]
                other = 2 * node + (margin <= 0)
                heapq.heappush(queue, (max(distance, abs(margin)), tree, level + 1, other))
                node, level = 2 * node + (margin > 0), level + 1
            found.append(node + (tree << self.depth))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaled by their largest component first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _to_leaves(forest: ProjectionForest, visits: int | None):
    """Task function: a row per vector and leaf; with ``visits`` those a query searches, else those it lies in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, SPREAD_ROWS // (visits or len(forest.splits)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                vectors = _unit(_matrix(part.column("vector")))
                leaves = list(forest.leaves(vectors)) if visits is None else [forest.search(vector, visits) for vector in vectors]
                rows = np.repeat(np.arange(len(leaves)), [len(found) for found in leaves])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(leaves)), part.column("id").take(pa.array(rows)), part.column("vector").take(pa.array(rows))],
                    ["leaf", "id", "vector"])
    return run


def rank_rows(ids: np.ndarray, vectors: np.ndarray, wanted: np.ndarray, nearest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each wanted vector's nearest rows by exact cosine, ties to smaller ids: its number, the rows' numbers and scores.

    Matrix products find the rows that can be among the nearest; only these are scored exactly.
    """
    step = max(1, BLOCK_SCORES // len(ids))
    for start in range(0, len(wanted), step):
        part = wanted[start:start + step]
        rough = part @ vectors.T
        kept = min(nearest, len(ids))
        asked, near = np.nonzero(rough >= np.partition(rough, -kept, axis=1)[:, -kept, None] - ROUNDING)
        scores = np.concatenate([(vectors[near[i:i + SPREAD_ROWS]] * part[asked[i:i + SPREAD_ROWS]]).sum(axis=1) for i in range(0, len(near), SPREAD_ROWS)])
        order = np.lexsort((ids[near], -scores, asked))
        asked = asked[order]
        best = np.arange(len(asked)) - np.searchsorted(asked, asked) < nearest
        yield start + asked[best], near[order][best], scores[order][best]


def _rank_leaf(nearest: int):
    """Group function: each query's nearest rows of the leaf, by exact cosine in double precision."""
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if rows.num_rows and queries.num_rows:
            ids, query_ids = (table.column("id").to_numpy() for table in (rows, queries))
            vectors, wanted = (_unit(_matrix(table.column("vector").combine_chunks())) for table in (rows, queries))
            found += [(query_ids[asked], ids[near], scores) for asked, near, scores in rank_rows(ids, vectors, wanted, nearest)]
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["query", "id", "score"])
    return run


def nearest_neighbours(rows: DataFrame, queries: DataFrame, nearest: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                       trees: int = TREES, visit_share: float = VISIT_SHARE, sample_rows: int = SAMPLE_ROWS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Per query its ``nearest`` rows found, other than itself: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Equal scores go to the smaller id. Vectors that are null, empty, zero, or hold a null or
    non-finite component take no part, nor do those of another length than most have. Ids are
    unique within each table. The splits are fitted on at most ``sample_rows`` vectors, those
    with the smallest hashes; every row is indexed. Rows without an id take no part, and rows that
    repeat both id and vector count once. An empty table gives an empty result.
    """
    shared_root(rows.sparkSession)
    finite = "id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    # Floats stay floats until they are scored, which halves what is moved.
    kind = lambda table: "array<float>" if table.select(table[vector_col]).dtypes[0][1] == "array<float>" else "array<double>"
    clean = lambda table: table.select(table[id_col].cast("long").alias("id"), table[vector_col].cast(kind(table)).alias("vector")).where(finite)
    lengths = clean(rows).groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    of_length = F.size("vector") == (lengths["length"] if lengths else 0)
    all_rows = clean(rows).where(of_length).repartition("vector").dropDuplicates(["vector", "id"])
    all_queries = clean(queries).where(of_length).dropDuplicates(["vector", "id"])
    # Of equal vectors, only the smallest ids can be among the nearest.
    members = (all_rows.withColumn("place", F.row_number().over(W.partitionBy("vector").orderBy("id")))
               .where(F.col("place") <= nearest + 1).checkpoint())
    distinct = members.where("place = 1").select("id", "vector")
    count = distinct.count()
    if not count:
        return all_queries.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    sample = distinct.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").toArrow()
    depth = min(MOST_DEPTH, max(0, math.ceil(math.log2(count / leaf_rows))))
    forest = ProjectionForest.fit(_unit(_matrix(sample.column(0).combine_chunks())), trees, depth)
    visits = math.ceil(visit_share * trees * (1 << depth))
    wanted = all_queries.groupBy("vector").agg(F.min("id").alias("id"))
    schema = "leaf long, id long, vector "
    found = (distinct.mapInArrow(_to_leaves(forest, None), schema + kind(rows)).groupBy("leaf")
             .cogroup(wanted.mapInArrow(_to_leaves(forest, visits), schema + kind(queries)).groupBy("leaf"))
             .applyInArrow(_rank_leaf(nearest + 1), "query long, id long, score double"))
    best = W.partitionBy("query").orderBy(F.desc("score"), "id")
    classes = (found.groupBy("query", "id").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best))
               .where(F.col("place") <= nearest + 1).select("query", F.col("id").alias("class"), "score"))
    names = members.join(distinct.withColumnRenamed("id", "class"), "vector").select("class", F.col("id").alias("vec_id"))
    asked = all_queries.withColumnRenamed("id", "query_id").join(wanted.withColumnRenamed("id", "query"), "vector").select("query_id", "query")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asked.join(classes, "query").join(names, "class").where("vec_id <> query_id").withColumn("rank", rank)
            .where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score"))
