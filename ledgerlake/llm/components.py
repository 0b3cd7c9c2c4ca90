"""Connected components of a link table, by alternating star contractions.

Each round first points every node's larger neighbours at the smallest node around it,
then every node and its smaller neighbours. Links per round never exceed those given,
and the rounds grow with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_root


def _smallest_around(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def _large_stars(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.where("b > a").join(_smallest_around(both), "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_stars(links: DataFrame) -> DataFrame:
    lowest = _smallest_around(links)
    return (links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))).where("a > b").distinct())


def _state(links: DataFrame) -> tuple[int, int | None]:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it reaches: columns ``node``, ``component``.

    ``links`` holds pairs of long ids in its first two columns; order and repeats do not
    matter, and links of a node with itself say nothing. Smallest nodes have no row.
    Each round is checkpointed in the shared folder, so a lost executor costs one round.
    """
    shared_root(links.sparkSession)
    a, b = links.columns[:2]
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where("a > b").distinct().checkpoint())
    before = _state(links)
    while before[0]:
        links = _small_stars(_large_stars(links)).checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
