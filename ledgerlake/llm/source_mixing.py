"""Mixing sources to target weights by systematic sampling.

Within a source, every document is expected in the mix the same number of times: the
source's target over its size. The running sum of these expectations, started at one
random offset per source, emits a document once for each whole number it passes, so a
document appears ``floor`` or ``ceil`` of its expectation. Documents run in order of
size, which keeps the words taken close to the target. A few long documents can still
tip a source, so the offset is, of some evenly spaced after a random first one, that
whose words come nearest the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.session import shared_root

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Documents of a source and size class are dealt over so many groups, to number them in parallel.
SPREAD = 16
#: Offsets tried per source.
OFFSETS = 32


def word_count(text: F.Column) -> F.Column:
    """Runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Per source: ``source_size`` and the ``target`` its weight gives it.

    Sources in code-point order (null last) take the weights in turn and share the total
    size; none gets over ``most_copies`` times its own. That is a common level: each
    target is the smaller of weight times level and the source's limit. Sources are few,
    so ordering them in one task is cheap.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    by_need = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_need.rowsBetween(W.unboundedPreceding, -1), by_need.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight.cast("double")).withColumn("limit", most_copies * F.col("source_size"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("limit").cast("double"), F.coalesce(F.col("weight") * F.col("level"), F.col("limit").cast("double"))).alias("target")))


def mix_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0, keys: tuple[F.Column, ...] = ()) -> DataFrame:
    """Per row: its ``size`` in words, its source's ``source_size`` and ``target``, and the
    ``copies`` of it that the mix takes.

    The offset of a source depends on its name and ``seed`` only, so reruns agree. A null
    source is a source of its own; empty texts have size 0 and may be taken. Rows that
    repeat an id are numbered like others. A table without words has targets of 0. ``keys``
    are further columns of ``docs`` to return.
    """
    shared_root(docs.sparkSession)
    sizes = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[source_col].cast("string").alias("source"),
                        word_count(docs[text_col].cast("string")).alias("size"), *keys).checkpoint()
    kept = sizes.columns[3:]
    targets = source_targets(sizes, weights, most_copies).select(F.col("source").alias("name"), "source_size", "target")
    # Groups in order of size: sixteen classes to each doubling, then a spread by id.
    group = [F.floor(16 * F.log2(F.col("size") + 1.0)).alias("size_class"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).alias("part")]
    rows = sizes.select("*", *group)
    in_order = W.partitionBy("source").orderBy("size_class", "part").rowsBetween(W.unboundedPreceding, -1)
    before = (rows.groupBy("source", "size_class", "part").agg(F.count("*").alias("rows"))
              .select(F.col("source").alias("group_source"), F.col("size_class").alias("group_class"), F.col("part").alias("group_part"),
                      F.coalesce(F.sum("rows").over(in_order), F.lit(0)).alias("rows_before")))
    place = F.row_number().over(W.partitionBy("source", "size_class", "part").orderBy("size", "doc_id")) + F.col("rows_before")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = (rows.join(before, F.col("source").eqNullSafe(F.col("group_source")) & (F.col("size_class") == F.col("group_class"))
                        & (F.col("part") == F.col("group_part")))
              .withColumn("place", place)
              .join(targets, F.col("source").eqNullSafe(F.col("name")))
              .withColumn("expected", expected))

    def passed(offset: F.Column) -> F.Column:
        upto = lambda at: F.floor(at * F.col("expected") + offset)
        return F.least(upto(F.col("place")) - upto(F.col("place") - 1), F.lit(most_copies)).cast("long")

    first = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    tried = [(first + step / OFFSETS) % 1.0 for step in range(OFFSETS)]
    misses = F.array(*(F.struct(F.abs(F.sum(F.col("size") * passed(offset)) - F.max("target")).alias("miss"), F.lit(step).alias("step"))
                       for step, offset in enumerate(tried)))
    chosen = (placed.groupBy("source").agg(F.array_min(misses)["step"].alias("step"))
              .select(F.col("source").alias("chosen_source"), (F.col("step") / float(OFFSETS)).alias("shift")))
    return (placed.join(chosen, F.col("source").eqNullSafe(F.col("chosen_source")))
            .select("doc_id", "source", "size", "source_size", "target", passed((first + F.col("shift")) % 1.0).alias("copies"), *kept))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The mixed table: each row of ``docs`` as often as the mix takes it, with its own columns.

    Rows equal in id, text and source are one row here, taken as often as all of them are.
    """
    # Two hashes of 64 bits tell rows apart, nulls included.
    values = [column for name in (id_col, text_col, source_col) for column in (docs[name], docs[name].isNull())]
    names = ("_row_a", "_row_b", "_copies")
    while set(names) & set(docs.columns):
        names = tuple(f"_{name}" for name in names)
    keys = tuple(F.xxhash64(F.lit(number), *values).alias(name) for number, name in enumerate(names[:2]))
    copies = (mix_copies(docs, id_col, text_col, source_col, weights, most_copies, seed, keys).where("copies > 0")
              .groupBy(*names[:2]).agg(F.sum("copies").alias(names[2])))
    return (docs.select("*", *keys).dropDuplicates(list(names[:2])).join(copies, list(names[:2]))
            .withColumn(names[2], F.explode(F.sequence(F.lit(1).cast("long"), F.col(names[2])))).select(*docs.columns))
