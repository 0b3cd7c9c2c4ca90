"""Spelling variants: words one edit apart, and the frequent word each rare one stands for.

Two words are near if one inserted, deleted or replaced code point turns one into the other.
Their common prefix and suffix then cover the longer word but for one place. That place lies in
one of three parts of the word, and the other two parts are equal in both words. So words are
grouped by the parts around each third, and only words of one group are compared: their code
points fill padded matrices, whose rows are matched block by block. Groups too large for one
block are dealt in tiles over pairs of tiles, so every pair meets once and no task grows with
a group.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import slices, utf8_values
from ledgerlake.session import shared_root

#: Latin letters up to U+00FF; A-Z are lower-cased before.
LETTERS = "a-zÀ-ÿ"
SHORTEST_WORD = 7
LEAST_COUNT = 2
#: A rare word is written as its near word if that is so many times as frequent.
FORM_RATIO = 10
PARTS = 3
TILE_WORDS = 1024
#: Code points of a tile, and of the pairs compared at once.
TILE_LETTERS = 1 << 22
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST_WORD) -> DataFrame:
    """How often each run of ``shortest`` letters or more occurs: columns ``word`` and ``n``.

    Texts are read whole; a null text has no words.
    """
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for part in slices(batch, 0, 2 << 20):
                for text in utf8_values(part.column(0)):
                    found.update(runs.findall(text.lower().decode("utf-8", "replace")))
                if len(found) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], schema=schema)
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], schema=schema)

    counted = docs.select(docs[text_col].cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def near_rows(words: list[str], longer: int, group: np.ndarray, part: np.ndarray, tile: np.ndarray,
              within: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the near pairs among ``words``, whose rows are sorted by ``group``.

    ``longer`` is the length of a pair's longer word. A pair counts only in the part that holds
    the first place where it differs, so that it is found once. Rows of two tiles meet only
    across them, unless ``within`` says that the group is one tile.
    """
    points = np.array(words, dtype=f"<U{longer}").view("<u4").reshape(len(words), longer)
    full = points[:, -1] != 0
    at_end = np.where(full[:, None], points, np.roll(points, 1, axis=1))
    low, high = part * longer // PARTS, (part + 1) * longer // PARTS
    found: list[tuple[np.ndarray, np.ndarray]] = []
    step = max(1, TILE_LETTERS // longer)
    for apart in range(1, len(words)):
        same = group[apart:] == group[:-apart]
        if not same.any():
            break
        first = np.flatnonzero(same & (full[apart:] | full[:-apart]) & (within[apart:] | (tile[apart:] != tile[:-apart])))
        for start in range(0, len(first), step):
            a = first[start:start + step]
            b = a + apart
            differs = points[a] != points[b]
            prefix = differs.argmax(axis=1)
            suffix = (at_end[a] != at_end[b])[:, ::-1].argmax(axis=1)
            near = (prefix + suffix >= longer - 1) & (low[a] <= prefix) & (prefix < high[a])
            found.append((a[near], b[near]))
    return tuple(np.concatenate(side) if found else np.zeros(0, dtype=np.int64) for side in (zip(*found) if found else ((), ())))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: near pairs of rows sorted by length and group, each pair in both orders."""
    keys = ("longer", "key", "tile_a", "tile_b")
    rest: pa.Table | None = None
    for batch in chain(batches, [None]):
        table = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if table is None or not table.num_rows:
            continue
        columns = {name: table.column(name).to_numpy() for name in (*keys, "part", "tile")}
        changes = np.any([columns[name][1:] != columns[name][:-1] for name in keys], axis=0)
        starts = np.concatenate(([0], np.flatnonzero(changes) + 1))
        # The last group may go on in the next batch.
        end = table.num_rows if batch is None else int(starts[-1])
        rest = table.slice(end)
        group = np.concatenate(([0], np.cumsum(changes)))
        lengths = columns["longer"][:end]
        cuts = [0, *(np.flatnonzero(np.diff(lengths)) + 1).tolist(), end]
        words, counts = table.column("word"), table.column("n").to_numpy()
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            texts = words.slice(low, high - low).to_pylist()
            rows = slice(low, high)
            a, b = near_rows(texts, int(lengths[low]), group[rows], columns["part"][rows], columns["tile"][rows],
                             columns["tile_a"][rows] == columns["tile_b"][rows])
            if len(a):
                texts_array = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [texts_array.take(pa.array(np.concatenate((a, b)))), texts_array.take(pa.array(np.concatenate((b, a)))),
                     pa.array(counts[rows][np.concatenate((b, a))])], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (columns ``word``, ``n``) one edit apart, in both orders.

    Columns ``word``, ``near`` and ``near_n``. Words must be distinct and of two code points or more.
    """
    around = []
    for longer in (F.length("word"), F.length("word") + 1):
        for part in range(PARTS):
            low, high = F.floor(longer * part / PARTS), F.floor(longer * (part + 1) / PARTS)
            key = F.xxhash64(longer, F.lit(part), F.left("word", low), F.right("word", longer - high))
            around.append(F.struct(key.alias("key"), longer.alias("longer"), F.lit(part).alias("part")))
    rows = words.select("word", "n", F.explode(F.array(*around)).alias("k")).select("word", "n", "k.*")
    # A pair needs two words, one of them of the full length.
    groups = (rows.groupBy("key").agg(F.count("*").alias("size"), F.count_if(F.length("word") == F.col("longer")).alias("full"))
              .where("size > 1 AND full > 0").select("key", "size"))
    tile_words = F.greatest(F.lit(1), F.least(F.lit(TILE_WORDS), F.floor(F.lit(TILE_LETTERS) / F.col("longer"))))
    tiled = (rows.join(groups, "key").withColumn("tiles", F.ceil(F.col("size") / tile_words))
             .withColumn("tile", F.pmod(F.xxhash64("word"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("longer", "key", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"), "tile", "part", "word", "n"))
    order = ("longer", "key", "tile_a", "tile_b")
    return (tiled.repartition(*order).sortWithinPartitions(*order)
            .mapInArrow(_compare, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one. Steps double, and every step's word is
    at least FORM_RATIO times as frequent, so a few rounds do."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        beyond = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        steps = (steps.join(beyond, "root", "left")
                 .select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).checkpoint())
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST_WORD,
                      least_count: int = LEAST_COUNT, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Per word of the documents: the more frequent spelling it stands for, if any.

    Words are runs of Latin letters, A-Z in lower case, of ``shortest`` code points or more that
    occur ``least_count`` times or more. ``form`` is the most frequent near word (of equally
    frequent ones the first in code-point order), if it is ``form_ratio`` times as frequent;
    ``root`` follows forms to the last. ``n`` counts the word, ``n_near`` its near words and
    ``form_n`` its form. Null and empty texts have no words, repeated rows count each time and
    an empty table gives an empty result. Only the text column is read.
    """
    shared_root(docs.sparkSession)
    words = count_words(docs, text_col, shortest).where(F.col("n") >= least_count).checkpoint()
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= form_ratio * F.col("n")
    found = (words.join(near, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
                     F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint())
    return (found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
