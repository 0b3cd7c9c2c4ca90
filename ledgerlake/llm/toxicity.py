"""Toxic passages as maximum-scoring segments of a text.

Every term scores the log-odds of standing in a toxic rather than a clean text, with the
corpus frequencies as Dirichlet prior; terms that do not tell the two apart score slightly
below zero. A term is a whole word, so that words which only begin alike stay apart; where
a script writes no spaces, it is a pair of neighbouring characters. One linear scan finds all maximal segments of a text. How
large a segment's score gets by chance in a clean text of that length follows an
extreme-value law, which turns scores into expected chance hits, and these into a
probability fitted on the labelled rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import map_texts, slices, utf8_values

#: Punctuation around a word, in the syntax of Arrow's regular expressions.
EDGES = r"^[\p{P}$+<=>^`|~]+|[\p{P}$+<=>^`|~]+$"
#: Characters of scripts without spaces between words: Thai to Lao, Burmese, Khmer, Kana and Han.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+)")
#: Most labelled rows of each class that the model is fitted on.
SAMPLE_ROWS = 20_000
#: Most terms the model keeps, those with the clearest log-odds.
MODEL_TERMS = 20_000
#: Weight of the corpus frequencies against what is counted in toxic texts.
PRIOR_SHARE = 0.2
LEAST_ODDS = 1.5
NEUTRAL = -0.05
#: Segments expected by chance less often than this in a clean text are reported.
SIGNIFICANT = 1e-2


@dataclass
class ToxicityModel:
    """Log-odds by term, the extreme-value rate and size, and the logistic fit."""

    scores: dict[str, float] = field(default_factory=dict)
    rate: float = 1.0
    size: float = 1.0
    slope: float = 1.0
    shift: float = -2.0

    def surprise(self, segment: float, words: int) -> float:
        """Minus the log of the chance hits expected at this score in a clean text."""
        return self.rate * segment - math.log(self.size * max(words, 1))

    def probability(self, segment: float, words: int) -> float:
        odds = self.slope * (self.surprise(segment, words) if segment > 0 else -math.log(self.size * max(words, 1)) - 1) + self.shift
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


@dataclass
class Terms:
    """The terms of consecutive texts, in order."""

    names: pa.Array      # each different term once
    codes: np.ndarray    # by term, its place in names
    starts: np.ndarray   # where each text begins among the terms, and the end
    words: np.ndarray    # by term, the number of its word within the text

    @property
    def texts(self) -> np.ndarray:
        """By term, the number of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def once_a_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and term of each pair that occurs, once however often it does."""
        return np.divmod(np.unique(self.texts * len(self.names) + self.codes), max(len(self.names), 1))


def _pieces(word: str) -> list[str]:
    """The terms of a word: itself, or the character pairs of its runs without spaces and what stands between these."""
    found = []
    for i, run in enumerate(UNSPACED.split(word)):
        if i % 2:
            found += [run[at:at + 2] for at in range(max(1, len(run) - 1))]
        elif run:
            found.append(run)
    return found or [word]


def terms(texts: list[bytes]) -> Terms:
    """All texts' terms: compatibility forms and case are levelled, punctuation around words is left out."""
    column = pa.array([text.decode("utf-8", "replace") for text in texts], pa.large_string())
    split = pc.utf8_split_whitespace(column)
    written, starts = split.flatten().dictionary_encode(), split.offsets.to_numpy()
    levelled = pc.replace_substring_regex(pc.utf8_lower(pc.utf8_normalize(written.dictionary, "NFKC")), EDGES, "").dictionary_encode()
    names, codes = levelled.dictionary, levelled.indices.to_numpy()[written.indices.to_numpy()].astype(np.int64)
    words = np.arange(len(codes)) - np.repeat(starts[:-1], np.diff(starts))
    known = names.to_pylist()
    if not any(UNSPACED.search(word) for word in known if not word.isascii()):
        return Terms(names, codes, starts, words)
    pieces = [_pieces(word) for word in known]
    flat = pa.array([piece for found in pieces for piece in found], pa.large_string()).dictionary_encode()
    sizes = np.array([len(found) for found in pieces])
    firsts, counts = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
    ends = np.concatenate(([0], np.cumsum(counts)))
    places = np.arange(ends[-1]) - np.repeat(ends[:-1], counts) + np.repeat(firsts, counts)
    return Terms(flat.dictionary, flat.indices.to_numpy()[places].astype(np.int64), ends[starts], np.repeat(words, counts))


def maximal_segments(positions: list[int], values: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score), in one pass.

    ``positions`` and ``values`` are the words that score above zero; every word between
    them scores ``NEUTRAL``. A segment is extended to the left as long as an earlier one
    starts lower and ends no higher.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum at the end
    total, following = 0.0, 0
    for position, value in zip(positions, values, strict=True):
        total += NEUTRAL * (position - following)
        first, before = position, total
        total += value
        following = position + 1
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= before:
                at -= 1
            if at < 0 or found[at][3] >= total:
                found.append((first, position, before, total))
                break
            first, before = found[at][0], found[at][2]
            del found[at:]
    return [(first, last, end - before) for first, last, before, end in found]


def _segments_of(texts: list[bytes], scores: dict[str, float]) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Per text: its number of terms and its maximal segments, by first and last word."""
    found = terms(texts)
    by_term = np.array([scores.get(name, 0.0) for name in found.names.to_pylist()] or [0.0])
    values = by_term[found.codes]
    hits = np.flatnonzero(values > 0)
    bounds = np.searchsorted(hits, found.starts)
    for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        at, start = hits[low:high], int(found.starts[i])
        segments = maximal_segments((at - start).tolist(), values[at].tolist())
        yield int(found.starts[i + 1]) - start, [(int(found.words[start + first]), int(found.words[start + last]), score) for first, last, score in segments]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that have a term, summed within a slice."""
    for batch in batches:
        for part in slices(batch, 0, 8 << 20):
            toxic = part.column("toxic").to_numpy(zero_copy_only=False) == 1
            found = terms(utf8_values(part.column("text")))
            text, code = found.once_a_text()
            clean, bad = (np.bincount(code[toxic[text] == side], minlength=len(found.names)) for side in (False, True))
            yield pa.RecordBatch.from_arrays([found.names.cast(pa.string()), pa.array(clean, pa.int64()), pa.array(bad, pa.int64())], ["term", "clean", "toxic"])


def _count_known(names: pa.Array):
    """Task function: how many texts have each of the named terms, and under null the pairs of a text and any term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, pairs = np.zeros(len(names), dtype=np.int64), 0
        for batch in batches:
            for part in slices(batch, 0, 8 << 20):
                found = terms(utf8_values(part.column(0)))
                code = found.once_a_text()[1]
                pairs += len(code)
                place = pc.fill_null(pc.index_in(found.names, names), -1).to_numpy()[code]
                totals += np.bincount(place[place >= 0], minlength=len(names))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array([*seen.tolist(), None], pa.int32()), pa.array([*totals[seen].tolist(), pairs], pa.int64())], ["place", "texts"])
    return run


def _corpus_shares(texts: DataFrame, names: pa.Array) -> np.ndarray:
    """Each named term's share of all pairs of a text and a term, over every row of ``texts``."""
    rows = texts.mapInArrow(_count_known(names), "place int, texts long").groupBy("place").agg(F.sum("texts").alias("texts")).toArrow()
    counted = dict(zip(rows.column("place").to_pylist(), rows.column("texts").to_pylist(), strict=True))
    return np.array([counted.get(place, 0) for place in range(len(names))], dtype=float) / max(counted.get(None, 0), 1)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, share: np.ndarray, all_toxic: int, all_clean: int,
              clean_weight: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds and its z-score of each term, with its ``share`` of the corpus as prior.

    Each sampled clean text stands for ``clean_weight`` as many labelled ones as a toxic text does.
    """
    weight = PRIOR_SHARE * all_toxic + 1.0
    prior = weight * share + 0.5
    odds = lambda texts, total: np.log((texts + prior) / (total + weight - texts - prior + 1))
    difference = odds(toxic, all_toxic) - odds(clean * clean_weight, all_clean * clean_weight)
    return difference, difference / np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))


def _chance_z(texts: np.ndarray, terms: np.ndarray, all_toxic: int, all_clean: int, clean_weight: float) -> float:
    """The largest z-score that chance gives, where ``terms`` many terms stand in so many ``texts``.

    A term too rare to reach that score even if all its texts were toxic is no chance for it.
    """
    order = np.argsort(-texts)
    texts, tried = texts[order], np.cumsum(terms[order])
    best = _log_odds(texts, np.zeros(len(texts)), texts / max(all_toxic + all_clean, 1), all_toxic, all_clean, clean_weight)[1]
    least = np.sqrt(2 * np.log(tried + 2.0))
    enough = np.flatnonzero(np.append(best[1:], -np.inf) <= least)
    return float(least[enough[0]]) if len(enough) else math.inf


def _fit_rate(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of sum(share * exp(rate * score)) = 1: how fast chance scores thin out."""
    low, high = 0.0, 1.0
    while high < 64 and float(shares @ np.exp(np.minimum(high * scores, 600))) < 1:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if float(shares @ np.exp(np.minimum(middle * scores, 600))) < 1 else (low, middle)
    return max(high, 0.05)


def _fit_logistic(surprise: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve by Newton steps, with a little ridge; a row counts as often as ``counts`` says."""
    x = np.column_stack((surprise, np.ones(len(surprise))))
    weights = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (counts * (p - toxic)) + 1e-3 * weights
        weights -= np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
    return float(max(weights[0], 1e-3)), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on the labelled rows of ``docs``, at most ``sample_rows`` of each class.

    ``labels`` holds ids with 1 for toxic and 0 for clean; other values are ignored. The
    sample takes the smallest hashes of the ids, and its rows are weighted so that the classes
    keep the ratio that they have among all labels. How frequent a term is in general is
    counted over all of ``docs``. Without labelled rows of both classes
    the model has no terms and calls every text clean.
    """
    known = labels.select(labels[id_col].cast("long").alias("label_id"), labels[label_col].cast("int").alias("toxic"))
    sample = known.where("toxic = 0").orderBy(F.xxhash64("label_id")).limit(sample_rows).unionByName(
        known.where("toxic = 1").orderBy(F.xxhash64("label_id")).limit(sample_rows))
    labelled = {row["toxic"]: row["count"] for row in known.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    stands_for = [max(1.0, labelled.get(side, 0) / sample_rows) for side in (0, 1)]
    clean_weight = stands_for[0] / stands_for[1]
    # Two numbers for at most twice sample_rows rows: small enough to send to every task.
    sample = F.broadcast(sample)
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    rows = (texts.join(sample, F.col("id") == F.col("label_id")).select("id", "text", "toxic"))
    counts = (rows.select("text", "toxic").mapInArrow(_count_terms, "term string, clean long, toxic long")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint())
    sums = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).first()
    all_clean, all_toxic = sums["clean"] or 0, sums["toxic"] or 0
    if not all_clean or not all_toxic:
        return ToxicityModel()
    spread = counts.groupBy((F.col("clean") + F.col("toxic")).alias("texts")).count().toArrow()
    least_z = _chance_z(*(spread.column(i).to_numpy().astype(float) for i in range(2)), all_toxic, all_clean, clean_weight)
    # One toxic text proves nothing; what is left is bounded by the sample.
    suspects = counts.where((F.col("toxic") > 1) & (F.col("toxic") * float(all_clean) > F.col("clean") * float(all_toxic))).orderBy("term").toArrow()
    clean, toxic = (suspects.column(name).to_numpy().astype(float) for name in ("clean", "toxic"))
    names = suspects.column("term").combine_chunks().cast(pa.large_string())
    odds, z = _log_odds(toxic, clean, _corpus_shares(texts.select("text"), names), all_toxic, all_clean, clean_weight)
    clear = np.flatnonzero((z > least_z) & (odds > LEAST_ODDS))
    clear = clear[np.argsort(-z[clear], kind="stable")][:MODEL_TERMS]
    model = ToxicityModel(dict(zip(names.take(pa.array(clear)).to_pylist(), odds[clear].tolist(), strict=True)))
    if not len(clear):
        return model
    shares = (clean[clear] + 0.5) / all_clean
    model.rate = _fit_rate(np.array([*model.scores.values(), NEUTRAL]), np.append(shares, max(0.0, 1 - shares.sum())))
    scores = model.scores

    def strongest(ids: list[int], texts: list[bytes]) -> dict[str, list]:
        found = [(words, max((score for *_, score in segments), default=0.0)) for words, segments in _segments_of(texts, scores)]
        return {"id": ids, "words": [words for words, _ in found], "score": [score for _, score in found]}

    measured = (map_texts(rows, "id", "text", "id long, words long, score double", strongest)
                .join(sample, F.col("id") == F.col("label_id")).select("words", "score", "toxic").toArrow())  # two numbers a sampled row
    words, score, toxic = (measured.column(i).to_numpy() for i in range(3))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel()
    # The extreme-value law's size, from how many clean texts pass the median chance score.
    passing = score[toxic == 0]
    expected = np.exp(-model.rate * passing) * np.maximum(words[toxic == 0], 1)
    model.size = float(np.clip((passing > 0).mean() / max(np.median(expected), 1e-9), 1e-3, 1.0))
    surprise = np.array([model.surprise(s, w) if s > 0 else -math.log(model.size * max(w, 1)) - 1 for s, w in zip(score, words, strict=True)])
    model.slope, model.shift = _fit_logistic(surprise, toxic, np.where(toxic == 0, stands_for[0], stands_for[1]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the probability ``score`` that its whole text is toxic, ``predicted`` (1 from 0.5
    on) and the significant toxic ``passages`` with first and last word, score and chance hits.

    Null and empty texts get the score of a text without toxic words.
    """
    def scan(ids: list[int], texts: list[bytes]) -> dict[str, list]:
        scores, passages = [], []
        for words, segments in _segments_of(texts, model.scores):
            scores.append(model.probability(max((score for *_, score in segments), default=0.0), words))
            passages.append([{"first_word": first, "last_word": last, "score": score, "chance": chance} for first, last, score in segments
                             if (chance := math.exp(-model.surprise(score, words))) < SIGNIFICANT])
        return {"doc_id": ids, "score": scores, "predicted": [int(score >= 0.5) for score in scores], "passages": passages}

    return map_texts(docs, id_col, text_col, "doc_id long, score double, predicted int, passages array<struct<first_word: long, "
                     "last_word: long, score: double, chance: double>>", scan)


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows a model fitted on ``labels`` predicts to be toxic; columns stay as they are.

    Each row is judged by its own text in the task that reads it, whatever its id.
    """
    model = fit_toxicity(docs, labels, id_col, text_col)
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at, 2 << 20):
                found = _segments_of(utf8_values(part.column(at)), model.scores)
                yield part.filter(pa.array([model.probability(max((score for *_, score in segments), default=0.0), words) < 0.5 for words, segments in found]))

    return docs.mapInArrow(clean, docs.schema)
