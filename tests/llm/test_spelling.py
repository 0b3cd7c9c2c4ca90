"""Spelling variants against a plain comparison of all words. All texts are made up."""

import random
from collections import Counter

import pytest

from ledgerlake.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 10 * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word
    return Counter((word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items())


@pytest.mark.parametrize("tile", [1024, 3])
def test_same_variants_as_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    draw = random.Random(tile)
    words = {"".join(draw.choices("abé", k=draw.randint(7, 9))): draw.choice([1, 2, 3, 25, 400]) for _ in range(300)}
    words |= {"x" * 3000: 2, "x" * 3001: 30, "x" * 2999 + "y": 2}
    texts = [word for word, n in words.items() for _ in range(n)]
    draw.shuffle(texts)
    docs = spark.createDataFrame([(" 1,".join(texts[i::40]), "extra") for i in range(40)] + [(None, ""), ("", ""), ("Short words", "")], "text string, word string")
    found = Counter(map(tuple, spelling.spelling_variants(docs).collect()))
    assert found == plain_variants({word: n for word, n in words.items() if n > 1})


def test_runs_and_case(spark):
    """Only A-Z change case, and a run ends at any other character."""
    docs = spark.createDataFrame([("ÉTUDIANT étudiant Writing-writing_WRITING",)], "text string")
    assert {(row.word, row.n) for row in spelling.count_words(docs).collect()} == {("Étudiant", 1), ("étudiant", 1), ("writing", 3)}


def test_no_text_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
