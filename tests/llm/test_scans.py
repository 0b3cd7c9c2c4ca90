"""Secret, licence and toxicity scans, over small made-up rows."""

import random
import re

import numpy as np
import pytest

from ledgerlake.llm import licence_scan, secret_scan, toxicity

# Invented credentials.
SECRETS = ["é password = 'abcdefgh1' x", "Token:short secret=abc", "AKIAABCDEFGHIJKL AKIASHORT", "0" * 31 + " " + "0123456789abcdef" * 2,
           None, "", "日本 é token=abcdefgh 🙂 " * 50, "api_key: " + "Ab1/" * 5000, "-----BEGIN RSA PRIVATE KEY-----", "token=token=abcdefgh"]


def test_secrets_equal_a_full_scan(spark):
    rows = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    found = {row.doc_id: [tuple(secret) for secret in row.secrets] for row in secret_scan.find_secrets(rows).collect()}
    for i, text in enumerate(SECRETS):
        expected = []
        for order, rule in enumerate(secret_scan.RULES):
            pattern = re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.ignore_case else 0))
            expected += [(m.start(), order, rule.kind, m.end()) for m in pattern.finditer(text or "") if rule.accepts(m)]
        assert found[i] == [(kind, start, end) for start, _, kind, end in sorted(expected)]
    assert found[0] and found[2] and found[3] and len(found[6]) == 50 and found[7] and found[8]


@pytest.mark.parametrize("pattern, text", [("ab[cd]ef+", "xabdeffx"), ("(foo|barbaz)qux", "barbazqux"), ("a?bcd.*efg", "bcd--efg"), ("(abc){2,}", "abcabc")])
def test_matches_meet_their_trigram_query(pattern, text):
    query = secret_scan.trigram_query(pattern)
    assert query != secret_scan.ANYTHING and any(all(trigram in text.encode() for trigram in needed) for needed in query)


def test_licences(spark):
    notice = dict(licence_scan.WORDINGS)["isc"]
    texts = ["Under the MIT-License or the GNU General Public License.", "x " + notice.replace("for any purpose", "for whatever purpose"), None, "",
             "mit mit license license", "word " * 20_000 + "Apache License"]
    rows = licence_scan.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {row.doc_id: ([(name.label, name.first_word) for name in row.names], {span.label for span in row.spans}, row.n_words) for row in rows}
    assert found[0] == ([("mit", 2), ("gpl", 7)], set(), 10)
    assert found[1][1] == {"isc"}
    assert found[2] == found[3] == ([], set(), 0)
    assert found[4][0] == [("mit", 1)] and found[5][0] == [("apache", 20_000)]


def test_licence_fragments_do_not_add_up():
    automaton = licence_scan.LicenceAutomaton()
    notice = licence_scan.words_of(dict(licence_scan.WORDINGS)["isc"].encode())
    share = lambda words: max((share for wording, *_, share in automaton.chains(automaton.matches(np.array([automaton.vocabulary.get(word, -1) for word in words]))[1])
                               if automaton.labels[wording] == "isc"), default=0.0)
    eighths = [notice[i:i + 8] for i in range(0, len(notice), 8)]
    assert share(notice) == 1.0
    assert share(notice[:8] * 12) <= 8 / len(notice) + 1e-9
    assert share([word for part in eighths[::-1] for word in part]) < licence_scan.LEAST_SHARE
    assert share(notice[:20] + notice[30:]) == pytest.approx(1 - 10 / len(notice), abs=0.02)  # shortened
    assert share(notice[:8] * 3 + notice) == 1.0


def test_licence_names_equal_a_plain_search(spark):
    rng = random.Random(8)
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    texts = [" ".join(rng.choices(["MIT", "license", "Apache", "general", "public", "é", "license-", "x2"], k=60)) for _ in range(40)]
    for row in licence_scan.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].lower())
        expected = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(words) and sorted((name.first_word, name.label) for name in row.names) == sorted(expected)


def test_maximal_segments_are_the_best_ones():
    rng = random.Random(2)
    for _ in range(200):
        hits = sorted(rng.sample(range(60), 6))
        values = [rng.choice([0.4, 1.0, 3.0]) for _ in hits]
        scores = [dict(zip(hits, values, strict=True)).get(i, toxicity.NEUTRAL) for i in range(60)]
        best = max(sum(scores[i:j]) for i in range(60) for j in range(i + 1, 61))
        segments = toxicity.maximal_segments(hits, values)
        assert max(score for *_, score in segments) == pytest.approx(best)
        assert all(a[1] < b[0] for a, b in zip(segments, segments[1:], strict=False))


def test_held_out_toxic_texts(spark):
    # Invented words; toxic texts hold one of three bad ones.
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(600):
        words = [f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.choice('klmnp')}{rng.choice('aeiou')}" for _ in range(rng.randrange(5, 60))]
        toxic = i % 4 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["vilex", "grumph", "zorkly"]))
        docs.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic)))
    docs += [(600, None, 0.5), (601, "", 0.5)]
    table, known = spark.createDataFrame(docs, "doc_id long, text string, score double"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, known.where("doc_id % 5 <> 0"))
    found = {row.doc_id: row.predicted for row in toxicity.score_toxicity(table, model).collect()}
    assert [found[i] for i, _ in labels] == [toxic for _, toxic in labels] and found[600] == found[601] == 0
    assert toxicity.drop_toxic(table, known).columns == table.columns
    assert toxicity.drop_toxic(table, known.limit(0)).count() == 602


def _made_up_words(rng, count):
    return [f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.choice('klmnp')}{rng.choice('aeiou')}" for _ in range(count)]


def test_words_that_begin_like_toxic_ones_are_clean(spark):
    # Made up for the test: every third text is labelled toxic for one insult.
    rng = random.Random(5)
    docs = []
    for i in range(600):
        words = _made_up_words(rng, 30)
        if i % 3 == 0:
            words[rng.randrange(30)] = rng.choice(["pathetic", "Worthless!", "日本語の文章は馬鹿野郎です"])
        docs.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in docs], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    asked = ["a path worth taking", "(PATHETIC) indeed", "so worthless", "これは長い前置きのある馬鹿野郎という話", "これは長い前置きのある普通の話"]
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [row.predicted for row in found] == [0, 1, 1, 1, 0]
    assert [(passage.first_word, passage.last_word) for passage in found[1].passages] == [(0, 0)]


def test_a_bounded_sample_keeps_the_class_ratio(spark):
    # Made up for the test: one text in nine is toxic, and the bad word also stands in some clean ones.
    rng = random.Random(6)
    docs, labels = [], []
    for i in range(3600):
        words, toxic = _made_up_words(rng, 20), i % 9 == 0
        if rng.random() < (0.7 if toxic else 0.08):
            words[rng.randrange(20)] = "grumph"
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    table, known = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    whole, bounded = (toxicity.fit_toxicity(table, known, sample_rows=rows) for rows in (20_000, 400))
    assert bounded.scores["grumph"] == pytest.approx(whole.scores["grumph"], abs=0.3)
    chances = [model.probability(model.scores["grumph"], 20) for model in (whole, bounded)]
    assert chances[1] == pytest.approx(chances[0], abs=0.12)
    # The corpus' own frequencies are the prior, also of texts without a label.
    more = table.unionByName(spark.range(10_000, 20_000).selectExpr("id as doc_id", "'grumph' as text"))
    assert abs(toxicity.fit_toxicity(more, known).scores["grumph"] - whole.scores["grumph"]) > 0.001
