"""Licence passages through a suffix automaton of licence wordings.

The automaton holds every run of words of every wording. Streaming a text through it
gives, at each word, the longest run ending there that some wording contains. Long runs
of one wording are chained into the span that it covers, even where a text leaves words
out or changes them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from ledgerlake.llm.licence_texts import NAMES, WORDINGS
from ledgerlake.llm.text import map_texts

#: Shortest run of words that counts towards a chain.
LEAST_RUN = 4
#: Most words of a text between two runs of a chain.
MOST_GAP = 12
#: Share of a wording that a chain must cover to name its licence.
LEAST_SHARE = 0.6

# Words are runs of ASCII digits and letters and of all other characters.
_TO_WORDS = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """The text's words, in lower case for ASCII letters."""
    return text.translate(_TO_WORDS).split()


@dataclass
class State:
    length: int
    link: int = -1
    following: dict[int, int] = field(default_factory=dict)
    #: By wording, after how many of its words the state's runs end.
    ends: dict[int, list[int]] = field(default_factory=dict)
    #: Names that are the state's own longest run, and names that end every run of it.
    named: list[int] = field(default_factory=list)
    also_named: list[int] = field(default_factory=list)


class LicenceAutomaton:
    """Generalised suffix automaton over the words of names and wordings."""

    def __init__(self, names: tuple[tuple[str, str], ...] = NAMES, wordings: tuple[tuple[str, str], ...] = WORDINGS):
        self.labels = [label for label, _ in (*names, *wordings)]
        texts = [words_of(text.encode()) for _, text in (*names, *wordings)]
        self.sizes = [len(text) for text in texts]
        self.names = len(names)
        self.vocabulary = {word: number for number, word in enumerate(sorted({word for text in texts for word in text}))}
        self.states = [State(0)]
        coded = [[self.vocabulary[word] for word in text] for text in texts]
        for text in coded:
            last = 0
            for word in text:
                last = self._extend(last, word)
        for wording, text in enumerate(coded):
            at = 0
            for place, word in enumerate(text, 1):
                at = self.states[at].following[word]
                up = at
                while self.states[up].length >= LEAST_RUN:
                    self.states[up].ends.setdefault(wording, []).append(place)
                    up = self.states[up].link
            if wording < self.names:
                self.states[at].named.append(wording)
        for state in sorted(self.states[1:], key=lambda state: state.length):
            above = self.states[state.link]
            state.also_named = above.also_named + above.named

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the runs that end in ``last``; the state of the new longest run."""
        states = self.states
        if (known := states[last].following.get(word)) is not None:
            return known if states[known].length == states[last].length + 1 else self._split(last, word, known)
        states.append(State(states[last].length + 1))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].following:
            states[at].following[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            known = states[at].following[word]
            states[new].link = known if states[known].length == states[at].length + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter runs of ``known`` a state of their own."""
        states = self.states
        states.append(State(states[at].length + 1, states[known].link, dict(states[known].following)))
        copy = len(states) - 1
        states[known].link = copy
        while at >= 0 and states[at].following.get(word) == known:
            states[at].following[word] = copy
            at = states[at].link
        return copy

    def matches(self, coded: np.ndarray) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Names (name, first word) and the longest runs (first word, words, state) of a text.

        ``coded`` holds the text's words by number, -1 for words of no wording. Only stretches
        of two known words or more can hold a match.
        """
        known = np.concatenate(([False], coded >= 0, [False]))
        edges = np.flatnonzero(known[1:] != known[:-1])
        names, runs, states = [], [], self.states
        for low, high in edges.reshape(-1, 2)[np.diff(edges)[::2] > 1].tolist():
            at, length = 0, 0
            for place, word in enumerate(coded[low:high].tolist(), low):
                before, reached = length, at
                while at and word not in states[at].following:
                    at = states[at].link
                    length = states[at].length
                if length < before and before >= LEAST_RUN:
                    runs.append((place - before, before, reached))
                if word in states[at].following:
                    at, length = states[at].following[word], length + 1
                    state = states[at]
                    for name in state.also_named:
                        names.append((name, place + 1 - self.sizes[name]))
                    for name in state.named:
                        if length >= self.sizes[name]:
                            names.append((name, place + 1 - self.sizes[name]))
            if length >= LEAST_RUN:
                runs.append((high - length, length, at))
        return names, runs

    def chains(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Covered spans (wording, first word, last word, share of the wording), from runs in order.

        A chain takes runs in the order in which the wording has them and counts each word of
        the wording once, so repeated or reordered fragments don't add up.
        """
        # By wording, chains that may go on: last word, words of the wording reached, words covered, first word.
        going: dict[int, list[tuple[int, int, int, int]]] = {}
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for first, length, state in runs:
            last = first + length - 1
            for wording, ends in self.states[state].ends.items():
                earlier = [chain for chain in going.get(wording, ()) if first - chain[0] - 1 <= MOST_GAP]
                longer = []
                for end in ends:
                    covered, begin = length, first
                    for before, reached, words, start in earlier:
                        more = words + min(length, end - reached, last - before)
                        if end > reached and last > before and more > covered:
                            covered, begin = more, start
                    longer.append((last, end, covered, begin))
                    best[wording, begin] = max(best.get((wording, begin), (0, 0)), (covered, last))
                going[wording] = earlier + longer
        spans: list[tuple[int, int, int, int]] = []
        for (wording, first), (covered, last) in sorted(best.items()):
            if spans and spans[-1][0] == wording and first <= spans[-1][2]:  # of overlapping chains, the one that covers most
                if covered <= spans[-1][3]:
                    continue
                spans.pop()
            spans.append((wording, first, last, covered))
        return [(wording, first, last, covered / self.sizes[wording]) for wording, first, last, covered in spans]


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", names: tuple[tuple[str, str], ...] = NAMES,
                  wordings: tuple[tuple[str, str], ...] = WORDINGS) -> DataFrame:
    """Per row: ``n_words`` of its whole text, the ``names`` found with their first and last
    word, and the ``spans`` that cover enough of a wording, with the share covered.

    Words count from 0. Null and empty texts have no words and no findings.
    """
    automaton = LicenceAutomaton(names, wordings)

    def scan(ids: list[int], texts: list[bytes]) -> dict[str, list]:
        number = automaton.vocabulary.get
        result: dict[str, list] = {"doc_id": ids, "n_words": [], "names": [], "spans": []}
        for text in texts:
            coded = np.array([number(word, -1) for word in words_of(text)], dtype=np.int64)
            named, runs = automaton.matches(coded)
            result["n_words"].append(len(coded))
            result["names"].append([{"label": automaton.labels[name], "first_word": first, "last_word": first + automaton.sizes[name] - 1}
                                    for name, first in named])
            result["spans"].append([{"label": automaton.labels[wording], "first_word": first, "last_word": last, "share": share}
                                    for wording, first, last, share in automaton.chains(runs)
                                    if wording >= automaton.names and share >= LEAST_SHARE])
        return result

    return map_texts(docs, id_col, text_col, "doc_id long, n_words long, names array<struct<label: string, first_word: long, last_word: long>>, "
                     "spans array<struct<label: string, first_word: long, last_word: long, share: double>>", scan)
