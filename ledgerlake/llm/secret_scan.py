"""Finding secrets with a trigram index over each slice of texts.

From every rule's regular expression follows which trigrams a match must contain: a
choice of sets, all trigrams of one of which occur. The index of a slice lists the texts
that hold each wanted trigram, so a rule's expression only runs on texts that hold one of
its sets. A rule without mandatory trigrams runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
from pyspark.sql import DataFrame

from ledgerlake.llm.text import map_texts

# A condition on a text: one of these sets of trigrams occurs in full. An empty set always does.
Query = frozenset[frozenset[bytes]]
ANYTHING: Query = frozenset([frozenset()])
MOST_STRINGS = 64
MOST_CLASS = 4


@dataclass(frozen=True)
class SecretRule:
    """An ASCII expression, and a test that its matches must pass (by default all do)."""

    kind: str
    pattern: str
    accepts: Callable[[re.Match[bytes]], bool] = lambda match: True
    ignore_case: bool = False

    def compiled(self) -> re.Pattern[bytes]:
        return re.compile(self.pattern.encode("ascii"), re.IGNORECASE if self.ignore_case else 0)


RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda match: len(match[2]) >= 8, ignore_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"(?:ghp|gho|ghs|ghr)_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{16,}\.eyJ[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}"),
)


def _both(left: Query, right: Query) -> Query:
    return frozenset(a | b for a in left for b in right)


def _of_strings(strings: set[bytes]) -> Query:
    """What holds for a text that contains one of the strings."""
    return frozenset(frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in strings)


def _analyse(items) -> tuple[set[bytes] | None, Query]:
    """All strings that a sequence of expression parts can match, if they are few, and what a match requires."""
    strings: set[bytes] = {b""}
    query, exact = ANYTHING, True
    for kind, value in items:
        choices, needs = _part(kind, value)
        if choices is not None and len(strings) * len(choices) <= MOST_STRINGS:
            strings = {left + right for left, right in product(strings, choices)}
            continue
        # A part with too many forms ends the run of known strings.
        query = _both(query, _of_strings(strings))
        query, exact = _both(query, needs), False
        strings = choices if choices is not None else {b""}
    return (strings, ANYTHING) if exact else (None, _both(query, _of_strings(strings)))


def _part(kind, value) -> tuple[set[bytes] | None, Query]:
    if kind is op.LITERAL:
        return {chr(value).lower().encode()}, ANYTHING
    if kind is op.IN:
        single = {chr(char).lower().encode() for code, char in value if code is op.LITERAL}
        few = len(single) <= MOST_CLASS and all(code is op.LITERAL for code, _ in value)
        return (single, ANYTHING) if few else (None, ANYTHING)
    if kind is op.SUBPATTERN:
        return _analyse(value[-1])
    if kind is op.BRANCH:
        parts = [_analyse(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), ANYTHING
        return None, frozenset().union(*(_of_strings(strings) if strings is not None else query for strings, query in parts))
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, body = value
        strings, query = _analyse(body)
        if strings is not None and (least, most) == (0, 1):
            return strings | {b""}, ANYTHING
        return None, ANYTHING if least == 0 else query if strings is None else _of_strings(strings)
    if kind is op.AT:
        return {b""}, ANYTHING
    return None, ANYTHING


def trigram_query(pattern: str) -> Query:
    """Sets of lower-case trigrams, one of which every match of the ASCII pattern contains in full."""
    strings, query = _analyse(parser.parse(pattern))
    query = _of_strings(strings) if strings is not None else query
    return ANYTHING if frozenset() in query else query


class TrigramIndex:
    """Which texts of a slice hold each of the wanted trigrams, in lower case."""

    def __init__(self, texts: list[bytes], wanted: np.ndarray):
        joined = np.frombuffer(b"\0\0".join(texts).lower(), dtype=np.uint8)
        starts = np.cumsum([0, *(len(text) + 2 for text in texts[:-1])])
        codes = joined[:-2].astype(np.int32) << 16 if len(joined) > 2 else np.empty(0, dtype=np.int32)
        if len(codes):
            codes |= joined[1:-1].astype(np.int32) << 8
            codes |= joined[2:]
        at = np.flatnonzero(wanted[codes])
        owner = np.searchsorted(starts, at, side="right") - 1
        self._postings: dict[int, set[int]] = {}
        for code, text in set(zip(codes[at].tolist(), owner.tolist(), strict=True)):
            self._postings.setdefault(code, set()).add(text)

    def texts(self, query: Query) -> list[int]:
        """The texts that meet the query, in order."""
        return sorted(set().union(*(set.intersection(*(self._postings.get(int.from_bytes(trigram), set()) for trigram in needed))
                                    for needed in query)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Per row, the ``secrets`` of its whole text: kind, start and end in code points.

    Matches of a rule do not overlap; they are ordered by start, then by rule. Null and
    empty texts have none.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({int.from_bytes(trigram) for query in queries for needed in query for trigram in needed})

    def scan(ids: list[int], texts: list[bytes]) -> dict[str, list]:
        wanted = np.zeros(1 << 24, dtype=bool)
        wanted[trigrams] = True
        index = TrigramIndex(texts, wanted)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
            matches = rule.compiled().finditer
            for at in range(len(texts)) if query == ANYTHING else index.texts(query):
                found[at] += [(match.start(), order, match.end()) for match in matches(texts[at]) if rule.accepts(match)]
        secrets = []
        for text, spans in zip(texts, found, strict=True):
            places = sorted(spans)
            if places and not text.isascii():  # code points before each byte, counted once: all but continuation bytes
                before = np.concatenate(([0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)))
                places = [(int(before[start]), order, int(before[end])) for start, order, end in places]
            secrets.append([{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in places])
        return {"doc_id": ids, "secrets": secrets}

    return map_texts(docs, id_col, text_col, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>", scan)
