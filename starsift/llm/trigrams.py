"""Boolean trigram queries for regular expressions, and an inverted index to evaluate them (based on Cox, 2012).

A trigram is three UTF-8 bytes with A-Z lowercased, so one index supports case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import to_bytes_and_offsets

# A query is either a trigram or an "and"/"or" over a set of subqueries. An empty "and" matches every text.
Query = bytes | tuple[str, frozenset]
MATCH_ALL: Query = ("and", frozenset())

# Above these limits a subpattern's matching strings are not enumerated, which only makes the query less selective.
_MAX_STRINGS = 32
_MAX_CLASS_MEMBERS = 8


def _all_of(queries: Iterable[Query]) -> Query:
    clauses = frozenset(queries) - {MATCH_ALL}
    return next(iter(clauses)) if len(clauses) == 1 else ("and", clauses)


def _any_of(queries: Iterable[Query]) -> Query:
    clauses = frozenset(queries)
    return (
        MATCH_ALL
        if MATCH_ALL in clauses
        else next(iter(clauses)) if len(clauses) == 1 else ("or", clauses)
    )


def _as_query(known: set[bytes] | Query) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    )


def _class_members(items: list) -> set[bytes] | Query:
    code_points = []
    for opcode, value in items:
        if opcode is _parser.LITERAL:
            code_points.append(value)
        elif opcode is _parser.RANGE and value[1] - value[0] < _MAX_CLASS_MEMBERS:
            code_points += range(value[0], value[1] + 1)
        else:
            return MATCH_ALL
    members = {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }
    return members if len(members) <= _MAX_CLASS_MEMBERS else MATCH_ALL


def _analyze_element(opcode, value) -> set[bytes] | Query:
    """Return the strings that a regex element matches or, if there are too many, a query that they all satisfy."""
    if opcode is _parser.LITERAL:
        return _class_members([(opcode, value)])
    if opcode is _parser.IN:
        return _class_members(value)
    if opcode in (_parser.AT, _parser.ASSERT, _parser.ASSERT_NOT):
        return {b""}
    if opcode is _parser.SUBPATTERN and not value[1] & re.UNICODE:
        return _analyze_sequence(value[3])
    if opcode is _parser.BRANCH:
        branches = [_analyze_sequence(branch) for branch in value[1]]
        all_enumerated = all(isinstance(branch, set) for branch in branches)
        return (
            set().union(*branches)
            if all_enumerated
            else _any_of(map(_as_query, branches))
        )
    if opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT):
        min_repeats = value[0]
        max_repeats = value[1]
        body = _analyze_sequence(value[2])
        if min_repeats > 0:
            return _as_query(body)
        if max_repeats == 1 and isinstance(body, set):
            return body | {b""}
    return MATCH_ALL


def _analyze_sequence(elements: Iterable) -> set[bytes] | Query:
    clauses, strings = [], {b""}
    for element in elements:
        analysis = _analyze_element(*element)
        if not isinstance(analysis, set):
            clauses += [_as_query(strings), analysis]
            strings = {b""}
        elif len(strings) * len(analysis) > _MAX_STRINGS:
            clauses.append(_as_query(strings))
            strings = analysis
        else:
            strings = {prefix + suffix for prefix in strings for suffix in analysis}
    return _all_of([*clauses, _as_query(strings)]) if clauses else strings


def trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches the pattern, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def trigrams_of(query: Query) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_of, query[1]))
    )


class TrigramIndex:
    """Inverted index from each requested trigram to the sorted indices of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
        codes = (
            (data[:-2].astype(np.int32) << 16)
            | (data[1:-1].astype(np.int32) << 8)
            | data[2:]
        )
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[int.from_bytes(trigram) for trigram in trigrams]] = True
        hits = np.flatnonzero(is_indexed[codes])
        text_indices = np.searchsorted(offsets, hits, "right") - 1
        in_bounds = hits + 3 <= offsets[text_indices + 1]
        self._size = len(texts)
        self._postings = np.unique(
            codes[hits[in_bounds]].astype(np.int64) << 32 | text_indices[in_bounds]
        )

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that satisfy a query."""
        if isinstance(query, bytes):
            base = int.from_bytes(query) << 32
            return (
                self._postings[
                    slice(*np.searchsorted(self._postings, [base, base + self._size]))
                ]
                - base
            )
        if query == MATCH_ALL:
            return np.arange(self._size)
        return reduce(
            np.intersect1d if query[0] == "and" else np.union1d,
            map(self.candidates, query[1]),
        )
