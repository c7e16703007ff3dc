"""Prefiltering for regular expression search with a trigram inverted index (Cox, 2012).

A pattern is converted to a Boolean query over the trigrams that any match must contain. Trigrams are three UTF-8 bytes
with ASCII letters lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as opcodes
from re import _parser as parser

import numpy as np

from paysieve.llm.ragged import Ragged

# Subpatterns that match more strings than this are not enumerated. This only makes the query less selective.
MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class AllOf:
    """Conjunction (AND) of subqueries. An empty conjunction matches any text."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Disjunction (OR) of subqueries."""

    parts: frozenset["Query"]


Query = bytes | AllOf | AnyOf
ANY_TEXT = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching the pattern (under `re.ASCII`) satisfies; `ANY_TEXT` if unconstrained."""
    return _as_query(_analyze_sequence(parser.parse(pattern, re.ASCII)))


def trigrams_in(query: Query) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_in, query.parts))
    )


class TrigramIndexer:
    """Builds posting lists for a fixed set of trigrams in a single pass over the texts, regardless of the set size."""

    def __init__(self, trigrams: Iterable[bytes]):
        self._trigrams = sorted(trigrams)
        self._numbers = np.zeros(1 << 24, np.min_scalar_type(len(self._trigrams)))
        for trigram_id, trigram in enumerate(self._trigrams, 1):
            self._numbers[int.from_bytes(trigram, "little")] = trigram_id

    def index(self, texts: Ragged) -> dict[bytes, np.ndarray]:
        """Map each trigram to the sorted indices of the texts that contain it."""
        lowercased = texts.values.tobytes().lower() + bytes(4)
        trigram_ids = self._numbers[
            np.ndarray(len(texts.values), "<u4", lowercased, strides=(1,)) & 0xFFFFFF
        ]
        positions = np.flatnonzero(trigram_ids)
        row_idx = np.searchsorted(texts.offsets, positions, "right") - 1
        in_bounds = positions + 3 <= texts.offsets[row_idx + 1]
        pairs = np.unique(
            (trigram_ids[positions].astype(np.int64) * texts.size + row_idx)[in_bounds]
        )
        bounds = np.searchsorted(
            pairs, np.arange(1, len(self._trigrams) + 1) * texts.size
        )
        return dict(
            zip(self._trigrams, np.split(pairs % texts.size, bounds)[1:], strict=True)
        )


def find_candidates(
    query: Query, postings: dict[bytes, np.ndarray], n_texts: int
) -> np.ndarray:
    """Return the indices of the texts that satisfy a query, out of `n_texts` indexed texts."""
    if isinstance(query, bytes):
        return postings[query]
    posting_lists = [find_candidates(part, postings, n_texts) for part in query.parts]
    if isinstance(query, AnyOf):
        return reduce(np.union1d, posting_lists)
    return reduce(
        lambda acc, x: np.intersect1d(acc, x, assume_unique=True),
        posting_lists,
        np.arange(n_texts),
    )


def _analyze_sequence(items: Iterable[tuple]) -> set[bytes] | Query:
    """Return the set of strings that a sequence of regex nodes can match, or a query if there are too many."""
    required, exact_strings = [], {b""}
    for item in map(_analyze_node, items):
        if (
            isinstance(item, set)
            and len(exact_strings) * len(item) <= MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in item
            }
        elif isinstance(item, set):
            required.append(_as_query(exact_strings))
            exact_strings = item
        else:
            required += [_as_query(exact_strings), item]
            exact_strings = {b""}
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_node(item: tuple) -> set[bytes] | Query:
    match item:
        case opcodes.LITERAL, code_point:
            return {chr(code_point).encode(errors="surrogatepass").lower()}
        case opcodes.RANGE, (low, high) if high - low < MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node((opcodes.LITERAL, code_point))
                    for code_point in range(low, high + 1)
                ]
            )
        case opcodes.IN, members:
            return _analyze_alternation(list(map(_analyze_node, members)))
        case opcodes.BRANCH, (_, branches):
            return _analyze_alternation(list(map(_analyze_sequence, branches)))
        case opcodes.SUBPATTERN, (_, flags, _, body) if not flags & re.UNICODE:
            return _analyze_sequence(body)
        case opcodes.ATOMIC_GROUP, body:
            return _analyze_sequence(body)
        case opcodes.MAX_REPEAT | opcodes.MIN_REPEAT | opcodes.POSSESSIVE_REPEAT, (
            min_repeat,
            max_repeat,
            body,
        ):
            if min_repeat == 0:
                return (
                    _analyze_alternation([{b""}, _analyze_sequence(body)])
                    if max_repeat == 1
                    else ANY_TEXT
                )
            unrolled = _analyze_sequence(list(body) * min(min_repeat, 3))
            return unrolled if min_repeat == max_repeat <= 3 else _as_query(unrolled)
        case opcodes.AT | opcodes.ASSERT | opcodes.ASSERT_NOT, _:
            return {b""}
    return ANY_TEXT


def _analyze_alternation(branches: list[set[bytes] | Query]) -> set[bytes] | Query:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(strings := set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return strings
    return _any_of(map(_as_query, branches))


def _as_query(known: set[bytes] | Query) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _all_of(parts: Iterable[Query]) -> Query:
    return AllOf(
        frozenset().union(
            *(part.parts if isinstance(part, AllOf) else {part} for part in parts)
        )
    )


def _any_of(parts: Iterable[Query]) -> Query:
    distinct = frozenset(parts)
    if ANY_TEXT in distinct:
        return ANY_TEXT
    return next(iter(distinct)) if len(distinct) == 1 else AnyOf(distinct)
