"""Extract the trigrams that any text matching a regular expression must contain (Cox, 2012).

Each subpattern is represented by the set of strings it can match or, if there are too many, by a Boolean query
over lowercase ASCII trigrams. The query is only ever relaxed, so it never produces false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_STRINGS = 32
# Syntax that differs between Spark's Java regex and Python's: nested or intersected classes, \v and Unicode case.
_JAVA_ONLY_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\\v|\(\?[a-z]*[uU]")


@dataclass(frozen=True)
class AllOf:
    """Logical AND of its parts. A string part requires that trigram to be present."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of its parts."""

    parts: frozenset["Query"]


type Query = str | AllOf | AnyOf
type _Facts = set[str] | Query

MATCH_ALL = AllOf(frozenset())


def extract_trigram_query(pattern: str) -> Query:
    """Return a pattern's trigram query, or `MATCH_ALL` if no trigram is required or the pattern is unsupported."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _get_conjuncts(query: Query) -> frozenset[Query]:
    return query.parts if isinstance(query, AllOf) else frozenset([query])


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(*map(_get_conjuncts, queries))
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping redundant alternatives by absorption: A OR (A AND B) = A."""
    branches = set(map(_get_conjuncts, queries))
    parts = frozenset(
        _all_of(branch)
        for branch in branches
        if not any(other < branch for other in branches)
    )
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _as_query(facts: _Facts) -> Query:
    if not isinstance(facts, set):
        return facts
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in facts
    )


def _analyze_sequence(items: Iterable[tuple]) -> _Facts:
    """Concatenate the items' possible strings, flushing them to a conjunct whenever the set cannot be extended."""
    strings, conjuncts = {""}, []
    for facts in (_analyze_node(*item) for item in items):
        if isinstance(facts, set) and len(strings) * len(facts) <= _MAX_STRINGS:
            strings = {prefix + suffix for prefix in strings for suffix in facts}
        elif isinstance(facts, set):
            conjuncts.append(strings)
            strings = facts
        else:
            conjuncts += [strings, facts]
            strings = {""}
    return _all_of(map(_as_query, [*conjuncts, strings])) if conjuncts else strings


def _analyze_node(opcode: object, argument: object) -> _Facts:
    match opcode, argument:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case syntax.IN, members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(list(map(_analyze_sequence, branches)))
        case syntax.SUBPATTERN, (*_, body):
            return _analyze_sequence(body)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_repeats,
            max_repeats,
            body,
        ):
            return _analyze_repeat(min_repeats, max_repeats, list(body))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def _analyze_alternation(branches: list[_Facts]) -> _Facts:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyze_repeat(min_repeats: int, max_repeats: int, body: list[tuple]) -> _Facts:
    if (min_repeats, max_repeats) == (0, 1):
        return _analyze_alternation([{""}, _analyze_sequence(body)])
    # Repetitions beyond the third add no new trigrams.
    required = _analyze_sequence(body * min(min_repeats, 3))
    return required if min_repeats == max_repeats <= 3 else _as_query(required)
