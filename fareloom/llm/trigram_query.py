"""Compile a regular expression into a Boolean query over trigrams.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Every text that matches the
regex satisfies the query once lowercased, and few others do. Unsupported syntax and non-ASCII
characters add no constraints, so a query may produce false positives but never false negatives.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser as parser

# Limits on expanding a subpattern into exact strings: character class size and total string count.
_MAX_CLASS = 8
_MAX_STRINGS = 64


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of subqueries."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of subqueries."""

    parts: frozenset["Query"]


# A string leaf is a trigram that the text must contain.
Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())

# Analysis result for a subpattern: the exact set of strings it can match, or a fallback query.
_PatternInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyze_sequence(parser.parse(pattern)))


def can_match_empty(pattern: str) -> bool:
    """Return whether ``pattern`` can produce a zero-length match."""
    return parser.parse(pattern).getwidth()[0] == 0


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by ``query``."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _analyze_sequence(items: Iterable[tuple]) -> _PatternInfo:
    clauses, strings = [], {""}
    for operator, argument in items:
        item_info = _analyze_item(operator, argument)
        if not isinstance(item_info, set):
            clauses += [_as_query(strings), item_info]
            strings = {""}
        elif len(strings) * len(item_info) > _MAX_STRINGS:
            clauses.append(_as_query(strings))
            strings = item_info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in item_info}
    return _all_of([*clauses, _as_query(strings)]) if clauses else strings


def _analyze_item(operator: int, argument) -> _PatternInfo:
    match operator:
        case syntax.LITERAL:
            return _analyze_char_class([(operator, argument)])
        case syntax.IN:
            return _analyze_char_class(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in argument[-1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            info = (
                _analyze_sequence(body)
                if max_count == 1
                else _as_query(_analyze_sequence(body))
            )
            return info if min_count else _merge_alternatives([info, {""}])
    return MATCH_ALL


def _analyze_char_class(members: list[tuple]) -> _PatternInfo:
    code_points: set[int] = set()
    for operator, argument in members:
        if operator == syntax.LITERAL:
            code_points.add(argument)
        elif operator == syntax.RANGE:
            code_points.update(range(argument[0], argument[1] + 1))
        else:
            return MATCH_ALL
    if len(code_points) > _MAX_CLASS or max(code_points) > 127:
        return MATCH_ALL
    return {chr(code_point).lower() for code_point in code_points}


def _merge_alternatives(branches: list[_PatternInfo]) -> _PatternInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(known: _PatternInfo) -> Query:
    if not isinstance(known, set):
        return known
    clauses = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    }
    minimal_clauses = (
        clause for clause in clauses if not any(other < clause for other in clauses)
    )
    return _any_of(map(_all_of, minimal_clauses))


def _all_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
