"""Which byte triples a text must contain to match a regular expression.

A query is True (nothing is required), a set of strings of which one must occur,
or ("all", queries). Strings are in lower case and are compared with lower-cased
texts, so a query never misses a text that the expression matches, in either
case; it may let others pass.
"""

from __future__ import annotations

import re

#: Alternatives that are followed through an expression before they are closed.
MAX_STRINGS = 64

_parser = re._parser


def _strings(op, value) -> set[str] | None:
    """Everything that one element of an expression can match, if that is a short list."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value)}
    if name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
        return {chr(v) for _, v in value}
    if name == "SUBPATTERN":
        return _sequence(value[-1])[0]
    if name == "BRANCH":
        parts = [_sequence(x)[0] for x in value[1]]
        return None if None in parts else set().union(*parts)
    if name == "MAX_REPEAT" and value[1] == 1:
        part = _sequence(value[2])[0]
        return None if part is None else part | ({""} if value[0] == 0 else set())
    return None


def _inside(op, value):
    """What an element requires when it has no short list of strings."""
    name = str(op)
    if name == "SUBPATTERN":
        return _sequence(value[-1])[1]
    if name == "MAX_REPEAT" and value[0] > 0:
        return _sequence(value[2])[1]
    return True


def _one_of(strings: set[str]):
    return True if any(len(x.encode()) < 3 for x in strings) else frozenset(x.lower() for x in strings)


def _sequence(parsed) -> tuple[set[str] | None, object]:
    """The strings that a sequence of elements can match, if a short list, and the query it implies."""
    current, closed, needed = {""}, False, []
    for op, value in parsed:
        strings = _strings(op, value)
        if strings is not None and len(current) * len(strings) <= MAX_STRINGS:
            current = {a + b for a in current for b in strings}
            continue
        needed += [_one_of(current), _inside(op, value)]
        closed, current = True, strings if strings is not None and len(strings) <= MAX_STRINGS else {""}
    needed = [x for x in [*needed, _one_of(current)] if x is not True]
    return None if closed else current, ("all", needed) if needed else True


def trigram_query(pattern: str):
    """The query that every text matching `pattern` passes; True if it requires no triple."""
    return _sequence(_parser.parse(pattern))[1]


def triples(text: str) -> set[int]:
    """The byte triples of `text` as integers."""
    data = text.encode()
    return {int.from_bytes(data[i : i + 3], "big") for i in range(len(data) - 2)}


def query_triples(query) -> set[int]:
    """All triples that a query asks for."""
    if query is True:
        return set()
    if isinstance(query, frozenset):
        return set().union(*map(triples, query))
    return set().union(*map(query_triples, query[1]))


def matching(query, postings: dict[int, set[int]], everything: set[int]) -> set[int]:
    """The texts that pass `query`, from the texts in which each triple occurs."""
    if query is True:
        return everything
    if isinstance(query, frozenset):
        return set().union(*(set.intersection(*(postings.get(t, set()) for t in triples(x))) for x in query))
    return set.intersection(*(matching(q, postings, everything) for q in query[1]))
