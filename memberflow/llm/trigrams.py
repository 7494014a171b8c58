"""Boolean trigram queries derived from regular expressions."""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser

#: Strings followed at a time through an expression; more are cut into separate conditions.
STRINGS = 64


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Conditions that every text with a match meets.

    All conditions must hold, each by one of its sets of trigrams occurring
    whole, in small letters.  An empty list means that the expression has no
    mandatory trigrams.
    """
    conditions = []
    for strings in _runs(_parser.parse(pattern)):
        sets = {frozenset(text[n : n + 3] for n in range(len(text) - 2)) for text in strings}
        if all(sets):
            # A set with all trigrams of another asks for nothing that the other does not.
            conditions.append(sorted((x for x in sets if not any(y < x for y in sets)), key=sorted))
    return conditions


def _runs(items) -> list[set[str]]:
    """Stretches of the expression that match only a few strings, as these strings."""
    runs, current = [], {""}
    for item in items:
        strings = _strings([item])
        if strings is None or len(current) * len(strings) > STRINGS:
            runs.append(current)
            current = strings or {""}
            if item[0] is op.SUBPATTERN and strings is None:
                runs += _runs(item[1][3])
        else:
            current = {a + b for a, b in product(current, strings)}
    return [*runs, current]


def _strings(items) -> set[str] | None:
    """All strings that the items match together, or None if these are many or unknown."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            strings = {chr(value).lower()}
        elif kind is op.IN and all(x[0] is op.LITERAL for x in value):
            strings = {chr(x[1]).lower() for x in value}
        elif kind is op.SUBPATTERN:
            strings = _strings(value[3])
        elif kind is op.BRANCH:
            branches = [_strings(x) for x in value[1]]
            strings = None if None in branches else set().union(*branches)
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            strings = _strings(value[2])
            strings = strings and strings | {""}
        else:
            strings = None
        if strings is None or len(found) * len(strings) > STRINGS:
            return None
        found = {a + b for a, b in product(found, strings)}
    return found
