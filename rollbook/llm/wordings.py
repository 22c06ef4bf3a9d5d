"""Expansion of the ``match`` regex of a license template's replaceable region."""

import math
import re
from collections import deque
from itertools import groupby
from typing import NamedTuple

MAX_EXPANSIONS = 4096

_REGEX_TOKEN = re.compile(
    r"\.(?:[*+]|\{\d+,\d+\})\??|\\s[*+]?|\[(?:\\.|[^\]])+\]|\(\?:|\\.|.", re.DOTALL
)


class Wildcard(NamedTuple):
    """Matches up to ``most`` arbitrary words, and can match zero words if ``optional``."""

    optional: bool
    most: float


Expansion = tuple[str | Wildcard, ...]


def wordings(pattern: str) -> list[Expansion]:
    r"""Expand a regular expression into every sequence of literals and wildcards it allows.

    Supports groups, ``|``, ``?``, enumerated character classes, escaped punctuation, ``\s``, and
    the wildcards ``.*``, ``.+`` and ``.{m,n}``; the last matches as many words as fit in n
    characters. A bare ``.`` is a literal period. Only whitespace and punctuation may repeat, since
    matching ignores both. Any other syntax raises ``ValueError``.
    """
    tokens = deque(_REGEX_TOKEN.findall(pattern))
    expansions = _parse_alternation(tokens)
    if tokens:
        raise ValueError(f"a group ends that never began: {pattern}")
    return list(dict.fromkeys(map(_merge_literals, expansions)))


def _parse_alternation(tokens: deque[str]) -> list[Expansion]:
    """Consume tokens up to the end of the current group and return their expansions."""
    completed, prefixes = [], [()]
    while tokens and tokens[0] != ")":
        if tokens[0] == "|":
            tokens.popleft()
            completed, prefixes = completed + prefixes, [()]
            continue
        options = _apply_quantifier(_parse_atom(tokens), tokens)
        if len(completed) + len(prefixes) * len(options) > MAX_EXPANSIONS:
            raise ValueError(f"a region has more than {MAX_EXPANSIONS} wordings")
        prefixes = [prefix + option for prefix in prefixes for option in options]
    return completed + prefixes


def _parse_atom(tokens: deque[str]) -> list[Expansion]:
    token = tokens.popleft()
    if token in ("(", "(?:"):
        inner = _parse_alternation(tokens)
        if not tokens:
            raise ValueError("a group never ends")
        tokens.popleft()
        return inner
    if token[0] == "." and len(token) > 1:
        min_chars, max_chars = re.findall(r"\d+", token) or (token[1] == "+", None)
        return [
            (
                Wildcard(
                    int(min_chars) == 0,
                    (int(max_chars) + 1) // 2 if max_chars else math.inf,
                ),
            )
        ]
    if (
        token[0] == "["
        and len(token) > 1
        and not re.search(r"^\[\^|[^\\\[]-[^\]]", token)
    ):
        return [
            (_parse_literal(char),) for char in re.findall(r"(?s)\\?.", token[1:-1])
        ]
    return [(_parse_literal(token),)]


def _parse_literal(token: str) -> str:
    if token.startswith(r"\s"):
        return " "
    if token[0] in "[]{}*+?^$" or token[0] == "\\" and token[-1].isalnum():
        raise ValueError(f"a replaceable region cannot hold {token}")
    return token[-1]


def _apply_quantifier(options: list[Expansion], tokens: deque[str]) -> list[Expansion]:
    """Consume and apply the next token if it is a ``?``, ``*`` or ``+`` quantifier."""
    if not tokens or tokens[0] not in ("?", "*", "+"):
        return options
    quantifier = tokens.popleft()
    parts = [part for option in options for part in option]
    if quantifier != "?" and any(
        isinstance(part, Wildcard) or part.isalnum() for part in parts
    ):
        raise ValueError("only space and punctuation may repeat")
    return options if quantifier == "+" else [*options, ()]


def _merge_literals(wording: Expansion) -> Expansion:
    """Merge adjacent literal characters into strings."""
    runs = groupby(wording, key=lambda part: isinstance(part, str))
    return tuple(
        part
        for is_literal, run in runs
        for part in (["".join(run)] if is_literal else run)
    )
