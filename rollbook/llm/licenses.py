"""Detect licenses in text using templates compiled to word-level automata."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from rollbook.llm.expressions import whole_text
from rollbook.llm.license_templates import TEMPLATES, LicenseTemplate
from rollbook.llm.tasks import map_values_to_columns
from rollbook.llm.wordings import Wildcard, wordings
from rollbook.llm.words import normalized_word_offsets, normalized_words

LICENSES_SCHEMA = (
    "n_words long, licenses array<struct<"
    "first_word int, end_word int, start int, end int, label string, score double>>"
)

_TAG_PATTERN = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
# The no-break space, the copyright and trade mark signs, guillemets and General Punctuation.
_TYPOGRAPHY_PATTERN = re.compile("[\u00a0©®™«»\u2000-\u206f\ufeff]")
_ANY_WORD = b""

# Maps (state, wildcard words consumed) to (literal words matched, first word index).
_ActiveStates = dict[tuple[int, int], tuple[int, int]]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of the template matches in each text.

    Mandatory words must all appear in order, with no extra words between them. Only ASCII case,
    punctuation and whitespace are ignored. Each match has word and code point offsets with
    exclusive ends, and a ``score``: the fraction of its words matched literally rather than by a
    wildcard. When matches of one template overlap, the one with the most literal words is kept,
    with ties going to the earliest end. Matches are sorted by start, end and label. Null or empty
    texts have no matches. Every input row, including duplicates, produces one output row, and the
    new columns replace existing columns with the same name.
    """
    strict, lenient = (
        _TemplateMatcher([t for t in templates if t.strict == is_strict])
        for is_strict in (True, False)
    )
    return map_values_to_columns(
        docs,
        whole_text(text_col),
        LICENSES_SCHEMA,
        partial(_scan_text, strict, lenient),
    )


class TokenAutomaton:
    """A nondeterministic finite automaton (NFA) over words, compiled from template markup.

    ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and can be nested.
    ``<<var;match="...">>`` is a replaceable region that matches any expansion of its pattern (see
    ``wordings``). Regions begin and end at word boundaries. A wildcard compiles to a single state
    regardless of its maximum length, which is stored in ``room``.
    """

    def __init__(self, markup: str):
        self.moves: list[dict[bytes, list[int]]] = [defaultdict(list)]
        self.mandatory: set[bytes] = set()
        self.room: dict[int, int] = {}
        end_states, optional_stack = {0}, []
        parts = [*_TAG_PATTERN.split(markup), None, None]
        for literal, tag, attributes in zip(parts[::3], parts[1::3], parts[2::3]):
            end_states = self._chain(end_states, normalized_words(literal))
            if not optional_stack:
                self.mandatory.update(normalized_words(literal))
            if tag == "beginOptional":
                optional_stack.append(end_states)
            elif tag == "endOptional":
                if not optional_stack:
                    raise ValueError("an optional region ends that never began")
                end_states = end_states | optional_stack.pop()
            elif tag == "var":
                end_states = self._replaceable(end_states, attributes)
        if optional_stack:
            raise ValueError("an optional region never ends")
        if not self.mandatory:
            raise ValueError("a template needs mandatory wording")
        self.accepting = end_states

    def _chain(self, end_states: set[int], words: Sequence[bytes]) -> set[int]:
        for word in words:
            for state in end_states:
                self.moves[state][word].append(len(self.moves))
            end_states = {len(self.moves)}
            self.moves.append(defaultdict(list))
        return end_states

    def _replaceable(self, end_states: set[int], attributes: str) -> set[int]:
        pattern_attr = re.search(r'match="(.*?)"(?:;|$)', attributes, re.DOTALL)
        exit_states = set()
        for expansion in wordings(pattern_attr[1] if pattern_attr else ".*"):
            states = end_states
            for part in expansion:
                is_wildcard = isinstance(part, Wildcard)
                states = (
                    self._gap(states, part)
                    if is_wildcard
                    else self._chain(states, normalized_words(part))
                )
            exit_states |= states
        return exit_states

    def _gap(self, end_states: set[int], wildcard: Wildcard) -> set[int]:
        if not wildcard.most:
            return end_states
        (wildcard_state,) = self._chain(end_states, [_ANY_WORD])
        if wildcard.most == math.inf:
            self.moves[wildcard_state][_ANY_WORD].append(wildcard_state)
        else:
            self.room[wildcard_state] = wildcard.most
        return {wildcard_state, *end_states} if wildcard.optional else {wildcard_state}

    def places(self, words: Sequence[bytes]) -> list[tuple[int, int, int]]:
        """Return non-overlapping matches as ``(first word, end word, literal word count)``."""
        matches = []
        for first, end, n_literal in self._accepted(words):
            overlap_index = len(matches)
            while overlap_index and matches[overlap_index - 1][1] > first:
                overlap_index -= 1
            if all(n_literal > other[2] for other in matches[overlap_index:]):
                matches[overlap_index:] = [(first, end, n_literal)]
        return matches

    def _accepted(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Simulate the NFA, keying partial matches by state and wildcard words consumed."""
        active: _ActiveStates = {}
        start_transitions = self.moves[0]
        for i, word in enumerate(words):
            if active or word in start_transitions or _ANY_WORD in start_transitions:
                active = self._advance({**active, (0, 1): (0, i)}, word)
                if accepted := [
                    match
                    for (state, _), match in active.items()
                    if state in self.accepting
                ]:
                    n_literal, first = max(accepted)
                    yield first, i + 1, n_literal

    def _advance(self, active: _ActiveStates, word: bytes) -> _ActiveStates:
        """Consume one word and keep the best partial match for each state.

        Matches rank by literal word count, then by latest start. A wildcard state also keeps a
        lower-ranked match if it has more of the wildcard's length remaining.
        """
        candidates = []
        for (state, n_consumed), (n_literal, first) in active.items():
            for symbol, increment in ((word, 1), (_ANY_WORD, 0)):
                for target in self.moves[state].get(symbol, ()):
                    candidates.append((target, 1, (n_literal + increment, first)))
            if n_consumed < self.room.get(state, 0):
                candidates.append((state, n_consumed + 1, (n_literal, first)))
        next_active, best_by_state = {}, {}
        for state, n_consumed, match in sorted(candidates):
            if match > best_by_state.get(state, ()):
                next_active[state, n_consumed] = best_by_state[state] = match
        return next_active


class _TemplateMatcher:
    """Match multiple templates, running only those whose mandatory words all occur in the text."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self.automata = [
            (
                label,
                TokenAutomaton(
                    markup if strict else _TYPOGRAPHY_PATTERN.sub(" ", markup)
                ),
            )
            for label, markup, strict in templates
        ]
        self.needed = frozenset().union(
            *(automaton.mandatory for _, automaton in self.automata)
        )

    def places(self, text: str, words: Sequence[bytes]) -> list[tuple]:
        """Match the text's words and return ``(start, end, label, score)`` with code point offsets."""
        present_words = self.needed.intersection(words)
        matches = [
            (first, end, label, n_literal / (end - first))
            for label, automaton in self.automata
            if automaton.mandatory <= present_words
            for first, end, n_literal in automaton.places(words)
        ]
        if not matches:
            return []
        starts, ends = normalized_word_offsets(text)
        return [(starts[first], ends[end - 1], *rest) for first, end, *rest in matches]


def _scan_text(strict: _TemplateMatcher, lenient: _TemplateMatcher, text: str) -> tuple:
    words = normalized_words(text)
    cleaned_text, n_replaced = (
        (text, 0) if text.isascii() else _TYPOGRAPHY_PATTERN.subn(" ", text)
    )
    matches = strict.places(text, words)
    matches += lenient.places(
        cleaned_text, normalized_words(cleaned_text) if n_replaced else words
    )
    if not matches:
        return len(words), []
    starts, _ = normalized_word_offsets(text)
    return len(words), sorted(
        (
            starts.searchsorted(start, "right") - 1,
            starts.searchsorted(end),
            start,
            end,
            *rest,
        )
        for start, end, *rest in matches
    )
