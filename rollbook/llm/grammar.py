"""Infer probabilistic automata from example strings by state merging.

Implements the red-blue variant of ALERGIA (Carrasco and Oncina, 1994).
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

END = ""
# Backoff penalty for a symbol unseen in the current state, and cost of one unseen in every state.
DETOUR_BITS, UNSEEN_BITS = 6.0, 24.0


@dataclass(frozen=True)
class Automaton:
    """A transition table that maps each state's symbols to ``(cost in bits, next state)``.

    States are numbered from 0. The last entry is not a state: it holds the backoff transitions
    used when the current state has no transition for a symbol.
    """

    states: Sequence[dict[str, tuple[float, int]]]

    def bits(self, value: str) -> float:
        """Return the negative log-likelihood of a string, in bits."""
        state, total, backoff = 0, 0.0, self.states[-1]
        for symbol in (*value, END):
            cost, state = self.states[state].get(symbol) or backoff.get(
                symbol, (UNSEEN_BITS, state)
            )
            total += cost
        return total


def infer_automaton(examples: Sequence[str], significance: float = 0.01) -> Automaton:
    """Build a prefix tree from the examples and merge statistically indistinguishable states.

    Blue (candidate) states are processed most frequent first. Each is merged into the most
    visited compatible red (confirmed) state, or promoted to red if there is none.
    """
    tree = _PrefixTree(sorted(examples), significance)
    red_states = [0]
    while blue_transitions := [
        (tree.counts[parent][symbol], parent, symbol)
        for parent in red_states
        for symbol, child in tree.children[parent].items()
        if child not in red_states
    ]:
        _, parent, symbol = max(blue_transitions)
        blue_state = tree.children[parent][symbol]
        for red_state in sorted(red_states, key=lambda state: -tree.visits[state]):
            if tree.compatible(red_state, blue_state):
                tree.children[parent][symbol] = red_state
                tree.fold(red_state, blue_state)
                break
        else:
            red_states.append(blue_state)

    def build_transitions(state: int) -> dict[str, tuple[float, int]]:
        children = tree.children[state]
        visits = tree.visits[state]
        return {
            symbol: (
                math.log2(visits / count),
                red_states.index(children.get(symbol, state)),
            )
            for symbol, count in tree.counts[state].items()
        }

    pooled_counts = sum((tree.counts[state] for state in red_states), Counter())
    most_visited_state = red_states.index(max(red_states, key=tree.visits.__getitem__))
    backoff = {
        symbol: (
            DETOUR_BITS + math.log2(pooled_counts.total() / count),
            most_visited_state,
        )
        for symbol, count in pooled_counts.items()
    }
    return Automaton([*map(build_transitions, red_states), backoff])


class _PrefixTree:
    """A prefix tree that tracks visit counts and outgoing symbol counts for each state."""

    def __init__(self, examples: Sequence[str], significance: float):
        self.slack = math.sqrt(math.log(2 / significance) / 2)
        self.visits = [0]
        self.counts = [Counter()]
        self.children = [{}]
        for example in examples:
            state = 0
            for symbol in (*example, END):
                self.visits[state] += 1
                self.counts[state][symbol] += 1
                if symbol != END:
                    state = self._child(state, symbol)

    def _child(self, state: int, symbol: str) -> int:
        if symbol not in self.children[state]:
            self.children[state][symbol] = len(self.visits)
            self.visits.append(0)
            self.counts.append(Counter())
            self.children.append({})
        return self.children[state][symbol]

    def compatible(self, red_state: int, blue_state: int) -> bool:
        """Return whether two states and their successors pass the Hoeffding compatibility test."""
        pending = [(red_state, blue_state)]
        while pending:
            a, b = pending.pop()
            bound = self.slack * (self.visits[a] ** -0.5 + self.visits[b] ** -0.5)
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                frequencies = [
                    self.counts[state][symbol] / self.visits[state] for state in (a, b)
                ]
                if abs(frequencies[0] - frequencies[1]) > bound:
                    return False
            # Skip rarely visited children: the bound exceeds 1 for them and all their descendants.
            pending += [
                (self.children[a][symbol], child)
                for symbol, child in self.children[b].items()
                if symbol in self.children[a] and self.visits[child] > self.slack**2
            ]
        return True

    def fold(self, red_state: int, blue_state: int) -> None:
        """Merge the subtree rooted at ``blue_state`` into the automaton at ``red_state``."""
        pending = [(red_state, blue_state)]
        while pending:
            a, b = pending.pop()
            self.visits[a] += self.visits[b]
            self.counts[a].update(self.counts[b])
            for symbol, child in self.children[b].items():
                if (target := self.children[a].setdefault(symbol, child)) != child:
                    pending.append((target, child))
