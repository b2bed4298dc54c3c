"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are summed along a path, and the best path is the one with the maximum weight.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import inf

# (output symbol, weight, next state)
Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed by state ID and input symbol. State 0 is the start state."""

    arcs: Sequence[Mapping[str, Sequence[Arc]]]
    finals: frozenset[int]

    @classmethod
    def tabulate(
        cls,
        alphabet: Sequence[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> Transducer:
        """Build a transducer from all states reachable from `start` via `transition`."""
        states, state_ids, arcs = [start], {start: 0}, []

        def get_or_assign_id(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        for state in states:
            arcs.append(
                {
                    symbol: [
                        (output, weight, get_or_assign_id(dest))
                        for output, weight, dest in transition(state, symbol)
                    ]
                    for symbol in alphabet
                }
            )
        return cls(
            arcs, frozenset(state_ids[state] for state in states if is_final(state))
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that applies `other` to the output of this one."""

        def transition(pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for intermediate, first_weight, first_state in self.arcs[pair[0]][symbol]:
                for output, second_weight, second_state in other.arcs[pair[1]][
                    intermediate
                ]:
                    yield output, first_weight + second_weight, (
                        first_state,
                        second_state,
                    )

        def is_final(pair: tuple[int, int]) -> bool:
            return pair[0] in self.finals and pair[1] in other.finals

        return Transducer.tabulate(list(self.arcs[0]), (0, 0), transition, is_final)

    def best_weight(self, symbols: Iterable[tuple[str, float]]) -> float:
        """Return the best accepting path's weight, scaling each arc by its symbol's factor."""
        scores = {0: 0.0}
        for symbol, factor in symbols:
            next_scores = {}
            for state, score in scores.items():
                for _, weight, dest in self.arcs[state][symbol]:
                    next_scores[dest] = max(
                        next_scores.get(dest, -inf), score + factor * weight
                    )
            scores = next_scores
        return max(
            (scores[state] for state in scores if state in self.finals), default=-inf
        )
