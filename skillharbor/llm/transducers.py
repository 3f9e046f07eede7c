"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths. Symbols are consecutive integers starting at 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    target: Hashable
    output: int
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """Arcs indexed by state and input symbol, plus an accepting flag per state. State 0 is the start state."""

    arcs: list[list[list[Arc]]]
    accepting: list[bool]

    @classmethod
    def build(
        cls,
        symbols: Sequence[int],
        start: Hashable,
        transition: Callable[[Hashable, int], Iterable[Arc]],
        accepts: Callable[[Hashable], bool] = lambda state: True,
    ) -> Transducer:
        """Build the transition table for all states reachable from ``start`` via ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []

        def encode_arc(arc: Arc) -> Arc:
            if arc.target not in state_ids:
                state_ids[arc.target] = len(states)
                states.append(arc.target)
            return Arc(state_ids[arc.target], int(arc.output), arc.weight)

        for state in states:
            arcs.append(
                [
                    [encode_arc(arc) for arc in transition(state, symbol)]
                    for symbol in symbols
                ]
            )
        return cls(arcs, [accepts(state) for state in states])

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, feeding this transducer's output into it."""

        def transition(pair: tuple[int, int], symbol: int) -> Iterable[Arc]:
            for first in self.arcs[pair[0]][symbol]:
                for second in other.arcs[pair[1]][first.output]:
                    yield Arc(
                        (first.target, second.target),
                        second.output,
                        first.weight * second.weight,
                    )

        symbols = range(len(self.arcs[0]))
        return self.build(
            symbols,
            (0, 0),
            transition,
            lambda pair: self.accepting[pair[0]] and other.accepting[pair[1]],
        )

    def weigh(self, inputs: Iterable[tuple[int, float]], scored: int) -> float:
        """Sum the weights of all accepting paths. An input's weight applies only on arcs that emit ``scored``."""
        state_weights = {0: 1.0}
        for symbol, input_weight in inputs:
            next_weights = defaultdict(float)
            for state, state_weight in state_weights.items():
                for target, output, weight in self.arcs[state][symbol]:
                    next_weights[target] += (
                        state_weight
                        * weight
                        * (input_weight if output == scored else 1.0)
                    )
            state_weights = next_weights
        return sum(
            weight for state, weight in state_weights.items() if self.accepting[state]
        )
