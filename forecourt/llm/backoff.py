"""A weighted automaton with failure arcs, and its left-to-right traversal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import HashTable, mix64

ROOT_STATE = 0

_LANE_SYMBOLS = 128


def arc_keys(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return mix64(states.astype(np.int64) << 32 | symbols)


@dataclass(frozen=True)
class BackoffAutomaton:
    """A weighted automaton whose states represent contexts of up to ``memory`` preceding symbols.

    ``arcs`` maps a (state, symbol) pair to an index into ``targets`` and ``weights``. A state with
    no arc for a symbol backs off along its failure arc to the context one symbol shorter.
    ``ROOT_STATE`` is the empty context and has an arc for every symbol.
    """

    memory: int
    arcs: HashTable
    targets: np.ndarray
    weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one symbol per state and return the next states and accumulated arc weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while pending.size:
            arcs = self.arcs.get(arc_keys(states[pending], symbols[pending]))
            found = arcs != HashTable.MISSING
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of each symbol in a left-to-right traversal of the sequence.

        The sequence is split into lanes that are processed in lockstep. Each lane first consumes
        the preceding ``memory`` symbols to reach the same state as a sequential traversal.
        The first symbol must lead to the same state from any state; its weight is meaningless.
        """
        num_lanes = -(-len(symbols) // _LANE_SYMBOLS)
        padded = np.pad(
            symbols, (self.memory, num_lanes * _LANE_SYMBOLS - len(symbols))
        )
        states = np.full(num_lanes, ROOT_STATE)
        weights = np.empty((self.memory + _LANE_SYMBOLS, num_lanes))
        for position in range(len(weights)):
            states, weights[position] = self.step(
                states, padded[position::_LANE_SYMBOLS][:num_lanes]
            )
        return weights[self.memory :].T.ravel()[: len(symbols)]
