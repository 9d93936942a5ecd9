"""A double-array trie (Aoe, "An efficient digital search algorithm by using a double-array
structure", 1989).

The transition from a state on a symbol leads to slot ``base[state] + symbol``, and is valid only if
``check[slot] == state``. ``check`` therefore also stores each state's parent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ROOT, FREE = 0, -1

_BASE_BATCH_SIZE = 256
_PROBES = 16


def levels(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, yield the ids of unfinished sequences and the positions of their next symbols."""
    sequence_ids = np.arange(len(offsets) - 1)
    positions = offsets[:-1]
    while (is_active := positions < offsets[sequence_ids + 1]).any():
        sequence_ids = sequence_ids[is_active]
        positions = positions[is_active]
        yield sequence_ids, positions
        positions = positions + 1


class DoubleArrayTrie:
    """A trie of the sequences ``symbols[offsets[n]:offsets[n + 1]]``, with zero-based symbol ids."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, FREE)
        self._searched_to = self._filled_to = ROOT + 1
        states = np.full(len(offsets) - 1, ROOT)
        n_symbols = int(symbols.max(initial=0)) + 1
        for sequence_ids, positions in levels(offsets):
            edges = np.unique(states[sequence_ids] * n_symbols + symbols[positions])
            self._pack(*np.divmod(edges, n_symbols))
            states[sequence_ids] = self.base[states[sequence_ids]] + symbols[positions]

    def walk(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the state after each symbol, or ``FREE`` from a sequence's first mismatch onwards."""
        visited_states = np.empty(len(symbols), np.int64)
        states = np.full(len(offsets) - 1, ROOT)
        for sequence_ids, positions in levels(offsets):
            parents = states[sequence_ids]
            slots = self.base[parents] + symbols[positions]
            in_bounds = (parents != FREE) & (slots > ROOT) & (slots < len(self.check))
            has_transition = in_bounds & (
                self.check.take(slots, mode="clip") == parents
            )
            visited_states[positions] = states[sequence_ids] = np.where(
                has_transition, slots, FREE
            )
        return visited_states

    def _pack(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Allocate slots for one level's sorted edges. Nodes without siblings fill the gaps."""
        states, starts, counts = np.unique(
            parents, return_index=True, return_counts=True
        )
        is_branching = counts > 1
        for state, start, count in zip(
            states[is_branching], starts[is_branching], counts[is_branching]
        ):
            child_symbols = symbols[start : start + count]
            self.base[state] = (
                self._next_fit(child_symbols - child_symbols[0]) - child_symbols[0]
            )
            self.check[self.base[state] + child_symbols] = state
        slots = self._first_free(np.count_nonzero(~is_branching))
        self.base[states[~is_branching]] = slots - symbols[starts[~is_branching]]
        self.check[slots] = states[~is_branching]

    def _next_fit(self, child_offsets: np.ndarray) -> int:
        """Find a slot where all of ``slot + child_offsets`` are free. The search never backtracks."""
        probes = child_offsets[:: 1 + len(child_offsets) // _PROBES]
        while True:
            slots = self._searched_to + np.arange(_BASE_BATCH_SIZE)
            self._reserve(slots[-1] + child_offsets[-1] + 1)
            for slot in slots[
                (self.check[slots[:, None] + probes] == FREE).all(axis=1)
            ]:
                if (self.check[slot + child_offsets] == FREE).all():
                    self._searched_to = slot + 1
                    return slot
            self._searched_to += _BASE_BATCH_SIZE

    def _first_free(self, count: int) -> np.ndarray:
        start, width = self._filled_to, count
        while True:
            self._reserve(start + width)
            slots = (
                start
                + np.flatnonzero(self.check[start : start + width] == FREE)[:count]
            )
            if len(slots) == count:
                self._filled_to = slots.max(initial=start - 1) + 1
                return slots
            width *= 2

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            extra_slots = max(size - len(self.check), len(self.check) // 2)
            self.base = np.pad(self.base, (0, extra_slots))
            self.check = np.pad(self.check, (0, extra_slots), constant_values=FREE)
