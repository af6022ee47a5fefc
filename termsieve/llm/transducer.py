"""Deterministic counting transducers, vectorized over all chunks of an input.

The input is split into equal-length chunks at arbitrary boundaries. A chunk's state map gives the
exit state and count for each possible entry state. Maps compose associatively, so a prefix scan
finds every chunk's actual entry state in a logarithmic number of steps.
See Mytkowicz et al., "Data-Parallel Finite-State Machines" (2014).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np

from termsieve.llm.words import GOLDEN_RATIO_64

_SYMBOL_BITS = 21
_TABLE_BITS = 22
_COUNT_BITS = 8
_NO_COUNT = 2 ** (_COUNT_BITS - 1)
_MOST_STATES = 400_000

# Number of preceding symbols used for the initial guess of a chunk's entry state.
_LOOK_BACK = 24


class Transducer:
    """A lazily compiled transition table for ``step(state, symbol) -> (state, count)``.

    States are assigned ids and transitions are compiled on first use, because the full table would
    be finite but far too large. Transitions are cached in a fixed-size hash table and recompiled
    after eviction. State 0 is ``start``.
    """

    def __init__(
        self, start: Hashable, step: Callable[[Hashable, int], tuple[Hashable, int]]
    ):
        self._start, self._step = start, step
        self._reset()

    def running_counts(self, chunks: np.ndarray) -> np.ndarray:
        """Return the cumulative count at the end of each chunk, given one row of symbols per chunk."""
        if len(self._states) > _MOST_STATES:
            self._reset()
        _, counts = prefix_scan(*self._state_maps(chunks))
        return counts[:, 0]

    def _state_maps(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each chunk's state map for every exit state of the previous chunk's map.

        A chunk's entry states are indexed by slot. For each chunk and slot, the results hold the
        next chunk's slot and the count. States converge quickly on text, so few slots are needed.
        """
        n_chunks = len(chunks)
        entry_states, next_slots, counts = (
            np.zeros((n_chunks, 0), np.int64) for _ in range(3)
        )
        pending_states = np.zeros(n_chunks, np.int64)
        pending_states[1:], _ = self._run(pending_states[1:], chunks[:-1, -_LOOK_BACK:])
        while len(pending_chunks := np.flatnonzero(pending_states >= 0)):
            entry_states = np.column_stack([entry_states, pending_states])
            next_slots, counts = (
                np.pad(table, ((0, 0), (0, 1))) for table in (next_slots, counts)
            )
            exit_states, counts[pending_chunks, -1] = self._run(
                pending_states[pending_chunks], chunks[pending_chunks]
            )

            has_next = pending_chunks < n_chunks - 1
            pending_chunks = pending_chunks[has_next]
            exit_states = exit_states[has_next]
            matches = entry_states[pending_chunks + 1] == exit_states[:, None]
            is_new = ~matches.any(axis=1)
            next_slots[pending_chunks, -1] = np.where(
                is_new, entry_states.shape[1], matches.argmax(axis=1)
            )
            pending_states = np.full(n_chunks, -1)
            pending_states[pending_chunks[is_new] + 1] = exit_states[is_new]
        return next_slots, counts

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process all chunks in lockstep and return their exit states and counts."""
        states, counts = states.astype(np.uint64), np.zeros(len(states), np.uint32)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states << np.uint64(_SYMBOL_BITS) | symbols
            slots = _hash_to_slots(keys)
            transitions = self._transitions.take(slots)
            cache_misses = np.flatnonzero(self._keys.take(slots) != keys)
            if len(cache_misses):
                transitions[cache_misses] = self._compile(keys[cache_misses])
            counts += transitions & (2**_COUNT_BITS - 1)
            states = (transitions >> _COUNT_BITS).astype(np.uint64)
        return (
            states.astype(np.int64),
            counts.astype(np.int64) - _NO_COUNT * chunks.shape[1],
        )

    def _compile(self, keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        transitions = []
        for key, slot in zip(
            unique_keys.tolist(), _hash_to_slots(unique_keys).tolist()
        ):
            state_id, symbol = divmod(key, 2**_SYMBOL_BITS)
            state, count = self._step(self._states[state_id], symbol)
            if abs(count) >= _NO_COUNT:
                raise OverflowError(f"One transition cannot count {count}.")
            state_id = self._numbers.setdefault(state, len(self._states))
            if state_id == len(self._states):
                self._states.append(state)
            transitions.append(state_id << _COUNT_BITS | count + _NO_COUNT)
            self._keys[slot], self._transitions[slot] = key, transitions[-1]
        return np.array(transitions, np.uint32)[inverse]

    def _reset(self) -> None:
        self._states, self._numbers = [self._start], {self._start: 0}
        self._keys = np.full(2**_TABLE_BITS, 2**64 - 1, np.uint64)
        self._transitions = np.zeros(2**_TABLE_BITS, np.uint32)


def prefix_scan(
    next_slots: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each state map with all preceding maps, doubling the stride at each step."""
    next_slots = next_slots.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(next_slots):
        entry_slots = next_slots[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_slots, axis=1
        )
        next_slots[stride:] = np.take_along_axis(
            next_slots[stride:], entry_slots, axis=1
        )
        stride *= 2
    return next_slots, counts


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * GOLDEN_RATIO_64 >> np.uint64(64 - _TABLE_BITS)).view(np.int64)
