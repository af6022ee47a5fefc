"""Static range asymmetric numeral systems (rANS) over interleaved, independent blocks.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).

All blocks share one frequency table. Within a block, ids are assigned round-robin to ``LANES``
coders that write to one stream of 32-bit words. A checkpoint at the start of each span of a block
records the coder states and the stream offset, so any set of spans can be decoded in parallel.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LANES = 32
STEPS_PER_SPAN = 512
SPANS_PER_BLOCK = 4
SPAN_LENGTH = LANES * STEPS_PER_SPAN

# Frequencies sum to 2^20, and between steps each state is in [2^31, 2^63).
_PRECISION_BITS = np.uint64(20)
_TOTAL_FREQUENCY = 2 ** int(_PRECISION_BITS)
_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(2**31)
_OVERFLOW_SHIFT = np.uint64(63) - _PRECISION_BITS

_COUNT_CHUNK_SIZE = 2**18


class FrequencyTable(NamedTuple):
    """Distinct ids in ascending order and their normalized frequencies."""

    symbols: np.ndarray
    frequencies: np.ndarray


class EncodedStream(NamedTuple):
    """Encoded words of all blocks, with the coder states and starting word offset of each span."""

    states: np.ndarray
    positions: np.ndarray
    words: np.ndarray


def build_frequency_table(ids: np.ndarray) -> FrequencyTable:
    """Normalize id counts to the fixed total, with a minimum of 1 each. ``ids`` must be non-empty."""
    # Count in chunks to avoid an upcast copy of the entire array.
    n_bins = int(ids.max()) + 1
    chunks = np.array_split(ids, len(ids) // _COUNT_CHUNK_SIZE + 1)
    counts = sum(np.bincount(chunk, minlength=n_bins) for chunk in chunks)
    symbols = np.flatnonzero(counts)
    if len(symbols) > _TOTAL_FREQUENCY:
        raise ValueError(f"A table holds at most {_TOTAL_FREQUENCY} different ids.")
    frequencies = 1 + counts[symbols] * (_TOTAL_FREQUENCY - len(symbols)) // len(ids)
    frequencies[frequencies.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return FrequencyTable(symbols, frequencies)


def encode(ids: np.ndarray, table: FrequencyTable) -> EncodedStream:
    """Encode each block's ids in reverse order, vectorized across blocks."""
    n_steps = STEPS_PER_SPAN * SPANS_PER_BLOCK
    n_blocks = -(-len(ids) // (n_steps * LANES))
    # Pad the last block with a symbol that covers the full range and so leaves the state unchanged.
    pad_symbol = int(table.symbols[-1]) + 1
    freq_by_symbol = np.full(pad_symbol + 1, _TOTAL_FREQUENCY, np.uint64)
    cum_freq_by_symbol = np.zeros(pad_symbol + 1, np.uint64)
    freq_by_symbol[table.symbols] = table.frequencies
    cum_freq_by_symbol[table.symbols] = np.cumsum(table.frequencies) - table.frequencies
    padded = np.full(n_blocks * n_steps * LANES, pad_symbol, np.int32)
    padded[: len(ids)] = ids
    ids_by_step = padded.reshape(n_blocks, n_steps, LANES).swapaxes(0, 1)

    words, is_emitted = np.empty(ids_by_step.shape, np.uint32), np.empty(
        ids_by_step.shape, bool
    )
    checkpoints = np.empty((n_blocks, SPANS_PER_BLOCK, LANES), np.uint64)
    states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND)
    for step in reversed(range(n_steps)):
        symbols = ids_by_step[step].astype(np.intp)
        frequencies = freq_by_symbol.take(symbols)
        is_emitted[step] = needs_renorm = states >= frequencies << _OVERFLOW_SHIFT
        words[step] = states
        quotients, remainders = np.divmod(
            states >> needs_renorm * _WORD_BITS, frequencies
        )
        states = (
            (quotients << _PRECISION_BITS)
            + remainders
            + cum_freq_by_symbol.take(symbols)
        )
        if step % STEPS_PER_SPAN == 0:
            checkpoints[:, step // STEPS_PER_SPAN] = states

    n_spans = -(-len(ids) // SPAN_LENGTH)
    words, is_emitted = words.swapaxes(0, 1).ravel(), is_emitted.swapaxes(0, 1).ravel()
    words_per_span = np.array(
        [np.count_nonzero(span) for span in is_emitted.reshape(-1, SPAN_LENGTH)]
    )
    positions = np.cumsum(words_per_span) - words_per_span
    checkpoints = checkpoints.reshape(-1, LANES)
    return EncodedStream(
        checkpoints[:n_spans], positions[:n_spans], words.compress(is_emitted)
    )


def decode(stream: EncodedStream, table: FrequencyTable, spans: slice) -> np.ndarray:
    """Decode the given spans into one row of ids each. Values past the final id are undefined."""
    frequencies = table.frequencies.astype(np.uint64)
    cum_frequencies = np.cumsum(frequencies) - frequencies
    table_indices = np.arange(
        len(frequencies), dtype=np.min_scalar_type(len(frequencies))
    )
    index_by_slot = np.repeat(table_indices, table.frequencies)

    states = stream.states[spans].ravel()
    positions = stream.positions[spans].astype(np.int64)
    decoded = np.empty((len(positions), STEPS_PER_SPAN, LANES), np.uint32)
    for step in range(STEPS_PER_SPAN):
        slots = states & np.uint64(_TOTAL_FREQUENCY - 1)
        symbol_indices = index_by_slot.take(slots.view(np.int64)).astype(np.intp)
        decoded[:, step] = table.symbols.take(symbol_indices).reshape(-1, LANES)
        states = (
            frequencies.take(symbol_indices) * (states >> _PRECISION_BITS)
            + slots
            - cum_frequencies.take(symbol_indices)
        )

        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        span_indices = renorm_lanes // LANES
        n_read = np.bincount(span_indices, minlength=len(positions))
        positions += n_read
        word_offsets = (positions - n_read.cumsum())[span_indices] + np.arange(
            len(renorm_lanes)
        )
        words = (
            stream.words.take(word_offsets, mode="clip")
            if len(stream.words)
            else np.uint32(0)
        )
        states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words
    return decoded.reshape(-1, SPAN_LENGTH)
