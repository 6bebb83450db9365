"""Run a transducer over a stream's chunks with a parallel prefix scan (Ladner and Fischer, 1980).

A chunk's *state map* maps each entry state to an exit state and the count emitted within the chunk.
Maps compose associatively, so a prefix scan gives the state and cumulative count after every chunk
in a logarithmic number of steps.

A map only covers the possible exit states of the previous chunk. The transducer converges quickly
from any start state, so there is nearly always just one, but periodic text has one per phase.
"""

import numpy as np

from starsift.llm.count_transducer import START, CountTransducer

_LOOKBACK_BYTES = 32


def scan_chunks(
    transducer: CountTransducer,
    data: np.ndarray,
    resets: np.ndarray,
    bounds: np.ndarray,
    initial_state: int,
) -> tuple[np.ndarray, int]:
    """Return the cumulative count at the end of each chunk, and the final state.

    The scan starts at ``bounds[0]`` in ``initial_state``. The transducer resets to its start state
    before every byte flagged in ``resets``.
    """
    starts, ends = bounds[:-1], bounds[1:]
    entries = _speculate_start_states(transducer, data, resets, bounds)[:, None]
    entries[0] = initial_state
    exits, counts = np.zeros((2, len(starts), 1), np.int64)

    # entries[c, i] is a candidate entry state of chunk c, and maps to entries[c + 1, exits[c, i]].
    chunk = np.arange(len(starts))
    slot = np.zeros(len(starts), np.int64)
    while chunk.size:
        exit_states, counts[chunk, slot] = _scan_ranges(
            transducer, data, resets, starts[chunk], ends[chunk], entries[chunk, slot]
        )
        next_entries = entries[chunk + 1]
        matches = next_entries == exit_states[:, None]
        is_new = ~matches.any(axis=1)
        next_slot = np.where(
            is_new, (next_entries >= 0).sum(axis=1), matches.argmax(axis=1)
        )
        exits[chunk, slot] = next_slot
        if next_slot.max() == entries.shape[1]:
            entries = np.pad(entries, [(0, 0), (0, 1)], constant_values=-1)
            exits, counts = (
                np.pad(table, [(0, 0), (0, 1)]) for table in (exits, counts)
            )
        entries[chunk + 1, next_slot] = exit_states
        is_new &= chunk + 1 < len(starts)
        chunk, slot = chunk[is_new] + 1, next_slot[is_new]

    exits, counts = compose_prefixes(exits, counts)
    return counts[:, 0], entries[-1, exits[-1, 0]]


def compose_prefixes(
    exits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each chunk's state map with all preceding maps, using recursive doubling."""
    exits = exits.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(exits):
        prefix_exits = exits[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], prefix_exits, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], prefix_exits, axis=1)
        stride *= 2
    return exits, counts


def _speculate_start_states(
    transducer: CountTransducer,
    data: np.ndarray,
    resets: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Predict the state at each boundary by scanning from the last reset or a short lookback."""
    reset_positions = np.append(
        bounds[0], bounds[0] + np.flatnonzero(resets[bounds[0] : bounds[-1]])
    )
    last_reset = reset_positions[
        np.maximum(np.searchsorted(reset_positions, bounds) - 1, 0)
    ]
    starts = np.maximum(last_reset, bounds - _LOOKBACK_BYTES)
    return _scan_ranges(
        transducer, data, resets, starts, bounds, np.full(len(bounds), START)
    )[0]


def _scan_ranges(
    transducer: CountTransducer,
    data: np.ndarray,
    resets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Scan multiple byte ranges in lockstep and return the final state and count of each."""
    longest_first = np.argsort(starts - ends, kind="stable")
    positions, states, sizes = (
        a[longest_first] for a in (starts, states, ends - starts)
    )
    counts = np.zeros(len(sizes), np.int64)
    for n_active in np.searchsorted(-sizes, -np.arange(sizes[0])):
        active_positions = positions[:n_active]
        current_states = np.where(resets[active_positions], START, states[:n_active])
        states[:n_active], emitted = transducer.step(
            current_states, data[active_positions]
        )
        counts[:n_active] += emitted
        active_positions += 1
    inverse_order = np.argsort(longest_first)
    return states[inverse_order], counts[inverse_order]
