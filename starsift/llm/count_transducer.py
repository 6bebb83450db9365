"""Byte-pair encoding compiled to a deterministic transducer that outputs token counts.

The last token of an encoded text is the unique token that is a suffix of the text and is compatible
with the last token of the preceding prefix. A state is therefore a list of partial token matches,
each with its trie node, the previous token, and the token count at its start relative to the
current count. There are finitely many such lists. A transition consumes a byte and emits the count
delta, which is negative when the byte completes a token that merges earlier ones.

The full transducer would have billions of transitions, so they are compiled lazily on first use.
"""

from array import array
from collections.abc import Sequence

import numpy as np

from starsift.llm.merges import TokenCompatibilityCache, MergeRanks

START = 0

_ROOT = 0
_TABLE_BITS = 22
_MAX_STATES = 1 << 19
_TRANSITION = np.dtype([("key", np.int64), ("target", np.int32), ("emitted", np.int32)])


class CountTransducer:
    """Token-counting transducer for a vocabulary whose ``tokens`` use one character per byte."""

    def __init__(self, tokens: Sequence[str], ranks: MergeRanks):
        self._n_tokens = len(tokens) + 1
        self._compatible = TokenCompatibilityCache([*tokens, ""], ranks)
        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token_id, text in enumerate(tokens):
            node = _ROOT
            for byte in text.encode("latin-1"):
                node = self._children.setdefault(
                    node << 8 | byte, len(self._children) + 1
                )
            self._token_at[node] = token_id
        self._inner_nodes = {edge >> 8 for edge in self._children}
        self._forget()

    def step(
        self, states: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one input byte and return the next states and count deltas."""
        keys = states.astype(np.int64) << 8 | data
        transitions = self._table.take(self._slots(keys))
        if (misses := np.flatnonzero(transitions["key"] < 0)).size:
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            compiled = np.array(
                list(map(self._compile, unique_keys.tolist())), _TRANSITION
            )
            transitions[misses] = compiled[inverse]
            self._store(compiled)
        return transitions["target"], transitions["emitted"]

    def make_room(self, state: int) -> int:
        """Reset the cache if it is too large and return the current ID of the only live state."""
        if len(self._states) < _MAX_STATES and self._n_stored < len(self._table) // 2:
            return state
        content = self._states[state]
        self._forget()
        return self._number(content)

    def _forget(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._table = np.full(1 << _TABLE_BITS, -1, _TRANSITION)
        self._n_stored = 0
        self._number(array("i", [_ROOT, self._n_tokens - 1, 0]).tobytes())

    def _number(self, content: bytes) -> int:
        state_id = self._numbers.setdefault(content, len(self._states))
        if state_id == len(self._states):
            self._states.append(content)
        return state_id

    def _compile(self, key: int) -> tuple[int, int, int]:
        values = iter(array("i", self._states[key >> 8]))
        byte = key & 255
        partial_matches, last_token = [], None
        for node, prev_token, offset in zip(values, values, values):
            if (node := self._children.get(node << 8 | byte)) is None:
                continue
            if node in self._inner_nodes:
                partial_matches += node, prev_token, offset
            if last_token is None and (token := self._token_at.get(node)) is not None:
                if self._compatible[prev_token * self._n_tokens + token]:
                    last_token, delta = token, offset + 1
        if delta:
            partial_matches[2::3] = [offset - delta for offset in partial_matches[2::3]]
        return (
            key,
            self._number(
                array("i", [*partial_matches, _ROOT, last_token, 0]).tobytes()
            ),
            delta,
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's hash table slot by linear probing, or an empty slot if it is absent."""
        table_keys = self._table["key"]
        mask = len(self._table) - 1
        slots = (keys * 0x2545F4914F6CDD1D >> (64 - _TABLE_BITS)) & mask
        slot_keys = table_keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while collisions.size:
            slots[collisions] = next_slots = (slots[collisions] + 1) & mask
            slot_keys = table_keys[next_slots]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys >= 0)]
        return slots

    def _store(self, transitions: np.ndarray) -> None:
        if self._n_stored + len(transitions) > len(self._table) * 3 // 4:
            return
        self._n_stored += len(transitions)
        while transitions.size:
            slots = self._slots(transitions["key"])
            self._table[slots] = transitions
            transitions = transitions[self._table["key"][slots] != transitions["key"]]
