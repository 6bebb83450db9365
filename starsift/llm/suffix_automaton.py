"""A word-level suffix automaton (Blumer et al., 1985) that tracks first-occurrence positions."""

from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby


class SuffixAutomaton:
    """Indexes every contiguous word sequence of the added passages in linear space.

    Word positions are integers that increase across the corpus and are consecutive in a passage.
    """

    def __init__(self) -> None:
        self._edges: list[dict] = [{}]
        self._link = [-1]
        self._longest = [0]
        self._first_end = [0]
        self._last = 0

    def add(self, words: Sequence[Hashable], position: int) -> None:
        """Add a passage that starts at ``position``. Passages must be added in position order."""
        edges = self._edges
        link = self._link
        longest = self._longest
        first_end = self._first_end
        last = self._last
        # Append None as a sentinel so that matches cannot cross passage boundaries.
        for end, word in enumerate([*words, None], position):
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            longest.append(longest[state] + 1)
            first_end.append(end)
            while (
                state >= 0 and (target := edges[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state >= 0:
                is_solid_edge = longest[target] == longest[state] + 1
                link[last] = (
                    target if is_solid_edge else self._split(state, word, target)
                )
        self._last = last

    def contains(self, words: Sequence[Hashable]) -> bool:
        """Return whether ``words`` occurs as a contiguous sequence in any passage."""
        edges, state = self._edges, 0
        for word in words:
            if not (state := edges[state].get(word)):
                return False
        return True

    def matching_statistics(
        self, words: Sequence[Hashable], position: int
    ) -> list[int]:
        """Return, per word, the length of the longest suffix ending there that occurs earlier."""
        edges = self._edges
        link = self._link
        longest = self._longest
        first_end = self._first_end
        lengths = []
        state = length = 0
        for end, word in enumerate(words, position):
            while True:
                target = edges[state].get(word)
                if target and first_end[target] < end:
                    state = target
                    length += 1
                    break
                if not state:
                    break
                state = link[state]
                length = longest[state]
            lengths.append(length)
        return lengths

    def _split(self, state: int, word: Hashable, target: int) -> int:
        """Clone ``target`` to hold its shorter strings, which have gained an end position."""
        edges, link = self._edges, self._link
        clone = len(edges)
        edges.append(edges[target].copy())
        link.append(link[target])
        self._longest.append(self._longest[state] + 1)
        self._first_end.append(self._first_end[target])
        link[target] = clone
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = link[state]
        return clone


def maximal_spans(
    lengths: Sequence[int], window_size: int
) -> Iterator[tuple[bool, int, int]]:
    """Yield ``matched, start, end`` for each maximal span of matching or non-matching windows.

    ``lengths`` are matching statistics. A window matches if the match length at its last word is
    at least ``window_size``.
    """
    start = 0
    for matched, windows in groupby(lengths[window_size - 1 :], window_size.__le__):
        count = len(list(windows))
        yield matched, start, start + count + window_size - 1
        start += count
