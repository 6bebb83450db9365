"""Byte-pair encoding (BPE) merges and compatibility checks for adjacent tokens.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of
that pair's text. Encoders can therefore work from left to right, without merging the whole text.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

MergeRanks = Mapping[tuple[str, str], float]

_MAX_CACHED_PAIRS = 1 << 19


def bpe_merge(text: str, ranks: MergeRanks) -> list[str]:
    """Tokenize ``text`` by repeatedly merging the lowest-ranked pair, leftmost first on ties."""
    tokens = list(text)
    pair_ranks = [ranks.get(pair, math.inf) for pair in pairwise(tokens)]
    while pair_ranks and (min_rank := min(pair_ranks)) < math.inf:
        idx = pair_ranks.index(min_rank)
        tokens[idx] += tokens.pop(idx + 1)
        del pair_ranks[idx]
        if idx:
            pair_ranks[idx - 1] = ranks.get((tokens[idx - 1], tokens[idx]), math.inf)
        if idx < len(pair_ranks):
            pair_ranks[idx] = ranks.get((tokens[idx], tokens[idx + 1]), math.inf)
    return tokens


class TokenCompatibilityCache(dict):
    """A bounded cache of whether two tokens' concatenated text encodes back to the same tokens.

    Keys are ``left * len(tokens) + right``. An empty token represents a text boundary.
    """

    def __init__(self, tokens: Sequence[str], ranks: MergeRanks):
        super().__init__()
        self._tokens, self._ranks = tokens, ranks

    def __missing__(self, pair: int) -> bool:
        if len(self) == _MAX_CACHED_PAIRS:
            self.clear()
        texts = [self._tokens[token_id] for token_id in divmod(pair, len(self._tokens))]
        is_compatible = self[pair] = bpe_merge("".join(texts), self._ranks) == list(
            filter(None, texts)
        )
        return is_compatible
