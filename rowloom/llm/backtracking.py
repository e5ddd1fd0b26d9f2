"""Linear-time byte pair encoding (BPE) of a single word, without replaying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of that pair's
text. The encoder therefore greedily picks the longest token compatible with the previous one and backtracks when
none fits. Only one valid path reaches each position, so a failed position never needs to be revisited.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache

import ahocorasick

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 1 << 16


class BacktrackingEncoder:
    """BPE encoder whose token ids are ranks: single characters first, then merged tokens in merge order."""

    def __init__(self, alphabet: Iterable[str], merges: Iterable[Sequence[str]]):
        self.tokens = sorted(alphabet)
        self._letters = len(self.tokens)
        self._parts = [(_NO_TOKEN, _NO_TOKEN)] * self._letters
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        for left, right in merges:
            pair = ranks.get(left), ranks.get(right)
            # A merge is unreachable if an earlier merge consumes the characters at its token boundary.
            if None not in pair and self._stay_apart(*pair):
                ranks[left + right] = self._merged[pair] = len(self.tokens)
                self.tokens.append(left + right)
                self._parts.append(pair)

        self._lengths = [len(token) for token in self.tokens]
        self._next_shorter = [
            _longest_proper_prefix(token, ranks) for token in self.tokens
        ]
        # A full pair compatibility table would have billions of entries, so compute and cache them lazily.
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        # On reversed input, the automaton reports the tokens that start at each position, longest first.
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token[::-1], rank)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ranks of the BPE encoding of `word`."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        # The next token to try at each position, indexed by the number of remaining characters.
        candidates = [_NO_TOKEN] * (len(word) + 1)
        for index, token in self._automaton.iter(word[::-1]):
            if candidates[index + 1] == _NO_TOKEN:
                candidates[index + 1] = token

        path, remaining = [], len(word)
        while remaining:
            token = candidates[remaining]
            if token == _NO_TOKEN:
                remaining += lengths[path.pop()]
                continue
            candidates[remaining] = next_shorter[token]
            if not path or is_compatible(path[-1], token):
                path.append(token)
                remaining -= lengths[token]
        return path

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to exactly those two tokens.

        Undoes their merges in reverse order. The check fails if the two tokens at the boundary ever have a merge
        that precedes the one just undone. Among merges of equal rank, the leftmost applies first.
        """
        merge_ranks = self._merged
        parts = self._parts
        rank_limit = len(self.tokens)
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if left > right and left >= self._letters:
                rank_limit, left = left, parts[left][1]
            elif right >= self._letters:
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False


def _longest_proper_prefix(token: str, ranks: dict[str, int]) -> int:
    return next(
        (
            ranks[token[:end]]
            for end in range(len(token) - 1, 0, -1)
            if token[:end] in ranks
        ),
        _NO_TOKEN,
    )
