"""Check which tokens can be adjacent in byte-pair encoding (BPE) output."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lexmast.llm.arrays import GOLDEN_GAMMA
from lexmast.llm.automaton import NO_TOKEN

_PAIR_CACHE_SIZE = 1 << 16


class Piece(NamedTuple):
    token: int
    text: str
    score: float


class _MergeState(NamedTuple):
    """The first and last symbols of a partially merged token, and the score of its next merge."""

    first: str
    last: str
    next_score: float


class TokenPairs:
    """Cached compatibility checks for token pairs.

    Two tokens are compatible if encoding their concatenated text alone yields those two tokens.

    Args:
        slot_bits: Batch results are cached in ``2 ** slot_bits`` slots of eight bytes. Each slot
            stores its pair's key, so a hash collision only causes a recomputation.
    """

    def __init__(self, pieces: Sequence[Piece], slot_bits: int):
        self._texts = {piece.token: piece.text for piece in pieces}
        self._scores = {piece.text: piece.score for piece in pieces}
        if not set("".join(self._scores)) <= self._scores.keys():
            raise ValueError(
                "some pieces hold characters that are no pieces themselves"
            )
        self._stages = lru_cache(None)(self._find_stages)
        self._slots = np.full(1 << slot_bits, -1)
        self._shift = np.uint64(64 - slot_bits)
        self.is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._test)

    def are_compatible(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Evaluate ``is_compatible`` for a batch of token pairs."""
        pair_keys = (left_ids.astype(np.int64) + 1) << 31 | right_ids
        slots = (pair_keys.view(np.uint64) * GOLDEN_GAMMA >> self._shift).view(np.int64)
        entries = self._slots.take(slots)
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, first_idx, inverse = np.unique(
                pair_keys[misses], return_index=True, return_inverse=True
            )
            tokens = (
                left_ids[misses[first_idx]].tolist(),
                right_ids[misses[first_idx]].tolist(),
            )
            results = np.fromiter(map(self.is_compatible, *tokens), bool, len(new_keys))
            entries[misses] = self._slots[slots[misses]] = (new_keys << 1 | results)[
                inverse
            ]
        return (entries & 1).astype(bool)

    def _test(self, left: int, right: int) -> bool:
        """Return whether both adjacent tokens form with no merge across their boundary."""
        right_stages = self._stages(right)
        if left == NO_TOKEN or not right_stages:
            return bool(right_stages)
        left_iter = iter(self._stages(left))
        right_iter = iter(right_stages)
        left_state = next(left_iter)
        right_state = next(right_iter)
        while True:
            boundary_score = self._scores.get(
                left_state.last + right_state.first, -math.inf
            )
            if (
                boundary_score > left_state.next_score
                and boundary_score >= right_state.next_score
            ):
                return False
            if left_state.next_score == right_state.next_score == -math.inf:
                return True
            if left_state.next_score >= right_state.next_score:
                left_state = next(left_iter)
            else:
                right_state = next(right_iter)

    def _find_stages(self, token: int) -> list[_MergeState]:
        """Return the merge states from characters to token, or an empty list if unreachable."""
        symbols, stages = list(self._texts[token]), []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-math.inf)
            stages.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return stages if len(symbols) == 1 else []
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
