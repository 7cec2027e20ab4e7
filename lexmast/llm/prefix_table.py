"""Byte-pair encoding (BPE) using a table of each prefix's last token instead of applying merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair, encoded on its own,
yields the same two tokens. So exactly one of the tokens that end a prefix is compatible with the
last token of the preceding text. An automaton enumerates the tokens ending at each position, the
table stores the compatible one, and the ids are recovered by backtracking through the table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from lexmast.llm.arrays import Ragged
from lexmast.llm.automaton import NO_TOKEN, Automaton
from lexmast.llm.token_pairs import Piece, TokenPairs

# Texts longer than this many bytes are too rare to amortize the overhead of a vectorized step.
_MAX_LOCKSTEP_LENGTH = 64


class PrefixTableEncoder:
    """BPE encoder equivalent to merging the highest-scoring pair first, leftmost on ties.

    Args:
        pieces: The vocabulary. Every character of a piece must also be a piece.
        byte_ids: The 256 byte-fallback ids used for out-of-vocabulary characters.
        slot_bits: Sets the size of the pair compatibility cache; see ``TokenPairs``.
    """

    def __init__(
        self, pieces: Sequence[Piece], byte_ids: Sequence[int], slot_bits: int = 20
    ):
        self._pairs = TokenPairs(pieces, slot_bits)
        self._automaton = Automaton(
            {piece.text.encode(): piece.token for piece in pieces}
        )
        self._byte_ids = np.array(byte_ids, np.int32)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text, given as UTF-8 bytes, into token ids."""
        # The table has one entry per byte, plus one before each text for its empty prefix.
        data = np.insert(texts.values, texts.offsets[:-1], 0)
        offsets = texts.offsets + np.arange(len(texts.offsets))
        starts, lengths = offsets[:-1], texts.lengths
        last_tokens = np.full(len(data), NO_TOKEN, np.int32)

        is_short = lengths <= _MAX_LOCKSTEP_LENGTH
        self._fill_in_step(last_tokens, data, starts[is_short], lengths[is_short])
        for start, end in zip(starts[~is_short], offsets[1:][~is_short]):
            self._fill_alone(
                memoryview(last_tokens[start:end]), data[start + 1 : end].tobytes()
            )

        ends = self._token_ends(last_tokens, offsets)
        tokens = last_tokens.take(ends)
        ids = np.where(tokens == NO_TOKEN, self._byte_ids.take(data.take(ends)), tokens)
        return Ragged(ids, np.searchsorted(ends, offsets))

    def _fill_in_step(
        self,
        last_tokens: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Fill the table for a batch of texts, advancing one byte per vectorized step.

        The shortest match is the fallback and is accepted without a compatibility check.
        """
        automaton = self._automaton
        longest_first = np.argsort(-lengths, kind="stable")
        positions = starts[longest_first]
        states = np.zeros(len(starts), np.intp)
        for n_active in np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        ):
            ends = positions = positions[:n_active] + 1
            states = automaton.step(states[:n_active], data.take(positions))
            last_tokens[ends] = tokens = automaton.longest.take(states)
            while len(
                unresolved := np.flatnonzero(automaton.shorter.take(tokens) != NO_TOKEN)
            ):
                ends = ends.take(unresolved)
                tokens = tokens.take(unresolved)
                prev_tokens = last_tokens.take(ends - automaton.lengths.take(tokens))
                incompatible = np.flatnonzero(
                    ~self._pairs.are_compatible(prev_tokens, tokens)
                )
                ends = ends.take(incompatible)
                last_tokens[ends] = tokens = automaton.shorter.take(
                    tokens.take(incompatible)
                )

    def _fill_alone(self, last_tokens: memoryview, text: bytes) -> None:
        """Fill the table for a single long text in linear time."""
        automaton = self._automaton
        is_compatible = self._pairs.is_compatible
        state = 0
        transitions = memoryview(automaton.moves)
        longest = memoryview(automaton.longest)
        shorter = memoryview(automaton.shorter)
        lengths = memoryview(automaton.lengths)
        for end, byte in enumerate(text, 1):
            token = longest[state := transitions[state, byte]]
            while shorter[token] != NO_TOKEN:
                if is_compatible(last_tokens[end - lengths[token]], token):
                    break
                token = shorter[token]
            last_tokens[end] = token

    def _token_ends(self, last_tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find token end positions by backtracking from each text's end with pointer doubling."""
        is_start, is_end = np.zeros((2, len(last_tokens)), bool)
        is_start[offsets[:-1]] = True
        pointers = np.arange(len(last_tokens)) - np.where(
            is_start, 0, self._automaton.lengths.take(last_tokens)
        )
        frontier = offsets[1:] - 1
        while len(frontier := frontier[~is_start.take(frontier)]):
            is_end[frontier] = True
            frontier = pointers.compress(is_end)
            pointers = pointers.take(pointers)
        return np.flatnonzero(is_end)
