"""An array-backed Aho-Corasick automaton over bytes, for vectorised matching across texts."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby

import numpy as np

NO_TOKEN = -1


class Automaton:
    """Matches the tokens ending at each byte of a text, longest first. The initial state is 0.

    Attributes:
        moves: Transition table, indexed by state and byte.
        longest: The longest token that ends at each state.
        shorter: For each token, the longest token that is a proper suffix of it.
        lengths: The length of each token in bytes. Like ``shorter``, it has a trailing entry for
            ``NO_TOKEN``, which represents a single unmatched byte.
    """

    def __init__(self, tokens: Mapping[bytes, int]):
        prefixes = {token[:end] for token in tokens for end in range(1, len(token) + 1)}
        sorted_prefixes = sorted(sorted(prefixes), key=len)
        states = {prefix: state for state, prefix in enumerate([b"", *sorted_prefixes])}
        self.moves = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        self.longest = np.array([tokens.get(prefix, NO_TOKEN) for prefix in states])
        self.shorter = np.full(max(tokens.values(), default=0) + 2, NO_TOKEN)
        self.lengths = np.ones_like(self.shorter)
        self.lengths[list(tokens.values())] = list(map(len, tokens))

        for _, level in groupby(sorted_prefixes, len):
            state, parent, byte = np.array(
                [(states[p], states[p[:-1]], p[-1]) for p in level]
            ).T
            # Until overwritten, the parent's transition is the suffix link (longest proper suffix).
            suffix_link = self.moves[parent, byte]
            self.moves[parent, byte] = state
            self.moves[state] = self.moves[suffix_link]
            exact_match = self.longest[state]
            suffix_match = self.longest[suffix_link]
            self.shorter[exact_match[exact_match != NO_TOKEN]] = suffix_match[
                exact_match != NO_TOKEN
            ]
            self.longest[state] = np.where(
                exact_match == NO_TOKEN, suffix_match, exact_match
            )

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        return self.moves.reshape(-1).take(states.astype(np.intp) << 8 | next_bytes)
