"""Per-word token id cache, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np

from lexmast.llm.arrays import Ragged, Words, to_numpy

_MAX_CACHED_WORD_LENGTH = 40


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def unpack_id_lists(buffers: list[bytes]) -> Ragged:
    """Unpack buffers of 32-bit integers into a ragged array of token ids."""
    lengths = np.fromiter(map(len, buffers), np.int64, len(buffers)) // 4
    return Ragged.from_lengths(np.frombuffer(b"".join(buffers), np.int32), lengths)


class WordCache:
    """Bounded cache of token ids for short words.

    Args:
        encode: Returns the token ids of one word as packed 32-bit integers.
        capacity: Approximate maximum number of cached words, at about 250 bytes each.
    """

    def __init__(self, encode: Callable[[str], bytes], capacity: int = 600_000):
        self._encode, self._capacity = encode, capacity
        self._known: dict[str, bytes] = {}

    def ids(self, words: Words) -> Ragged:
        """Return the token ids of each text by concatenating the ids of its words."""
        vocabulary = to_numpy(words.vocabulary).tolist()
        encoded_words = list(map(self._known.get, vocabulary))
        if len(self._known) > self._capacity:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        for idx in [idx for idx, ids in enumerate(encoded_words) if ids is None]:
            word = vocabulary[idx]
            encoded_words[idx] = self._encode(word)
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                self._known[word] = encoded_words[idx]
        return words.codes.flat_map(unpack_id_lists(encoded_words))
