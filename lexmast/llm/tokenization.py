"""Encode text as token ids using a ``tokenizers`` vocabulary."""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lexmast.llm.arrays import Ragged, Words, to_numpy
from lexmast.llm.word_cache import WordCache, unpack_id_lists

_PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,;:!?#$%&*]{0,3})")
_PROBE_TEXT = "It's  a Well-known\tFACT, isn't it?!\nCafé #12; x\x0by... (done)"


@dataclass(frozen=True)
class TokenizationConfig:
    """Tokenizer settings.

    Attributes:
        file: Path to the vocabulary. Its special tokens are not added when encoding.
        end_id: Token id appended to every document.
        word_level: Whether the tokenizer lowercases, drops whitespace and separates letters from
            punctuation. If so, words are encoded individually and cached, which gives the same ids
            several times faster.
    """

    file: str | Path
    end_id: int
    word_level: bool = False


class TextEncoder:
    def __init__(self, tokenization: TokenizationConfig, vocabulary: bytes):
        self._settings = tokenization
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._punctuation_ids = lru_cache(None)(self._text_ids)
        self._words = WordCache(self._word_ids)
        word_level_ids = b"".join(map(self._word_ids, _PROBE_TEXT.split()))
        if tokenization.word_level and word_level_ids != self._text_ids(_PROBE_TEXT):
            raise ValueError(f"{tokenization.file} is not a word-level tokenizer")

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, with the end id appended."""
        if self._settings.word_level:
            ids = self._words.ids(Words.of(texts))
        else:
            ids = unpack_id_lists(list(map(self._text_ids, to_numpy(texts))))
        terminated_ids = np.insert(
            ids.values.astype(np.int64), ids.offsets[1:], self._settings.end_id
        )
        return Ragged.from_lengths(terminated_ids, ids.lengths + 1)

    def _text_ids(self, text: str) -> bytes:
        return array(
            "i", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _word_ids(self, word: str) -> bytes:
        """Encode a word. Plain ASCII words skip normalisation, which costs five times more."""
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._text_ids(word)
        token_ids = array("i", [token.id for token in self._merge(match[1].lower())])
        return token_ids.tobytes() + self._punctuation_ids(match[2])
