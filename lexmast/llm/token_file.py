"""Reader and writer for the binary token file format.

All numbers are 64-bit little-endian. The file contains these sections, in order:

=============  ===========================================================================
words          Concatenated token ids of all documents, packed with Simple-8b
block offsets  Word offset of each block of ``block_size`` ids, then the total word count
escapes        Token ids that do not fit in a word
doc ids        One per document. The first ``n_unnamed`` are null and are stored as 0
doc offsets    Token offset of each document, then the total token count
footer         n_words, n_blocks, n_escapes, n_docs, n_unnamed, block_size and ``MAGIC``
=============  ===========================================================================
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from lexmast.llm import simple8b
from lexmast.llm.arrays import Ragged, to_numpy, prefix_sums

MAGIC = b"TOKS8B01"
_FOOTER = "<6q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class TokenFileWriter:
    """Streaming writer that buffers only the index and one partial block."""

    def __init__(self, stream: pa.NativeFile, block_size: int = 512):
        self._stream = stream
        self._block_size = block_size
        self._unpacked = np.empty(0, np.int64)
        self._block_starts = []
        self._escapes = []
        self._doc_ids = []
        self._lengths = []
        self._n_words = self._n_escapes = self._n_unnamed = 0
        self.n_docs = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        """Append documents. Those with a null id must come before all others."""
        self._doc_ids.append(to_numpy(doc_ids.fill_null(0)).copy())
        self._lengths.append(token_ids.lengths)
        self._n_unnamed += doc_ids.null_count
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids.values)
        self._unpacked = np.concatenate([self._unpacked, token_ids.values])
        self._pack(len(self._unpacked) // self._block_size * self._block_size)

    def finish(self) -> None:
        """Write the last block, the index and the footer."""
        self._pack(len(self._unpacked))
        doc_offsets = prefix_sums(
            np.concatenate([np.empty(0, np.int64), *self._lengths])
        )
        index = [
            *self._block_starts,
            [self._n_words],
            *self._escapes,
            *self._doc_ids,
            doc_offsets,
        ]
        self._stream.write(np.concatenate(index).astype("<i8").tobytes())
        sizes = (
            self._n_words,
            sum(map(len, self._block_starts)),
            self._n_escapes,
            self.n_docs,
        )
        self._stream.write(
            struct.pack(_FOOTER, *sizes, self._n_unnamed, self._block_size, MAGIC)
        )

    def _pack(self, count: int) -> None:
        packed = simple8b.pack(
            self._unpacked[:count], self._block_size, self._n_escapes
        )
        self._stream.write(packed.words.astype("<u8").tobytes())
        self._block_starts.append(self._n_words + packed.block_starts)
        self._escapes.append(packed.escapes)
        self._n_words += len(packed.words)
        self._n_escapes += len(packed.escapes)
        self._unpacked = self._unpacked[count:]


class TokenFileReader:
    """Random-access reader that reads and decodes only the blocks covering a requested range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        body_size = file.size() - _FOOTER_BYTES
        footer = (
            file.read_at(_FOOTER_BYTES, body_size)
            if body_size >= 0
            else bytes(_FOOTER_BYTES)
        )
        *sizes, n_unnamed, self._block_size, magic = struct.unpack(_FOOTER, footer)
        n_words, n_blocks, n_escapes, n_docs = sizes
        section_ends = np.cumsum([n_blocks + 1, n_escapes, n_docs, n_docs + 1])
        if magic != MAGIC or body_size != 8 * (n_words + section_ends[-1]):
            raise ValueError("not a complete token file")
        index = np.frombuffer(file.read_at(8 * section_ends[-1], 8 * n_words), "<i8")
        self._block_offsets, self._escapes, doc_ids, self.doc_offsets = np.split(
            index, section_ends[:-1]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_unnamed)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``."""
        first_block, offset = divmod(start, self._block_size)
        start_word, end_word = self._block_offsets[
            [first_block, -(-end // self._block_size)]
        ]
        words = np.frombuffer(
            self._file.read_at(8 * (end_word - start_word), 8 * start_word), "<u8"
        )
        return simple8b.unpack(words, self._escapes)[offset : offset + end - start]
