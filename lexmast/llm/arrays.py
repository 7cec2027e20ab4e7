"""Array representations of text batches for vectorised word-level operations."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 2 << 20

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """A ragged array in which list i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths) -> Ragged:
        return cls(values, prefix_sums(lengths))

    @property
    def n_lists(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(self.n_lists), self.lengths)

    def lists(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def map(self, lookup: np.ndarray) -> Ragged:
        """Replace each value with its entry in a lookup table."""
        return Ragged(lookup.take(self.values, axis=0), self.offsets)

    def flat_map(self, lookup: Ragged) -> Ragged:
        """Replace each value with the elements of its list in a lookup table."""
        lengths = lookup.lengths.take(self.values)
        indices = concat_ranges(lookup.offsets.take(self.values), lengths)
        return Ragged(lookup.values.take(indices), prefix_sums(lengths)[self.offsets])

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values with a boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(
            self.values.take(indices, axis=0), np.searchsorted(indices, self.offsets)
        )

    def sums(self) -> np.ndarray:
        """Return the 64-bit sum of each list, or 0 for an empty list."""
        dtype = np.float64 if self.values.dtype.kind == "f" else np.int64
        totals = np.zeros((self.n_lists, *self.values.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts: ``codes`` index into ``vocabulary``."""

    codes: Ragged
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        tokens = cls.from_lists(pc.ascii_split_whitespace(texts))
        is_word = to_numpy(pc.binary_length(tokens.vocabulary)) > 0
        return cls(
            tokens.codes.where(is_word.take(tokens.codes.values)), tokens.vocabulary
        )

    @classmethod
    def from_lists(cls, tokens: pa.ListArray) -> Words:
        encoded = tokens.flatten().dictionary_encode()
        lengths = to_numpy(pc.list_value_length(tokens))
        return cls(
            Ragged.from_lengths(to_numpy(encoded.indices), lengths), encoded.dictionary
        )

    def lower_cased(self) -> Words:
        encoded = pc.utf8_lower(self.vocabulary).dictionary_encode()
        return Words(self.codes.map(to_numpy(encoded.indices)), encoded.dictionary)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word that is stable across batches."""
        return self.codes.map(hash_strings(self.vocabulary))


def to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def text_slices(*columns: pa.Array) -> Iterator[slice]:
    """Split rows into slices of about 2 MB per column to bound a task's memory usage."""
    sizes = np.max([to_numpy(pc.binary_length(texts)) for texts in columns], axis=0)
    boundaries = np.flatnonzero(np.diff(prefix_sums(sizes)[:-1] // _SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def code_points(strings: pa.Array) -> Ragged:
    chars = np.frombuffer("".join(to_numpy(strings)).encode("utf-32-le"), "<u4")
    return Ragged.from_lengths(chars, to_numpy(pc.utf8_length(strings)))


def utf8_bytes(strings: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each string. The input must not contain nulls."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def word_starts(texts: pa.Array) -> np.ndarray:
    """Return the code point offset of each word in ``Words.of(texts)`` within its text."""
    chars = code_points(texts)
    is_space = (chars.values == 32) | (chars.values >= 9) & (chars.values <= 13)
    runs = run_offsets(Ragged(is_space, chars.offsets))[:-1]
    starts = runs[~is_space[runs]]
    return starts - np.repeat(
        chars.offsets[:-1], np.diff(np.searchsorted(starts, chars.offsets))
    )


def prefix_sums(counts) -> np.ndarray:
    """Return the exclusive prefix sums of ``counts``, followed by the total."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(lists: Ragged) -> np.ndarray:
    """Return the start of each run of equal values within a list, followed by the total length."""
    is_start = np.ones(len(lists.values) + 1, bool)
    is_start[1:-1] = lists.values[1:] != lists.values[:-1]
    is_start[lists.offsets] = True
    return np.flatnonzero(is_start)


def count_distinct(lists: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each list's distinct values in ascending order, along with their counts."""
    ordered = Ragged(lists.values.copy(), lists.offsets)
    for values in ordered.lists():
        values.sort()
    runs = run_offsets(ordered)
    return Ragged(
        ordered.values[runs[:-1]], np.searchsorted(runs, lists.offsets)
    ), np.diff(runs)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = to_numpy(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function so that similar inputs give uncorrelated outputs."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` hashes per list. Shorter lists have no windows."""
    n_windows = max(len(hashes.values) - width + 1, 0)
    combined = hashes.values[:n_windows].copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes.values[step : step + n_windows]
    lengths = np.maximum(hashes.lengths - width + 1, 0)
    return Ragged.from_lengths(
        mix64(combined.take(concat_ranges(hashes.offsets[:-1], lengths))), lengths
    )
