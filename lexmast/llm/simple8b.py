"""Simple-8b compression (Anh and Moffat, 2010): bit-pack integers into 64-bit words.

The top four bits of a word select the layout of its 60-bit payload. Selector 0 is the escape: its
payload is an index into a separate list of values that are negative or wider than 60 bits.
Blocks never share a word, so each block can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lexmast.llm.arrays import concat_ranges

# Values per word and bit width per value, indexed by selector.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
ESCAPE = 0

_PAYLOAD_BITS = np.uint64(60)


class PackedBlocks(NamedTuple):
    """Packed words, the index of each block's first word, and the escaped values."""

    words: np.ndarray
    block_starts: np.ndarray
    escapes: np.ndarray


def pack(values: np.ndarray, block_size: int, escape_offset: int = 0) -> PackedBlocks:
    """Greedily pack 64-bit integers in blocks of ``block_size``, vectorised across blocks.

    Args:
        escape_offset: Index of the first escaped value in the overall escape list.
    """
    values = values.astype(np.int64).view(np.uint64)
    best_selectors = _densest_selectors(values, block_size)
    is_start = np.zeros(len(values), bool)
    positions = np.arange(0, len(values), block_size)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS.take(best_selectors.take(positions))
        positions = positions[(positions % block_size > 0) & (positions < len(values))]

    starts = np.flatnonzero(is_start)
    selectors = best_selectors.take(starts)
    escape_positions = starts[selectors == ESCAPE]
    escapes = values[escape_positions].view(np.int64)
    values[escape_positions] = escape_offset + np.arange(len(escape_positions))
    payloads = np.bitwise_or.reduceat(values << _shifts(selectors), starts)
    return PackedBlocks(
        selectors.astype(np.uint64) << _PAYLOAD_BITS | payloads,
        np.searchsorted(starts, np.arange(0, len(values), block_size)),
        escapes,
    )


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode any sequence of packed words into its integer values."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.intp)
    counts = COUNTS.take(selectors)
    masks = ((np.uint64(1) << WIDTHS) - np.uint64(1)).take(selectors)
    values = np.repeat(words, counts) >> _shifts(selectors) & np.repeat(masks, counts)
    values = values.view(np.int64)
    escape_positions = (np.cumsum(counts) - 1)[selectors == ESCAPE]
    values[escape_positions] = escapes[values[escape_positions]]
    return values


def _shifts(selectors: np.ndarray) -> np.ndarray:
    """Return the bit offset of each value within its word."""
    counts = COUNTS.take(selectors)
    return concat_ranges(0, counts).view(np.uint64) * np.repeat(
        WIDTHS.take(selectors), counts
    )


def _densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    n_blocks = -(-len(values) // block_size)
    # Narrowest selector per value. The sentinel 16 means none fits, and also pads the last block.
    min_selectors = np.full(n_blocks * block_size, 16, np.uint8)
    min_selectors[: len(values)] = 1
    for width in WIDTHS[1:][values.max(initial=0) >> WIDTHS[1:] > 0]:
        min_selectors[: len(values)] += values >= np.uint64(1) << width

    # If a selector fits, so do all higher ones, so the number that fit identifies the lowest.
    window_max = min_selectors.reshape(n_blocks, block_size)
    window_size = 1
    n_fitting = np.zeros((n_blocks, block_size), np.uint8)
    for selector in range(15, 0, -1):
        if step := COUNTS[selector] - window_size:
            window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
            window_size = COUNTS[selector]
        n_fitting[:, : window_max.shape[1]] += window_max <= selector
    return (16 - n_fitting.reshape(-1)[: len(values)]) & 15
