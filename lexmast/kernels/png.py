"""PNG encoding for a grid of palette indices."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_BITS_PER_PIXEL = 8
_INDEXED_COLOUR = 3


def encode_png(pixels: np.ndarray, palette: Sequence[str]) -> bytes:
    """Encode ``pixels`` (rows from the top, columns) as a PNG, with colours such as "#FF8800"."""
    height, width = pixels.shape
    unfiltered_scanlines = np.pad(pixels.astype(np.uint8), ((0, 0), (1, 0)))
    return b"".join(
        [
            _SIGNATURE,
            _chunk(
                b"IHDR",
                struct.pack(
                    ">2I5B", width, height, _BITS_PER_PIXEL, _INDEXED_COLOUR, 0, 0, 0
                ),
            ),
            _chunk(b"PLTE", b"".join(bytes.fromhex(colour[1:]) for colour in palette)),
            _chunk(b"IDAT", zlib.compress(unfiltered_scanlines.tobytes())),
            _chunk(b"IEND", b""),
        ]
    )


def _chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )
