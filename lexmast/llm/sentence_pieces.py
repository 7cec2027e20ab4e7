"""Encoding and decoding with a SentencePiece BPE model.

The SentencePiece library loads the model, normalises texts and decodes ids. For encoding, texts are
split at boundaries that no piece can span, and ``prefix_table`` encodes each distinct segment once
per batch.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lexmast.llm.arrays import Ragged, Words, to_numpy, prefix_sums, utf8_bytes
from lexmast.llm.columns import WorkerCachedModel, map_texts, struct_array, with_fields
from lexmast.llm.prefix_table import PrefixTableEncoder
from lexmast.llm.token_pairs import Piece


def encode_pieces(
    docs: DataFrame, model_file: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add token ``ids`` matching SentencePiece's output, with no BOS or EOS ids and no shuffle.

    Null and empty texts have no ids. Long texts are not truncated, and duplicate rows get identical
    results. An existing ``ids`` column is overwritten.
    """
    codec = _shared_codec(docs.sparkSession, model_file)

    def encode(texts: pa.Array) -> pa.Array:
        return codec.get().encode(texts).to_arrow()

    return docs.withColumn("ids", map_texts(encode, "array<int>", text_col))


def decode_pieces(
    df: DataFrame, model_file: str | Path, ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, overwriting it if present.

    A null array decodes to an empty string, and null ids within an array are skipped.
    """
    codec = _shared_codec(df.sparkSession, model_file)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        lengths = to_numpy(id_lists.value_lengths().fill_null(0))
        return codec.get().decode(
            Ragged.from_lengths(to_numpy(id_lists.flatten()), lengths)
        )

    return df.withColumn(
        "decoded", decode(F.array_compact(F.col(ids_col).cast("array<int>")))
    )


def encode_and_decode(
    docs: DataFrame, model_file: str | Path, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces`` in one pass, to check round-trip fidelity."""
    codec = _shared_codec(docs.sparkSession, model_file)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode(texts)
        return struct_array(ids=ids.to_arrow(), decoded=codec.get().decode(ids))

    return with_fields(
        docs, map_texts(round_trip, "ids array<int>, decoded string", text_col)
    )


def _shared_codec(spark: SparkSession, model_file: str | Path) -> WorkerCachedModel:
    return WorkerCachedModel(spark, PieceCodec, Path(model_file).read_bytes())


class PieceCodec:
    """SentencePiece encoder and decoder. Rejects models the prefix table cannot reproduce."""

    def __init__(self, model: bytes):
        self._library = sp = SentencePieceProcessor(model_proto=model)
        special_token_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        pieces = [
            Piece(token_id, sp.id_to_piece(token_id), sp.get_score(token_id))
            for token_id in range(sp.get_piece_size())
            if not any(check(token_id) for check in special_token_checks)
        ]
        byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._table = PrefixTableEncoder(pieces, byte_ids)

        # Lookup table of byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._can_join = np.zeros((256, 256), bool)
        self._can_join[:, 0x80:0xC0] = True
        piece_bytes = np.frombuffer(
            b"\xff".join(text.encode() for _, text, _ in pieces), np.uint8
        )
        self._can_join[piece_bytes[:-1], piece_bytes[1:]] = True

        zero_score_pieces = [text for _, text, score in pieces if score == 0]
        probe = "".join(
            [
                *(text for _, text, _ in pieces[::16]),
                *zero_score_pieces,
                "\U0010fffd" * 2,
            ]
        )
        if self.encode(pa.array([probe])).values.tolist() != sp.encode(probe):
            raise ValueError(
                "this needs a BPE model with byte fallback and no user symbols"
            )

    def encode(self, texts: pa.Array) -> Ragged:
        # Token ids use more memory than their text, so release what Arrow retains from past batches.
        pa.default_memory_pool().release_unused()
        normalized = [
            self._library.normalize(text).encode() for text in to_numpy(texts)
        ]
        data = b"".join(normalized)
        text_starts = prefix_sums(list(map(len, normalized)))
        raw = np.frombuffer(data, np.uint8)
        is_boundary = np.ones(len(raw) + 1, bool)
        is_boundary[1:-1] = ~self._can_join.reshape(-1).take(
            raw[:-1].astype(np.uint16) << 8 | raw[1:]
        )
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
        segment_lists = pa.LargeListArray.from_arrays(
            np.searchsorted(offsets, text_starts), segments
        )
        codes, distinct_segments = Words.from_lists(segment_lists)
        return codes.flat_map(self._table.encode(utf8_bytes(distinct_segments)))

    def decode(self, ids: Ragged) -> pa.Array:
        return pa.array(
            [self._library.decode(row.tolist()) for row in ids.lists()], pa.string()
        )
