"""Document fingerprinting with consistent weighted sampling (Ioffe, 2010).

A text's terms are its lower-cased words, weighted by term frequency. Each sample selects a term
and a quantised weight step. Two texts produce the same sample with probability equal to their
generalised Jaccard similarity: the sum of per-term minimum weights over the sum of the maxima.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmast.llm.arrays import (
    Ragged,
    Words,
    count_distinct,
    hash_strings,
    mix64,
    to_numpy,
)
from lexmast.llm.columns import map_texts, with_fields


def add_fingerprints(
    docs: DataFrame,
    text_cols: Mapping[str, str] | None = None,
    samples: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Add fingerprint columns, each an array of ``samples`` integers, without a shuffle.

    A fingerprint depends only on its text, so identical texts and duplicate rows get the same one.
    Null, empty and blank texts get an all-zero fingerprint. Texts are never truncated. Existing
    columns with the same name as an output column are replaced.

    Args:
        text_cols: Maps output columns to text columns. Defaults to ``{"fingerprint": "text"}``.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    output_cols, input_cols = zip(*(text_cols or {"fingerprint": "text"}).items())

    def compute_fingerprints(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        words = Words.of(encoded.dictionary).lower_cased()
        terms, counts = count_distinct(words.codes)
        signatures = weighted_samples(
            terms, counts, hash_strings(words.vocabulary), samples, seed
        )
        offsets = np.arange(len(columns[0]) + 1) * samples
        per_column = signatures[to_numpy(encoded.indices)].reshape(len(columns), -1)
        fingerprints = [Ragged(values, offsets).to_arrow() for values in per_column]
        return pa.StructArray.from_arrays(fingerprints, output_cols)

    schema = ", ".join(f"`{name}` array<int>" for name in output_cols)
    return with_fields(docs, map_texts(compute_fingerprints, schema, *input_cols))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate similarity as the fraction of samples on which two fingerprints match."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per sample."""
    padded = F.transform(
        fingerprint, lambda sample: F.hex(sample.cast("long") + (1 << 33))
    )
    digits = F.transform(padded, lambda sample: F.substring(sample, -8, 8))
    return F.array_join(digits, "")


def weighted_samples(
    terms: Ragged,
    weights: np.ndarray,
    term_hashes: np.ndarray,
    samples: int,
    seed: int = 0,
) -> np.ndarray:
    """Return 32-bit hashes of the sampled (term, step) pairs, with shape (n_lists, samples).

    Args:
        terms: Each list's distinct terms, as indices into ``term_hashes``.
        weights: A positive weight for each term.
    """
    # A (term, weight) pair has the same draws in every list, so compute each distinct pair once.
    weight_bits = weights.astype(np.float32).view(np.uint32)
    encoded = pa.array(
        terms.values.astype(np.int64) << 32 | weight_bits
    ).dictionary_encode()
    pairs = to_numpy(encoded.dictionary)
    pair_indices = to_numpy(encoded.indices).astype(np.intp)
    log_weight = np.log(pairs.astype(np.uint32).view(np.float32))
    hashes = mix64(term_hashes[pairs >> 32] ^ np.uint64(seed))
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    low = hashes.astype(np.uint32)
    folded_hash = high ^ low

    multipliers = (
        mix64(np.arange(1, 5 * samples + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    non_empty = terms.lengths > 0
    starts = terms.offsets[:-1][non_empty]
    selected_hashes = np.empty((samples, len(starts)), np.uint32)
    for sample, multiplier in enumerate(multipliers.reshape(samples, 5)):
        stride = _gamma(high, *multiplier[:2])
        cost = _gamma(low, *multiplier[2:4])
        phase = _uniform(folded_hash, multiplier[4])
        step = np.floor(log_weight / stride + phase)
        rank = np.abs(cost * np.exp(stride * (phase - step - 1)))
        # Positive floats sort like their bits, so one minimum finds the lowest rank and its hash.
        sample_hash = (
            folded_hash + step.astype(np.int32).view(np.uint32) * multiplier[0]
        )
        packed = rank.view(np.uint32).astype(np.int64) << 32 | sample_hash
        selected_hashes[sample] = np.minimum.reduceat(packed.take(pair_indices), starts)
    signatures = np.zeros((terms.n_lists, samples), np.int32)
    signatures[non_empty] = selected_hashes.view(np.int32).T
    return signatures


def _gamma(
    hashes: np.ndarray, multiplier_a: np.uint32, multiplier_b: np.uint32
) -> np.ndarray:
    """Draw Gamma(2, 1) samples, each the sum of two exponential samples."""
    return -np.log(_uniform(hashes, multiplier_a) * _uniform(hashes, multiplier_b))


def _uniform(hashes: np.ndarray, multiplier: np.uint32) -> np.ndarray:
    """Draw uniform samples from the open interval (0, 1) using multiply-shift hashing."""
    return (hashes * multiplier >> 8 | 1).view(np.int32).astype(
        np.float32
    ) * np.float32(2.0**-24)
