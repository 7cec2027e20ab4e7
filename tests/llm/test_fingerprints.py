import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmast.llm.arrays import Ragged, mix64
from lexmast.llm.fingerprints import (
    add_fingerprints,
    as_hex,
    fingerprint_similarity,
    weighted_samples,
)
from lexmast.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    create_text_df,
    weighted_jaccard,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


@pytest.mark.parametrize("n_terms", [1, 3, 200])
def test_sample_collision_rate_matches_weighted_jaccard(n_terms):
    weights = np.random.default_rng(n_terms).lognormal(0, 1, (2, n_terms))
    n_samples = 6000
    terms = Ragged.from_lengths(np.tile(np.arange(n_terms), 2), [n_terms, n_terms])
    hashes = mix64(np.arange(1, n_terms + 1, dtype=np.uint64))
    left, right = weighted_samples(terms, weights.reshape(-1), hashes, n_samples)
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(left == right) == pytest.approx(
        expected, abs=2 / math.sqrt(n_samples)
    )


def test_similarity_is_weighted_by_term_frequency(spark):
    pairs = [
        ("a a a a a a b", "A b b b b b b"),
        (generate_text(1, 300), generate_text(1, 200)),
        (generate_text(1, 300), generate_text(2, 300)),
        ("one two", "three four"),
    ]
    fingerprinted_df = add_fingerprints(
        create_small_df(spark, pairs, "a string, b string"),
        {"p": "a", "q": "b"},
        samples=2000,
    )
    for a, b, similarity in fingerprinted_df.select(
        "a", "b", fingerprint_similarity("p", "q")
    ).collect():
        counts = (Counter(text.lower().split()) for text in (a, b))
        assert similarity == pytest.approx(weighted_jaccard(*counts), abs=0.04)


def test_fingerprint_is_independent_of_other_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50)]
    single_partition_df = add_fingerprints(create_text_df(spark, texts * 2).coalesce(1))
    repartitioned_rows = collect_sorted_by_id(
        add_fingerprints(create_text_df(spark, texts).repartition(len(texts)))
    )
    fingerprints = [
        row.fingerprint for row in collect_sorted_by_id(single_partition_df)
    ]
    assert fingerprints == [row.fingerprint for row in repartitioned_rows] * 2
    assert (
        fingerprints[:3] == [[0] * 128] * 3
        and len(set(map(tuple, fingerprints))) == len(texts) - 2
    )
    assert "Exchange" not in get_physical_plan(single_partition_df)


def test_long_text_is_not_truncated(spark):
    long_text = generate_text(0, 500_000)
    docs = create_small_df(
        spark, [(long_text, long_text + " end" * 500_000)], "a string, b string"
    )
    [(similarity,)] = (
        add_fingerprints(docs, {"p": "a", "q": "b"})
        .select(fingerprint_similarity("p", "q"))
        .collect()
    )
    assert similarity == pytest.approx(0.5, abs=0.15)


def test_handles_empty_input_conflicting_columns_and_invalid_utf8(spark):
    assert add_fingerprints(create_text_df(spark, [])).collect() == []
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF20C3")).cast("string").alias("text")
    )
    [row] = add_fingerprints(
        with_conflicting_columns(invalid_utf8_df, "Fingerprint")
    ).collect()
    assert list(row.asDict()) == ["text", "odd.name`", "fingerprint"] and any(
        row.fingerprint
    )


def test_as_hex_uses_eight_digits_per_sample(spark):
    assert (
        spark.range(1).select(as_hex(F.lit([1, -1]))).first()[0] == "00000001FFFFFFFF"
    )
