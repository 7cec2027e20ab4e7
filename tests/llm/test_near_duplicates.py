import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from lexmast.llm.arrays import Ragged
from lexmast.llm.bag_minhash import bag_signatures
from lexmast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from lexmast.llm.prefix_filter import find_candidate_pairs
from lexmast.llm.queries import duplicate_classes
from lexmast.session import create_small_df
from tests import brute_force
from tests.llm.support import (
    replace_random_words,
    generate_text,
    create_text_df,
    weighted_jaccard,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def compute_signatures(bags, n_slots):
    elements, weights = np.array([item for bag in bags for item in bag.items()]).T
    bag_elements = Ragged.from_lengths(elements.astype(np.uint64), list(map(len, bags)))
    return bag_signatures(bag_elements, weights, n_slots)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({1: 1, 2: 1, 3: 1}, {2: 1, 3: 1, 4: 1}),
        ({1: 5}, {1: 7}),
        ({1: 1_000_000_007, 2: 3}, {1: 600_000_000, 3: 50_000_000}),
        ({n: n % 9 + 1 for n in range(300)}, {n: n % 7 + 1 for n in range(50, 400)}),
    ],
)
def test_minhash_collision_rate_matches_weighted_jaccard(left, right):
    n_slots, n_trials = 160, 125
    bags = [
        {1000 * trial + element: weight for element, weight in bag.items()}
        for bag in (left, right)
        for trial in range(n_trials)
    ]
    a, b = compute_signatures(bags, n_slots).reshape(2, -1)
    expected = weighted_jaccard(Counter(left), Counter(right))
    assert np.mean(a == b) == pytest.approx(
        expected, abs=2 / math.sqrt(n_slots * n_trials)
    )
    assert a.mean() * sum(left.values()) / n_slots == pytest.approx(1, abs=0.03)


def test_union_signature_is_elementwise_minimum():
    left = Counter({n: n % 40 + 1 for n in range(99)})
    right = Counter({7: 5000, 500: 1})
    a, b, union, empty = compute_signatures([left, right, left | right, {}], 160)
    assert np.array_equal(np.minimum(a, b), union) and np.isinf(empty).all()
    assert np.array_equal(compute_signatures([left], 160)[0], a)


def compute_expected_classes(rows):
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = split_words(text.lower())
        bags[doc_id] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [pair for pair in pairs if weighted_jaccard(*map(bags.get, pair)) >= 0.8]
    labels = brute_force.components(edges)
    sizes = Counter(labels.values())
    return [(n, labels.get(n, n), sizes.get(labels.get(n), 1)) for n in bags]


def generate_edge_case_texts():
    original = generate_text("original", 150)
    passage = generate_text("passage", 70)
    chain = [generate_text("chain", 120)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 2, step))
    numbered_words = [f"w{n}" for n in range(105)]
    return [
        *[original, original.upper(), original.replace(" ", "\n ")] * 20,
        *(replace_random_words(original, 1 + n % 7, n) for n in range(70)),
        *(
            replace_random_words(generate_text("lost original", 110), 1 + n % 2, n)
            for n in range(30)
        ),
        *(f"{passage} {generate_text(n, 1 + n % 30)}" for n in range(60)),
        *chain,
        # One pair exactly at the similarity threshold, and one just below it.
        *(" ".join(f"a{word}" for word in numbered_words[:n]) for n in (84, 104)),
        *(" ".join(f"b{word}" for word in numbered_words[:n]) for n in (84, 105)),
        # Identical shingle sets with different shingle counts.
        *(f"{generate_text('refrain', 10)} " * n_repeats for n_repeats in (2, 9, 10)),
        *("one two", "one two three", "two one"),
    ]


def test_classes_match_brute_force(spark, either_path):
    texts = generate_edge_case_texts()
    actual = near_duplicate_classes(create_text_df(spark, texts))
    assert_same_rows(actual, compute_expected_classes(enumerate(texts)))


def test_sample_documents_match_brute_force(spark, data_dir):
    rows = collect_sorted_rows(run_sql("SELECT doc_id, text FROM documents", data_dir))
    assert_same_rows(duplicate_classes(spark, data_dir), compute_expected_classes(rows))


def test_prunes_shared_passage_and_same_component_pairs(spark):
    passage = list(range(80))
    token_sets = [
        (n, n, passage + [1000 * (n + 1) + k for k in range(15)]) for n in range(600)
    ]
    token_sets += [(n, 600, list(range(-90, 0))) for n in range(600, 1200)]
    token_sets.append((5000, 5000, list(range(-85, 0))))
    df = create_small_df(
        spark, token_sets, "node long, component long, tokens array<long>"
    )
    assert_same_rows(
        find_candidate_pairs(df, 0.8), [(5000, n) for n in range(600, 1200)]
    )


LONG_TEXT = generate_text("long", 200_000)
EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, " \n")],
    *[(4, "twice the same row")] * 2,
    *[(5, "one id"), (5, "and two texts")],
    *[(None, "no id but a twin"), (6, "no id but a twin"), (None, "no id at all")],
    *[(8, LONG_TEXT), (7, LONG_TEXT + " more"), (9, LONG_TEXT[: len(LONG_TEXT) // 2])],
]


def test_assigns_classes_to_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_small_df(spark, EDGE_CASE_ROWS, "doc_id long, text string"),
        "digest",
        "node",
    )
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 2),
        (4, 4, 2),
        (5, 5, 1),
        (5, 5, 1),
    ]
    expected += [
        (None, 6, 2),
        (6, 6, 2),
        (None, None, 1),
        (8, 7, 2),
        (7, 7, 2),
        (9, 9, 1),
    ]
    assert_same_rows(near_duplicate_classes(docs), expected)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        create_small_df(spark, EDGE_CASE_ROWS, "doc_id long, text string"), "key", "row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df,
        [(*EDGE_CASE_ROWS[n], *["mine"] * 3) for n in (0, 3, 5, 6, 8, 9, 11, 12)],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_classes(create_text_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
