from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmast.llm.label_model import fit_label_model
from lexmast.llm.quality_rules import apply_quality_rules, add_text_metrics
from lexmast.llm.queries import quality_votes
from lexmast.session import materialize, create_small_df
from lexmast.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    create_text_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_base_metrics(doc_id, text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    counts = (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        *counts,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_edge_case_text_metrics_match_brute_force(spark):
    phrase = "a b c d e"
    texts = [
        *EDGE_CASE_TEXTS * 2,
        phrase,
        phrase,
        "a\n\na\n \n \na \nA\na",
        "x " * 6,
        "<a|b> #1 **",
    ]
    # Repeated-word ratios of exactly 20% and just over 20%.
    texts += [f"{phrase} {' '.join(map(str, range(n)))} {phrase}" for n in (40, 39)]
    texts.append(f"{phrase} {generate_text(0, 400_000)} {phrase}")
    docs = with_conflicting_columns(
        create_text_df(spark, texts), "n_words", "kept", "votes", "count"
    )
    result = materialize(apply_quality_rules(add_text_metrics(docs)))
    assert_same_rows(
        result.select(BASE_COLUMNS),
        [compute_base_metrics(*row) for row in enumerate(texts)],
    )
    assert result.where("kept is null or kept and base_failed").isEmpty()
    assert apply_quality_rules(add_text_metrics(docs.limit(0))).count() == 0


def test_label_model_recovers_accuracies_and_outperforms_majority_vote(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.65, 0.6, 0.55])
    true_labels = np.where(rng.random((30_000, 1)) < 0.75, 1, -1)
    is_correct, has_vote = rng.random((2, len(true_labels), 5)) < [
        [accuracies],
        [[0.9, 0.5, 1, 1, 0.8]],
    ]
    vote_matrix = np.where(is_correct, true_labels, -true_labels) * has_vote
    rows = zip(true_labels[:, 0].tolist(), vote_matrix.tolist())
    df = create_small_df(spark, rows, "truth int, cast array<int>")
    votes = {f"rule {n}": F.col("cast")[n] for n in range(5)}
    model = fit_label_model(df, votes)
    assert model.share_good == pytest.approx(0.75, abs=0.02)
    for estimated in (model.accuracy_on_good, model.accuracy_on_bad):
        assert list(estimated.values()) == pytest.approx(accuracies, abs=0.04)
    n_correct = df.where(
        (model.probability_good(votes) > 0.5) == (F.col("truth") > 0)
    ).count()
    assert n_correct > 1.03 * np.sum(
        (vote_matrix.sum(axis=1) >= 0) == (true_labels[:, 0] > 0)
    )


def test_single_negative_vote_does_not_drop_document(spark):
    clean_texts = [generate_text(seed, 150) for seed in range(100)]
    # Synthetic low-quality texts, deliberately corrupted for this test.
    noisy_texts = [
        text.replace(" ", separator)
        for text in clean_texts[:8]
        for separator in ("### ", " | ")
    ]
    noisy_texts += [text.upper().replace(" ", "!! ") for text in clean_texts[:8]]
    rows = collect_sorted_by_id(
        apply_quality_rules(
            add_text_metrics(
                create_text_df(
                    spark, [generate_text(0, 15), *clean_texts, *noisy_texts]
                )
            )
        )
    )
    assert [row.kept for row in rows] == [True] * 101 + [False] * 24


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = create_text_df(
        spark, [generate_text(seed, 12 + 3 * seed) for seed in range(200)]
    )
    assert apply_quality_rules(add_text_metrics(docs)).where("not kept").isEmpty()


def test_sample_documents_match_expected_metrics_and_labels(spark, data_dir):
    result = quality_votes(spark, data_dir)
    texts = collect_sorted_rows(run_sql("SELECT doc_id, text FROM documents", data_dir))
    assert_same_rows(
        result.select(BASE_COLUMNS), [compute_base_metrics(*row) for row in texts]
    )
    labeled_df = result.where("not base_failed").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labeled_df.where("kept = (quality = 1)").count() > 0.98 * labeled_df.count()
