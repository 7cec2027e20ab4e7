"""Quality filtering by a weighted vote of rules, rather than requiring every rule to pass.

Text metrics are computed once. Each rule votes on the metrics or abstains, a label model estimates
rule accuracies from the whole corpus, and documents are kept based on their posterior probability.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmast.llm.arrays import (
    Ragged,
    Words,
    count_distinct,
    mix64,
    concat_ranges,
    to_numpy,
    window_hashes,
)
from lexmast.llm.columns import map_texts, struct_array, with_fields
from lexmast.llm.label_model import ABSTAIN, LabelModel, fit_label_model, vote

REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"

# Word count metrics, each mapped to the regex that a word must match to be counted.
WORD_KINDS = {
    "n_letter_words": r"\pL",
    "n_short_words": r"^\pL{1,3}[.,;:]?$",
    "n_shouted_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_noisy_words": r"[^\pL\pN\pM.,\"')]{2}",
}
METRIC_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"),
    *WORD_KINDS,
)


def add_text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts in ``METRIC_COLUMNS``, overwriting any existing columns with those names.

    Words are split on ASCII whitespace, and only lines containing a word are counted.
    ``word_chars`` counts code points in words, ``n_dup_lines`` counts duplicates of earlier lines,
    and ``n_repeat_words`` counts words covered by 5-grams that occur more than once in the text.

    All counts are 0 for null, empty and blank texts. Long texts are not truncated, and duplicate
    rows get identical results.
    """
    return with_fields(
        docs,
        map_texts(
            _compute_metrics, ", ".join(f"{m} long" for m in METRIC_COLUMNS), text_col
        ),
    )


def default_rules() -> dict[str, Column]:
    """Return the default voting rules for prose, as expressions over the metric columns."""

    def ratio(count_col: str, total_col: str = "n_words") -> Column:
        return F.try_divide(F.col(count_col), F.col(total_col))

    def threshold_vote(value: Column, max_good: float, min_bad: float) -> Column:
        return vote(value <= max_good, value >= min_bad)

    def abstain_if_short(rule_vote: Column) -> Column:
        """Abstain on short texts, whose ratios are too noisy to be reliable."""
        return F.when(F.col("n_words") >= 30, rule_vote).otherwise(ABSTAIN)

    avg_word_len = ratio("word_chars")
    short_word_ratio = ratio("n_short_words")
    repetition_ratio = F.greatest(
        ratio("n_dup_lines", "n_lines"), ratio("n_repeat_words")
    )
    return {
        "symbols": threshold_vote(ratio("n_symbols"), 0.01, 0.1),
        "shouting": threshold_vote(ratio("n_shouted_words"), 0.05, 0.3),
        "punctuation_runs": threshold_vote(ratio("n_noisy_words"), 0.01, 0.1),
        "letterless_words": abstain_if_short(
            threshold_vote(1 - ratio("n_letter_words"), 0.05, 0.2)
        ),
        "function_words": abstain_if_short(
            vote(short_word_ratio >= 0.2, short_word_ratio <= 0.1)
        ),
        "word_length": abstain_if_short(
            vote(avg_word_len.between(4, 7), ~avg_word_len.between(3, 10))
        ),
        "repetition": threshold_vote(repetition_ratio, 0.0, 0.3),
        "length": vote(F.col("n_words") >= 100, F.col("n_words") < 20),
    }


def apply_quality_rules(
    metrics_df: DataFrame,
    rules: Mapping[str, Column] | None = None,
    model: LabelModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``base_failed``, the posterior ``p_good`` and ``kept`` to documents with text metrics.

    If no ``model`` is given, one is fitted on the input. That takes an extra scan, so materialize
    the input first. Two hard filters override the vote: fewer than ten words (including null and
    empty texts), and more than 20% of words in repeated 5-grams. ``min_probability`` is inclusive.
    Rows are not deduplicated. Existing columns with the three output names are overwritten.
    """
    rules = rules or default_rules()
    model = model or fit_label_model(metrics_df, rules)
    n_words = F.col("n_words")
    base_failed = (n_words < 10) | (100 * F.col("n_repeat_words") > 20 * n_words)
    return metrics_df.withColumns(
        {"base_failed": base_failed, "p_good": model.probability_good(rules)}
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability))


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return words.codes.map(to_numpy(word_values)).sums()

    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    has_word = (
        to_numpy(pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary))) > 0
    )
    nonblank_lines = lines.codes.where(has_word.take(lines.codes.values))
    return struct_array(
        n_words=words.codes.lengths,
        word_chars=sum_per_text(pc.utf8_length(words.vocabulary)),
        n_symbols=pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
        n_lines=nonblank_lines.lengths,
        n_dup_lines=nonblank_lines.lengths - count_distinct(nonblank_lines)[0].lengths,
        n_repeat_words=_repeat_words(words.codes),
        **{
            metric: sum_per_text(pc.match_substring_regex(words.vocabulary, pattern))
            for metric, pattern in WORD_KINDS.items()
        },
    )


def _repeat_words(codes: Ragged) -> np.ndarray:
    """Count each text's words covered by repeated n-grams, comparing n-grams by 64-bit hash."""
    word_hashes = Ragged(
        mix64((codes.owners() << 32 | codes.values).view(np.uint64)), codes.offsets
    )
    ngrams = window_hashes(word_hashes, REPEAT_WINDOW)
    sorted_hashes = np.sort(ngrams.values)
    repeated_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    is_repeated = to_numpy(pc.is_in(ngrams.values, repeated_hashes))
    starts = concat_ranges(codes.offsets[:-1], ngrams.lengths)[is_repeated]
    is_covered = np.zeros(len(codes.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return Ragged(is_covered, codes.offsets).sums()
