"""Language identification for whole documents and for spans within mixed-language documents.

A word's script determines its candidate languages. Each candidate scores the word by its letter
n-grams, and Viterbi decoding finds the best label sequence, with a penalty for each language
switch. In scripts without spaces, each contiguous run of letters is treated as a word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmast.kernels.worker import warm_up
from lexmast.llm.arrays import (
    Ragged,
    Words,
    code_points,
    run_offsets,
    text_slices,
    to_numpy,
    word_starts,
)
from lexmast.llm.columns import map_texts, struct_array, text_of, with_fields
from lexmast.llm.scripts import IS_UNSPACED, SCRIPTS, script_numbers
from lexmast.llm.viterbi import viterbi_decode
from lexmast.session import materialize

UNDETERMINED = "und"
# Minimum fraction of a language's letters that a script needs to count as one of its scripts.
MIN_SCRIPT_SHARE = 0.02

_SLOT_BITS = 18
_SLOTS = 1 << _SLOT_BITS
_UNSEEN_FREQUENCY = 1e-7
_EXCLUDED_SCORE = -1e6
_SPANS_TYPE = "array<struct<start: long, end: long, lang: string>>"
_RESULT_SCHEMA = f"lang_pred string, score double, spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class LanguageModel:
    """Scripts and n-gram log frequencies per language, with the most frequent language first."""

    languages: tuple[str, ...]
    uses_script: np.ndarray
    log_frequency: np.ndarray

    def word_scores(self, letters: Ragged) -> np.ndarray:
        """Return scores of shape (words, languages + 1). The last column is for unknown scripts."""
        is_candidate = self.uses_script[:, _dominant_scripts(letters)]
        scores = np.full((len(self.languages) + 1, letters.n_lists), _EXCLUDED_SCORE)
        ngram_slots = _letter_ngram_slots(letters)
        for language in np.flatnonzero(is_candidate.any(axis=1)):
            letter_scores = self.log_frequency[language].take(ngram_slots).mean(axis=0)
            # Score relative to an unseen n-gram so even very long words stay above _EXCLUDED_SCORE.
            totals = Ragged(
                letter_scores - np.log(_UNSEEN_FREQUENCY), letters.offsets
            ).sums()
            np.copyto(scores[language], totals, where=is_candidate[language])
        scores[-1, ~is_candidate.any(axis=0)] = 0
        return scores.T


def fit_language_model(
    train_df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_languages: int = 200,
) -> LanguageModel:
    """Fit a model by counting the letter n-grams of all labelled rows in a single pass.

    Counts are pre-aggregated per partition, so only totals are shuffled. The model uses 1 MB per
    language, and more than ``max_languages`` languages raises ``ValueError``. Rows with a null or
    "und" language, or with no letters, are ignored.
    """
    df = train_df.select(
        text_of(text).alias("text"), F.col(lang).cast("string").alias("lang")
    )
    totals = materialize(
        df.where(F.col("lang") != UNDETERMINED)
        .mapInArrow(_count_ngrams, "lang string, slot long, n double")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
    )
    letter_counts = (
        totals.where(F.col("slot") >= _SLOTS).groupBy("lang").agg(F.sum("n").alias("n"))
    )
    top_languages = letter_counts.orderBy(F.desc("n"), "lang").take(max_languages + 1)
    if len(top_languages) > max_languages:
        raise ValueError(f"the rows name more than {max_languages} languages")

    languages = [row.lang for row in top_languages]
    table = totals.toArrow()
    counts = np.zeros((len(languages), _SLOTS + len(SCRIPTS)), np.float32)
    language_ids = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    counts[language_ids.to_numpy(), table["slot"].to_numpy()] = table["n"].to_numpy()
    frequencies = counts / counts[:, _SLOTS:].sum(axis=1, keepdims=True)
    return LanguageModel(
        tuple(languages),
        frequencies[:, _SLOTS:] >= MIN_SCRIPT_SHARE,
        np.log(frequencies[:, :_SLOTS] + np.float32(_UNSEEN_FREQUENCY)),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    switch_penalty: float = 20.0,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to each document, without a shuffle.

    The spans (start, end, lang) cover the whole text, in code points. ``lang_pred`` is the language
    whose spans contain the most letters, with ties going to the more frequent language. ``score``
    is its fraction of the letters multiplied by the probability that its spans are in that language
    rather than another.

    Null texts and texts without letters get "und", score 0 and no spans. A model with no languages
    labels every text "und". Words in a script that no known language uses form "und" spans; a text
    with only such words gets the most frequent language and score 0. Texts are never truncated, and
    duplicate rows get identical results. Existing columns with the output names are replaced.
    """

    def identify_batch(texts: pa.Array) -> pa.Array:
        return _identify(texts, model, switch_penalty)

    return with_fields(docs, map_texts(identify_batch, _RESULT_SCHEMA, text))


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Keep documents with a known language scoring at least ``min_score``, leaving rows unchanged.

    The default threshold drops null texts, texts without letters, and texts in which no known
    language confidently accounts for half of the letters.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return identify_languages(packed, model).where(is_known).select("row.*")


def _identify(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    tokens, vocabulary = Words.of(texts).lower_cased()
    letters, starts_in_token = _extract_words(vocabulary)
    words = tokens.flat_map(Ragged(np.arange(letters.n_lists), starts_in_token.offsets))
    starts = np.repeat(word_starts(texts), starts_in_token.lengths.take(tokens.values))
    starts += starts_in_token.values.take(words.values)
    scores = model.word_scores(letters)
    states = viterbi_decode(words, scores, penalty)

    labels = pa.array([*model.languages, UNDETERMINED])
    doc_ids = words.owners()
    n_letters = np.bincount(
        doc_ids * len(labels) + states,
        letters.lengths.take(words.values),
        len(texts) * len(labels),
    ).reshape(len(texts), len(labels))
    total_letters = n_letters.sum(axis=1)
    n_letters[:, -1] = 0
    predicted = np.where(total_letters > 0, n_letters.argmax(axis=1), len(labels) - 1)

    matching_words = words.where(states == predicted.take(doc_ids))
    log_likelihood = np.stack(
        [matching_words.map(column).sums() for column in scores.T], axis=1
    )
    odds = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    row_indices = np.arange(len(texts))
    letter_fraction = n_letters[row_indices, predicted] / np.maximum(total_letters, 1)
    return struct_array(
        lang_pred=labels.take(predicted),
        score=letter_fraction * odds[row_indices, predicted] / odds.sum(axis=1),
        spans=_spans(texts, Ragged(states, words.offsets), starts, labels),
    )


def _spans(
    texts: pa.Array, states: Ragged, starts: np.ndarray, labels: pa.Array
) -> pa.ListArray:
    """Merge runs of the same state into contiguous spans that cover each text."""
    runs = run_offsets(states)
    spans = Ragged(starts[runs[:-1]], np.searchsorted(runs, states.offsets))
    non_empty = spans.lengths > 0
    start = spans.values
    end = np.roll(spans.values, -1)
    start[spans.offsets[:-1][non_empty]] = 0
    end[spans.offsets[1:][non_empty] - 1] = to_numpy(pc.utf8_length(texts))[non_empty]
    entries = struct_array(
        start=start, end=end, lang=labels.take(states.values[runs[:-1]])
    )
    return pa.ListArray.from_arrays(pa.array(spans.offsets, pa.int32()), entries)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and slot. Slots from ``_SLOTS`` on count scripts."""
    warm_up()
    counts = defaultdict(lambda: np.zeros(_SLOTS + len(SCRIPTS)))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            slot_counts = counts[language.as_py()]
            for rows in text_slices(texts):
                tokens, vocabulary = Words.of(texts[rows]).lower_cased()
                letters, starts_in_token = _extract_words(vocabulary)
                token_counts = np.bincount(
                    tokens.values, minlength=len(vocabulary)
                ).astype(float)
                weights = np.repeat(
                    token_counts.take(starts_in_token.owners()), letters.lengths
                )
                script_slots = _SLOTS + script_numbers(letters.values).astype(np.intp)
                for slots in (*_letter_ngram_slots(letters), script_slots):
                    slot_counts += np.bincount(slots, weights, len(slot_counts))
    for language, slot_counts in counts.items():
        slots = np.flatnonzero(slot_counts)
        labels = pa.repeat(language, len(slots))
        yield pa.record_batch({"lang": labels, "slot": slots, "n": slot_counts[slots]})


def _extract_words(tokens: pa.Array) -> tuple[Ragged, Ragged]:
    """Return each word's letters and the word start offsets in each whitespace-delimited token."""
    chars = code_points(tokens)
    is_letter = np.strings.isalpha(chars.values.view("<U1"))
    letters = chars.where(is_letter)
    positions = np.flatnonzero(is_letter)
    n_skipped = positions - np.arange(len(positions))
    run_ids = np.where(IS_UNSPACED.take(script_numbers(letters.values)), n_skipped, -1)
    boundaries = run_offsets(Ragged(run_ids, letters.offsets))
    starts = Ragged(
        positions[boundaries[:-1]], np.searchsorted(boundaries, letters.offsets)
    )
    starts_in_token = starts.values - chars.offsets.take(starts.owners())
    starts_in_token[starts.offsets[:-1][starts.lengths > 0]] = 0
    return Ragged(letters.values, boundaries), Ragged(starts_in_token, starts.offsets)


def _dominant_scripts(letters: Ragged) -> np.ndarray:
    """Return the most frequent script among each word's letters."""
    scripts = script_numbers(letters.values)
    distinct_scripts = np.flatnonzero(np.bincount(scripts))
    if len(distinct_scripts) <= 1:
        return np.full(letters.n_lists, distinct_scripts.sum())
    counts = [
        Ragged(scripts == script, letters.offsets).sums() for script in distinct_scripts
    ]
    return distinct_scripts[np.argmax(counts, axis=0)]


def _letter_ngram_slots(letters: Ragged) -> np.ndarray:
    """Hash the 1- to 4-grams around each letter into slots, padding at word boundaries."""
    starts = letters.offsets[:-1][letters.lengths > 0]
    prev_chars = np.roll(letters.values, 1)
    next_chars = np.roll(letters.values, -1)
    prev_chars[starts], next_chars[starts - 1] = 0, 0
    prev2_chars = np.roll(prev_chars, 1)
    prev2_chars[starts] = 0

    ngram_slots = np.empty((4, len(letters.values)), np.intp)
    state = np.zeros(len(letters.values), np.uint32)
    for slots, chars in zip(
        ngram_slots, (letters.values, prev_chars, next_chars, prev2_chars)
    ):
        state = ((state ^ state >> 15) + chars + 1) * np.uint32(0x9E3779B1)
        slots[:] = state >> (32 - _SLOT_BITS)
    return ngram_slots
