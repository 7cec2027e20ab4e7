from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexmast.llm.arrays import Ragged
from lexmast.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from lexmast.llm.queries import document_languages
from lexmast.llm.viterbi import viterbi_decode
from lexmast.session import create_small_df
from lexmast.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

# Three synthetic languages; the first two share a script.
SYLLABLES = {"ka": "ka lo mi ne su", "th": "th er wh ing ou", "ru": "ка ло ми не су"}


def generate_language_text(language, n_words, seed=0):
    return generate_text(seed, n_words, SYLLABLES[language])


def create_training_df(spark):
    rows = [
        (generate_language_text(lang, n, seed=1), lang)
        for lang, n in (("ka", 900), ("th", 300), ("ru", 300))
    ]
    rows += [
        (generate_language_text("th", 900), None),
        (generate_language_text("th", 900), "und"),
        (None, "ka"),
        ("123", "digits"),
    ]
    return create_small_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(create_training_df(spark))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    scores=st.lists(st.tuples(*[st.integers(0, 9)] * 3), min_size=5, max_size=5),
    sequences=st.lists(st.lists(st.integers(0, 4), max_size=6), max_size=4),
    penalty=st.integers(0, 8),
)
def test_viterbi_finds_optimal_path(scores, sequences, penalty):
    def score_path(items, path):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(scores[item][state] for item, state in zip(items, path))
            - penalty * switches
        )

    items = Ragged.from_lengths(
        np.array(sum(sequences, []), int), list(map(len, sequences))
    )
    paths = Ragged(
        viterbi_decode(items, np.array(scores, float), penalty), items.offsets
    )
    for sequence, path in zip(sequences, paths.lists()):
        all_paths = product(range(3), repeat=len(sequence))
        assert score_path(sequence, path) == max(
            score_path(sequence, candidate) for candidate in all_paths
        )


def test_segments_multilingual_text_into_spans(spark, model):
    parts = [
        f" 12 🙂 {generate_language_text('ka', 40)}\n",
        f"{generate_language_text('ru', 1)} -- ",
        f"{generate_language_text('th', 20)} !",
    ]
    [row] = identify_languages(create_text_df(spark, ["".join(parts)]), model).collect()
    offsets = np.cumsum([0, *map(len, parts)]).tolist()
    assert list(map(tuple, row.spans)) == list(
        zip(offsets, offsets[1:], ["ka", "ru", "th"])
    )
    letter_counts = [sum(map(str.isalpha, part)) for part in parts]
    assert row.lang_pred == "ka" and row.score == pytest.approx(
        letter_counts[0] / sum(letter_counts)
    )


def test_segments_unspaced_text_at_punctuation_and_script_changes(spark):
    def generate_clauses(syllables, n, seed=0):
        return "".join(
            f"{generate_text(seed + i, 5, syllables)}。" for i in range(n)
        ).replace(" ", "")

    han = "山 水 天 地 人 火"
    kana = "山 の は を 人 です"
    rows = [
        (generate_clauses(han, 90, 9), "han"),
        (generate_clauses(kana, 90, 9), "kana"),
        (generate_language_text("ka", 99), "ka"),
    ]
    model = fit_language_model(create_small_df(spark, rows, "text string, lang string"))
    parts = [
        f"「{generate_clauses(han, 6)}山水",
        generate_language_text("ka", 3),
        generate_clauses(kana, 3),
    ]
    [row] = identify_languages(create_text_df(spark, ["".join(parts)]), model).collect()
    offsets = np.cumsum([0, *map(len, parts)]).tolist()
    assert list(map(tuple, row.spans)) == list(
        zip(offsets, offsets[1:], ["han", "ka", "kana"])
    )


def test_switch_penalty_suppresses_single_word_span(spark, model):
    docs = create_text_df(
        spark,
        [f"{generate_language_text('ka', 9)} er {generate_language_text('ka', 9)}"],
    )
    spans = [
        identify_languages(docs, model, switch_penalty=p).first().spans for p in (20, 1)
    ]
    assert list(map(len, spans)) == [1, 3]


def test_handles_edge_case_texts(spark, model):
    long_text = (
        generate_language_text("ka", 100_000)
        + " "
        + generate_language_text("th", 300_000)
    )
    texts = ["42 ?!", "ελληνικά", long_text, *EDGE_CASE_TEXTS * 2]
    docs = with_conflicting_columns(
        create_text_df(spark, texts), "lang_pred", "score", "row"
    )
    rows = collect_sorted_by_id(identify_languages(docs, model))
    actual = [
        (row.lang_pred, round(row.score, 1), [s.lang for s in row.spans])
        for row in rows
    ]
    assert actual[:3] == [("und", 0, []), ("ka", 0, ["und"]), ("th", 0.8, ["ka", "th"])]
    assert (
        actual[3:6] == [("und", 0, [])] * 3
        and actual[3:] == actual[3 : 3 + len(EDGE_CASE_TEXTS)] * 2
    )
    assert all(row.lang_pred in SYLLABLES and 0 <= row.score <= 1 for row in rows[6:14])

    filtered_df = filter_identified_languages(docs.where("doc_id < 6"), model)
    assert filtered_df.collect() == docs.where("doc_id = 2").collect()
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_model_is_independent_of_partitioning(spark, model):
    assert model.languages == ("ka", "th", "ru")
    single_partition_model = fit_language_model(create_training_df(spark).coalesce(1))
    assert np.array_equal(single_partition_model.log_frequency, model.log_frequency)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(create_training_df(spark), max_languages=2)


def test_empty_training_data_or_input_identifies_no_language(spark, model):
    empty_model = fit_language_model(create_training_df(spark).limit(0))
    assert identify_languages(create_text_df(spark, ["word"]), empty_model).first()[
        2:4
    ] == ("und", 0.0)
    assert (
        identify_languages(create_text_df(spark, [None]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(create_text_df(spark, []), model).count() == 0


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    predictions_df = document_languages(spark, data_dir).join(docs, "doc_id")
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    count, accuracy = (
        predictions_df.where("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert 200 < count < 300 and accuracy > 0.98
