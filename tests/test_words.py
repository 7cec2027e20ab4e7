import datetime
import unicodedata
from collections import Counter

import pytest
import regex

from lexmast.operators import reading, sketches, vocabulary, words
from lexmast.plans import words as plans
from lexmast.session import create_small_df
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

# Synthetic test data covering tokenization edge cases.
WORD_COUNT_CASES = {
    "Test test test test": {"test": 4},
    "don't well-known": {"dont": 1, "wellknown": 1},
    "end.Start": {"endstart": 1},
    "a  b\tA": {"a": 2, "b": 1},
    "Café Straße": {"caf": 1, "strae": 1},
    "Cafe\N{COMBINING ACUTE ACCENT}": {"cafe": 1},
    "a\x0bb\fc\rd\ne": dict.fromkeys("abcde", 1),
    "a\xa0b\N{LINE SEPARATOR}c\x1fd": {"abcd": 1},
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE} \N{KELVIN SIGN}": {"i": 1, "k": 1},
    "null NaN": {"null": 1, "nan": 1},
    "1812 -- война": {},
    "": {},
    None: {},
}


def create_book_df(spark, rows):
    return create_small_df(spark, rows, "book_id long, line_no long, text string")


def read_book_lines(data_dir):
    return run_sql("SELECT text, sent_at FROM book_lines", data_dir).to_pylist()


def test_word_count_implementations_tokenize_consistently(spark):
    lines_df = create_book_df(
        spark, [(book_id, 1, text) for book_id, text in enumerate(WORD_COUNT_CASES)]
    )
    expected = [
        (book_id, *entry)
        for book_id, counts in enumerate(WORD_COUNT_CASES.values())
        for entry in counts.items()
    ]
    stepwise_counts_df = words.count_words(
        words.normalize_words(words.tokenize(lines_df, ["book_id"])), ["book_id"]
    )
    assert_same_rows(words.drop_empty_words(stepwise_counts_df), expected)
    assert_same_rows(words.word_count(lines_df, ["book_id"]), expected)
    assert_same_rows(
        words.count_words(words.word_positions(lines_df, ["book_id"]), ["book_id"]),
        expected,
    )
    assert_same_rows(
        words.word_count(lines_df),
        list(sum(map(Counter, WORD_COUNT_CASES.values()), Counter()).items()),
    )


def test_word_count_matches_reference_for_all_unicode_characters(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " ".join(characters[start : start + 4096])
        for start in range(0, len(characters), 4096)
    ]
    lines_df = create_book_df(
        spark, [(1, line_no, text) for line_no, text in enumerate(texts)]
    )
    assert_same_rows(
        words.word_count(lines_df),
        list(Counter(brute_force.words(" ".join(texts))).items()),
    )


def test_word_count_uses_column_pruning_and_partial_aggregation(spark, data_dir):
    plan = get_physical_plan(plans.word_count(spark, data_dir))
    assert "ReadSchema: struct<text:string>" in plan
    assert "partial_count" in plan and "Python" not in plan


def normalize_unicode_words(text):
    for token in regex.split(
        r"\p{White_Space}", unicodedata.normalize("NFC", text or "")
    ):
        cleaned_token = regex.sub(r"[^\p{L}\p{M}]", "", token.lower().replace("ς", "σ"))
        if cleaned_token:
            yield unicodedata.normalize("NFC", cleaned_token)


def test_word_count_all_scripts_matches_reference(spark, data_dir):
    expected = Counter(
        word
        for row in read_book_lines(data_dir)
        for word in normalize_unicode_words(row["text"])
    )
    assert_same_rows(
        plans.word_count_all_scripts(spark, data_dir), list(expected.items())
    )


def test_word_count_all_scripts_normalizes_words_and_splits_on_unicode_whitespace(
    spark,
):
    # Synthetic test data: mixed scripts separated by invisible characters.
    texts = [
        "Café\x85CAFE\N{COMBINING ACUTE ACCENT}\xa0ΟΔΟΣ\N{LINE SEPARATOR}οδος",
        "a\N{ZERO WIDTH SPACE}b\x1fc\N{ZERO WIDTH NO-BREAK SPACE} 12",
        None,
    ]
    lines_df = create_book_df(
        spark, [(1, line_no, text) for line_no, text in enumerate(texts)]
    )
    assert_same_rows(
        words.word_count_all_scripts(lines_df), [("café", 2), ("οδοσ", 2), ("abc", 1)]
    )


def test_word_pairs_span_empty_lines_and_line_number_gaps_but_not_books(spark):
    rows = [
        (1, -5, "a b"),
        (1, 7, "12 --"),
        (1, 20_000, None),
        (1, 2**40, "c"),
        (2, 1, "d"),
        (2, 2, "a b"),
    ]
    expected = [("a", "b", 2), ("b", "c", 1), ("d", "a", 1)]
    assert_same_rows(reading.word_pair_counts(create_book_df(spark, rows)), expected)


def test_only_exact_headings_start_a_chapter(spark):
    texts = [
        "preface",
        "CHAPTER 9",
        " CHAPTER 2",
        "Chapter 3",
        "CHAPTER",
        None,
        "CHAPTER 9",
    ]
    lines_df = create_book_df(
        spark, [(1, 10_000 * index, text) for index, text in enumerate(texts)]
    )
    numbered_rows = reading.number_chapters(lines_df).orderBy("line_no").collect()
    assert [row.chapter_no for row in numbered_rows] == [0, 1, 1, 1, 1, 1, 2]


def test_vocabulary_growth_includes_blocks_without_new_words(spark):
    lines_df = create_book_df(
        spark, [(1, 1, "a b a b a"), (1, 50_000, "b c"), (2, 1, "42")]
    )
    expected = [(1, 1, 2, 2, 2), (1, 2, 4, 0, 2), (1, 3, 6, 0, 2), (1, 4, 7, 1, 3)]
    assert_same_rows(reading.vocabulary_growth(lines_df, block_size=2), expected)


def test_vocabulary_richness_includes_books_without_words(spark):
    lines_df = create_book_df(
        spark, [(1, 1, "a a b 7"), (2, 1, "12 13"), (2, 2, None), (3, 1, "a")]
    )
    expected = [
        (1, 1, 3, 2, 1, 1, 1, 2 / 3),
        (2, 2, 0, 0, 0, 0, 2, None),
        (3, 1, 1, 1, 1, 0, 0, 1.0),
    ]
    assert_same_rows(vocabulary.vocabulary_richness(lines_df), expected)


def test_word_frequency_fit_recovers_exact_power_law(spark):
    text = " ".join(
        word for rank, word in enumerate("abcd", 1) for _ in range(12 // rank)
    )
    lines_df = create_book_df(spark, [(1, 1, text), (2, 1, "all once")])
    [fit] = vocabulary.fit_word_frequency_law(lines_df).collect()
    assert (fit.n_distinct, fit.slope, fit.r_squared) == pytest.approx((4, -1, 1))


@pytest.mark.parametrize(
    "analysis",
    [
        reading.word_pair_counts,
        reading.vocabulary_growth,
        vocabulary.distinctive_words,
        vocabulary.cluster_books_by_words,
        sketches.frequent_words,
    ],
)
def test_corpus_without_words_returns_no_rows(spark, analysis):
    assert (
        collect_sorted_rows(
            analysis(create_book_df(spark, [(1, 1, "1812"), (2, 1, None)]))
        )
        == []
    )


def test_frequent_word_estimates_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        word
        for row in read_book_lines(data_dir)
        for word in brute_force.words(row["text"])
    )
    total = exact_counts.total()
    lines_df = spark.read.parquet(f"{data_dir}/book_lines.parquet")
    for result_df in (
        plans.approx_frequent_words(spark, data_dir),
        sketches.frequent_words(lines_df.coalesce(1)),
    ):
        rows_by_word = {row.word: row for row in result_df.collect()}
        assert {
            word for word, count in exact_counts.items() if count >= total / 1000
        } <= rows_by_word.keys()
        for word, row in rows_by_word.items():
            assert (
                row.total_words == total and exact_counts[word] >= 0.75 * total / 1000
            )
            assert 0 <= exact_counts[word] - row.estimate <= total / 4000


def test_vocabulary_estimates_are_within_five_percent(spark, data_dir):
    words_by_day = {}
    for row in read_book_lines(data_dir):
        if row["sent_at"] and (line_words := brute_force.words(row["text"])):
            day = row["sent_at"].astimezone(datetime.timezone.utc).date()
            words_by_day.setdefault(day, []).extend(line_words)
    days = sorted(words_by_day)
    cumulative_vocabulary = set()
    for day, row in zip(
        days,
        sorted(plans.approx_vocabulary_size(spark, data_dir).collect()),
        strict=True,
    ):
        cumulative_vocabulary.update(words_by_day[day])
        assert (row.sent_day, row.n_words) == (day, len(words_by_day[day]))
        assert row[2:] == pytest.approx(
            (len(set(words_by_day[day])), len(cumulative_vocabulary)), rel=0.05
        )

    daily_sketches_df = sketches.daily_vocabulary_sketches(
        spark.read.parquet(f"{data_dir}/book_lines.parquet")
    )
    exact_size = len({word for day in days[2:6] for word in words_by_day[day]})
    assert sketches.vocabulary_between(
        daily_sketches_df, days[2], days[5]
    ) == pytest.approx(exact_size, rel=0.05)


def test_ascii_tokens_bypass_python_udf(spark, monkeypatch):
    monkeypatch.setattr(words, "_fold_token", lambda token: "python")
    counts_df = words.word_count_all_scripts(
        create_small_df(spark, [("Tea, tea thé",)], "text string")
    )
    assert sorted(map(tuple, counts_df.collect())) == [("python", 1), ("tea", 2)]
    assert "ReusedExchange" in get_physical_plan(counts_df)
