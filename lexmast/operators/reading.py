"""Text analyses that depend on line order. All take lines with book_id, line_no and text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmast.functions import text
from lexmast.functions.numbers import floor_div
from lexmast.operators.ordered import Ordering, explode_range
from lexmast.operators.words import COUNT_COLUMN, word_count
from lexmast.session import materialize

CHAPTER_HEADING = "CHAPTER "


def reading_order(lines: DataFrame) -> Ordering:
    """Return the ordering of each book's lines by line number."""
    return Ordering.of(lines, ["book_id"], "line_no")


def number_chapters(lines: DataFrame, heading: str = CHAPTER_HEADING) -> DataFrame:
    """Add ``chapter_no``: the inclusive running count of a book's lines starting with ``heading``."""
    is_heading = F.coalesce(F.col("text").startswith(heading), F.lit(False)).cast(
        "long"
    )
    numbered = reading_order(lines).sum_before(lines, is_heading, "chapter_no")
    return numbered.withColumn("chapter_no", F.col("chapter_no") + is_heading)


def word_count_by_chapter(
    lines: DataFrame, heading: str = CHAPTER_HEADING
) -> DataFrame:
    """Count words per book and chapter. Text before the first heading is chapter 0."""
    return word_count(number_chapters(lines, heading), ["book_id", "chapter_no"])


def word_pair_counts(lines: DataFrame) -> DataFrame:
    """Count word bigrams. Bigrams can span lines, but not books."""
    tokenized = lines.select("book_id", "line_no", text.words("text").alias("words"))
    last_word = F.try_element_at("words", F.lit(-1))
    with_previous_word = reading_order(lines).last_before(
        tokenized, last_word, "lead_in"
    )
    bigrams = F.arrays_zip(F.concat(F.array("lead_in"), "words"), "words")
    return (
        with_previous_word.select(F.inline(bigrams).alias("first_word", "second_word"))
        .dropna()
        .groupBy("first_word", "second_word")
        .agg(F.count("*").alias(COUNT_COLUMN))
    )


def vocabulary_growth(lines: DataFrame, block_size: int = 1000) -> DataFrame:
    """Split each book into blocks of ``block_size`` words and count the words first seen in each.

    Returns:
        ``book_id``, one-based ``block_no``, ``words_so_far``, ``n_new``, and the cumulative
        ``vocabulary`` size.
    """
    tokenized = lines.select("book_id", "line_no", text.words("text").alias("words"))
    with_offsets = reading_order(lines).sum_before(
        tokenized, F.array_size("words"), "before"
    )
    word_position = F.col("before") + F.col("place") + 1
    occurrences = (
        with_offsets.select(
            "book_id", "before", F.posexplode("words").alias("place", "word")
        )
        .groupBy("book_id", "word")
        .agg(F.min(word_position).alias("first"), F.max(word_position).alias("last"))
    )
    new_word_counts = materialize(
        occurrences.groupBy(
            "book_id", (floor_div(F.col("first") - 1, block_size) + 1).alias("block_no")
        ).agg(F.count("*").alias("n_new"), F.max("last").alias("last"))
    )
    book_lengths = new_word_counts.groupBy("book_id").agg(
        F.max("last").alias("n_words")
    )
    num_blocks = floor_div(F.col("n_words") - 1, block_size) + 1
    blocks = (
        explode_range(book_lengths, F.lit(1), num_blocks, "block_no")
        .join(new_word_counts, ["book_id", "block_no"], "left")
        .fillna(0, ["n_new"])
    )
    max_blocks = book_lengths.agg(F.max(num_blocks)).collect()[0][0] or 0
    return (
        Ordering(("book_id",), "block_no", max_blocks)
        .sum_before(blocks, "n_new", "known")
        .select(
            "book_id",
            "block_no",
            F.least(F.col("block_no") * block_size, F.col("n_words")).alias(
                "words_so_far"
            ),
            "n_new",
            (F.col("known") + F.col("n_new")).alias("vocabulary"),
        )
    )
