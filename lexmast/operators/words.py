"""Word counts and their component transformations, for DataFrames with a ``text`` column."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lexmast.functions import text

# The spelling matches the header of the word-count files.
COUNT_COLUMN = "occurences"


def tokenize(lines: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Explode text into one row per ``token``. Consecutive whitespace produces empty tokens."""
    return lines.select(*keep, F.explode(text.tokens("text")).alias("token"))


def normalize_words(tokens: DataFrame) -> DataFrame:
    """Replace each ``token`` with its normalized ``word``, which is empty if it has no letters."""
    return tokens.withColumn("word", text.normalize_token("token")).drop("token")


def drop_empty_words(words: DataFrame) -> DataFrame:
    """Drop rows with an empty ``word``, either before or after counting."""
    return words.where(F.col("word") != "")


def count_words(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per ``word``. Partial aggregation prevents shuffle skew from frequent words."""
    return words.groupBy(*by, "word").agg(F.count("*").alias(COUNT_COLUMN))


def split_words(lines: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Tokenize, normalize and drop empty words in one cheaper step, giving one row per ``word``."""
    return lines.select(*keep, F.explode(text.words("text")).alias("word"))


def word_count(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each word, overall or per group."""
    if by:
        return count_words(split_words(lines, by), by)
    # Splitting on a literal space needs no regex. The regexes then run once per distinct chunk
    # instead of once per occurrence, which halves the work.
    chunks = (
        lines.select(F.explode(F.split("text", " ")).alias("text"))
        .groupBy("text")
        .count()
    )
    return (
        split_words(chunks, ["count"])
        .groupBy("word")
        .agg(F.sum("count").alias(COUNT_COLUMN))
    )


def word_and_document_counts(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each word's total count and document frequency (``n_documents``).

    Each row is one document, so its words are deduplicated without a shuffle by document.
    """
    words = F.col("words")
    all_and_distinct = F.posexplode(F.concat(words, F.array_distinct(words))).alias(
        "place", "word"
    )
    is_occurrence = F.col("place") < F.col("n_words")
    return (
        documents.select(*by, text.words("text").alias("words"))
        .select(*by, "words", F.array_size(words).alias("n_words"))
        .select(*by, "n_words", all_and_distinct)
        .groupBy(*by, "word")
        .agg(
            F.count_if(is_occurrence).alias(COUNT_COLUMN),
            F.count_if(~is_occurrence).alias("n_documents"),
        )
    )


def word_positions(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each word with its 1-based position in the line (``word_no``) and source ``token``."""
    pairs = F.arrays_zip(
        text.word_tokens("text").alias("token"), text.words("text").alias("word")
    )
    exploded = lines.select(*keep, F.posexplode(pairs).alias("place", "both"))
    return exploded.select(*keep, (F.col("place") + 1).alias("word_no"), "both.*")


def word_spellings(lines: DataFrame) -> DataFrame:
    """Count the distinct spellings that normalize to each word, and find the most frequent one."""
    spellings = (
        tokenize(lines)
        .groupBy("token")
        .count()
        .withColumn("word", text.normalize_token("token"))
    )
    most_frequent = F.min(F.struct(-F.col("count"), "token"))
    spelling_stats = spellings.groupBy("word").agg(
        F.sum("count").alias(COUNT_COLUMN),
        F.count("*").alias("n_spellings"),
        most_frequent["token"].alias("top_spelling"),
        F.max("count").alias("top_count"),
    )
    # A filter on ``word`` would be pushed below the aggregation and normalize every occurrence.
    return spelling_stats.where(text.normalize_token("top_spelling") != "")


def word_count_all_scripts(lines: DataFrame) -> DataFrame:
    """Count words, preserving accents and letters from every Unicode script.

    Text is split on Unicode whitespace, and composed and decomposed forms are counted together.
    Spark has no Unicode normalization, so that step runs in a Python UDF, once per distinct
    non-ASCII token.
    """
    normalize_udf = F.arrow_udf(
        _normalize_unicode_tokens, StringType()
    ).asNondeterministic()
    is_ascii = F.octet_length("token") == F.length("token")
    # Computing the flag as an aggregate blocks filter pushdown, so both branches reuse one shuffle.
    token_counts = (
        lines.select(F.explode(F.split("text", r"\p{IsWhite_Space}")).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("count"), F.bool_and(is_ascii).alias("is_ascii"))
    )
    ascii_word = F.when(F.col("is_ascii"), text.normalize_token("token"))
    ascii_df = token_counts.select(ascii_word.alias("word"), "count")
    non_ascii_df = token_counts.where(~F.col("is_ascii")).select(
        normalize_udf("token"), "count"
    )
    return (
        drop_empty_words(ascii_df.union(non_ascii_df))
        .groupBy("word")
        .agg(F.sum("count").alias(COUNT_COLUMN))
    )


def _normalize_unicode_tokens(tokens: pa.Array) -> pa.Array:
    return pa.array(map(_fold_token, tokens.to_pylist()), pa.string())


def _fold_token(token: str) -> str:
    lowered = unicodedata.normalize("NFC", token).lower()
    lowered = lowered.replace(
        "\N{GREEK SMALL LETTER FINAL SIGMA}", "\N{GREEK SMALL LETTER SIGMA}"
    )
    if not lowered.isalpha():
        lowered = "".join(
            char for char in lowered if unicodedata.category(char)[0] in "LM"
        )
    return unicodedata.normalize("NFC", lowered)
