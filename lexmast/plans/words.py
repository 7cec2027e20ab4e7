"""Word counts and vocabulary analyses of ``book_lines`` and ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmast.jobs.words import merge_vocabulary_sketches
from lexmast.operators import reading, sketches, vocabulary, words
from lexmast.operators.sizes import repartition_if_small
from lexmast.plans.inputs import read_book_lines
from lexmast.session import new_scratch_path
from lexmast.sources import writers
from lexmast.sources.tables import read_table

_LINE_KEY = ["book_id", "line_no"]


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each book line into raw tokens."""
    return words.tokenize(read_book_lines(spark, data_dir), _LINE_KEY)


def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each token and remove characters outside a-z, keeping empty results."""
    return words.normalize_words(tokenize(spark, data_dir))


def drop_empty_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty normalized words of each book line."""
    return words.drop_empty_words(normalize_words(spark, data_dir))


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each normalized token; tokens with no letters are counted under the empty string."""
    return words.count_words(normalize_words(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all books."""
    return words.word_count(read_book_lines(spark, data_dir))


def write_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts of ``documents`` to CSV and read them back."""
    counts_df = words.word_count(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return writers.write_word_counts(counts_df, new_scratch_path(spark, "word-counts"))


def word_count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's count and document frequency per language."""
    return words.word_and_document_counts(
        repartition_if_small(read_table(spark, data_dir, "documents")), ["lang"]
    )


def word_count_all_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, preserving accented letters and non-Latin scripts."""
    return words.word_count_all_scripts(read_book_lines(spark, data_dir))


def word_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a concordance with the position and original spelling of each word occurrence."""
    return words.word_positions(read_book_lines(spark, data_dir), _LINE_KEY)


def word_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each word's spellings to spot normalization collisions and pick a display form."""
    return words.word_spellings(read_book_lines(spark, data_dir))


def word_count_by_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts for each chapter of each book."""
    return reading.word_count_by_chapter(read_book_lines(spark, data_dir))


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams to find collocations."""
    return reading.word_pair_counts(read_book_lines(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's cumulative vocabulary size per block of 1,000 words."""
    return reading.vocabulary_growth(read_book_lines(spark, data_dir), block_size=1000)


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute the cumulative text coverage at each rank."""
    return vocabulary.word_rank_coverage(word_count(spark, data_dir))


def top_words_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each book."""
    return vocabulary.top_words_per_book(read_book_lines(spark, data_dir), n=20)


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top ten words by TF-IDF score."""
    return vocabulary.distinctive_words(read_book_lines(spark, data_dir), n=10)


def vocabulary_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's vocabulary size and lexical diversity."""
    return vocabulary.vocabulary_richness(read_book_lines(spark, data_dir))


def fit_word_frequency_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law of word frequency against rank (Zipf's law) for each book."""
    return vocabulary.fit_word_frequency_law(read_book_lines(spark, data_dir))


def cluster_books_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group books into eight clusters by relative frequency of the 100 most common words."""
    return vocabulary.cluster_books_by_words(
        read_book_lines(spark, data_dir), k=8, n_features=100
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct word counts from one stored sketch per day."""
    sketch_table = merge_vocabulary_sketches(
        read_book_lines(spark, data_dir), new_scratch_path(spark, "sketches"), "books"
    )
    return sketches.vocabulary_by_day(sketch_table.read())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words making up at least 0.1% of the text) using fixed memory."""
    return sketches.frequent_words(read_book_lines(spark, data_dir), share=0.001)
