"""Word rankings and vocabulary statistics, for the whole corpus and per book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmast.operators.joins import lookup_join
from lexmast.operators.kmeans import DEFAULT_ITERATIONS, kmeans
from lexmast.operators.nearest import assign_nearest
from lexmast.operators.ordered import explode_range, top_n_per_group, add_running_totals
from lexmast.operators.words import (
    COUNT_COLUMN,
    count_words,
    normalize_words,
    tokenize,
    word_count,
)
from lexmast.session import materialize

BOOK_KEY = ["book_id"]


def frequency_order() -> list:
    """Return the sort order for word rankings: count descending, then word ascending."""
    return [F.desc(COUNT_COLUMN), F.asc("word")]


def word_rank_coverage(counts: DataFrame) -> DataFrame:
    """Rank words by frequency and compute the cumulative share of occurrences at each rank."""
    counts = materialize(counts)
    total = counts.agg(F.sum(COUNT_COLUMN)).scalar()
    ranked = add_running_totals(
        counts, frequency_order(), word_rank=F.lit(1), covered=F.col(COUNT_COLUMN)
    )
    return ranked.select(
        "word", COUNT_COLUMN, "word_rank", (F.col("covered") / total).alias("coverage")
    )


def top_words_per_book(lines: DataFrame, n: int = 20) -> DataFrame:
    """Return each book's ``n`` most frequent words with their relative frequencies."""
    counts = materialize(word_count(lines, BOOK_KEY))
    totals = counts.groupBy(BOOK_KEY).agg(F.sum(COUNT_COLUMN).alias("n_words"))
    return (
        top_n_per_group(counts, BOOK_KEY, frequency_order(), n, "word_rank")
        .join(totals, BOOK_KEY)
        .select(
            *BOOK_KEY,
            "word_rank",
            "word",
            COUNT_COLUMN,
            (F.col(COUNT_COLUMN) / F.col("n_words")).alias("word_share"),
        )
    )


def distinctive_words(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return each book's top ``n`` words by TF-IDF, comparing scores to six decimal places."""
    counts = materialize(word_count(lines, BOOK_KEY))
    total_books = counts.agg(F.count_distinct(*BOOK_KEY)).collect()[0][0]
    doc_frequencies = counts.groupBy("word").agg(F.count("*").alias("n_books"))
    tf_idf = F.col(COUNT_COLUMN) * F.log(total_books / F.col("n_books"))
    scored = lookup_join(counts, doc_frequencies, ["word"]).withColumn("score", tf_idf)
    score_order = [F.round("score", 6).desc(), "word"]
    return top_n_per_group(scored, BOOK_KEY, score_order, n, "word_rank").select(
        *BOOK_KEY, "word_rank", "word", COUNT_COLUMN, "n_books", "score"
    )


def vocabulary_richness(lines: DataFrame) -> DataFrame:
    """Compute vocabulary statistics for each book, including books with no words.

    Returns:
        One row per book with counts of lines, words, distinct words, words used once (``n_once``),
        words found in no other book (``n_exclusive``) and tokens with no letters (``n_dropped``),
        plus ``richness``, the type-token ratio (distinct words / total words).
    """
    tokens = tokenize(lines, BOOK_KEY).where(F.col("token") != "")
    counts = materialize(count_words(normalize_words(tokens), BOOK_KEY))
    is_word = F.col("word") != ""
    book_stats = counts.groupBy(BOOK_KEY).agg(
        F.sum(F.when(is_word, F.col(COUNT_COLUMN))).alias("n_words"),
        F.count_if(is_word).alias("n_distinct"),
        F.count_if(is_word & (F.col(COUNT_COLUMN) == 1)).alias("n_once"),
        F.sum(F.when(~is_word, F.col(COUNT_COLUMN))).alias("n_dropped"),
    )
    exclusive_counts = (
        counts.where(is_word)
        .groupBy("word")
        .agg(F.count("*").alias("n_books"), F.min("book_id").alias("book_id"))
        .groupBy(BOOK_KEY)
        .agg(F.count_if(F.col("n_books") == 1).alias("n_exclusive"))
    )
    metric_cols = [
        "n_lines",
        "n_words",
        "n_distinct",
        "n_once",
        "n_exclusive",
        "n_dropped",
    ]
    return (
        lines.groupBy(BOOK_KEY)
        .agg(F.count("*").alias("n_lines"))
        .join(book_stats, BOOK_KEY, "left")
        .join(exclusive_counts, BOOK_KEY, "left")
        .fillna(0, metric_cols)
        .select(
            *BOOK_KEY,
            *metric_cols,
            F.try_divide("n_distinct", "n_words").alias("richness"),
        )
    )


def fit_word_frequency_law(lines: DataFrame) -> DataFrame:
    """Fit Zipf's law to each book by least-squares regression of log count on log rank.

    Words with equal counts are interchangeable, so ranks come from a book's histogram of counts
    rather than from sorting its vocabulary. A book of n words has at most sqrt(2n) distinct
    counts. Books with only one distinct count have no meaningful fit and are omitted.
    """
    histogram = (
        word_count(lines, BOOK_KEY)
        .groupBy(*BOOK_KEY, COUNT_COLUMN)
        .agg(F.count("*").alias("n_tied"))
    )
    book_window = Window.partitionBy(BOOK_KEY)
    rank_ranges = histogram.withColumns(
        {
            "last_rank": F.sum("n_tied").over(
                book_window.orderBy(F.desc(COUNT_COLUMN))
            ),
            "n_counts": F.count("*").over(book_window),
        }
    ).where(F.col("n_counts") > 1)
    log_count = F.log(COUNT_COLUMN)
    log_rank = F.log("rank")
    return (
        explode_range(
            rank_ranges,
            F.col("last_rank") - F.col("n_tied") + 1,
            F.col("last_rank"),
            "rank",
        )
        .groupBy(BOOK_KEY)
        .agg(
            F.count("*").alias("n_distinct"),
            F.regr_slope(log_count, log_rank).alias("slope"),
            F.regr_intercept(log_count, log_rank).alias("intercept"),
            F.least(F.regr_r2(log_count, log_rank), F.lit(1.0)).alias("r_squared"),
        )
    )


def cluster_books_by_words(
    lines: DataFrame,
    k: int = 8,
    n_features: int = 100,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Cluster books by style, using k-means on the relative frequencies of the top corpus words.

    The ``k`` books with the lowest ids are the seeds, and their ids become the cluster ids.
    """
    counts = materialize(word_count(lines, BOOK_KEY))
    totals = counts.groupBy("word").agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))
    top_words = [
        row.word for row in totals.orderBy(*frequency_order()).take(n_features)
    ] or [""]
    feature_cols = [f"share_{i}" for i in range(len(top_words))]
    map_entry = F.when(F.col("word").isin(top_words), F.struct("word", COUNT_COLUMN))
    feature_exprs = (
        f"coalesce(try_element_at(uses, '{word}'), 0) / n_words AS {col_name}"
        for word, col_name in zip(top_words, feature_cols)
    )
    features = materialize(
        counts.groupBy(BOOK_KEY)
        .agg(
            F.sum(COUNT_COLUMN).alias("n_words"),
            F.map_from_entries(F.collect_list(map_entry)).alias("uses"),
        )
        .selectExpr(*BOOK_KEY, "n_words", *feature_exprs)
    )
    seeds = features.orderBy(BOOK_KEY).limit(k).withColumnRenamed("book_id", "id")
    centroids = kmeans(features, seeds, iterations, coords=feature_cols)
    return assign_nearest(features, centroids, coords=feature_cols).select(
        *BOOK_KEY, "n_words", "centroid"
    )
