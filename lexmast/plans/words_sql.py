"""DuckDB reference queries for the word analyses."""

_SPLIT = r"regexp_split_to_array(text, '[ \t\n\x0B\f\r]')"
_WORD = "regexp_replace(lower(token), '[^a-z]', '', 'g')"

# Shared CTEs for the books' tokens and normalized words, with their positions within each line.
WITH_BOOK_WORDS = f"""
WITH RECURSIVE tokens AS (
    SELECT book_id, line_no, sent_at,
        unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, {_SPLIT} AS pieces FROM book_lines)
),
normalized AS (SELECT *, {_WORD} AS word FROM tokens),
words AS (SELECT * FROM normalized WHERE word <> ''),
counts AS (SELECT word, count(*) AS occurences FROM words GROUP BY word),
book_counts AS (SELECT book_id, word, count(*) AS occurences FROM words GROUP BY book_id, word)
"""

_WITH_DOCUMENT_WORDS = f"""
WITH tokens AS (SELECT doc_id, lang, unnest({_SPLIT}) AS token FROM documents),
words AS (SELECT * FROM (SELECT *, {_WORD} AS word FROM tokens) WHERE word <> '')
"""

TOKENS = WITH_BOOK_WORDS + "SELECT book_id, line_no, token FROM tokens"
NORMALIZED_TOKENS = WITH_BOOK_WORDS + "SELECT book_id, line_no, word FROM normalized"
WORDS = WITH_BOOK_WORDS + "SELECT book_id, line_no, word FROM words"
NORMALIZED_TOKEN_COUNTS = WITH_BOOK_WORDS + """
SELECT word, count(*) AS occurences FROM normalized GROUP BY word
"""
WORD_COUNTS = WITH_BOOK_WORDS + "SELECT * FROM counts"

DOCUMENT_WORD_COUNTS = _WITH_DOCUMENT_WORDS + """
SELECT word, count(*) AS occurences FROM words GROUP BY word
"""

WORD_COUNTS_BY_LANGUAGE = _WITH_DOCUMENT_WORDS + """
SELECT lang, word, count(*) AS occurences, count(DISTINCT doc_id) AS n_documents
FROM words GROUP BY lang, word
"""

WORD_POSITIONS = WITH_BOOK_WORDS + """
SELECT book_id, line_no,
    (row_number() OVER (PARTITION BY book_id, line_no ORDER BY place))::INT AS word_no, token, word
FROM words
"""

WORD_SPELLINGS = WITH_BOOK_WORDS + """
SELECT word, sum(n)::BIGINT AS occurences, count(*) AS n_spellings,
    first(token ORDER BY n DESC, token) AS top_spelling, max(n) AS top_count
FROM (SELECT word, token, count(*) AS n FROM words GROUP BY word, token)
GROUP BY word
"""

WORD_COUNTS_BY_CHAPTER = WITH_BOOK_WORDS + """,
chapters AS (
    SELECT book_id, line_no,
        count(CASE WHEN starts_with(text, 'CHAPTER ') THEN 1 END)
            OVER (PARTITION BY book_id ORDER BY line_no) AS chapter_no
    FROM book_lines
)
SELECT book_id, chapter_no, word, count(*) AS occurences
FROM words JOIN chapters USING (book_id, line_no)
GROUP BY book_id, chapter_no, word
"""

WORD_PAIR_COUNTS = WITH_BOOK_WORDS + """,
pairs AS (
    SELECT word AS first_word,
        lead(word) OVER (PARTITION BY book_id ORDER BY line_no, place) AS second_word
    FROM words
)
SELECT first_word, second_word, count(*) AS occurences
FROM pairs WHERE second_word IS NOT NULL GROUP BY first_word, second_word
"""

VOCABULARY_GROWTH = WITH_BOOK_WORDS + """,
numbered AS (
    SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY line_no, place) AS number,
        row_number() OVER (PARTITION BY book_id, word ORDER BY line_no, place) = 1 AS is_new
    FROM words
),
blocks AS (
    SELECT book_id, (number - 1) // 1000 + 1 AS block_no, max(number) AS words_so_far,
        count(*) FILTER (is_new) AS n_new
    FROM numbered GROUP BY book_id, block_no
)
SELECT *, (sum(n_new) OVER (PARTITION BY book_id ORDER BY block_no))::BIGINT AS vocabulary
FROM blocks
"""

WORD_RANK_COVERAGE = WITH_BOOK_WORDS + """
SELECT word, occurences, row_number() OVER ranking AS word_rank,
    sum(occurences) OVER ranking / sum(occurences) OVER () AS coverage
FROM counts WINDOW ranking AS (ORDER BY occurences DESC, word)
"""

TOP_WORDS_PER_BOOK = WITH_BOOK_WORDS + """
SELECT book_id,
    (row_number() OVER (PARTITION BY book_id ORDER BY occurences DESC, word))::INT AS word_rank,
    word, occurences, occurences / sum(occurences) OVER (PARTITION BY book_id) AS word_share
FROM book_counts QUALIFY word_rank <= 20
"""

DISTINCTIVE_WORDS = WITH_BOOK_WORDS + """,
scored AS (
    SELECT *, occurences * ln((SELECT count(DISTINCT book_id) FROM words) / n_books) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_books FROM book_counts)
)
SELECT book_id,
    row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, word)::INT AS word_rank,
    word, occurences, n_books, score
FROM scored QUALIFY word_rank <= 10
"""

VOCABULARY_RICHNESS = WITH_BOOK_WORDS + """,
profiles AS (
    SELECT book_id, sum(occurences)::BIGINT AS n_words, count(*) AS n_distinct,
        count(*) FILTER (occurences = 1) AS n_once, count(*) FILTER (n_books = 1) AS n_exclusive
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_books FROM book_counts)
    GROUP BY book_id
),
dropped AS (
    SELECT book_id, count(*) AS n_dropped FROM normalized WHERE token <> '' AND word = ''
    GROUP BY book_id
)
SELECT book_id, n_lines, coalesce(n_words, 0) AS n_words, coalesce(n_distinct, 0) AS n_distinct,
    coalesce(n_once, 0) AS n_once, coalesce(n_exclusive, 0) AS n_exclusive,
    coalesce(n_dropped, 0) AS n_dropped, profiles.n_distinct / profiles.n_words AS richness
FROM (SELECT book_id, count(*) AS n_lines FROM book_lines GROUP BY book_id)
LEFT JOIN profiles USING (book_id) LEFT JOIN dropped USING (book_id)
"""

WORD_FREQUENCY_LAWS = WITH_BOOK_WORDS + """,
ranked AS (
    SELECT book_id, ln(occurences) AS y,
        ln(row_number() OVER (PARTITION BY book_id ORDER BY occurences DESC)) AS x
    FROM book_counts
)
SELECT book_id, count(*) AS n_distinct, regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
FROM ranked GROUP BY book_id HAVING min(y) < max(y)
"""

BOOK_CLUSTERS = WITH_BOOK_WORDS + """,
books AS (SELECT book_id, count(*) AS n_words FROM words GROUP BY book_id),
shares AS MATERIALIZED (
    SELECT book_id, word, coalesce(occurences, 0) / n_words AS share
    FROM (
        SELECT *,
            unnest((SELECT list(word ORDER BY occurences DESC, word)[:100] FROM counts)) AS word
        FROM books
    ) LEFT JOIN book_counts USING (book_id, word)
),
labels(iteration, book_id, centroid) AS (
    (SELECT 0, book_id, book_id FROM books ORDER BY book_id LIMIT 8)
    UNION ALL
    SELECT iteration + 1, book_id, arg_min(centroid, (distance, centroid))
    FROM (
        SELECT iteration, book_id, centroid,
            sqrt(sum((share - mean) * (share - mean) ORDER BY word)) AS distance
        FROM shares JOIN (
            SELECT iteration, centroid, word, avg(share) AS mean
            FROM labels JOIN shares USING (book_id) WHERE iteration <= 10 GROUP BY ALL
        ) USING (word)
        GROUP BY ALL
    )
    GROUP BY iteration, book_id
)
SELECT book_id, n_words, centroid FROM labels JOIN books USING (book_id) WHERE iteration = 11
"""
