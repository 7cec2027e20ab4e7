"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic edge cases: null, empty, whitespace, punctuation, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  two  spaces   and tabs\t\tand a trailing one ",
    "It's 3.14, isn't it?! Don't re-use #12; $5 & 100%...",
    "Café Cafe\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}e ΟΔΟΣ İstanbul Straße ǅ",
    "no\xa0break\N{LINE SEPARATOR}line\x1funit\x85next\N{ZERO WIDTH SPACE}zero\x00nul",
    "日本語のテキスト 한국어 текст 🙂🙂 \U0010fffd ▁ ▁▁x",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b",
    " " * 70 + "a" * 300 + "\n" * 9,
]


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t\n\v\f\r]+", text or "")


def generate_text(
    seed, n_words: int, syllables: str = "ka lo mi ne su ta ri po de fu"
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    rng = Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def create_text_df(spark: SparkSession, texts) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def create_document_df(spark: SparkSession, rows) -> DataFrame:
    """Create a document DataFrame from (doc_id, text, lang, source) rows, adding ``n_chars``."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return create_small_df(spark, rows_with_length, DOCUMENT_SCHEMA)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs escaping, all set to "mine"."""
    return docs.withColumns({name: F.lit("mine") for name in (*names, "odd.name`")})


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
