"""Tokenization and word normalization.

Text is split into tokens on ASCII whitespace. Each token is lowercased and stripped of all
characters except a-z, so punctuation never separates words: "well-known" becomes "wellknown".
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmast.functions.numbers import as_column

# In Java regexes, \s matches only space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"\s"

# The only non-ASCII characters whose lowercase form contains a letter in a-z.
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
_KELVIN = "\N{KELVIN SIGN}"
_TOKEN_WITH_LETTER = rf"(?<!\S)\S*?[A-Za-z{_DOTTED_I}{_KELVIN}]\S*"


def tokens(text: Column | str) -> Column:
    """Split text on each whitespace character, keeping empty tokens."""
    return F.split(text, WHITE_SPACE)


def normalize_token(token: Column | str) -> Column:
    """Normalize a token to lowercase a-z, returning an empty string if no letters remain."""
    return _lower_letters(token)


def word_tokens(text: Column | str) -> Column:
    """Extract the raw tokens that normalize to a non-empty word, preserving order."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_WITH_LETTER), 0)


def words(text: Column | str) -> Column:
    """Extract words in order, normalizing the whole text at once rather than per token."""
    return F.regexp_extract_all(
        _lower_letters(text, also=string.whitespace), F.lit("[a-z]+"), 0
    )


def _lower_letters(text: Column | str, also: str = "") -> Column:
    """Lowercase text, keeping only a-z and the characters in ``also``.

    Filtering first leaves pure ASCII, so lowercasing is independent of locale and configuration.
    """
    text = as_column(text)
    needs_folding = text.contains(_DOTTED_I) | text.contains(_KELVIN)
    folded = F.when(
        needs_folding, F.translate(text, _DOTTED_I + _KELVIN, "ik")
    ).otherwise(text)
    # List the letters explicitly: Java matches them by table lookup, much faster than ranges.
    return F.lower(F.regexp_replace(folded, f"[^{string.ascii_letters}{also}]+", ""))
