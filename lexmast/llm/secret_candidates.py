"""Find candidate credentials in text and extract numeric features for each one."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

CONTEXT_CHARS = 60

# Documented prefixes of common key formats.
KEY_PREFIXES = (
    *(
        "AKIA",
        "ASIA",
        "AIza",
        "ghp_",
        "gho_",
        "ghs_",
        "github_pat_",
        "glpat-",
        "hf_",
        "npm_",
    ),
    *("sk-", "sk_live_", "rk_live_", "xoxb-", "xoxp-", "eyJ", "-----BEGIN"),
)
# Context keywords that indicate a credential, a benign identifier or a placeholder.
SECRET_WORDS = frozenset(
    "apikey auth authorization bearer credential credentials key pass passphrase passwd password "
    "pwd secret token".split()
)
BENIGN_WORDS = frozenset(
    "build checksum commit digest etag fingerprint font hash id image integrity isbn md order "
    "revision sha trace uuid version".split()
)
PLACEHOLDER_WORDS = frozenset(
    "access api change changeme config default dummy env environ example false get here insert "
    "none null optional placeholder redacted replace required sample settings string test todo "
    "true undefined value your".split()
)
# Path keywords that indicate config files, examples or generated files.
PATH_WORDS = {
    "in_settings": frozenset(
        "conf config deploy env ini prod secrets settings".split()
    ),
    "in_examples": frozenset(
        "doc docs example examples fixtures readme sample test tests".split()
    ),
    "in_generated": frozenset("checksums dist lock map min sum svg vendor".split()),
}
FEATURES = (
    *("length", "entropy", "digits", "upper", "lower", "hex", "has_key_prefix"),
    *("class_changes", "small_steps", "odd_pairs", "dictionary_coverage", *PATH_WORDS),
    *("is_assigned", "is_quoted", "follows_user", "in_query"),
    *(
        "secret_word_before",
        "harmless_word_before",
        "secret_word_after",
        "placeholder_word_near",
    ),
)

_SECRET_NAME = r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key)"
_OPERATOR = r"(?:=>|[:=])[ \t]{0,40}+"
# Don't match a whole URL or key=value list as one value; keep searching inside it.
_NO_CONTAINER = (
    r"""(?![\w+.:-]{0,30}://|//|data:|(?:-?[A-Z]?[a-z._-]{3,60}|[A-Z_]{4,60})=\w)"""
)
_IN_QUOTES = rf"""\\?["']{_NO_CONTAINER}((?:[^"'\s\\]|\\(?!["'])){{6,}}+)\\?["']"""
_UNQUOTED = (
    rf"""`?{_NO_CONTAINER}((?:[^\s"'`,;<>&]|&(?![\w-]{{1,40}}=)){{6,}})(?<![.)])"""
)

# Candidate patterns. Exactly one capture group participates in a match, and it holds the value.
_PRIVATE_KEY = (
    r"(-----BEGIN [A-Z ]{0,30}PRIVATE KEY[A-Z ]{0,10}-----"
    r"(?:[\w\s+/=:,\\]++|-(?!-))*+(?:-----END [A-Z ]{1,60}-----)?)"
)
_URL_PASSWORD = r"://[^\s:/@]{0,64}:([^\s/@]{3,256})@"
_ASSIGNED = rf"{_OPERATOR}(?:{_IN_QUOTES}|{_UNQUOTED})"
_ARGUMENT = rf"""(?:["'],|\()[ \t]{{0,8}}{_IN_QUOTES}"""
_ELEMENT = r">([^\s<]{6,512}+)</"
_NEXT_WORD = rf"(?: is | (?![:=])(?=\S{{0,64}}\d))(?:{_IN_QUOTES}|{_UNQUOTED})"
_AFTER_NAME = rf"{_SECRET_NAME}(?:{_ARGUMENT}|{_ELEMENT}|{_NEXT_WORD})"
_LONG_RUN = r"""(?<![\w+/-])([\w+/-]{16,}+(?:\.[\w-]{10,}+)*+(?:={1,2}(?![\w"']))?)"""
_CANDIDATE = re.compile(
    "|".join([_PRIVATE_KEY, _URL_PASSWORD, _ASSIGNED, _AFTER_NAME, _LONG_RUN]), re.ASCII
)
_NAMED_VALUE = re.compile(_AFTER_NAME, re.ASCII)
_ENDING_NAME = re.compile(rf"{_SECRET_NAME}\Z", re.ASCII)
_MAX_NAME_LENGTH = len("passphrase")
# Cheap batch prefilter with no false negatives: it matches every text containing a candidate.
CANDIDATE_PREFILTER = rf"[:=]|PRIVATE KEY|{_SECRET_NAME}|[A-Za-z0-9_+/-]{{16}}"

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LETTER_RUN = re.compile("[a-z]+")
_ASSIGNMENT = re.compile(r"""(?:[:=>(]|["'],|\bis|Bearer)\s*\\?["'`]?\Z""")
_USER = re.compile(r"(?:://|-u |--user )[^\s:/@]*:\Z")
_QUERY_PARAMETER = re.compile(r"[?&][\w-]+=\Z")
SHORTEST_WORD, LONGEST_WORD = 3, 16


class Finding(NamedTuple):
    """A candidate secret with its surrounding context and document path."""

    value: str
    before: str
    after: str
    path: str


def find_candidates(text: str, path: str) -> Iterator[tuple[int, Finding]]:
    """Yield non-overlapping candidates with their start offsets, in text order."""
    end = 0
    while match := _CANDIDATE.search(text, end):
        start, end = match.span(match.lastindex)
        # A long key name can itself match as a candidate; prefer the value that follows it.
        name_match = _ENDING_NAME.search(text, max(start, end - _MAX_NAME_LENGTH), end)
        if name_match and (value_match := _NAMED_VALUE.match(text, name_match.start())):
            start, end = value_match.span(value_match.lastindex)
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield start, Finding(text[start:end], before, after, path)


class FeatureExtractor:
    """Compute ``FEATURES`` for findings, given a dictionary of common lowercase words."""

    def __init__(self, dictionary: Iterable[str]):
        self._words = (
            frozenset(dictionary) | SECRET_WORDS | BENIGN_WORDS | PLACEHOLDER_WORDS
        )
        self._usual_pairs = frozenset(
            a + b for word in self._words for a, b in pairwise(word)
        )

    def describe(self, finding: Finding) -> list[float]:
        value = finding.value
        length = max(len(finding.value), 1)
        char_classes = [c.isdigit() + 2 * c.isupper() + 3 * c.islower() for c in value]
        letter_runs = _LETTER_RUN.findall(value.lower())
        bigrams = [a + b for run in letter_runs for a, b in pairwise(run)]
        before = _name_words(finding.before)[:-5:-1]
        after = _name_words(finding.after)[:3]
        path_tokens = _name_words(finding.path)
        return [
            length,
            -sum(n * math.log2(n / length) for n in Counter(value).values()) / length,
            *(char_classes.count(char_class) / length for char_class in (1, 2, 3)),
            sum(c in "0123456789abcdefABCDEF" for c in value) / length,
            value.startswith(KEY_PREFIXES),
            sum(a != b for a, b in pairwise(char_classes)) / length,
            sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value)) / length,
            sum(bigram not in self._usual_pairs for bigram in bigrams)
            / max(len(bigrams), 1),
            sum(map(self._covered, letter_runs)) / length,
            *(not keywords.isdisjoint(path_tokens) for keywords in PATH_WORDS.values()),
            bool(_ASSIGNMENT.search(finding.before)),
            finding.before.endswith(('"', "'")),
            bool(_USER.search(finding.before)),
            bool(_QUERY_PARAMETER.search(finding.before)),
            _proximity_score(before, SECRET_WORDS),
            _proximity_score(before, BENIGN_WORDS),
            _proximity_score(after, SECRET_WORDS),
            not PLACEHOLDER_WORDS.isdisjoint(before + after),
        ]

    def _covered(self, letters: str) -> int:
        """Count the letters covered by dictionary words, using greedy longest-match."""
        n_covered = pos = 0
        while pos + SHORTEST_WORD <= len(letters):
            lengths = range(
                min(LONGEST_WORD, len(letters) - pos), SHORTEST_WORD - 1, -1
            )
            match_length = next(
                (n for n in lengths if letters[pos : pos + n] in self._words), 0
            )
            n_covered += match_length
            pos += match_length or 1
        return n_covered


def _name_words(text: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(text)]


def _proximity_score(context: list[str], keywords: frozenset[str]) -> float:
    """Return the reciprocal rank of the nearest keyword in ``context``, or 0 if there is none."""
    return next(
        (1 / rank for rank, word in enumerate(context, 1) if word in keywords), 0.0
    )
