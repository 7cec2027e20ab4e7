"""Synthetic labelled findings to bootstrap training until a team has reviewed enough of its own.

Every value is randomly generated; none is a real credential. The context text and benign long
words come from the corpus dictionary, so the forest learns what is normal for that corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexmast.llm.secret_candidates import CONTEXT_CHARS, KEY_PREFIXES, PLACEHOLDER_WORDS

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = ascii_letters + digits
_SECRET_NAMES = (
    "password passwd pwd secret token api_key apiKey access_token client_secret auth_token "
    "DB_PASSWORD SECRET_KEY aws_secret_access_key private_key passphrase credentials key"
).split()
_BENIGN_NAMES = (
    "commit sha256 md5 checksum digest etag request_id trace_id uuid order version build integrity "
    "revision hash user_id"
).split()
_ASSIGNMENTS = (
    *('{} = "|"', "{} = '|'", '"{}": "|",', "{}=|", "{}: |", "{} = |", "?{}=|&page=2"),
    *("'{}' => '|',", "define('{}', '|');", "<{0}>|</{0}>", "--{} |"),
)
_LOGINS = ("postgres://app:|@db/main", "curl -u app:|")
_EMBEDDINGS = ('src="data:image/png;base64,|"', "url(data:font/woff2;base64,|)")
_PATHS = (
    "",
    "",
    "",
    "web",
    "src/app/client.py",
    "config/prod.env",
    "deploy/settings.yaml",
)
_EXAMPLE_PATHS = ("docs/setup.md", "tests/fixtures/users.json", "examples/readme.txt")
_GENERATED_PATHS = (
    "package-lock.json",
    "dist/app.min.js",
    "go.sum",
    "vendor/icons.svg",
)


def generate_starter_findings(
    spark: SparkSession, dictionary: Sequence[str], count: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings with ``FINDINGS_SCHEMA``, seeded by ``seed`` and the row id."""
    words = list(dictionary) or sorted(PLACEHOLDER_WORDS)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["id"].to_pylist()
            rows = [
                _generate_finding(Random(f"{seed}/{row_id}"), words)
                for row_id in row_ids
            ]
            yield pa.RecordBatch.from_pylist(rows)

    return spark.range(count).mapInArrow(generate_batches, FINDINGS_SCHEMA)


def _generate_finding(rng: Random, words: list[str]) -> dict:
    is_secret = rng.random() < 0.4
    value, template, paths = (
        _generate_secret if is_secret else _generate_false_positive
    )(rng, words)
    prefix, suffix = template.split("|")
    before = f"{' '.join(rng.choices(words, k=rng.randint(0, 6)))} {prefix}"
    after = f"{suffix} {' '.join(rng.choices(words, k=rng.randint(0, 4)))}"
    context = {"before": before[-CONTEXT_CHARS:], "after": after[:CONTEXT_CHARS]}
    return {
        "value": value,
        **context,
        "path": rng.choice(paths),
        "is_secret": is_secret,
    }


def _generate_secret(rng: Random, words: list[str]) -> tuple[str, str, tuple[str, ...]]:
    """Return a fake secret, a context template with ``|`` as its placeholder, and possible paths."""
    assignment = _random_assignment(rng, _SECRET_NAMES)
    prefix = rng.choice(KEY_PREFIXES)
    alphabet = (
        ascii_uppercase + digits
        if prefix.isalpha() and prefix.isupper()
        else _ALPHANUMERIC
    )
    api_key = prefix + _random_string(rng, alphabet, 16, rng.choice([16, 40, 300]))
    password = _random_string(rng, _ALPHANUMERIC + "!#$%*", 8, 24)
    word = rng.choice([str.lower, str.title])(rng.choice(words))
    weak_password = word + _random_string(rng, digits, 2, 4)
    value, template = rng.choice(
        [
            (api_key, rng.choice(["|", assignment, _random_benign_context(rng)])),
            (_random_token(rng), assignment),
            (
                _random_token(rng),
                rng.choice([assignment, "Authorization: Bearer |", "secret |"]),
            ),
            (password, rng.choice([assignment, "password is |", *_LOGINS])),
            (weak_password + rng.choice(["", "!", "#"]), assignment),
            (_random_string(rng, _ALPHANUMERIC + rng.choice(["", "+/"]), 32, 64), "|"),
        ]
    )
    return value, template, 4 * _PATHS + _EXAMPLE_PATHS


def _generate_false_positive(
    rng: Random, words: list[str]
) -> tuple[str, str, tuple[str, ...]]:
    sampled_words = rng.choices(words, k=rng.randint(3, 6))
    placeholder_words = rng.sample(sorted(PLACEHOLDER_WORDS), rng.randint(1, 3))
    secret_context = _random_assignment(rng, _SECRET_NAMES)
    plain_context = _random_assignment(rng, words)
    benign_context = _random_benign_context(rng)
    placeholder = rng.choice(
        [
            rng.choice("_-.").join([*placeholder_words, rng.choice(_SECRET_NAMES)]),
            "_".join(placeholder_words).upper(),
            "".join(placeholder_words),
            "${" + rng.choice(_SECRET_NAMES).upper() + "}",
            rng.choice(["", *KEY_PREFIXES[:-1]])
            + rng.choice("xX*0") * rng.randint(8, 32),
        ]
    )
    compound = rng.choice([str.lower, str.lower, str.upper, str.title])(
        "".join(sampled_words)
    )
    identifier = rng.choice(
        [rng.choice("_-/").join(sampled_words), "".join(map(str.title, sampled_words))]
    )
    serial = rng.choice(
        [
            _random_string(rng, digits, 6, 20),
            _random_string(rng, _HEX, 32, 64),
            str(uuid.UUID(int=rng.getrandbits(128))),
        ]
    )
    all_paths = 2 * _PATHS + _EXAMPLE_PATHS + _GENERATED_PATHS
    return rng.choice(
        [
            (placeholder, secret_context, _PATHS + 2 * _EXAMPLE_PATHS),
            (compound, rng.choice(["|", "|", "the key |"]), all_paths),
            (identifier, rng.choice(["|", plain_context]), all_paths),
            ("".join(sampled_words[: rng.randint(1, 2)]), plain_context, all_paths),
            (serial, rng.choice(["|", benign_context, plain_context]), all_paths),
            (_random_token(rng), benign_context, all_paths),
            (_random_token(rng), "|", _GENERATED_PATHS),
            (
                _random_string(rng, _ALPHANUMERIC, 6, 15),
                f"/{sampled_words[0]}?{sampled_words[1]}=|",
                all_paths,
            ),
            (
                _random_string(rng, _ALPHANUMERIC + "+/", 32, 400),
                rng.choice(_EMBEDDINGS),
                all_paths,
            ),
        ]
    )


def _random_assignment(rng: Random, names: Sequence[str]) -> str:
    return rng.choice(_ASSIGNMENTS).format(rng.choice(names))


def _random_benign_context(rng: Random) -> str:
    name = rng.choice(_BENIGN_NAMES)
    return rng.choice([_random_assignment(rng, [name]), f"{name} |"])


def _random_token(rng: Random) -> str:
    base_36 = ascii_lowercase + digits
    base_64 = _ALPHANUMERIC + "+/"
    alphabets = (_HEX, _HEX, _HEX.upper(), base_36, _ALPHANUMERIC, base_64)
    return _random_string(rng, rng.choice(alphabets), 12, rng.choice([24, 64]))


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
