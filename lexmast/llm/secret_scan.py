"""Detect and redact credentials, using a random forest to filter out false positives.

High-recall regexes generate candidates. The forest, trained on labelled findings, classifies each
one by its length, character transitions, dictionary coverage, document path and surrounding words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmast.kernels.worker import warm_up
from lexmast.llm.arrays import Ragged, text_slices, to_numpy
from lexmast.llm.columns import map_texts, struct_array, text_of, with_fields
from lexmast.llm.forest import Forest, fit_forest
from lexmast.llm.secret_candidates import (
    FEATURES,
    LONGEST_WORD,
    CANDIDATE_PREFILTER,
    SHORTEST_WORD,
    FeatureExtractor,
    Finding,
    find_candidates,
)
from lexmast.session import materialize

_SECRET_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]
)
_RESULT_SCHEMA = (
    "n_candidates long, secrets array<struct<start: long, end: long, probability: double>>, "
    "redacted string"
)
_FINDINGS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SecretModel:
    """Classifier for candidate secrets. If ``forest`` is None, every candidate is a secret."""

    describer: FeatureExtractor
    forest: Forest | None

    def probability(self, findings: Sequence[Finding]) -> Iterator[float]:
        for start in range(0, len(findings), _FINDINGS_PER_BATCH):
            batch = findings[start : start + _FINDINGS_PER_BATCH]
            if self.forest is None:
                yield from [1.0] * len(batch)
            else:
                features = np.array(list(map(self.describer.describe, batch)), float)
                yield from self.forest.probability(features).tolist()


def corpus_dictionary(
    docs: DataFrame, text_col: str = "text", size: int = 20_000
) -> list[str]:
    """Return the ``size`` most frequent a-z words in the corpus, breaking ties alphabetically."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warm_up()
        for batch in batches:
            chunks = (
                pc.ascii_split_whitespace(batch[0][rows])
                for rows in text_slices(batch[0])
            )
            counts = pa.chunked_array(
                [words.flatten().value_counts() for words in chunks]
            )
            table = pa.Table.from_struct_array(counts).rename_columns(["word", "n"])
            pattern = f"^[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}$"
            filtered = table.filter(pc.match_substring_regex(table["word"], pattern))
            totals = filtered.group_by("word", use_threads=False).aggregate(
                [("n", "sum")]
            )
            yield from totals.to_batches()

    partial_counts = docs.select(text_of(text_col).alias("text")).mapInArrow(
        count_words, "word string, n_sum long"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("n_sum").alias("n"))
    return totals.orderBy(F.desc("n"), "word").limit(size).toArrow()["word"].to_pylist()


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    max_findings: int = 50_000,
    n_trees: int = 30,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train on findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret`` columns.

    ``before`` and ``after`` hold the text around the value. At most ``max_findings`` rows are
    sampled by a seeded hash. Rows with a null label are ignored, other nulls are treated as empty
    strings, and rows are not deduplicated. With no training examples, the model classifies every
    candidate as a secret.
    """
    extractor = FeatureExtractor(dictionary)

    def featurize(*columns: pa.Array) -> pa.Array:
        rows = map(Finding, *map(to_numpy, columns))
        features = np.array(list(map(extractor.describe, rows)), float).reshape(-1)
        return Ragged(
            features, np.arange(0, len(features) + 1, len(FEATURES))
        ).to_arrow()

    examples = materialize(
        findings.where(F.col("is_secret").isNotNull())
        .select(*Finding._fields, F.col("is_secret").cast("double").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), *Finding._fields, "label"))
        .limit(max_findings)
        .select(
            map_texts(featurize, "array<double>", *Finding._fields).alias("features"),
            "label",
        )
    )
    forest = (
        None if examples.isEmpty() else fit_forest(examples, n_trees, max_depth, seed)
    )
    return SecretModel(extractor, forest)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    path: str | None = None,
    min_probability: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add ``n_candidates``, the ``secrets`` (start, end, probability) and the ``redacted`` text.

    Offsets are in code points of the original text, and ``min_probability`` is inclusive. No
    shuffle is required. Null and empty texts pass through unchanged, and a null path is treated as
    empty. Long texts are not truncated, and duplicate rows get identical results. Existing columns
    with the three output names are overwritten.
    """

    def scan_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = np.flatnonzero(
            to_numpy(pc.match_substring_regex(texts, CANDIDATE_PREFILTER))
        )
        candidates = [
            (row, start, finding)
            for row in rows.tolist()
            for start, finding in find_candidates(
                texts[row].as_py(), paths[row].as_py()
            )
        ]
        n_candidates = np.zeros(len(texts), np.int64)
        secrets = [[] for _ in range(len(texts))]
        probabilities = model.probability([finding for _, _, finding in candidates])
        for (row, start, finding), probability in zip(candidates, probabilities):
            n_candidates[row] += 1
            if probability >= min_probability:
                secrets[row].append((start, start + len(finding.value), probability))
        redacted_texts = [
            _mask_spans(texts[row].as_py(), spans, mask) if spans else None
            for row, spans in enumerate(secrets)
        ]
        return struct_array(
            n_candidates=n_candidates,
            secrets=pa.array(secrets, pa.list_(_SECRET_TYPE)),
            redacted=pa.array(redacted_texts, pa.string()),
        )

    # The UDF returns only modified texts, so fall back to the original for the rest.
    scan_result = map_texts(scan_batch, _RESULT_SCHEMA, text_col, path or F.lit(""))
    redacted = F.coalesce(scan_result["redacted"], F.col(text_col))
    return with_fields(docs, scan_result.withField("redacted", redacted))


def _mask_spans(text: str, spans: list[tuple[int, int, float]], mask: str) -> str:
    starts, ends, _ = zip(*spans)
    return mask.join(
        text[start:end] for start, end in zip((0, *ends), (*starts, len(text)))
    )
