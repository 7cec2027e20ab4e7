"""From raw documents to the token ids of a training mixture, in five stages.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns, including any extra ones. Empty input produces empty output,
and texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast.llm.language_id import fit_language_model, filter_identified_languages
from lexmast.llm.mixing import mix_sources
from lexmast.llm.near_duplicates import drop_near_duplicates
from lexmast.llm.queries import (
    PIECE_MODEL,
    TRAINING_MIX,
    source_domain,
    starter_secret_model,
)
from lexmast.llm.secret_scan import scan_secrets
from lexmast.llm.sentence_pieces import encode_pieces
from lexmast.llm.word_cache import resolve_tokenizer_file
from lexmast.operators.sizes import repartition_if_small
from lexmast.session import build_session, materialize_as_parquet
from lexmast.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is identified by a model trained on the ``lang`` labels.

    Texts that are null, empty or contain no letters are dropped. Documents with a null ``lang``
    are still classified by their text, and duplicate rows are kept or dropped together. If no row
    has a language label, the result is empty.
    """
    docs = repartition_if_small(docs)
    return filter_identified_languages(docs, fit_language_model(docs))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Identical rows are reduced to one, and all null and blank texts form a single cluster. A row
    with a null id is kept only if no other row in its cluster has an id.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text and recompute ``n_chars`` for the affected rows.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    packed = docs.select(F.struct("*").alias("row"), "text", "source")
    redacted_row = (
        F.col("row")
        .withField("text", F.col("redacted"))
        .withField("n_chars", F.length("redacted").cast("long"))
    )
    row = F.when(F.size("secrets") > 0, redacted_row).otherwise(F.col("row"))
    scanned = scan_secrets(packed, starter_secret_model(docs), path="source")
    return scanned.select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match ``TRAINING_MIX``, emitting each zero, one or two times.

    A null language or source forms its own group. Texts without words are excluded.
    """
    group_cols = source_domain().alias("domain"), "lang", "source"
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "text", *group_cols)
    return mix_sources(packed, TRAINING_MIX).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids`` and ``n_tokens``.

    All rows are kept; null and empty texts produce no tokens. Existing ``ids`` and ``n_tokens``
    columns are overwritten.
    """
    encoded = encode_pieces(docs, resolve_tokenizer_file(PIECE_MODEL))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_duplicates),
    ("secret_scan", redact_secrets),
    ("mixing", mix_to_weights),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the encoded mixture"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
