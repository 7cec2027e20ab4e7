"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast.llm.language_id import fit_language_model, identify_languages
from lexmast.llm.main_text import extract_main_text
from lexmast.llm.mixing import MixtureConfig, mix_sources
from lexmast.llm.near_duplicates import near_duplicate_classes
from lexmast.llm.quality_classifier import fit_quality_classifier, score_quality
from lexmast.llm.quality_rules import apply_quality_rules, add_text_metrics
from lexmast.llm.secret_scan import (
    SecretModel,
    corpus_dictionary,
    fit_secret_model,
    scan_secrets,
)
from lexmast.llm.sentence_pieces import encode_and_decode
from lexmast.llm.starter_findings import generate_starter_findings
from lexmast.llm.token_store import (
    TokenizationConfig,
    read_token_store,
    write_token_store,
)
from lexmast.llm.word_cache import resolve_tokenizer_file
from lexmast.operators.sizes import repartition_if_small
from lexmast.session import materialize_as_parquet, new_scratch_path
from lexmast.sources.storage import StoragePath
from lexmast.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
QUALITY_THRESHOLD = 0.7

# Sources for each curated domain. All other sources default to "web".
CURATED_SOURCES = {"wiki": ("src1", "src2"), "books": ("src3", "src4", "src5", "src6")}
TRAINING_MIX = MixtureConfig(
    weights={
        "domain": {"web": 5, "books": 3, "wiki": 2},
        "lang": {"en": 3},
        "source": {"src0": 3},
    },
    share=0.8,
    max_epochs=2,
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected credentials and redacted text."""
    docs = _read_documents(spark, data_dir)
    return scan_secrets(docs, starter_secret_model(docs), path="source").select(
        "doc_id",
        "n_candidates",
        F.size("secrets").alias("n_secrets"),
        "secrets",
        "redacted",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return near_duplicate_classes(_read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, excluding the holdout set from training."""
    docs = _read_documents(spark, data_dir)
    model = fit_language_model(docs.where(~_is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back their offsets, lengths and checksums."""
    store_dir = new_scratch_path(spark, "tokens")
    config = TokenizationConfig(
        resolve_tokenizer_file(WORD_VOCABULARY), END_OF_DOCUMENT, word_level=True
    )
    write_token_store(read_table(spark, data_dir, "documents"), store_dir, config)
    StoragePath(spark, store_dir).remove_on_exit()
    return read_token_store(spark, store_dir, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and whether it passes the weighted rule vote."""
    metrics_df = add_text_metrics(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    return apply_quality_rules(materialize_as_parquet(metrics_df)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "p_good"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the holdout set's labels from training."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each occurrence of a document in ``TRAINING_MIX``."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "domain", source_domain()
    )
    return mix_sources(docs, TRAINING_MIX).select(
        "doc_id",
        *TRAINING_MIX.weights,
        "epoch",
        "order_key",
        "n_tokens",
        "tokens_taken",
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    return encode_and_decode(
        _read_documents(spark, data_dir), resolve_tokenizer_file(PIECE_MODEL)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def starter_secret_model(docs: DataFrame) -> SecretModel:
    """Bootstrap a model for an unlabelled corpus from its dictionary and the starter findings."""
    dictionary = corpus_dictionary(docs)
    return fit_secret_model(
        generate_starter_findings(docs.sparkSession, dictionary), dictionary
    )


def source_domain() -> Column:
    """Return an expression that maps a document's ``source`` to its domain."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return F.coalesce(*domain_cases, F.lit("web"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
