import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lexmast.llm.queries import PIECE_MODEL
from lexmast.llm.word_cache import resolve_tokenizer_file
from lexmast.session import materialize_as_parquet
from tests.llm.support import (
    create_document_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

# Dummy token for testing; not a real credential.
LEAKED_SECRET = 'token = "9f8e2c41d07b5a36e1c48b09d2f7a5c3e6b1d840"'
CLEAN_DOCS = [(n, generate_text(n, 120), "ka", f"src{n % 8}") for n in range(40)]
FAULTY_DOCS = [
    *[(100, None, "ka", "src0"), (101, "", None, None), (102, "1 2 3", "ka", "src0")],
    (103, "ελληνικά γράμματα", None, "src0"),
    *[
        CLEAN_DOCS[0],
        (110, *CLEAN_DOCS[1][1:]),
        (111, replace_random_words(CLEAN_DOCS[2][1], 1, 0), "ka", "src0"),
    ],
    (120, f"{generate_text(120, 50)} {LEAKED_SECRET}", "ka", "src1"),
    (None, generate_text(121, 100_000), None, None),
]
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "score",
    "secrets",
    "domain",
    "epoch",
    "path",
    "ids",
    "n_tokens",
)


def run_stages(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize_as_parquet(
            stage(spark, docs, "no folder is needed")
        )
    return results


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        create_document_df(spark, CLEAN_DOCS + FAULTY_DOCS), *CONFLICTING_COLUMNS
    )


@pytest.fixture(scope="module")
def results(spark, docs):
    return run_stages(spark, docs)


def collect_doc_ids(df):
    return sorted(
        row.doc_id for row in df.fillna({"doc_id": -1}).select("doc_id").collect()
    )


def test_all_stages_except_last_preserve_columns(docs, results):
    for stage_df in list(results.values())[:-1]:
        assert stage_df.dtypes == docs.dtypes
        assert set(stage_df.select(*CONFLICTING_COLUMNS).distinct().first()) == {"mine"}


def test_filters_unidentified_languages_then_deduplicates(results):
    assert collect_doc_ids(results["language_id"]) == [-1, 0, *range(40), 110, 111, 120]
    assert collect_doc_ids(results["near_duplicates"]) == [-1, *range(40), 120]


def test_only_the_secret_is_masked(results):
    [row] = results["secret_scan"].exceptAll(results["near_duplicates"]).collect()
    assert (
        row.text == f'{generate_text(120, 50)} token = "[SECRET]"'
        and row.n_chars == len(row.text)
    )
    assert results["secret_scan"].count() == results["near_duplicates"].count()


def test_mixing_upsamples_small_sources_in_full(results):
    assert collect_doc_ids(results["mixing"]) == sorted([-1, *[*range(40), 120] * 2])
    assert results["mixing"].subtract(results["secret_scan"]).isEmpty()


def test_tokenizes_every_row_after_mixing(results):
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_file(PIECE_MODEL))
    )
    expected = {
        row.doc_id: reference_tokenizer.encode(row.text)
        for row in results["mixing"].collect()
    }
    assert collect_doc_ids(results["sentencepiece"]) == collect_doc_ids(
        results["mixing"]
    )
    for row in results["sentencepiece"].collect():
        assert row.ids == expected[row.doc_id] and row.n_tokens == len(row.ids)


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_document_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "ids",
        "n_tokens",
    ]
