import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from lexmast.llm import simple8b, token_store
from lexmast.llm.arrays import Ragged
from lexmast.llm.queries import WORD_VOCABULARY, stored_token_ids
from lexmast.llm.token_file import TokenFileReader, TokenFileWriter
from lexmast.llm.token_store import read_token_store, write_token_store
from lexmast.llm.tokenization import TextEncoder, TokenizationConfig
from lexmast.llm.word_cache import resolve_tokenizer_file
from lexmast.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

PROPERTY_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
EDGE_CASE_CHARS = "aZé's.,!& \t\n\xa0\N{COMBINING ACUTE ACCENT}Σ1<|"
VALUE_RUNS = st.integers(0, 63).flatmap(
    lambda bits: st.tuples(
        st.integers(0, 2**bits - 1) | st.just(-1), st.sampled_from([1, 3, 130])
    )
)


@pytest.fixture(scope="module")
def words():
    return TokenizationConfig(
        resolve_tokenizer_file(WORD_VOCABULARY), end_id=2, word_level=True
    )


@pytest.fixture(scope="module")
def library_ids(words):
    tokenizer = Tokenizer.from_file(str(words.file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.fixture(scope="module")
def encoder(words):
    return TextEncoder(words, words.file.read_bytes())


def pack_words_greedily(values, block_size):
    words, n_escapes = [], 0
    layouts = list(enumerate(zip(simple8b.COUNTS.tolist(), simple8b.WIDTHS.tolist())))[
        1:
    ]
    for start in range(0, len(values), block_size):
        remaining = values[start : start + block_size]
        while remaining:
            for selector, (count, width) in layouts:
                if count <= len(remaining) and all(
                    0 <= value < 2**width for value in remaining[:count]
                ):
                    fields = (
                        value << n * width for n, value in enumerate(remaining[:count])
                    )
                    words.append(selector << 60 | sum(fields))
                    break
            else:
                words.append(n_escapes)
                n_escapes += 1
            remaining = remaining[count:]
    return words


@PROPERTY_SETTINGS
@given(
    runs=st.lists(VALUE_RUNS, max_size=12), block_size=st.sampled_from([1, 7, 128, 512])
)
def test_simple8b_packing_is_greedy_and_lossless(runs, block_size):
    values = [value for value, length in runs for _ in range(length)]
    packed = simple8b.pack(np.array(values, np.int64), block_size)
    assert packed.words.tolist() == pack_words_greedily(values, block_size)
    for block, first_word in enumerate(packed.block_starts):
        unpacked = simple8b.unpack(packed.words[first_word:], packed.escapes)
        assert unpacked.tolist() == values[block * block_size :]


def test_reader_supports_range_reads_and_rejects_truncated_files():
    values = np.random.default_rng(0).choice([0, 9, 70_000, -5, 2**62], 100)
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink, block_size=16)
    writer.add(pa.array([None, 4]), Ragged.from_lengths(values[:37], [0, 37]))
    writer.add(pa.array([9]), Ragged.from_lengths(values[37:], [63]))
    writer.finish()
    data = sink.getvalue()
    reader = TokenFileReader(pa.BufferReader(data))
    assert reader.doc_ids.to_pylist() == [None, 4, 9]
    assert reader.doc_offsets.tolist() == [0, 0, 37, 100]
    for start, end in ((0, 100), (16, 32), (15, 17), (99, 100), (48, 48)):
        assert np.array_equal(reader.read(start, end), values[start:end])
    for truncated in (data[8:], data[: len(data) - 1], data[:3]):
        with pytest.raises(ValueError, match="complete"):
            TokenFileReader(pa.BufferReader(truncated))


@PROPERTY_SETTINGS
@given(st.lists(st.text(EDGE_CASE_CHARS) | st.text(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    actual = encoder.encode(pa.array(texts))
    assert [ids.tolist() for ids in actual.lists()] == list(map(library_ids, texts))


def test_bpe_tokenizer_encodes_full_text_and_rejects_word_level_mode():
    file = resolve_tokenizer_file("byte_bpe_50k.json")
    actual = TextEncoder(TokenizationConfig(file, 7), file.read_bytes()).encode(
        pa.array(["A  b\n"])
    )
    assert actual.values.tolist() == Tokenizer.from_file(str(file)).encode(
        "A  b\n"
    ).ids + [7]
    with pytest.raises(ValueError, match="word-level"):
        TextEncoder(TokenizationConfig(file, 7, word_level=True), file.read_bytes())


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, words, library_ids
):
    rows = [
        (None, "no id"),
        (-3, "a"),
        (-3, "b"),
        (-3, "b"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [(2**40, generate_text(0, 400_000)), (2**62, "last")]
    docs = with_conflicting_columns(
        create_small_df(spark, rows[::-1], "doc_id long, text string"), "ids", "start"
    )
    manifest = write_token_store(
        docs, str(tmp_path / "my tokens"), words, ids_per_file=10
    )
    ids_per_doc = [library_ids(text) for _, text in rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]
    stored = (
        read_token_store(spark, str(tmp_path / "my tokens")).toArrow().sort_by("start")
    )
    assert [
        tuple(row.values()) for row in stored.to_pylist()
    ] == expected and manifest.count() > 1


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, words, monkeypatch):
    class FailOnceWriter(TokenFileWriter):
        def finish(self):
            super().finish()
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    monkeypatch.setattr(token_store, "TokenFileWriter", FailOnceWriter)
    manifest = write_token_store(
        create_text_df(spark, ["a", "b"]), str(tmp_path), words
    )
    assert len(list(tmp_path.glob("*.s8b"))) == 2 * manifest.count()
    assert collect_sorted_rows(read_token_store(spark, str(tmp_path)).drop("ids")) == [
        (0, 0, 2),
        (1, 2, 2),
    ]


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path, words):
    write_token_store(create_text_df(spark, []), str(tmp_path), words)
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(create_text_df(spark, ["a"]), str(tmp_path), words)


def test_sample_documents_match_reference_tokenizer(spark, data_dir, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        collect_sorted_rows(run_sql("SELECT doc_id, text FROM documents", data_dir))
    ):
        ids = np.array(library_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(stored_token_ids(spark, data_dir), expected)
