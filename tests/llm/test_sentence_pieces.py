import math
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lexmast.llm.arrays import utf8_bytes
from lexmast.llm.automaton import NO_TOKEN, Automaton
from lexmast.llm.prefix_table import PrefixTableEncoder
from lexmast.llm.queries import PIECE_MODEL, piece_digests
from lexmast.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_and_decode,
    encode_pieces,
)
from lexmast.llm.token_pairs import Piece
from lexmast.llm.word_cache import resolve_tokenizer_file
from lexmast.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

PROPERTY_SETTINGS = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def codec(model_file):
    return PieceCodec(model_file.read_bytes())


def apply_bpe_merges(text, scores):
    symbols = list(text)
    while True:
        pair_scores = [scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
        if max(pair_scores, default=-math.inf) == -math.inf:
            return symbols
        best_index = pair_scores.index(max(pair_scores))
        symbols[best_index : best_index + 2] = [
            symbols[best_index] + symbols[best_index + 1]
        ]


@PROPERTY_SETTINGS
@given(
    vocab=st.lists(st.text("abé", min_size=1, max_size=4), unique=True),
    text=st.text("abé?", max_size=30),
)
def test_automaton_finds_all_tokens_ending_at_each_byte(vocab, text):
    tokens = [token.encode() for token in vocab]
    automaton = Automaton({token: token_id for token_id, token in enumerate(tokens)})
    state = 0
    for end, byte in enumerate(text.encode(), 1):
        state = automaton.moves[state, byte]
        matches, token_id = [], automaton.longest[state]
        while token_id != NO_TOKEN:
            matches.append(tokens[token_id])
            token_id = automaton.shorter[token_id]
        assert matches == sorted(
            filter(text.encode()[:end].endswith, tokens), key=len, reverse=True
        )


@PROPERTY_SETTINGS
@given(
    merges=st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), max_size=20
    ),
    texts=st.lists(
        st.text("aabb?", max_size=30) | st.text("aabb?", min_size=60, max_size=90)
    ),
    slot_bits=st.sampled_from([1, 12]),
)
def test_prefix_table_matches_reference_bpe_including_ties(merges, texts, slot_bits):
    scores = {"a": -9, "b": -9, **merges}
    vocab = [*scores, "?"]
    pieces = [Piece(token_id, *piece) for token_id, piece in enumerate(scores.items())]
    encoder = PrefixTableEncoder(pieces, [vocab.index("?")] * 256, slot_bits)
    encoded = encoder.encode(utf8_bytes(pa.array(["sliced off", *texts])[1:]))
    actual = [[vocab[token_id] for token_id in ids] for ids in encoded.lists()]
    assert actual == [apply_bpe_merges(text, scores) for text in texts]


@PROPERTY_SETTINGS
@given(st.lists(st.text() | st.text("  \n▁thein.é=-", max_size=90), min_size=1))
def test_encoding_arbitrary_text_matches_sentencepiece(codec, library, texts):
    assert [
        ids.tolist() for ids in codec.encode(pa.array(texts)).lists()
    ] == library.encode(texts)


def test_encoding_concatenated_vocabulary_matches_sentencepiece(codec, library):
    pieces = library.id_to_piece(list(range(library.get_piece_size())))
    for text in (
        "".join(pieces),
        "".join(pieces[::-1]).replace("▁", ""),
        " ".join(pieces),
    ):
        assert codec.encode(pa.array([text])).values.tolist() == library.encode(text)


def test_edge_case_encoding_and_decoding_match_sentencepiece(
    spark, model_file, library
):
    texts = [*EDGE_CASE_TEXTS * 2, generate_text(0, 400_000), "ab" * 50_000]
    docs = with_conflicting_columns(create_text_df(spark, texts), "ids", "decoded")
    ids = library.encode([text or "" for text in texts])
    two_step_result = decode_pieces(encode_pieces(docs, model_file), model_file)
    for result in (two_step_result, encode_and_decode(docs, model_file)):
        rows = collect_sorted_by_id(result)
        assert [(row.ids, row.decoded) for row in rows] == list(
            zip(ids, library.decode(ids))
        )
        assert "Exchange" not in get_physical_plan(result)
    assert encode_pieces(docs.limit(0), model_file).count() == 0


def test_decoding_ignores_null_ids(spark, model_file, library):
    df = create_small_df(
        spark, [(None,), ([None, *library.encode("a b")],)], "ids array<long>"
    )
    assert collect_sorted_rows(decode_pieces(df, model_file).select("decoded")) == [
        ("",),
        ("a b",),
    ]


def test_sample_documents_match_sentencepiece(spark, data_dir, library):
    expected = []
    for doc_id, text in collect_sorted_rows(
        run_sql("SELECT doc_id, text FROM documents", data_dir)
    ):
        ids = library.encode(text)
        hash_inputs = (",".join(map(str, ids)), library.decode(ids))
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_same_rows(piece_digests(spark, data_dir), expected)
