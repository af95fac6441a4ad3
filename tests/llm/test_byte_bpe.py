"""Tests that per-word encoding matches whole-text encoding in tiktoken and tokenizers, and round-trips losslessly."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterlake.llm import jobs
from quarterlake.llm.byte_bpe import SPLIT_PATTERN, ByteCodec, read_ranks
from quarterlake.llm.tokens import WordEncoder, vocabulary_path
from quarterlake.operators.rows import create_literal_dataframe
from tests.llm.support import (
    make_edge_case_documents,
    make_edge_case_rows,
    documents,
    packed,
    read_texts,
    unpack_tokens,
    load_reference_encoder,
)
from tests.support import in_order, get_physical_plan, collect_sorted_rows

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPACES = " \t\n\r\v\f\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000\ufeff"
FRAGMENTS = [
    *SPACES,
    *"aAsé1.,!-'\u0301Σİ漢\U0001f600",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def codec():
    return ByteCodec.from_file(vocabulary_path(RANKS_FILE))


@pytest.fixture(scope="module")
def by_ranks():
    ranks = read_ranks(vocabulary_path(RANKS_FILE))
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json", RANKS_FILE]
)
def encoders(request, codec, by_ranks):
    """WordEncoder with a tiny cache to force frequent eviction, paired with its whole-text reference encoder."""
    if request.param == RANKS_FILE:
        return WordEncoder(codec.tokenizer, memory_bytes=500), by_ranks
    tokenizer = ByteCodec.from_file(vocabulary_path(request.param)).tokenizer
    return WordEncoder(tokenizer, memory_bytes=500), load_reference_encoder(
        request.param
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_per_word_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], end_id=7)
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        [*reference_encode(text), 7] for text in texts
    ]


def test_round_trip_job_digests_match_tiktoken_ids_and_original_bytes(
    spark, corpus_dir, by_ranks
):
    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    encoded = [
        (doc_id, by_ranks(text), text)
        for doc_id, text in read_texts(corpus_dir).items()
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(packed(ids)), sha256_hex(text.encode()))
        for doc_id, ids, text in encoded
    ]
    result_df = jobs.byte_bpe_round_trip(spark, corpus_dir)
    assert collect_sorted_rows(result_df) == expected
    assert "Exchange" not in get_physical_plan(result_df)


def test_edge_cases_round_trip_and_match_tokenizer_offsets(spark, codec):
    rows = codec.decode(codec.encode(make_edge_case_documents(spark))).collect()
    assert collect_sorted_rows(
        codec.round_trip(make_edge_case_documents(spark))
    ) == in_order(map(tuple, rows))
    originals = in_order((row[0], row[1] or "") for row in make_edge_case_rows())
    assert in_order((row.doc_id, row.text) for row in rows) == originals
    for row in rows:
        expected = codec.tokenizer.encode(row.text)
        assert (
            unpack_tokens(row.token_ids),
            list(zip(row.char_starts, row.char_ends)),
        ) == (expected.ids, expected.offsets)


def test_windows_split_mid_character_can_be_reassembled(spark, codec, by_ranks):
    text = "a\U0001f9ff齉\U00010348z"
    token_ids = by_ranks(text)
    windows = [
        (i, side, packed(part))
        for i in range(len(token_ids))
        for side, part in enumerate([token_ids[:i], token_ids[i:]])
    ]
    rows = sorted(
        codec.decode(
            create_literal_dataframe(
                spark, windows, "row int, packed int, token_ids binary"
            )
        ).collect()
    )
    for left, right in zip(rows[::2], rows[1::2]):
        assert (
            left.text
            + bytes(left.trailing_bytes + right.leading_bytes).decode()
            + right.text
            == text
        )
    assert any(row.trailing_bytes for row in rows)


def test_decode_handles_null_ids_invalid_utf8_and_empty_input(spark, codec):
    ranks = read_ranks(vocabulary_path(RANKS_FILE))
    invalid_utf8_ids = packed([ranks[b"a"], ranks[b"\xff"], ranks[b"b"]])
    df = create_literal_dataframe(
        spark,
        [(None, "replaced"), (invalid_utf8_ids, "replaced")],
        "token_ids binary, text string",
    )
    assert collect_sorted_rows(codec.decode(df).select("text", "decoded")) == [
        ("", b""),
        ("a�b", b"a\xffb"),
    ]
    assert codec.decode(codec.encode(documents(spark, []))).count() == 0
