"""Exact round-trip tests for the PFOR block codec and token files."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterlake.llm import jobs, pfor
from quarterlake.llm.batches import lengths_to_offsets
from quarterlake.llm.token_files import TokenFile, read_token_files, write_token_files
from quarterlake.llm.tokens import WordEncoder, vocabulary_path
from tests.llm.support import (
    make_edge_case_documents,
    make_edge_case_rows,
    documents,
    packed,
    generate_text,
    read_texts,
    load_reference_encoder,
)
from tests.support import collect_sorted_rows

VOCABULARY_FILE = "word_bpe_49k.json"
VALUES = (
    st.integers(0, 3)
    | st.integers(1000, 1300)
    | st.integers(0, 2**32 - 1)
    | st.just(2**32 - 1)
)


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder.from_file(vocabulary_path(VOCABULARY_FILE))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(VALUES, min_size=1),
    times=st.integers(1, 40),
    percentile=st.sampled_from([0, 0.5, 0.9, 1]),
)
def test_block_codec_round_trips_arbitrary_values(values, times, percentile):
    data, sizes = pfor.encode_blocks(np.array(values * times), percentile)
    assert (
        pfor.decode_blocks(data, lengths_to_offsets(sizes)[:-1])[
            : len(values) * times
        ].tolist()
        == values * times
    )


def test_encoded_block_matches_hand_computed_bytes():
    values = np.array([1000, 1001] * 64)
    values[6] = 1000 + 0x0202
    data, _ = pfor.encode_blocks(values, 0.9)
    header = b"\xe8\x03\0\0\x01\x01\x02"
    bit_plane = b"\xaa" * 16
    exception_position = b"\x06"
    high_bits = b"\x01\x01"
    assert data.tobytes() == header + bit_plane + exception_position + high_bits


def test_export_job_reads_back_all_documents_in_id_order(spark, corpus_dir):
    encode = load_reference_encoder(VOCABULARY_FILE)
    tokens_by_doc = {
        doc_id: [*encode(text), 2] for doc_id, text in read_texts(corpus_dir).items()
    }
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(packed(tokens)))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), offsets)
    ]
    assert collect_sorted_rows(jobs.token_file_export(spark, corpus_dir)) == expected


def test_edge_case_rows_round_trip_across_small_files_ignoring_orphan_file(
    spark, encoder, tmp_path
):
    manifest = write_token_files(
        make_edge_case_documents(spark), str(tmp_path), encoder, 2, file_tokens=100
    ).collect()
    sizes = {file.name: file.stat().st_size for file in tmp_path.glob("*.pfor")}
    assert {row.file_name: row.n_bytes for row in manifest} == sizes and len(sizes) > 5
    (tmp_path / "tokens-000000-0000-lostattempt.pfor").write_bytes(
        b"made up: what a lost task might leave behind"
    )

    encode = load_reference_encoder(VOCABULARY_FILE)
    sorted_rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""),
    )
    stored_rows = read_token_files(spark, str(tmp_path)).sort("start").collect()
    expected = [(row[0], packed([*encode(row[1]), 2])) for row in sorted_rows]
    assert [(row.doc_id, row.token_ids) for row in stored_rows] == expected
    assert [row.start for row in stored_rows] == lengths_to_offsets(
        [row.n_tokens for row in stored_rows]
    )[:-1].tolist()


def test_token_file_supports_range_reads_and_rejects_truncated_file(
    spark, encoder, tmp_path
):
    token_ids = [*load_reference_encoder(VOCABULARY_FILE)(generate_text(0, 500)), 2]
    write_token_files(
        documents(spark, [(1, generate_text(0, 500))]), str(tmp_path), encoder, 2
    )
    (path,) = tmp_path.glob("*.pfor")
    for start, stop in [(0, 1), (127, 129), (128, 256), (300, 300), (5, 10**6)]:
        assert TokenFile(str(path)).read(start, stop).tolist() == token_ids[start:stop]

    path.write_bytes(path.read_bytes()[:-3])
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(str(path))


def test_empty_input_writes_no_files(spark, encoder, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), encoder, 2).count() == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
