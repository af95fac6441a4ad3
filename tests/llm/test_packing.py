"""Check that sequence packing places each token once, leaves no gaps, fills tiers and balances training steps."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterlake.llm import jobs
from quarterlake.llm.packing import (
    DocumentSpan,
    PackedSequence,
    iter_balanced_steps,
    pack_documents,
    pack_sequences,
)
from quarterlake.llm.tokens import WordEncoder, vocabulary_path
from tests.llm.support import (
    make_edge_case_documents,
    make_edge_case_rows,
    documents,
    packed,
    read_texts,
    unpack_tokens,
    load_reference_encoder,
)
from tests.support import get_physical_plan

VOCABULARY_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder.from_file(vocabulary_path(VOCABULARY_FILE))


def sum_contiguous_spans(spans):
    """Return the total length per key of ``(key, start, length)`` spans, asserting they are contiguous from zero."""
    ends = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == ends[key] and length > 0
        ends[key] += length
    return ends


def test_job_packs_each_token_once_with_minimal_padding(spark, corpus_dir):
    encode = load_reference_encoder(VOCABULARY_FILE)
    tokens_by_doc = {
        doc_id: [*encode(text), 1] for doc_id, text in read_texts(corpus_dir).items()
    }
    result = jobs.packing_layout(spark, corpus_dir)
    spans = result.collect()
    assert sum_contiguous_spans((s.doc_id, s.start, s.length) for s in spans) == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for span in spans:
        tokens = tokens_by_doc[span.doc_id]
        assert (span.doc_tokens, span.ids_crc32) == (
            len(tokens),
            zlib.crc32(packed(tokens[span.start :][: span.length])),
        )

    lengths = sum_contiguous_spans(
        (span.sequence_id, span.offset, span.length) for span in spans
    )
    padding = sorted(
        {
            span.sequence_id: span.tier - lengths[span.sequence_id] for span in spans
        }.values()
    )
    assert set(padding[:-1]) == {0} and max(lengths.values()) == 2048
    assert "Exchange" not in get_physical_plan(result)


def test_tiers_match_hand_computed_examples():
    assert pack_sequences([13, 3, 2, 2, 2], tiers=[2, 4, 8]) == [
        PackedSequence(8, [DocumentSpan(8, 0, 0)]),
        PackedSequence(8, [DocumentSpan(5, 0, 8), DocumentSpan(3, 1, 0)]),
        *(PackedSequence(2, [DocumentSpan(2, document, 0)]) for document in (4, 3, 2)),
    ]
    assert pack_sequences([7, 3], tiers=[2, 4, 8]) == [
        PackedSequence(8, [DocumentSpan(7, 0, 0), DocumentSpan(1, 1, 0)]),
        PackedSequence(2, [DocumentSpan(2, 1, 1)]),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(lengths=st.lists(st.integers(1, 70), max_size=60))
def test_only_last_sequence_is_padded_and_steps_are_ordered_by_cost(lengths):
    sequences = pack_sequences(lengths, tiers=[4, 8, 32])
    spans = [span for sequence in sequences for span in sequence.parts]
    assert sum_contiguous_spans(
        (span.document, span.start, span.length) for span in spans
    ) == dict(enumerate(lengths))
    padding = [
        sequence.tier - sum(span.length for span in sequence.parts)
        for sequence in sequences
    ]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0

    steps = list(iter_balanced_steps(sequences, step_tokens=64))
    assert sorted(
        span for step in steps for sequence in step for span in sequence.parts
    ) == sorted(spans)
    for step, next_step in zip(steps, steps[1:]):
        if step[0].tier == next_step[0].tier:
            assert sum(sequence.tier for sequence in step) == 64
            assert max(map(PackedSequence.attention_cost, step)) <= min(
                map(PackedSequence.attention_cost, next_step)
            )


def test_edge_case_rows_in_small_groups_preserve_tokens_and_get_unique_sequence_ids(
    spark, encoder
):
    spans = pack_documents(
        make_edge_case_documents(spark),
        encoder,
        1,
        (16, 64),
        step_tokens=128,
        group_tokens=300,
    ).collect()
    encode = load_reference_encoder(VOCABULARY_FILE)
    expected = Counter(
        (row[0], *indexed_token)
        for row in make_edge_case_rows()
        for indexed_token in enumerate([*encode(row[1]), 1])
    )
    actual = Counter(
        (s.doc_id, *indexed_token)
        for s in spans
        for indexed_token in enumerate(unpack_tokens(s.token_ids), s.start)
    )
    assert actual == expected
    assert (
        max(
            sum_contiguous_spans(
                (span.sequence_id, span.offset, span.length) for span in spans
            ).values()
        )
        == 64
    )
    assert len({(span.step_id, span.tier) for span in spans}) == len(
        {span.step_id for span in spans}
    )


def test_empty_input_returns_no_rows_and_invalid_step_size_raises(spark, encoder):
    assert pack_documents(documents(spark, []), encoder, 1).count() == 0
    with pytest.raises(ValueError, match="step must hold"):
        pack_documents(documents(spark, []), encoder, 1, step_tokens=100)
