"""Check that the language models avoid redundant passes over texts and counters."""

from collections import Counter

import numpy as np
import pyarrow as pa

from quarterlake.llm import context_mixing, unigram
from quarterlake.llm.context_mixing import (
    Coder,
    Mixer,
    extract_events,
    fit_context_model,
    iter_predictions,
    tally,
)
from tests.llm.support import documents, generate_text
from tests.llm.test_model_work import record_result_sizes, table_for


def test_training_blocks_fetch_counts_without_rescanning_texts_for_keys(
    spark, monkeypatch
):
    texts = [generate_text(number % 20) for number in range(50)] + [
        "",
        generate_text(7).upper(),
    ]
    monkeypatch.setattr(context_mixing, "_keys_in_packs", None)
    broadcast_model, split_model = (
        fit_context_model(documents(spark, enumerate(texts)), bits) for bits in (22, 8)
    )

    assert split_model.counts.others is not None
    assert np.array_equal(split_model.mixer.state, broadcast_model.mixer.state)
    assert np.array_equal(
        broadcast_model.counts.frequent.value,
        table_for(extract_events(pa.array(texts))[0]),
    )


def test_excluding_texts_needs_no_extra_counter_lookups(monkeypatch):
    events, offsets = extract_events(
        pa.array([generate_text(number) for number in range(20)])
    )
    excluded_events, excluded_counts = tally(events[: offsets[5]].copy())
    lookup_sizes = record_result_sizes(monkeypatch, "bit_counts")
    _, *expected = next(
        iter_predictions(
            [table_for(events[offsets[5] :])], excluded_events, len(excluded_events)
        )
    )
    baseline_lookups = sum(lookup_sizes)

    lookup_sizes.clear()
    _, *actual = next(
        iter_predictions(
            [table_for(events)], excluded_events, len(excluded_events), excluded_counts
        )
    )
    assert all(map(np.array_equal, actual, expected))
    assert sum(lookup_sizes) == baseline_lookups


def test_interleaved_languages_need_no_more_lookups_than_sorted_input(monkeypatch):
    # The second language is synthetic: the first with its most frequent letters replaced by digits.
    texts = generate_text(1), generate_text(1).translate(
        str.maketrans("etaoinshrd", "0123456789")
    )
    tables = [table_for(extract_events(pa.array(texts))[0])]
    expected = Coder(tables, Mixer()).code_lengths(pa.array(texts))
    monkeypatch.setattr(
        context_mixing, "BYTES_AT_ONCE", 5 * (len(texts[0].encode()) + 1)
    )
    key_counts = record_result_sizes(monkeypatch, "_keys_of_kind")
    Coder(tables, Mixer()).code_lengths(pa.array(sorted(texts * 10)))
    baseline_key_count = sum(key_counts)

    key_counts.clear()
    assert np.array_equal(
        Coder(tables, Mixer()).code_lengths(pa.array(texts * 10)), np.tile(expected, 10)
    )
    assert sum(key_counts) == baseline_key_count


def test_short_text_events_are_independent_of_batching():
    texts = ["longer text", "", "a", "", "", "bc", "d e", "ö", "fghi", generate_text(1)]
    per_text_events = [extract_events(pa.array([text]))[0] for text in texts]
    assert np.array_equal(
        extract_events(pa.array(texts))[0], np.concatenate(per_text_events)
    )


def test_task_aggregates_token_counts_across_batches_up_to_byte_limit(monkeypatch):
    def collect_token_counts():
        batches = [pa.record_batch({"text": [" One two  ONE", ""]})] * 3
        return [
            row
            for batch in unigram._count_tokens(iter(batches))
            for row in zip(*batch.to_pydict().values())
        ]

    assert sorted(collect_token_counts()) == [
        (unigram.END_TOKEN, 6),
        ("one", 6),
        ("two", 3),
    ]
    monkeypatch.setattr(unigram, "BYTES_AT_ONCE", 1)
    assert Counter(collect_token_counts()) == {
        (unigram.END_TOKEN, 2): 3,
        ("one", 2): 3,
        ("two", 1): 3,
    }
