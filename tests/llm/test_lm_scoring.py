"""Check unigram scores against reference SQL and validate the context-mixing model's probability distribution."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarterlake.llm import context_mixing, jobs
from quarterlake.llm.byte_counts import bit_counts
from quarterlake.llm.context_mixing import (
    ORDERS,
    STEP_BYTES,
    Coder,
    extract_events,
    fit_context_model,
    iter_context_keys,
)
from quarterlake.llm.corpus import in_fold, read_documents
from quarterlake.llm.duckdb_sql import UNIGRAM_SCORES_SQL
from quarterlake.llm.lm_scoring import score_documents
from tests.llm.support import (
    assert_columns_match_sql,
    make_edge_case_documents,
    make_edge_case_rows,
    documents,
    generate_text,
    read_texts,
    write_corpus,
)
from tests.support import in_order, get_physical_plan

TRAINING_ROWS = [(number, generate_text(number, 300)) for number in range(100)]


def fit_coder(docs, **fit_kwargs):
    """Fit a model small enough to be fully broadcast and return its coder."""
    fitted = fit_context_model(docs, **fit_kwargs)
    assert fitted.counts.others is None
    return Coder([fitted.counts.frequent.value], fitted.mixer)


@pytest.fixture(scope="module")
def model(spark):
    return fit_coder(documents(spark, TRAINING_ROWS), table_bits=18)


def bits_per_byte(model, *texts):
    return np.divide(*model.code_lengths(pa.array(texts)))


def test_unigram_scores_match_reference_sql(spark, corpus_dir):
    assert_columns_match_sql(
        jobs.context_mixing_scores(spark, corpus_dir), UNIGRAM_SCORES_SQL, corpus_dir
    )


@pytest.mark.parametrize("broadcast_tokens", [0, 100])
def test_joined_and_broadcast_tokens_score_identically(
    spark, odd_texts_dir, broadcast_tokens
):
    scored = score_documents(
        read_documents(spark, odd_texts_dir), in_fold(10, 0), 16, broadcast_tokens
    )
    assert_columns_match_sql(scored, UNIGRAM_SCORES_SQL, odd_texts_dir)


def test_skewed_token_too_long_to_broadcast_is_salted(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        [f"{generate_text(number, 20)} {'boilerplate' * 5}" for number in range(200)],
    )
    scored = score_documents(
        read_documents(spark, data_dir), in_fold(10, 0), table_bits=16
    )
    assert "_salt" in get_physical_plan(scored)
    assert_columns_match_sql(scored, UNIGRAM_SCORES_SQL, data_dir)


def test_model_compresses_held_out_texts_better_than_zlib(spark, tiny_dir):
    held_out = jobs.context_mixing_scores(spark, tiny_dir).where("held_out").collect()
    texts = read_texts(tiny_dir)
    compressed = zlib.compress(
        "\n".join(texts[row.doc_id].lower() for row in held_out).encode(), 9
    )
    assert 0 < sum(row.score for row in held_out) / -math.log10(2) < 8 * len(compressed)


def test_next_byte_probabilities_sum_to_one_after_adaptation(model):
    history = extract_events(pa.array([generate_text(500, 400)]))[0][
        : 2 * STEP_BYTES + 100
    ]
    continuations = history[-1] << 8 >> 8 | np.arange(256, dtype=np.uint64) << 56
    prefix_cost = model.costs(history[:-1], np.array([0, len(history) - 1]))
    sequences = np.concatenate(
        [np.append(history[:-1], event) for event in continuations]
    )
    assert np.exp2(
        prefix_cost - model.costs(sequences, np.arange(257) * len(history))
    ).sum() == pytest.approx(1, abs=1e-3)


def test_chunked_event_lookup_preserves_code_lengths(model, monkeypatch):
    texts = generate_text(503, 3000), "", generate_text(504)
    expected = bits_per_byte(model, *texts)
    monkeypatch.setattr(context_mixing, "DISTINCT_EVENTS_AT_ONCE", STEP_BYTES)
    assert bits_per_byte(model, *texts) == pytest.approx(expected)


def test_contexts_do_not_leak_target_byte_or_other_texts():
    events, offsets = extract_events(
        pa.array(["Some longer wordx", " some\tLONGER  word then"])
    )
    first = events[: offsets[1]]
    second = events[offsets[1] :]
    prefix_len = len("some longer word")
    assert np.array_equal(first[:prefix_len], second[:prefix_len])
    assert (
        first[prefix_len] != second[prefix_len]
        and first[prefix_len] << 8 == second[prefix_len] << 8
    )


def test_event_factorization_and_aggregation_are_lossless(monkeypatch):
    events = (
        np.random.default_rng(0)
        .integers(0, 1 << 63, 50_000)
        .astype(np.uint64)
        .repeat(2)
    )
    distinct, codes = context_mixing.factorize(events)
    assert len(distinct) == 50_000 and np.array_equal(distinct[codes], events)

    monkeypatch.setattr(context_mixing, "TALLIED_EVENTS", 20_000)
    partial_counts = list(
        context_mixing.aggregate_event_counts(np.array_split(events, 7))
    )
    assert len(partial_counts) == 3
    assert np.array_equal(
        np.sort(np.concatenate([np.repeat(*batch) for batch in partial_counts])),
        np.sort(events),
    )


def test_prose_costs_fewer_bits_than_shuffled_text_and_final_mixer_adapts(model):
    text = generate_text(501, 2000)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    prose_bpb, shuffled_bpb, shuffled_prefix_bpb = bits_per_byte(
        model, text, shuffled, shuffled[:STEP_BYTES]
    )
    assert prose_bpb < 2 and 2 * prose_bpb < shuffled_bpb < 0.9 * shuffled_prefix_bpb
    assert bits_per_byte(model, shuffled)[0] == pytest.approx(shuffled_bpb)


def test_counts_are_independent_of_partitioning_and_mixer_sample_size(spark, model):
    small_sample_model = fit_coder(
        documents(spark, TRAINING_ROWS).repartition(5), table_bits=18, mixer_documents=3
    )
    assert np.array_equal(small_sample_model.tables, model.tables)
    assert (
        bits_per_byte(model, generate_text(502))[0]
        < bits_per_byte(small_sample_model, generate_text(502))[0]
    )


def test_scores_are_independent_of_broadcast_table_size(spark):
    docs = documents(spark, [*TRAINING_ROWS, (100, "Ein völlig fremder Satz")])
    broadcast_scores, *split_scores = (
        dict(
            score_documents(docs, F.expr("doc_id >= 90"), table_bits)
            .select("doc_id", "score")
            .collect()
        )
        for table_bits in (22, 10, 0)
    )
    assert split_scores == [broadcast_scores, broadcast_scores]


def test_context_counts_match_brute_force(model):
    def iter_context_bits(text):
        stream = b"\n" * 4 + b" ".join(text.encode().lower().split()) + b"\n"
        for pos in range(4, len(stream)):
            word = stream[max(stream.rfind(b" ", 0, pos), 3) : pos]
            contexts = [
                *(stream[pos - order : pos] for order in ORDERS),
                word if word[1:] else b"",
            ]
            bits = f"{stream[pos]:08b}"
            yield from (
                ((*context, bits[:n]), bits[n])
                for context in enumerate(contexts)
                for n in range(8)
            )

    reference_counts = Counter(
        bit for _, text in TRAINING_ROWS for bit in iter_context_bits(text)
    )
    text = generate_text(505) + " völlig fremd"
    expected = [
        [reference_counts[context, bit] for bit in "01"]
        for context, _ in iter_context_bits(text)
    ]
    actual = [
        bit_counts(model.tables, keys)
        for keys in iter_context_keys(extract_events(pa.array([text]))[0])
    ]
    assert np.stack(actual, axis=1).reshape(-1, 2).tolist() == expected


def test_mixer_and_probability_map_learn_from_unsampled_texts(spark):
    trained = fit_coder(documents(spark, TRAINING_ROWS), mixer_bytes=10)
    untrained = Coder(trained.tables, context_mixing.Mixer())
    assert trained.mixer.corrections.any()
    assert (
        bits_per_byte(trained, generate_text(502))[0]
        < bits_per_byte(untrained, generate_text(502))[0]
    )


def test_duplicate_texts_do_not_leak_into_mixer_training(spark):
    coder = fit_coder(
        documents(spark, enumerate([generate_text(1)] * 30)), mixer_documents=5
    )
    assert coder.mixer.weights == pytest.approx(context_mixing.Mixer().weights)


@pytest.mark.parametrize("held_out", ["doc_id = 3", "true"])
def test_scores_all_edge_case_rows_even_without_training_data(spark, held_out):
    scored = score_documents(
        make_edge_case_documents(spark), F.expr(held_out), table_bits=16
    ).collect()
    token_counts = [
        (row[0], len((row[1] or "").encode().split()) + 1)
        for row in make_edge_case_rows()
    ]
    assert in_order((row.doc_id, row.n_tokens) for row in scored) == in_order(
        token_counts
    )
    assert {row.train_tokens for row in scored} == {
        sum(row.n_tokens for row in scored if not row.held_out)
    }
    assert all(
        -math.inf < row.score < 0 < row.bits_per_byte and row.base_score <= 0
        for row in scored
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        score_documents(documents(spark, []), F.lit(False), table_bits=16).count() == 0
    )
