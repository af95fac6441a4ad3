"""Check the attention classifier for held-out accuracy, gradient correctness and data leakage."""

import numpy as np
import pyarrow as pa
import pytest

from quarterlake.llm import jobs
from quarterlake.llm.corpus import read_documents, read_labels
from quarterlake.llm.quality_model import Network, fit_quality_model, build_passage_bags
from quarterlake.operators.rows import create_literal_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_edge_case_rows,
    documents,
    assign_fold,
    generate_text,
    read_table,
)
from tests.support import in_order, collect_sorted_rows


def make_labels_df(spark, rows):
    return create_literal_dataframe(spark, rows, "doc_id bigint, quality int")


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scored = jobs.quality_classifier(spark, sample_dir).collect()
    labels = read_table(sample_dir, "labels")
    assert sorted(row.doc_id for row in scored) == sorted(
        read_table(sample_dir, "documents")
    )
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in scored
    )
    for quality in (0, 1):
        held_out_rows = [
            row
            for row in scored
            if row.held_out and labels.get(row.doc_id, {}).get("quality") == quality
        ]
        assert np.mean([row.predicted == quality for row in held_out_rows]) >= 0.9

    text_only_docs = read_documents(spark, sample_dir).select("doc_id", "text")
    text_only_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flip_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    read_labels(spark, sample_dir).selectExpr("doc_id", flip_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rerun_scores = {
        row.doc_id: row.score
        for row in jobs.quality_classifier(spark, str(tmp_path)).collect()
    }
    assert rerun_scores == pytest.approx(
        {row.doc_id: row.score for row in scored}, abs=1e-6
    )


def test_attention_detects_spam_passage_at_end_of_long_text(spark):
    def make_text(seed, num_words):
        return generate_text(seed, num_words) + " $$$ BUY NOW!!" * 20 * (seed % 2)

    docs = documents(
        spark, [(number, make_text(number, 100 + 10 * number)) for number in range(80)]
    )
    model = fit_quality_model(
        docs,
        make_labels_df(spark, [(number, 1 - number % 2) for number in range(80)]),
        steps=200,
    )
    clean, spam = (
        model.score(documents(spark, [(n, make_text(n, 2000)) for n in (100, 101)]))
        .sort("doc_id")
        .collect()
    )
    assert clean.score > 0.9 and spam.score < 0.1
    assert spam.key_passage >= spam.n_passages - 2 > 30


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(0, 0.3, weights.shape) for weights in Network.initial(rng))
    )
    bags = build_passage_bags(pa.array([generate_text(1), "", "A!! " * 200]))
    labels = np.array([1.0, 0.0, 0.0])

    def loss(perturbed_network):
        return -np.log(
            np.abs(1 - labels - perturbed_network.forward(bags).probability)
        ).mean()

    for name, grad in network.gradient(bags, labels)._asdict().items():
        delta = rng.normal(0, 1e-6, grad.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * delta).sum(), rel=1e-4
        )


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    per_text_features = np.vstack(
        [build_passage_bags(pa.array([text])).features for text in texts]
    )
    assert np.array_equal(
        build_passage_bags(pa.array(texts)).features, per_text_features
    )


def test_edge_case_rows_and_labels_produce_valid_probabilities(spark):
    docs = make_edge_case_documents(spark)
    labels = make_labels_df(
        spark,
        [(0, 0), (1, None), (3, 0), (3, 1), (10, 1), (13, 1), (None, 1), (999, 0)],
    )
    scored = (
        fit_quality_model(docs, labels, max_bytes=10_000, steps=20)
        .score(docs)
        .collect()
    )
    assert in_order((row.doc_id,) for row in scored) == in_order(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scored)


def test_untrained_model_scores_one_half_and_empty_input_returns_no_rows(spark):
    model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    assert (
        collect_sorted_rows(
            model.score(documents(spark, [(1, "text"), (2, None)])).select("score")
        )
        == [(0.5,)] * 2
    )
