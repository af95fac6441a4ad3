"""Check text statistics against reference SQL, and robust covariance against sort-based MCD concentration steps."""

import numpy as np
import pytest

from quarterlake.llm import jobs
from quarterlake.llm.duckdb_sql import TEXT_COUNTS_SQL
from quarterlake.llm.mcd import RobustCovariance, chi_square_cdf, chi_square_quantile
from quarterlake.llm.quality_rules import flag_outliers, compute_text_counts
from quarterlake.operators.rows import create_literal_dataframe
from tests.llm.support import (
    assert_columns_match_sql,
    make_edge_case_documents,
    make_edge_case_rows,
    documents,
    generate_text,
    read_table,
)
from tests.support import in_order, collect_sorted_rows


def test_text_counts_match_reference_sql(spark, corpus_dir):
    assert_columns_match_sql(
        jobs.quality_outliers(spark, corpus_dir), TEXT_COUNTS_SQL, corpus_dir
    )


def test_text_counts_match_hand_computed_examples():
    assert compute_text_counts("a b é#\n\n \na b é#\nA | x".encode()) == (
        9,
        11,
        3,
        1,
        6,
        3,
        1,
    )
    assert compute_text_counts(b"x x x x") == (4, 4, 0, 0, 4, 1, 0)


def test_rejects_junk_and_keeps_clean_documents(spark, sample_dir):
    labels = read_table(sample_dir, "labels")
    labelled = [
        row
        for row in jobs.quality_outliers(spark, sample_dir).collect()
        if row.doc_id in labels
    ]
    assert not any(row.kept for row in labelled if row.base_failed)
    passed = [row for row in labelled if not row.base_failed]
    junk_kept, clean_kept = (
        [row.kept for row in passed if labels[row.doc_id]["quality"] == quality]
        for quality in (0, 1)
    )
    assert np.mean(junk_kept) <= 0.05 and np.mean(clean_kept) >= 0.99


@pytest.mark.parametrize(
    ("freedom", "tabled"), [(1, 5.024), (2, 7.378), (3, 9.348), (6, 14.449)]
)
def test_chi_square_quantiles_match_reference_values(freedom, tabled):
    assert chi_square_quantile(0.975, freedom) == pytest.approx(tabled, abs=1e-3)


def reference_robust_estimate(points, support_fraction):
    def squared_mahalanobis():
        return np.einsum(
            "ij,jk,ik->i", points - centre, np.linalg.inv(covariance), points - centre
        )

    def estimate(subset, fraction):
        return subset.mean(axis=0), np.cov(
            subset.T, ddof=0
        ) * fraction / chi_square_cdf(chi_square_quantile(fraction, 2), 4)

    centre, covariance = np.median(points, axis=0), np.eye(2)
    for _ in range(50):
        centre, covariance = estimate(
            points[
                squared_mahalanobis().argsort()[: int(support_fraction * len(points))]
            ],
            support_fraction,
        )
    return estimate(
        points[squared_mahalanobis() <= chi_square_quantile(0.975, 2)], 0.975
    )


def test_estimate_is_robust_to_clustered_outliers_and_duplicates(spark):
    rng = np.random.default_rng(0)
    true_covariance = np.array([[1, 0.9], [0.9, 1]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, 5], true_covariance, 2400),
            rng.normal([7, 3], 0.2, (600, 2)),
        ]
    )
    rows = [("large", point) for point in [*points.tolist(), *[[9.0, 9.0]] * 5000]] + [
        ("small", [1.0, 2.0])
    ]
    vectors = create_literal_dataframe(
        spark, rows, "group string, vector array<double>"
    )
    (fitted,) = RobustCovariance([1e-3, 1e-3]).fit(vectors).collect()

    whitening = np.reshape(fitted.whitening, (2, 2))
    fitted_covariance, (centre, covariance) = np.linalg.inv(
        whitening.T @ whitening
    ), reference_robust_estimate(points, 0.75)
    assert np.allclose(fitted.centre, centre, atol=0.01) and np.allclose(
        fitted_covariance, covariance, atol=0.02
    )
    assert np.allclose(fitted_covariance, true_covariance, atol=0.15)


def test_outliers_are_detected_per_peer_group(spark):
    def make_long_word_text(seed):
        return generate_text(
            seed, syllables=("schaft", "keiten", "ungens", "verein", "bundes", "gesetz")
        )

    rows = [(n, generate_text(n), "xx", "web") for n in range(240)]
    rows += [(n, make_long_word_text(n), "xx", "law") for n in range(240, 300)]
    candidates = [
        (make_long_word_text(0), "xx", "web"),
        (make_long_word_text(0), "xx", "law"),
    ]
    candidates += [(generate_text(0), "xx", None), (generate_text(0), None, "web")]
    flagged = flag_outliers(
        documents(spark, rows + [(1000 + n, *row) for n, row in enumerate(candidates)])
    )
    assert flagged.where("doc_id < 1000 AND NOT kept").count() == 0
    assert flagged.where("doc_id >= 1000").sort("doc_id").select(
        "kept", "peers"
    ).collect() == [
        (False, '["xx","web"]'),
        (True, '["xx","law"]'),
        (True, '["xx"]'),
        (True, "[]"),
    ]


def test_rejects_repetitive_long_texts_but_keeps_short_text_with_one_duplicate_line(
    spark,
):
    def generate_lines(seed, count):
        words = generate_text(seed, 12 * count).split()
        return [
            " ".join(words[start : start + 12]) for start in range(0, len(words), 12)
        ]

    peers = [generate_lines(seed, 5 + seed) for seed in range(150)]
    # Three synthetic texts, with repetition in half the lines, 35% of the words, and one line of six.
    long_lines = generate_lines(200, 80)
    short_lines = generate_lines(201, 5)
    repeated_lines = [
        line for unique_line in long_lines for line in (unique_line, "tanemo")
    ]
    repeated_words = [*long_lines, " ".join(long_lines[:17])]
    texts = map(
        "\n".join,
        [*peers, repeated_lines, repeated_words, short_lines + short_lines[:1]],
    )
    flagged = flag_outliers(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        flagged.where("NOT kept").select("doc_id", "base_failed")
    ) == [(150, False), (151, False)]


def test_edge_case_rows_with_too_few_peers_fall_back_to_base_rules(spark):
    expected = [
        (row[0], len((row[1] or "").split()) >= 50, None)
        for row in make_edge_case_rows()
    ]
    assert collect_sorted_rows(
        flag_outliers(make_edge_case_documents(spark)).select(
            "doc_id", "kept", "distance"
        )
    ) == in_order(expected)


def test_empty_input_returns_no_rows(spark):
    assert flag_outliers(documents(spark, [])).count() == 0
