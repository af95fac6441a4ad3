"""Tests for language identification: the n-gram kernel against a set-based reference, and held-out accuracy."""

import re

import numpy as np
import pyarrow as pa
import pytest

from quarterlake.llm import jobs, language_id
from quarterlake.llm.corpus import read_documents
from quarterlake.llm.language_id import (
    BLEND,
    Landmarks,
    NgramSpectra,
    fit_language_identifier,
)
from tests.llm.support import (
    make_edge_case_documents,
    make_edge_case_rows,
    documents,
    assign_fold,
    generate_text,
    read_table,
)
from tests.support import in_order, collect_sorted_rows

SYLLABLES = {
    "xx": ("ta", "ne", "ri", "mo", "lu"),
    "yy": ("жа", "до", "ви", "ку"),
    "zz": ("sch", "ung", "ei", "ßt"),
}


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    predictions = jobs.language_id(spark, sample_dir).collect()
    ground_truth = read_table(sample_dir, "documents")
    assert sorted(row.doc_id for row in predictions) == sorted(ground_truth)
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id]["lang"]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )

    masked_lang_expr = "if(crc32(string(doc_id)) % 4 = 2, 'hidden', lang) AS lang"
    docs = read_documents(spark, sample_dir).selectExpr(
        "doc_id", "text", masked_lang_expr
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    masked_scores = {
        row.doc_id: row.score
        for row in jobs.language_id(spark, str(tmp_path)).collect()
    }
    assert masked_scores == pytest.approx(
        {row.doc_id: row.score for row in predictions}, abs=1e-5
    )


@pytest.mark.parametrize("characters_at_once", [7, 10**6])
def test_kernel_counts_distinct_shared_ngrams(monkeypatch, characters_at_once):
    monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", characters_at_once)

    def reference_kernel(left, right):
        padded = [
            f"   {re.sub('[^a-zßа-я]', ' ', text.lower())}   " for text in (left, right)
        ]
        ngrams = [
            [{text[i : i + n] for i in range(len(text) - 3)} for text in padded]
            for n in range(1, 5)
        ]
        return sum(
            weight * len(left_ngrams & right_ngrams)
            for weight, (left_ngrams, right_ngrams) in zip(BLEND, ngrams)
        )

    texts = [
        generate_text(seed, 30, syllables)
        for seed in range(3)
        for syllables in SYLLABLES.values()
    ] + ["", "Ta ta TA"]
    expected = np.array(
        [[reference_kernel(left, right) for right in texts] for left in texts]
    )
    expected /= np.sqrt(np.outer(expected.diagonal(), expected.diagonal()))
    spectra = NgramSpectra.of(pa.array(texts))
    assert np.allclose(Landmarks(spectra).kernel(spectra), expected, atol=0.01)


def test_handles_class_imbalance_and_scores_full_text(spark):
    languages = ["xx"] * 500 + ["yy"] * 5 + ["zz"] * 5
    train_df = documents(
        spark,
        [
            (n, generate_text(n, 40, SYLLABLES[lang]), lang)
            for n, lang in enumerate(languages)
        ],
    )
    model = fit_language_identifier(train_df, sample_per_language=30, landmarks=12)

    texts = [generate_text(999, 40, syllables) for syllables in SYLLABLES.values()]
    texts += ["1234 " * 50_000 + texts[1], "完全に知らない言語で書かれた文章です"]
    test_df = documents(spark, enumerate(texts))
    assert [
        row.lang_pred for row in model.identify(test_df).sort("doc_id").head(4)
    ] == ["xx", "yy", "zz", "yy"]
    assert collect_sorted_rows(
        model.keep_identified(test_df, 0.5).select("doc_id")
    ) == [(0,), (1,), (2,), (3,)]


def test_edge_cases_are_undetermined_iff_text_has_no_letters(spark):
    docs = make_edge_case_documents(spark)
    model = fit_language_identifier(docs)
    expected = [
        (row[0], *(("xx", 1.0) if (row[1] or "").strip() else ("und", 0.0)))
        for row in make_edge_case_rows()
    ]
    assert collect_sorted_rows(model.identify(docs)) == in_order(expected)
    identified_df = model.keep_identified(docs, 0.5)
    assert identified_df.dtypes == docs.dtypes and collect_sorted_rows(
        identified_df
    ) == collect_sorted_rows(docs.where(r"text RLIKE '\\S'"))


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled")], [(1, "123", "xx")]])
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    model = fit_language_identifier(documents(spark, rows))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert collect_sorted_rows(model.identify(docs)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_sorted_rows(model.keep_identified(docs, 0.5).select("doc_id")) == [
        (1,)
    ]
    assert model.identify(documents(spark, [])).count() == 0
