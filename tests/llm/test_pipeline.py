"""Integration tests for the pipeline stages on a small corpus. The texts and email address are synthetic."""

import re
import string
from collections import Counter

import pytest

import corpus_pipeline
from quarterlake.llm.byte_bpe import ByteCodec
from quarterlake.llm.simhash import fingerprint
from quarterlake.llm.tokens import vocabulary_path
from tests.llm.support import (
    CLASHING_COLUMNS,
    make_edge_case_documents,
    make_edge_case_rows,
    documents,
    generate_text,
    unpack_tokens,
    load_reference_encoder,
    with_clashing_columns,
    write_corpus,
)

EMAIL_ADDRESS = "jo.doe@mail.example.org"


def test_pipeline_filters_deduplicates_and_masks_pii_before_packing(spark, tmp_path):
    texts = {number: generate_text(number, 2000) for number in range(5)}
    texts |= {
        5: None,
        6: "12345 !!",
        7: texts[0].replace(" ", "\n"),
        8: texts[1] + " more",
        9: f"{generate_text(9)} {EMAIL_ADDRESS}",
    }
    docs = documents(
        spark, [(doc_id, text, "xx", "web") for doc_id, text in texts.items()]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    tokens_by_doc = {}
    for span in (
        corpus_pipeline.run(spark, str(tmp_path)).sort("doc_id", "start").collect()
    ):
        tokens_by_doc.setdefault(span.doc_id, []).extend(unpack_tokens(span.token_ids))
    tokenizer = ByteCodec.from_file(vocabulary_path("byte_bpe_50k.json")).tokenizer
    decoded_texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }

    masked_text = decoded_texts.pop(9)
    assert decoded_texts == {number: texts[number] for number in range(5)}
    assert (
        masked_text.startswith(generate_text(9))
        and len(masked_text) == len(texts[9])
        and EMAIL_ADDRESS not in masked_text
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_and_preserves_schema_on_empty_input(spark, name, stage):
    docs = with_clashing_columns(documents(spark, []))
    result = stage(spark, docs, "unused")
    assert result.count() == 0
    assert name == "packing" or result.dtypes == docs.dtypes


@pytest.mark.parametrize("languages", [1, 2, 3])
def test_drops_unknown_scripts_and_gibberish_even_with_few_known_languages(
    spark, languages
):
    syllables = [
        ("ta", "ne", "ri", "mo", "lu"),
        ("жа", "до", "ви", "ку"),
        ("sch", "ung", "ei", "ßt"),
    ][:languages]
    labelled = [
        (n, generate_text(n, 40, syllables[n % languages]), f"l{n % languages}")
        for n in range(60)
    ]
    known = [(100, generate_text(100, 400, syllables[-1])), (101, "tane")]
    # Synthetic inputs: a sentence in an unknown script, and random letters.
    unknown = [
        (200, "完全に知らない言語で書かれた文章です"),
        (201, generate_text(0, 200, string.ascii_lowercase)),
    ]
    filtered = corpus_pipeline.keep_known_languages(
        spark, documents(spark, labelled + known + unknown), "unused"
    )
    assert sorted(row.doc_id for row in filtered.collect()) == [
        row[0] for row in labelled + known
    ]


def with_a_letter(rows):
    return [
        (doc_id, text) for doc_id, text in rows if any(map(str.isalpha, text or ""))
    ]


def get_first_per_group(rows, key_func):
    first_by_key = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        first_by_key.setdefault(key_func((text or "").encode()), (doc_id, text))
    return first_by_key.values()


def first_of_each_text(rows):
    return get_first_per_group(rows, lambda text: re.sub(rb"\s+", b" ", text))


def first_of_each_fingerprint(rows):
    return get_first_per_group(rows, lambda text: fingerprint(text, 4))


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("language_id", with_a_letter),
        ("exact_dedup", first_of_each_text),
        ("simhash_near_dedup", first_of_each_fingerprint),
        ("pii", list),
    ],
)
def test_stage_retains_expected_edge_case_rows_and_extra_columns(
    spark, name, survivors
):
    docs = make_edge_case_documents(spark)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    output_rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert Counter(row[:2] for row in output_rows) == Counter(
        survivors([row[:2] for row in make_edge_case_rows()])
    )
    assert {row[column] for row in output_rows for column in CLASHING_COLUMNS} == {
        "extra"
    }


def test_packing_stage_preserves_all_tokens_of_edge_case_rows(spark):
    encode = load_reference_encoder("byte_bpe_50k.json")
    spans = corpus_pipeline.pack_sequences(
        spark, make_edge_case_documents(spark), "unused"
    ).collect()
    actual = Counter(
        (span.doc_id, token)
        for span in spans
        for token in unpack_tokens(span.token_ids)
    )
    assert actual == Counter(
        (doc_id, token)
        for doc_id, text, *_ in make_edge_case_rows()
        for token in [*encode(text), 1]
    )


@pytest.fixture
def started(monkeypatch):
    """Record the names of started stages in a two-stage stub pipeline whose second stage fails on its first attempt."""
    stage_names = []

    def drop_empty(spark, docs, sf_dir):
        stage_names.append("drop_empty")
        return docs.where("text != ''")

    def capitalise(spark, docs, sf_dir):
        text_expr = (
            "upper(text)"
            if "capitalise" in stage_names
            else "string(raise_error('interrupted'))"
        )
        stage_names.append("capitalise")
        return docs.selectExpr(f"{text_expr} AS text")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("drop_empty", drop_empty), ("capitalise", capitalise)],
    )
    return stage_names


def test_rerun_reuses_only_stages_completed_on_same_input(
    spark, tmp_path_factory, started
):
    output_dir = str(tmp_path_factory.mktemp("results"))
    corpus = write_corpus(tmp_path_factory.mktemp("corpus"), ["a", "", "b"])
    other_corpus = write_corpus(tmp_path_factory.mktemp("corpus"), [""])

    def run_pipeline(data_dir, scheme=""):
        return sorted(
            row.text
            for row in corpus_pipeline.run(
                spark, data_dir, scheme + output_dir
            ).collect()
        )

    with pytest.raises(Exception, match="interrupted"):
        run_pipeline(corpus)
    assert run_pipeline(corpus) == run_pipeline(corpus, "file://") == ["A", "B"]
    assert started == ["drop_empty", "capitalise", "capitalise"]

    assert run_pipeline(other_corpus) == []
    assert started[3:] == ["drop_empty", "capitalise"]
