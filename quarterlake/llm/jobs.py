"""Jobs that run each operator on the full ``documents`` table of a data directory with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.llm import (
    exact_dedup,
    lm_scoring,
    pii,
    quality_rules,
    simhash,
    token_files,
)
from quarterlake.llm.byte_bpe import ByteCodec
from quarterlake.llm.corpus import in_fold, read_documents, read_labels
from quarterlake.llm.defaults import get_surrogate_key, pack_training_sequences
from quarterlake.llm.language_id import fit_language_identifier
from quarterlake.llm.quality_model import fit_quality_model
from quarterlake.llm.tokens import WordEncoder, vocabulary_path
from quarterlake.session import make_scratch_path


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    marked = simhash.mark_near_duplicates(read_documents(spark, data_dir))
    return marked.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_classifier(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of good quality, training on the labels from four of five folds."""
    held_out = in_fold(5, 0)
    docs = read_documents(spark, data_dir)
    scored = fit_quality_model(
        docs, read_labels(spark, data_dir).where(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *scored.columns[2:]
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three of four folds."""
    held_out = in_fold(4, 2)
    docs = read_documents(spark, data_dir)
    return fit_language_identifier(docs.where(~held_out)).identify(
        docs, held_out.alias("held_out")
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per document and flag outliers within each language and source."""
    return quality_rules.flag_outliers(read_documents(spark, data_dir))


def context_mixing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with unigram and context-mixing models trained on nine of ten folds."""
    return lm_scoring.score_documents(
        read_documents(spark, data_dir), held_out=in_fold(10, 0)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the copy retained by exact deduplication and the number of copies."""
    return exact_dedup.mark_exact_duplicates(read_documents(spark, data_dir))


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document span in the packed training sequences and steps."""
    spans = pack_training_sequences(read_documents(spark, data_dir), tokenizer_dir)
    return spans.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to a new ``folder``, then read them back and return each document's position and checksum."""
    folder = folder or make_scratch_path(spark, "tokens")
    encoder = WordEncoder.from_file(vocabulary_path("word_bpe_49k.json", tokenizer_dir))
    token_files.write_token_files(
        read_documents(spark, data_dir), folder, encoder, end_id=2
    )
    stored = token_files.read_token_files(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token ids and decoded bytes."""
    codec = ByteCodec.from_file(
        vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return codec.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document's text with surrogates."""
    return pii.replace_entities(
        read_documents(spark, data_dir), get_surrogate_key(spark)
    )
