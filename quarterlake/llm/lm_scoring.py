"""Document scoring with the context-mixing model, using an exact unigram model as a baseline."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.llm import context_mixing, unigram
from quarterlake.llm.batches import share, small_batches, select_texts


def score_documents(
    docs: DataFrame,
    held_out: Column,
    table_bits: int = 22,
    broadcast_tokens: int = unigram.BROADCAST_TOKENS,
) -> DataFrame:
    """Score every row of ``docs`` with models trained on all rows that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``. Tokens are words
    with ASCII letters lower-cased, plus an end token. ``base_score`` is their log10 probability under a unigram model
    with add-0.1 smoothing, and ``score`` is the log10 probability under the context-mixing model. Texts are never
    truncated. A null or wordless text has only the end token, and a null ``held_out`` is treated as false. Duplicate
    rows are each counted and scored, and null ids pass through. Other columns are ignored, and empty input produces
    empty output. Both models grow with the corpus: ``table_bits`` and ``broadcast_tokens`` only limit the broadcast
    size and do not affect scores.
    """
    texts = select_texts(docs, held_out.eqNullSafe(True).alias("held_out"))
    train_texts = texts.where(~F.col("held_out"))
    with small_batches(docs.sparkSession):
        unigram_model = unigram.fit_unigram_model(train_texts, broadcast_tokens)
        context_model = context_mixing.fit_context_model(train_texts, table_bits)
        frequent_tokens = share(docs.sparkSession, unigram_model.frequent)

        def score_batch(coder: context_mixing.Coder, column: pa.Array) -> list:
            # Compute the unigram scores first, before the coder holds any entries.
            partial_scores = frequent_tokens.value.partial_scores(column)
            return [*coder.code_lengths(column), *partial_scores]

        schema = f"bits double, n_bytes bigint, {unigram.PARTIAL_SCORES_SCHEMA}"
        scored = unigram_model.complete(
            context_model.map_texts(
                texts, score_batch, schema, learned=~F.col("held_out")
            )
        )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigram_model.total).cast("bigint").alias("train_tokens"),
        "base_score",
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )
