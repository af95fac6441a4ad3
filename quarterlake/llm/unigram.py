"""An exact unigram model whose vocabulary grows with the corpus.

Each text is ASCII-lowercased, split into words and terminated with an end token. Word counts are highly skewed, so
the model is split in two: a bounded number of the most frequent tokens is broadcast, and the rest are joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.batches import (
    SLICE_BYTES,
    Batches,
    lengths_to_offsets,
    byte_lengths,
    batch_slices,
    slices,
    select_texts,
    to_lists,
)
from quarterlake.operators.joins import salted_join
from quarterlake.session import materialize

SMOOTHING = 0.1
BYTES_AT_ONCE = 24 << 20
# These limits cap the broadcast tokens and their counts at 44 MB.
BROADCAST_TOKENS = 1 << 20
BROADCAST_TOKEN_BYTES = 32
# The end token is whitespace, so it cannot collide with a word.
END_TOKEN = "\n"

PARTIAL_SCORES_SCHEMA = (
    "n_tokens bigint, n_known bigint, base_score double, rare array<string>"
)


def _lowercase_and_split(texts: pa.Array) -> pa.Array:
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))


def tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise and dictionary-encode ``texts``, returning the distinct tokens, token codes and per-text offsets."""
    word_lists = _lowercase_and_split(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    end_offsets = np.cumsum(word_lists.value_lengths())
    # Leading or trailing whitespace produces an empty string when split.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    end_offsets -= np.searchsorted(empty_indices, end_offsets)
    codes = np.insert(
        np.delete(codes, empty_indices), end_offsets, len(encoded.dictionary)
    )
    tokens = pa.concat_arrays(
        [encoded.dictionary.cast(pa.string()), pa.array([END_TOKEN])]
    )
    return tokens, codes, lengths_to_offsets(np.diff(end_offsets, prepend=0) + 1)


@dataclass(frozen=True)
class FrequentTokens:
    """The broadcast part of the model: ``tokens`` and their log10 probabilities."""

    tokens: pa.Array
    scores: np.ndarray

    def partial_scores(self, texts: pa.Array) -> list:
        """Return the ``PARTIAL_SCORES_SCHEMA`` columns: frequent-token totals and the unscored ``rare`` tokens."""
        chunks = [
            tokenise(texts[text_slice])
            for text_slice in batch_slices(byte_lengths(texts), SLICE_BYTES)
        ] or [tokenise(texts)]
        # Each lookup scans all frequent tokens, so use a single lookup for all chunks.
        split_points = lengths_to_offsets([len(tokens) for tokens, _, _ in chunks])[
            1:-1
        ]
        lookup_results = self._looked_up(
            pa.concat_arrays([tokens for tokens, _, _ in chunks])
        )
        columns = []
        for (tokens, codes, offsets), scores, is_rare in zip(
            chunks, *(np.split(values, split_points) for values in lookup_results)
        ):
            rare_indices = np.flatnonzero(is_rare[codes])
            rare_offsets = np.searchsorted(rare_indices, offsets)
            totals = (
                np.diff(offsets),
                np.diff(offsets - rare_offsets),
                np.add.reduceat(scores[codes], offsets[:-1]),
            )
            columns.append(
                [
                    *map(pa.array, totals),
                    to_lists(tokens.take(codes[rare_indices]), rare_offsets),
                ]
            )
        return list(map(pa.concat_arrays, zip(*columns)))

    def _looked_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's score (zero for rare tokens) and a mask of the rare tokens."""
        encoded = tokens.dictionary_encode()
        positions = (
            pc.index_in(self.tokens, encoded.dictionary).fill_null(-1).to_numpy()
        )
        codes = encoded.indices.to_numpy()
        scores = np.zeros(len(encoded.dictionary))
        is_rare = np.ones(len(encoded.dictionary), bool)
        scores[positions[positions >= 0]], is_rare[positions[positions >= 0]] = (
            self.scores[positions >= 0],
            False,
        )
        return scores[codes], is_rare[codes]


@dataclass(frozen=True)
class UnigramModel:
    """A fitted model: ``frequent`` tokens, ``other_counts`` table, ``total`` count and smoothed normaliser ``mass``."""

    frequent: FrequentTokens
    other_counts: DataFrame
    total: int
    mass: float

    def complete(self, partial_scores: DataFrame) -> DataFrame:
        """Add the ``rare`` tokens' contributions to ``n_known`` and ``base_score`` in ``partial_scores``.

        The join is salted to handle skew: a hot token may be too long to broadcast, or unseen in training.
        """
        scores = materialize(
            partial_scores.withColumn("number", F.monotonically_increasing_id())
        )
        rare_tokens = salted_join(
            scores.select("number", F.explode("rare").alias("token")),
            self.other_counts,
            ["token"],
        )
        log_prob = F.log10((F.coalesce("count", F.lit(0)) + SMOOTHING) / self.mass)
        rare_totals = rare_tokens.groupBy("number").agg(
            F.count("count").alias("rare_known"), F.sum(log_prob).alias("rare_score")
        )
        scores = (
            scores.drop("rare")
            .join(rare_totals, "number", "left")
            .fillna(0, ["rare_known", "rare_score"])
        )
        totals = {
            "n_known": F.expr("n_known + rare_known"),
            "base_score": F.expr("base_score + rare_score"),
        }
        return scores.withColumns(totals).drop("number", "rare_known", "rare_score")


def fit_unigram_model(
    docs: DataFrame, broadcast_tokens: int = BROADCAST_TOKENS
) -> UnigramModel:
    """Fit a unigram model by counting every token in ``docs``. ``broadcast_tokens`` does not affect scores."""
    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(_count_tokens, "token string, count bigint")
    )
    # Skip map-side aggregation: tokens are already nearly distinct within each task.
    counts = materialize(
        partial_counts.repartition("token")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )

    frequency_bucket = F.floor(F.log2("count") * 8)
    aggregates = F.count("*").alias("distinct"), F.sum("count").alias("total")
    histogram = sorted(
        counts.groupBy(frequency_bucket.alias("level")).agg(*aggregates).collect(),
        reverse=True,
    )
    total = sum(row.total for row in histogram)
    smoothed_total = total + SMOOTHING * (sum(row.distinct for row in histogram) + 1)

    cumulative_sizes = accumulate(row.distinct for row in histogram)
    cutoff_bucket = next(
        (
            row.level
            for row, vocab_size in zip(histogram, cumulative_sizes)
            if vocab_size > broadcast_tokens
        ),
        -1,
    )
    is_frequent = (frequency_bucket > cutoff_bucket) & (
        F.octet_length("token") <= BROADCAST_TOKEN_BYTES
    )
    tokens, frequencies = (
        column.combine_chunks()
        for column in counts.where(is_frequent).toArrow().columns
    )
    frequent = FrequentTokens(
        tokens.cast(pa.string()),
        np.log10((frequencies.to_numpy() + SMOOTHING) / smoothed_total),
    )
    return UnigramModel(frequent, counts.where(~is_frequent), total, smoothed_total)


def _count_tokens(batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0

    def flush() -> pa.RecordBatch:
        tokens, counts = pa.chunked_array(buffer, pa.string()).value_counts().flatten()
        buffer.clear()
        return pa.record_batch({"token": tokens, "count": counts}).filter(
            pc.not_equal(tokens, "")
        )

    for batch in slices(batches):
        buffer += _lowercase_and_split(batch["text"]).flatten().cast(
            pa.string()
        ), pa.repeat(END_TOKEN, len(batch))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BYTES_AT_ONCE:
            buffered_bytes = 0
            yield flush()
    if buffer:
        yield flush()
