"""Document quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. Byte-level features are extracted from each passage
and encoded by a learned layer. Gated attention pools the encodings into a weighted mean for scoring, so the model
learns which passages determine the label: a few low-quality passages can outweigh many normal ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.batches import (
    lengths_to_offsets,
    from_binary,
    map_last_column,
    batch_slices,
    slices,
    concat_ranges,
    select_texts,
)
from quarterlake.llm.corpus import sample_rows, limit_by_bytes

PASSAGE_BYTES = 256
BYTES_AT_ONCE = 1 << 18
TEXTS_PER_BATCH = 1 << 10
# Unlisted bytes, such as symbols and control characters, fall into an additional default class.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
    bytes(range(0x80, 0x100)),
)
NUM_CLASS_PAIRS = (len(BYTE_CLASSES) + 1) ** 2
TRIGRAM_BITS = 9
NUM_TRIGRAM_FEATURES = 64
NUM_FEATURES = NUM_CLASS_PAIRS + NUM_TRIGRAM_FEATURES + 3

ENCODING_DIM = 32
ATTENTION_DIM = 16
BAGS_PER_STEP = 64
LEARNING_RATE = 0.005
WEIGHT_DECAY = 1e-4
MIN_FEATURE_SCALE = 0.05

_CLASS_OF_BYTE = np.argmax(
    [np.isin(np.arange(256), list(byte_class)) for byte_class in (b"", *BYTE_CLASSES)],
    axis=0,
)


class Bags(NamedTuple):
    """Passage ``features`` (one row each) and document offsets (``bounds``). Bags are never empty."""

    features: np.ndarray
    bounds: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-passage values within each bag."""
        return np.add.reduceat(values, self.bounds[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each bag's value once per passage."""
        return np.repeat(values, np.diff(self.bounds), axis=0)

    def take(self, indices: np.ndarray) -> Bags:
        """Select the bags at the given indices."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return Bags(
            self.features[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_offsets(sizes),
        )


def build_passage_bags(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_BYTES`` and extract their features.

    An empty text yields one empty passage.
    """
    data, text_offsets = from_binary(texts)
    lengths = np.diff(text_offsets)
    passage_counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    ordinals = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    sizes = np.repeat(lengths // passage_counts, passage_counts) + (
        ordinals < np.repeat(lengths % passage_counts, passage_counts)
    )
    offsets = lengths_to_offsets(sizes)
    features = [
        _extract_passage_features(
            data[offsets[chunk.start] : offsets[chunk.stop]], sizes[chunk]
        )
        for chunk in batch_slices(sizes, BYTES_AT_ONCE)
    ]
    return Bags(np.vstack(features), lengths_to_offsets(passage_counts))


def _extract_passage_features(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Extract features from consecutive passages with the given byte sizes.

    The features are the relative frequencies of byte-class bigrams and hashed byte trigrams, trigram diversity, the
    relative frequency of the most common trigram, and passage length.
    """
    passage_ids = np.repeat(np.arange(len(sizes)), sizes)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(sizes)[:-1][sizes > 0]] = ord(" ")
        return shifted

    def histogram(bins: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            passage_ids * num_bins + bins, minlength=len(sizes) * num_bins
        ).reshape(-1, num_bins)

    previous = lag(data)
    pair_counts = histogram(
        _CLASS_OF_BYTE.take(previous) * (len(BYTE_CLASSES) + 1)
        + _CLASS_OF_BYTE.take(data),
        NUM_CLASS_PAIRS,
    )
    trigrams = (
        lag(previous).astype(np.uint32) << 16 | previous.astype(np.uint32) << 8 | data
    )
    trigram_counts = histogram(
        trigrams * np.uint32(0x9E3779B1) >> (32 - TRIGRAM_BITS), 1 << TRIGRAM_BITS
    )
    bucket_counts = trigram_counts.reshape(len(sizes), -1, NUM_TRIGRAM_FEATURES).sum(
        axis=1
    )
    counts = np.column_stack(
        [
            pair_counts,
            bucket_counts,
            np.count_nonzero(trigram_counts, axis=1),
            trigram_counts.max(axis=1),
        ]
    )
    ratios = np.column_stack(
        [counts / np.maximum(sizes, 1)[:, None], sizes / PASSAGE_BYTES]
    )
    return np.sqrt(ratios, dtype=np.float32)


class Activations(NamedTuple):
    """Outputs of a forward pass: per-passage activations followed by per-bag results."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class Network(NamedTuple):
    """Parameters of the passage encoder, gated attention and output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> Network:
        """Initialise the hidden layers randomly and the output layer to zero, so every score starts at 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            encoder=init_weights(NUM_FEATURES, ENCODING_DIM),
            encoder_bias=np.zeros(ENCODING_DIM),
            content=init_weights(ENCODING_DIM, ATTENTION_DIM),
            gate=init_weights(ENCODING_DIM, ATTENTION_DIM),
            attention=init_weights(ATTENTION_DIM),
            output=np.zeros(ENCODING_DIM),
            output_bias=np.zeros(1),
        )

    def forward(self, bags: Bags) -> Activations:
        """Encode the passages, apply attention pooling and score each bag."""
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        energy = (content * gate) @ self.attention
        weights = np.exp(
            energy - bags.spread(np.maximum.reduceat(energy, bags.bounds[:-1]))
        )
        attention = weights / bags.spread(bags.total(weights))
        pooled = bags.total(attention[:, None] * encoded)
        return Activations(
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(self, bags: Bags, labels: np.ndarray) -> Network:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        encoded, content, gate, attention, pooled, probability = self.forward(bags)
        d_logit = (probability - labels) / len(labels)
        d_passage_logit = attention * bags.spread(d_logit)
        d_energy = d_passage_logit * (
            encoded @ self.output - bags.spread(pooled @ self.output)
        )
        d_product = np.outer(d_energy, self.attention)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            np.outer(d_passage_logit, self.output)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_input = d_encoded * (1 - encoded**2)
        return Network(
            encoder=bags.features.T @ d_input,
            encoder_bias=d_input.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_energy @ (content * gate),
            output=d_logit @ pooled,
            output_bias=d_logit.sum(keepdims=True),
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained network with the ``centre`` and ``scale`` used to standardise its training features."""

    network: Network
    centre: np.ndarray
    scale: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row using only its full text, returning ``doc_id, score, n_passages, key_passage, key_attention``.

        ``score`` is the probability of label 1, and ``key_passage`` is the zero-based index of the first passage with
        the highest attention weight. Null or empty texts are scored as one empty passage; long texts are not
        truncated. Rows are scored independently, so null ids and duplicate rows are preserved. Other columns are
        ignored, and empty input returns an empty DataFrame.
        """
        schema = (
            "score double, n_passages bigint, key_passage bigint, key_attention double"
        )
        return map_last_column(
            select_texts(docs), self._judge, schema, BYTES_AT_ONCE, TEXTS_PER_BATCH
        )

    def _judge(self, texts: pa.Array) -> list[np.ndarray]:
        features, offsets = build_passage_bags(texts)
        bags = Bags((features - self.centre) / self.scale, offsets)
        activations = self.network.forward(bags)
        attention = activations.attention.round(9)
        top_indices = np.lexsort((-attention, bags.spread(np.arange(len(texts)))))[
            offsets[:-1]
        ]
        return [
            activations.probability.round(9),
            np.diff(offsets),
            top_indices - offsets[:-1],
            attention[top_indices],
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 24 << 20,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to ``labels.quality`` on up to ``max_documents`` full texts totalling at most ``max_bytes``.

    Null labels, null ids and labels with no matching document are ignored, and multiple labels for an id are averaged.
    With no usable labels, every score is 0.5. The model does not depend on the input partitioning.
    """
    mean_labels = (
        labels.where(F.isnotnull("quality"))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = sample_rows(
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), max_documents
    )
    # The second limit only guards against join fan-out from duplicate document ids.
    examples = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .orderBy("doc_id", "text")
        .limit(max_documents)
    )
    sample = limit_by_bytes(examples, max_bytes).select("label", "text").toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])

    rng = np.random.default_rng(seed)
    network = Network.initial(rng)
    if not len(sample):
        return QualityModel(network, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES))
    bag_batches = [
        build_passage_bags(batch["text"])
        for batch in slices(sample.to_batches(), BYTES_AT_ONCE, TEXTS_PER_BATCH)
    ]
    features = np.vstack([batch.features for batch in bag_batches])
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), MIN_FEATURE_SCALE)
    features -= centre
    features /= scale
    bags = Bags(
        features,
        lengths_to_offsets(
            np.concatenate([np.diff(batch.bounds) for batch in bag_batches])
        ),
    )
    return QualityModel(
        _train(network, bags, sample["label"].to_numpy(), steps, rng), centre, scale
    )


def _train(
    network: Network,
    bags: Bags,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> Network:
    """Train with Adam on random mini-batches of bags, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.choice(
            len(labels), min(BAGS_PER_STEP, len(labels)), replace=False
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        grads = network.gradient(bags.take(batch_indices), labels[batch_indices])
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad += WEIGHT_DECAY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
