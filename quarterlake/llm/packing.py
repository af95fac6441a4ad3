"""Hierarchical multi-length packing of tokenised documents into training sequences and steps.

1. Split each document into spans no longer than the longest tier, and assign each to the shortest tier it fits.
2. Pack tiers from longest to shortest, taking the longest spans first.
3. Fill a sequence's remaining capacity from the shorter tiers: with whole spans while any fit, then with a
   prefix of the shortest span, so that the sequence is exactly full.
4. Sort each tier's sequences by attention cost and batch them into steps with equal token counts, so that the
   load is roughly balanced across devices within a step.

Each task packs its own partition, sorted by id and in groups of bounded size. There is no shuffle, and a retried
task produces the same output.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quarterlake.llm.batches import (
    Batches,
    arrow_schema,
    lengths_to_offsets,
    share,
    concat_ranges,
    select_texts,
    to_binary,
)
from quarterlake.llm.tokens import TokenGroup, WordEncoder, iter_token_groups

TIERS = (256, 512, 1024, 2048)
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "tier bigint, step_id bigint, token_ids binary"
)
IDS_PER_PARTITION = 1 << 32


class DocumentSpan(NamedTuple):
    """A contiguous range of tokens from the document at index ``document`` in its group."""

    length: int
    document: int
    start: int


@dataclass
class PackedSequence:
    """A training sequence with a capacity of ``tier`` tokens."""

    tier: int
    parts: list[DocumentSpan] = field(default_factory=list)

    def attention_cost(self) -> int:
        """Return the sum of squared span lengths, as attention is quadratic and does not cross span boundaries."""
        return sum(span.length**2 for span in self.parts)


def pack_documents(
    docs: DataFrame,
    encoder: WordEncoder,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = 1 << 16,
    group_tokens: int = 8 << 20,
) -> DataFrame:
    """Pack documents into sequences, returning one ``PIECES_SCHEMA`` row per document span.

    ``end_id`` is appended to each document's token ids, so a null or empty text has one token. Long texts fill multiple
    sequences. Ties in length are broken by id order. Each token belongs to exactly one span. Sequences hold exactly
    ``tier`` tokens, except for at most one per group of about ``group_tokens``. Sequence and step ids are unique
    but not consecutive across partitions. Duplicate rows and null ids are packed like any other row. Other columns
    are ignored, and empty input produces empty output.
    """
    tiers = sorted(set(tiers))
    if not 0 < tiers[0] <= tiers[-1] <= step_tokens:
        raise ValueError(
            "Tiers must be positive, and a step must hold a sequence of the longest."
        )
    shared_encoder = share(docs.sparkSession, encoder)
    schema = arrow_schema(PIECES_SCHEMA)

    def pack_partition(batches: Batches) -> Batches:
        step_id = sequence_id = TaskContext.get().partitionId() * IDS_PER_PARTITION
        for group in iter_token_groups(
            batches, shared_encoder.value, end_id, group_tokens
        ):
            for step in iter_balanced_steps(
                pack_sequences(np.diff(group.bounds).tolist(), tiers), step_tokens
            ):
                yield pa.record_batch(
                    _piece_columns(group, step, step_id, sequence_id), schema
                )
                step_id = step_id + 1
                sequence_id = sequence_id + len(step)

    return (
        select_texts(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, PIECES_SCHEMA)
    )


class _TierQueues:
    """Per-tier queues of pending spans, sorted by ascending length."""

    def __init__(self, tiers: Sequence[int]):
        self.tiers = tiers
        self.waiting: dict[int, list[DocumentSpan]] = {tier: [] for tier in tiers}

    def route(self, span: DocumentSpan) -> None:
        insort(self.waiting[self.tiers[bisect_left(self.tiers, span.length)]], span)

    def take(self, capacity: int) -> DocumentSpan | None:
        """Pop the longest span that fits, or else a prefix of the shortest. Return None if all queues are empty."""
        for queue in reversed(self.waiting.values()):
            if n_fitting := bisect_right(queue, capacity, key=lambda span: span.length):
                return queue.pop(n_fitting - 1)
        for queue in filter(None, self.waiting.values()):
            length, doc_index, start = queue.pop(0)
            self.route(DocumentSpan(length - capacity, doc_index, start + capacity))
            return DocumentSpan(capacity, doc_index, start)
        return None


def pack_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> list[PackedSequence]:
    """Pack documents of the given lengths into ascending ``tiers``. Only the last sequence may be underfilled."""
    max_length = tiers[-1]
    spans = (
        DocumentSpan(min(max_length, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, max_length)
    )
    queues = _TierQueues(tiers)
    for span in sorted(spans):
        queues.route(span)

    sequences = []
    for tier in reversed(tiers):
        while queues.waiting[tier]:
            sequence, remaining = PackedSequence(tier), tier
            while remaining and (span := queues.take(remaining)):
                sequence.parts.append(span)
                remaining -= span.length
            sequences.append(sequence)
    return sequences


def iter_balanced_steps(
    sequences: Sequence[PackedSequence], step_tokens: int
) -> Iterator[list[PackedSequence]]:
    """Yield steps of up to ``step_tokens`` tokens, batching sequences of the same tier and similar attention cost."""
    for tier in sorted({seq.tier for seq in sequences}):
        ordered = sorted(
            (seq for seq in sequences if seq.tier == tier),
            key=PackedSequence.attention_cost,
        )
        batch_size = step_tokens // tier
        yield from (
            ordered[start : start + batch_size]
            for start in range(0, len(ordered), batch_size)
        )


def _piece_columns(
    group: TokenGroup,
    step: Sequence[PackedSequence],
    step_id: int,
    first_sequence_id: int,
) -> list:
    lengths, doc_indices, starts = np.array(
        [span for seq in step for span in seq.parts]
    ).T
    span_counts = [len(seq.parts) for seq in step]
    bounds = lengths_to_offsets(lengths)
    offsets = bounds[:-1] - np.repeat(
        bounds[lengths_to_offsets(span_counts)[:-1]], span_counts
    )
    return [
        group.doc_ids.take(doc_indices),
        starts,
        lengths,
        group.bounds[doc_indices + 1] - group.bounds[doc_indices],
        first_sequence_id + np.repeat(np.arange(len(step)), span_counts),
        offsets,
        np.full(len(lengths), step[0].tier),
        np.full(len(lengths), step_id),
        to_binary(
            group.ids[concat_ranges(group.bounds[doc_indices] + starts, lengths)],
            bounds,
        ),
    ]
