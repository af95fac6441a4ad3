"""Language identification using a string kernel, Nystroem landmarks and kernel ridge regression.

The kernel is a presence-based blended spectrum kernel: it counts the distinct character n-grams of length one
to four that two texts share, weighted by length and normalised so that self-similarity is one.
Each text is represented by its similarities to a few hundred landmark texts, and a one-vs-rest ridge regression
is fitted on these features for each language. Tasks accumulate the normal equations, which are then solved once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.batches import (
    Batches,
    lengths_to_offsets,
    from_lists,
    map_last_column,
    share,
    slices,
    sum_partition_vectors,
    select_texts,
    to_lists,
)
from quarterlake.llm.corpus import deterministic_uniform
from quarterlake.session import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 1000
# Midpoint between the familiarity of a typical text and of one with no overlap with the known languages.
MIN_FAMILIARITY = 0.5

# Kernel weights for shared n-grams of length one to four.
BLEND = np.array([0.25, 0.5, 1.0, 1.0], np.float32)
# Each n-gram is hashed into a slot; the bits above the hash encode its length.
HASH_BITS = 19
SLOT_BITS = HASH_BITS + 2
MULTIPLIER = np.uint32(0x9E3779B1)
TEXTS_AT_ONCE = 64
BYTES_AT_ONCE = 1 << 18
CHARACTERS_AT_ONCE = 1 << 19
COLUMNS_AT_ONCE = 1 << 14

_ASCII_LETTER_OR_SPACE = np.array(
    [code if chr(code).isalpha() else 0x20 for code in range(128)], np.uint32
)


def _hash_ngrams_by_length(text: str) -> np.ndarray:
    """Return hash slots for each n-gram length, at every position where the longest n-gram fits."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    code_points = np.where(
        code_points < 128,
        _ASCII_LETTER_OR_SPACE.take(code_points, mode="clip"),
        code_points,
    )
    slots = np.empty((len(BLEND), len(code_points) - len(BLEND) + 1), np.uint32)
    hashes = np.zeros(slots.shape[1], np.uint32)
    for offset in range(len(BLEND)):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[offset : offset + len(hashes)]
        ) * MULTIPLIER
        slots[offset] = offset << HASH_BITS | hashes >> (32 - HASH_BITS)
    return slots


class NgramSpectra:
    """The n-gram ``slots`` in a batch of texts, the text index of each (``owners``), and each text's kernel norm."""

    def __init__(self, slots: np.ndarray, bounds: np.ndarray):
        self.slots, self.bounds = slots, bounds
        self.owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        self.norms = np.sqrt(
            np.bincount(self.owners, BLEND[slots >> HASH_BITS], len(bounds) - 1)
        )

    @classmethod
    def of(cls, texts: pa.Array) -> NgramSpectra:
        """Build spectra for up to ``TEXTS_AT_ONCE`` texts, lower-cased and with ASCII non-letters mapped to spaces."""
        padding = " " * (len(BLEND) - 1)
        padded = [padding + text for text in pc.utf8_lower(texts).to_pylist()]
        joined = "".join([*padded, padding])
        bounds = lengths_to_offsets(list(map(len, padded)))
        base_keys = np.arange(len(bounds), dtype=np.uint32) << SLOT_BITS
        keys = np.empty(0, np.uint32)
        for start in range(0, bounds[-1], CHARACTERS_AT_ONCE):
            stop = start + CHARACTERS_AT_ONCE
            prefixes = np.repeat(base_keys[:-1], np.diff(bounds.clip(start, stop)))
            keys = np.sort(
                np.append(
                    keys,
                    prefixes
                    | _hash_ngrams_by_length(joined[start : stop + len(padding)]),
                )
            )
            keys = keys[np.append(True, keys[1:] != keys[:-1])]
        return cls(
            (keys & ((1 << SLOT_BITS) - 1)).astype(np.int32),
            np.searchsorted(keys, base_keys),
        )


class Landmarks:
    """An index of the ``slots`` found in any landmark, each with a ``presence`` bitmap of one bit per landmark."""

    def __init__(self, spectra: NgramSpectra):
        self.norms = spectra.norms
        self.slots, rows = np.unique(spectra.slots, return_inverse=True)
        self.presence = np.zeros((len(self.slots), -(-len(self.norms) // 8)), np.uint8)
        np.bitwise_or.at(
            self.presence,
            (rows, spectra.owners >> 3),
            (0x80 >> (spectra.owners & 7)).astype(np.uint8),
        )
        self._row_of_slot = np.full(1 << SLOT_BITS, -1, np.int32)
        self._row_of_slot[self.slots] = np.arange(len(self.slots))

    def kernel(self, spectra: NgramSpectra) -> np.ndarray:
        """Compute the normalised kernel between each text and each landmark by multiplying presence matrices."""
        rows = self._row_of_slot[spectra.slots]
        text_indices = spectra.owners[rows >= 0]
        rows = rows[rows >= 0]
        is_used = np.bincount(rows, minlength=len(self.slots)) > 0
        used_rows = np.flatnonzero(is_used)
        text_presence = np.zeros((len(spectra.norms), len(used_rows)), np.uint8)
        text_presence[text_indices, (np.cumsum(is_used) - 1)[rows]] = 1

        overlap = np.zeros((len(spectra.norms), len(self.norms)))
        for start in range(0, len(used_rows), COLUMNS_AT_ONCE):
            block = slice(start, start + COLUMNS_AT_ONCE)
            weighted = (
                text_presence[:, block]
                * BLEND[self.slots[used_rows[block]] >> HASH_BITS]
            )
            overlap += weighted @ np.unpackbits(
                self.presence[used_rows[block]], 1, len(self.norms)
            ).astype(np.float32)
        return overlap / np.outer(spectra.norms, self.norms)

    def coverage(self, spectra: NgramSpectra) -> np.ndarray:
        """Return the weighted fraction of each text's n-grams that occur in any landmark."""
        known_weights = BLEND[spectra.slots >> HASH_BITS] * (
            self._row_of_slot[spectra.slots] >= 0
        )
        return (
            np.bincount(spectra.owners, known_weights, len(spectra.norms))
            / spectra.norms**2
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one column of landmark ``weights`` per language. ``languages`` may be empty."""

    languages: Sequence[str] = ()
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def identify(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        """Classify each row by its full text only. Returns ``doc_id``, ``extra_cols``, ``lang_pred`` and ``score``.

        ``score`` is the highest probability after projecting the regression outputs onto the probability simplex.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Long texts are processed in chunks without truncation. Ties go to the first language by name. Rows are
        independent, so null ids and duplicate rows pass through. Other columns are ignored, and empty input
        produces empty output.
        """
        model = share(docs.sparkSession, self)
        schema = "lang_pred string, score double"
        texts = select_texts(docs, *extra_cols)
        return map_last_column(
            texts,
            lambda column: model.value.predict(column),
            schema,
            BYTES_AT_ONCE,
            TEXTS_AT_ONCE,
        )

    def keep_identified(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows whose language is identified with at least ``min_score``, preserving all columns.

        The score is relative to the known languages and is never below ``1 / len(languages)``. A text must therefore
        also reach ``MIN_FAMILIARITY``, which rejects unknown scripts and gibberish even with few known languages.
        A model with no languages cannot classify, so it only drops texts without letters.
        """
        if not self.languages:
            return docs.where(F.col("text").rlike(LETTER))
        model = share(docs.sparkSession, self)

        def check(column: pa.Array) -> list[np.ndarray]:
            return [model.value.is_identified(column, min_score)]

        texts = select_texts(docs, F.struct("*").alias("row"))
        return (
            map_last_column(texts, check, "kept boolean", BYTES_AT_ONCE, TEXTS_AT_ONCE)
            .where("kept")
            .select("row.*")
        )

    def is_identified(self, texts: pa.Array, min_score: float) -> np.ndarray:
        """Check that each of up to ``TEXTS_AT_ONCE`` texts has a letter and meets both score and familiarity limits.

        Familiarity is the sum of the regression outputs, whose training target is one. That sum is low for very short
        texts, so landmark n-gram coverage is used instead whenever it is higher.
        """
        spectra = NgramSpectra.of(texts)
        outputs = self.landmarks.kernel(spectra) @ self.weights
        familiarity = np.maximum(outputs.sum(axis=1), self.landmarks.coverage(spectra))
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        return (
            has_letter
            & (familiarity >= MIN_FAMILIARITY)
            & (_top_probability(outputs).round(6) >= min_score)
        )

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the predicted language and score for up to ``TEXTS_AT_ONCE`` texts."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        outputs = self.landmarks.kernel(NgramSpectra.of(texts)) @ self.weights
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        labels = np.where(
            has_letter,
            np.array(self.languages, object)[outputs.argmax(axis=1)],
            UNDETERMINED,
        )
        return labels.tolist(), np.where(
            has_letter, _top_probability(outputs).round(6), 0.0
        )


def fit_language_identifier(
    docs: DataFrame,
    sample_per_language: int = 2000,
    landmarks: int = 192,
    ridge: float = 0.01,
) -> LanguageIdentifier:
    """Fit a classifier for ``lang`` on a stratified sample of about ``sample_per_language`` texts per language.

    Rows with a null language or no letters are excluded. The ``landmarks`` are split evenly across languages,
    with at least one each. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select("doc_id", F.col("lang").cast("string"), "text").where(
        F.isnotnull("lang")
    )
    language_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    if not language_counts:
        return LanguageIdentifier()

    # Within each language, the sampling rank is uniformly distributed between zero and the row count.
    sample_rank = deterministic_uniform() * _lookup_by_language(language_counts)
    selected = labelled.where(
        (sample_rank < sample_per_language) & F.col("text").rlike(LETTER)
    )
    sample = materialize(selected.select("lang", sample_rank.alias("turn"), "text"))
    min_ranks = dict(sample.groupBy("lang").agg(F.min("turn")).collect())
    if not min_ranks:
        return LanguageIdentifier()

    languages = sorted(min_ranks)
    relative_rank = F.col("turn") - _lookup_by_language(min_ranks)
    basis, kernel = _build_landmarks(
        sample.orderBy(relative_rank, "text").limit(max(landmarks, len(languages)))
    )
    gram, moments = _normal_equations(sample, basis, languages)
    return LanguageIdentifier(
        languages, basis, _solve_ridge(kernel, gram, moments, ridge)
    )


def _lookup_by_language(values: Mapping[str, float]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col("lang")
    ]


def _build_landmarks(docs: DataFrame) -> tuple[Landmarks, np.ndarray]:
    """Build the landmarks and their pairwise kernel matrix. Spectrum size is bounded regardless of text length."""

    def extract_slots(texts: pa.Array) -> list[pa.Array]:
        spectra = NgramSpectra.of(texts)
        return [to_lists(spectra.slots, spectra.bounds)]

    rows = map_last_column(
        docs.select("text"),
        extract_slots,
        "slots array<int>",
        BYTES_AT_ONCE,
        TEXTS_AT_ONCE,
    )
    slot_lists = rows.toArrow()["slots"].combine_chunks()
    landmarks = Landmarks(NgramSpectra(*from_lists(slot_lists)))
    blocks = (
        slot_lists[start : start + TEXTS_AT_ONCE]
        for start in range(0, len(slot_lists), TEXTS_AT_ONCE)
    )
    return landmarks, np.vstack(
        [landmarks.kernel(NgramSpectra(*from_lists(block))) for block in blocks]
    )


def _normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: list[str]
) -> list[np.ndarray]:
    """Compute ``K'K`` and ``K'Y`` for the sample-to-landmark kernel ``K`` and the one-hot targets ``Y``."""
    shared_landmarks = share(sample.sparkSession, landmarks)
    shape = (len(landmarks.norms), len(landmarks.norms) + len(languages))

    def sum_products(batches: Batches) -> np.ndarray:
        total = np.zeros(shape)
        for batch in slices(batches, BYTES_AT_ONCE, TEXTS_AT_ONCE):
            kernel = shared_landmarks.value.kernel(NgramSpectra.of(batch["text"]))
            targets = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[
                :, None
            ] == np.arange(len(languages))
            total += kernel.T @ np.hstack([kernel, targets])
        return total.ravel()

    sums = sum_partition_vectors(
        sample.select("lang", "text"), sum_products, shape[0] * shape[1], np.float64
    )
    return np.hsplit(sums.reshape(shape), [shape[0]])


def _solve_ridge(
    landmark_kernel: np.ndarray, gram: np.ndarray, moments: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve ridge regression on the Nystroem features, dropping null directions caused by duplicate landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_nonzero = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    system = whitening.T @ gram @ whitening + ridge * np.eye(is_nonzero.sum())
    return whitening @ np.linalg.solve(system, whitening.T @ moments)


def _top_probability(outputs: np.ndarray) -> np.ndarray:
    """Return the largest coordinate of each row's Euclidean projection onto the probability simplex."""
    descending = -np.sort(-outputs, axis=1)
    shift = (
        (np.cumsum(descending, axis=1) - 1) / np.arange(1, outputs.shape[1] + 1)
    ).max(axis=1)
    return np.clip(descending[:, 0] - shift, 0, 1)
