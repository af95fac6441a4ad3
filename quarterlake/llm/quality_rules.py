"""Quality filtering by multivariate outlier detection within peer groups, rather than by fixed thresholds.

Each text is summarised by a few counts, transformed to be approximately normally distributed for typical documents.
A peer group contains the documents with the same language and source. Its location and covariance are estimated
robustly, so that low-quality documents cannot mask themselves by inflating the covariance.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.batches import map_last_column, select_texts
from quarterlake.llm.mcd import RobustCovariance, chi_square_quantile
from quarterlake.operators.joins import join_lookup
from quarterlake.session import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
SYMBOLS = b"#*$%&|<>"
UPPERCASE_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Whitespace and UTF-8 continuation bytes.
NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

REPEATED_WORDS_EXPR = "asin(sqrt(n_repeat_words / n_words))"
DUPLICATE_LINES_EXPR = "asin(sqrt(n_dup_lines / n_lines))"
# Maps each transformed statistic to its resolution: a difference too small to indicate a change in quality.
# The arcsine square root transform stabilises the variance of a proportion.
STATISTICS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    REPEATED_WORDS_EXPR: 0.12,
    DUPLICATE_LINES_EXPR: 0.2,
}
# The repetition statistics use their fixed resolutions only for fitting. Scoring uses each document's own standard
# error, 0.5 / sqrt(n) for n trials. A trial is one line, or the pair of word n-grams that forms one repeat.
PER_DOCUMENT_RESOLUTIONS = {
    REPEATED_WORDS_EXPR: f"0.5 / sqrt(n_words / {2 * WINDOW_WORDS})",
    DUPLICATE_LINES_EXPR: "0.5 / sqrt(n_lines)",
}
PEER_LEVELS = (("lang", "source"), ("lang",), ())


def compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the ``COUNT_COLUMNS`` for a UTF-8 text. Blank lines are ignored, and only A-Z count as uppercase."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ngrams = list(zip(*(words[start:] for start in range(WINDOW_WORDS))))
    ngram_counts = Counter(ngrams)
    n_repeat_words = 0
    if len(ngram_counts) < len(ngrams):
        is_repeated = (
            np.fromiter(map(ngram_counts.get, ngrams), np.int64, len(ngrams)) > 1
        )
        n_repeat_words = np.count_nonzero(
            np.convolve(is_repeated, np.ones(WINDOW_WORDS))
        )
    return (
        len(words),
        len(text.translate(None, NON_WORD_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(lines),
        len(text) - len(text.translate(None, UPPERCASE_LETTERS)),
    )


def flag_outliers(
    docs: DataFrame,
    tail_probability: float = 1e-8,
    support_fraction: float = 0.75,
    min_peers: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``distance`` and ``peers`` for every row.

    Texts are not truncated. A text fails the base rules, and is excluded from fitting, if it is null or empty, has
    fewer than 50 words, or has over half its words in repeated word trigrams. Any other text is kept unless the
    chi-square p-value of its squared robust ``distance`` is below ``tail_probability``. The default is very small
    because real data has heavier tails than a normal distribution. Longer texts get a smaller sampling error
    allowance for repetition.

    The peer group (``peers``) is the language and source if that group has at least ``min_peers`` distinct vectors,
    falling back to the language and then the whole corpus. If the corpus is also too small, the distance is null and
    the text is kept. A null language or source is treated as a separate value. Duplicate rows are preserved but count
    as one peer, and rows tied on distance get equal weight. Null ids are preserved, other columns are ignored, and
    empty input returns an empty DataFrame.
    """

    def compute_batch_counts(texts: pa.Array) -> list[np.ndarray]:
        return list(
            np.array(
                [
                    compute_text_counts(text)
                    for text in texts.cast(pa.binary()).to_pylist()
                ]
            ).T
        )

    texts = select_texts(
        docs, F.array(*map(_peer_group_key, PEER_LEVELS)).alias("groups")
    )
    doc_counts = materialize(
        map_last_column(
            texts,
            compute_batch_counts,
            ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        )
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    df = doc_counts.withColumns(
        {
            "base_failed": base_failed,
            "vector": F.when(~base_failed, F.array(*map(F.expr, STATISTICS))),
        }
    )

    estimator = RobustCovariance(list(STATISTICS.values()), support_fraction, min_peers)
    estimates = estimator.fit(
        df.where(~base_failed).select(F.explode("groups").alias("group"), "vector")
    )
    df = join_lookup(df, _most_specific_estimates(doc_counts, estimates), ["groups"])
    resolutions = F.array(
        *(
            F.expr(PER_DOCUMENT_RESOLUTIONS.get(statistic, f"{default}D"))
            for statistic, default in STATISTICS.items()
        )
    )
    df = df.withColumn(
        "distance",
        F.round(
            F.sqrt(estimator.squared_distance_at(F.when(~base_failed, resolutions))), 6
        ),
    )
    is_outlier = F.coalesce(
        F.col("distance") ** 2
        > chi_square_quantile(1 - tail_probability, len(STATISTICS)),
        F.lit(False),
    )
    passes_rules = (~F.col("base_failed") & ~is_outlier).alias("kept")
    return df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_rules,
        "distance",
        F.col("group").alias("peers"),
    )


def _peer_group_key(keys: tuple[str, ...]) -> Column:
    """Serialise the values of the ``keys`` columns as a JSON array."""
    return F.to_json(
        F.array(*(F.col(key).cast("string") for key in keys)).cast("array<string>")
    )


def _most_specific_estimates(doc_counts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return the estimate of the first (most specific) fitted group in each distinct ``groups`` array."""
    candidates = (
        doc_counts.select("groups")
        .distinct()
        .select("groups", F.posexplode("groups").alias("level", "group"))
    )
    fitted_groups = join_lookup(candidates, estimates, ["group"], "inner")
    most_specific = F.min_by(F.struct("group", "centre", "whitening"), "level").alias(
        "first"
    )
    return materialize(
        fitted_groups.groupBy("groups").agg(most_specific).select("groups", "first.*")
    )
