"""Document table readers, fold assignment and bounded sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table from ``data_dir``."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(text_or_empty()))
    )


def deterministic_uniform() -> Column:
    """Hash ``doc_id`` to a value in [0, 1) that is stable across retries and repartitioning."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest id hashes. A prefilter keeps nearly all others out of the shuffle."""
    threshold = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(deterministic_uniform() < threshold)
        .orderBy(deterministic_uniform())
        .limit(max_rows)
    )


def limit_by_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Return as many complete documents from a bounded ``sample`` as fit in ``max_bytes``, taken in id hash order."""
    size = F.octet_length(text_or_empty()) + 1
    window = Window.orderBy(deterministic_uniform(), "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_df = sample.where(size <= max_bytes).select(
        F.struct("*").alias("row"), F.sum(size).over(window).alias("used")
    )
    return cumulative_df.where(F.col("used") <= max_bytes).select("row.*")
