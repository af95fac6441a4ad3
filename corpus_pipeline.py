"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve their input
columns, including arbitrary extra ones. No stage truncates texts, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlake.llm import exact_dedup, pii, simhash
from quarterlake.llm.corpus import read_documents
from quarterlake.llm.defaults import get_surrogate_key, pack_training_sequences
from quarterlake.llm.language_id import fit_language_identifier
from quarterlake.session import make_scratch_path, temporary_stages
from quarterlake.sources import storage
from quarterlake.sources.editions import VersionedFolder

# Low enough to keep a text that mixes two or three known languages.
MIN_LANGUAGE_SCORE = 1 / 3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages labelled in ``docs``.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` only excludes the row from training.
    Duplicate rows are either all kept or all dropped.
    """
    return fit_language_identifier(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the row with the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster of SimHash fingerprints.

    Null texts and texts with no words form one cluster, null ids sort last, and identical rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values, without dropping any rows.

    Null and empty texts are unchanged, and duplicate rows get the same replacements.
    """
    return pii.pseudonymize_documents(docs, get_surrogate_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the texts, returning one row per sequence segment with its token ids.

    A null or empty text yields only the end token. Duplicate rows are each packed.
    """
    return pack_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each output as Parquet for the next stage.

    Checkpoints are written under ``folder``, a new one by default. Reusing the folder of an earlier run on the same
    ``sf_dir`` resumes after the last completed stage, so use a new folder if the documents or settings change.
    """
    folder = storage.qualify_path(spark, folder or make_scratch_path(spark, "pipeline"))
    source = str(sf_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        checkpoint = VersionedFolder(f"{folder}/{name}")
        if (checkpoint.current() or {}).get("source") != source:
            version = checkpoint.new_name()
            with temporary_stages(spark):
                stage(spark, docs, sf_dir).write.parquet(checkpoint.path(version))
            checkpoint.publish(edition=version, source=source)
        source = checkpoint.current()["edition"]
        docs = spark.read.parquet(checkpoint.path(source))
    return docs
