"""Production defaults shared by the jobs and the pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.llm.packing import pack_documents
from quarterlake.llm.tokens import WordEncoder, vocabulary_path

SURROGATE_KEY_SETTING = "spark.quarterlake.surrogateSecret"
TRIAL_SURROGATE_KEY = "trial key, not secret"

log = logging.getLogger(__name__)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for surrogates, falling back to a public key that is only suitable for trial runs."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can test guesses against the surrogates.",
            SURROGATE_KEY_SETTING,
        )
    return key or TRIAL_SURROGATE_KEY


def pack_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into sequences of at most 2048 tokens, returning each chunk's token ids and their checksum."""
    encoder = WordEncoder.from_file(vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    return pack_documents(docs, encoder, end_id=1).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
