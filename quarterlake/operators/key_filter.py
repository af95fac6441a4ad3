"""Bloom filters that identify rows with no match in another table, without shuffling the probe side.

The filter is blocked: each key sets three bits of a 64-bit word, and the masks of a group of keys are ORed
together. There are no false negatives, but false positives are possible, so an exact check must follow.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAY_MATCH = "_may_match"
MAX_BROADCAST_WORDS = 1 << 19


def flag_by_broadcast(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``MAY_MATCH`` using a size-capped broadcast filter. False positives increase beyond two million keys."""
    key_hash = _key_hash(rows, build_df, keys)
    group = F.pmod(F.shiftright(key_hash, 18), MAX_BROADCAST_WORDS)
    words = F.broadcast(
        _words(build_df.withColumn("_group", group), "_group", key_hash)
    )
    return _flag_possible_matches(
        rows.withColumn("_group", group), words, "_group", key_hash
    ).drop("_group")


def flag_by_first_key(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``MAY_MATCH`` using one word per value of the first key. Rows already partitioned by it are not shuffled."""
    key_hash = _key_hash(rows, build_df, keys)
    return _flag_possible_matches(
        rows, _words(build_df, keys[0], key_hash), keys[0], key_hash
    )


def _key_hash(rows: DataFrame, build_df: DataFrame, keys: Sequence[str]) -> Column:
    common_schema = rows.select(*keys).union(build_df.select(*keys)).schema
    return F.xxhash64(*(F.col(key).cast(common_schema[key].dataType) for key in keys))


def _bloom_mask(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions),
    )


def _words(build_df: DataFrame, group: str, key_hash: Column) -> DataFrame:
    return build_df.groupBy(group).agg(F.bit_or(_bloom_mask(key_hash)).alias("_word"))


def _flag_possible_matches(
    rows: DataFrame, words: DataFrame, group: str, key_hash: Column
) -> DataFrame:
    missing_bits = _bloom_mask(key_hash).bitwiseAND(F.bitwise_not("_word"))
    return rows.join(words, group, "left").select(
        *rows.columns, missing_bits.eqNullSafe(0).alias(MAY_MATCH)
    )
