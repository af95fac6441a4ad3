"""Broadcast and salted joins between a large, possibly skewed table and a lookup table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.operators.relational import folder_scoped_columns
from quarterlake.session import estimate_size_bytes, materialize, get_shuffle_partitions

BROADCAST_BYTES_CONFIG_KEY = "spark.quarterlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64
# Skip the job that measures a lookup if its files are this many times smaller than the broadcast threshold.
MAX_EXPANSION_FACTOR = 1000
SALTS_PER_PARTITION = 4
MAX_SALTS = 1 << 16
BUCKETS_PER_CORE = 8
DETAILS_PER_BUCKET = 64


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether the lookup's estimated in-memory size is at most ``spark.quarterlake.broadcastBytes``.

    File size decides the clear cases. Otherwise a job measures the rows, because Parquet data
    can expand to fifty times its size on disk.
    """
    threshold = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_BYTES_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    size_bytes = estimate_size_bytes(lookup_df)
    if size_bytes > threshold or size_bytes * MAX_EXPANSION_FACTOR <= threshold:
        return size_bytes <= threshold
    row_bytes = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    return (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left, inner, semi or anti join, salting the hot keys of ``df`` to spread them across tasks.

    An initial pass over ``df`` counts the keys, and each hot key's lookup rows are replicated for all its salts.
    The salt is a hash of the row and its partition ID, so it is stable across task retries and also separates
    duplicate rows from different partitions.
    """
    schema = df.schema.toNullable()
    key_hash = F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))
    df, lookup_df = (
        input_df.withColumn("_key", key_hash) for input_df in (df, lookup_df)
    )
    num_salts = _salt_count_by_key(df)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64("*", F.spark_partition_id()), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_key")
        .join(replicated_df.drop("_key"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _salt_count_by_key(df: DataFrame) -> Column:
    """Return the salt count for each ``_key``, proportional to its frequency and rounded up to a power of two.

    Fewer than ``MAX_SALTS`` keys can need more than one salt, and only those are collected to the driver.
    """
    total_salts = min(
        SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_SALTS
    )
    counts_df = df.groupBy("_key").count()
    target_salts = F.col("count") / counts_df.agg(F.sum("count")).scalar() * total_salts
    hot_keys_df = counts_df.select(
        "_key", F.ceil(F.log2(target_salts)).alias("doublings")
    ).where("doublings > 0")
    keys_by_salt_count = defaultdict(list)
    for key, exponent in hot_keys_df.collect():
        keys_by_salt_count[1 << exponent].append(f"{key}L")
    cases = (
        F.when(F.expr(f"_key IN ({', '.join(keys)})"), num_salts)
        for num_salts, keys in keys_by_salt_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, and a salted join otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def join_lookups(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left join each lookup on its key column; unmatched rows are kept with nulls.

    A lookup that is too large to broadcast uses a regular join, leaving skew to adaptive query execution.
    Salting would require an extra pass over the left side for each join.
    """
    for key, lookup_df in lookups.items():
        df = df.join(
            F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df,
            folder_scoped_columns(lookup_df, key),
            "left",
        )
    return df


def fan_out_join(
    df: DataFrame, details_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to ``details_df``, which may have heavily skewed keys and duplicate rows, and is read twice.

    A hot key's detail rows are hashed into buckets and its left rows are replicated to each, to parallelise the join.
    """
    keys, max_buckets = (
        list(keys),
        BUCKETS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
    )
    num_buckets = F.least(
        F.ceil(F.count("*") / DETAILS_PER_BUCKET), F.lit(max_buckets)
    ).alias("_lanes")
    hot_keys_df = materialize(
        details_df.groupBy(*keys).agg(num_buckets).where("_lanes > 1")
    )

    def add_bucket_count(input_df: DataFrame) -> DataFrame:
        return join_lookup(input_df, hot_keys_df, keys).fillna(1, ["_lanes"])

    numbered_df = details_df.groupBy(*details_df.columns).agg(
        F.explode(F.sequence(F.lit(1), F.count("*"))).alias("_copy")
    )
    bucketed_df = add_bucket_count(numbered_df).select(
        *details_df.columns, F.pmod(F.xxhash64("*"), "_lanes").alias("_lane")
    )
    replicated_df = add_bucket_count(df).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    )
    joined_df = replicated_df.join(
        bucketed_df.withColumn("_found", F.lit(True)), [*keys, "_lane"], "left"
    )
    return joined_df.where("_found OR _lanes = 1").drop("_lane", "_lanes", "_found")
