"""Near-duplicate detection using SimHash fingerprints, BK-tree search and connected components.

Fingerprints are deduplicated and assigned to shards of bounded size, such that any two within the Hamming radius share
at least one shard. Each shard is indexed as a BK-tree and queried with its own members, so no matching pair is missed
and the work per fingerprint stays bounded as the corpus grows.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.batches import (
    Batches,
    from_lists,
    map_last_column,
    batch_slices,
    select_texts,
    to_lists,
)
from quarterlake.llm.bk_tree import BITS, BKForest
from quarterlake.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    build_star_links,
)
from quarterlake.llm.corpus import row_key
from quarterlake.operators.joins import join_lookup, salted_join
from quarterlake.session import materialize

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15
SHARD_SIZE = 2048
PROBES_PER_BLOCK = 256
NODES_PER_BATCH = 1 << 18
COMPARISONS_PER_BATCH = 1 << 20
# At 16 bytes per node, this caps the broadcast trees at 8 MB.
MAX_BROADCAST_NODES = 1 << 19


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. All shingles contribute regardless of text length, and tied bits are zero.
    Null and blank texts have fingerprint zero and are matched normally. Duplicate rows are preserved. Rows with null
    ids are linked too, but ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    docs_with_roots = materialize(
        _with_component_roots(select_texts(docs), shingle_words, radius)
    )
    component_ids = docs_with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_join(docs_with_roots, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id (nulls last) and preserving all columns."""
    docs_with_roots = _with_component_roots(
        select_texts(docs, row_key().alias("key")), shingle_words, radius
    )
    first_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))["key"]
    retained_keys = docs_with_roots.groupBy("root").agg(first_key.alias("key"))
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.join(retained_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the lowercased text's shingle hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        signed=True,
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = SHARD_SIZE,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return ``node, root`` edges with the same connectivity as all ``fingerprint`` pairs within ``radius``.

    If the trees total at most ``broadcast_nodes`` nodes, they are broadcast so the probes can be distributed across
    all cores. Larger forests already saturate the cluster, so each tree is searched in its existing partition.
    """
    if shard_size < 1 << radius:
        raise ValueError(
            f"A radius of {radius} needs shards of at least {1 << radius} fingerprints."
        )
    shards = _shard_fingerprints(
        materialize(fingerprints.select("fingerprint").distinct()), radius, shard_size
    )
    trees = materialize(
        shards.mapInArrow(
            _build_trees, "shard bigint, nodes array<bigint>, edges array<bigint>"
        )
    )

    block_starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(PROBES_PER_BLOCK))
    probes = F.transform(
        block_starts, lambda start: F.slice("nodes", start, PROBES_PER_BLOCK)
    )
    queries = trees.withColumn("probes", F.explode(probes))
    if (trees.agg(F.sum(F.size("nodes"))).first()[0] or 0) <= broadcast_nodes:
        probe_blocks = queries.select("shard", "probes").repartition(
            fingerprints.sparkSession.sparkContext.defaultParallelism
        )
        queries = probe_blocks.join(F.broadcast(trees), "shard")
    return queries.mapInArrow(partial(_search_trees, radius=radius), LINKS_SCHEMA)


def _with_component_roots(
    texts: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Replace the text column with its ``fingerprint`` and ``root``, the smallest fingerprint in its component."""

    def compute_fingerprints(column: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(text, shingle_words)
                for text in column.cast(pa.binary()).to_pylist()
            ]
        ]

    fingerprints = materialize(
        map_last_column(texts, compute_fingerprints, "fingerprint bigint")
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    return salted_join(fingerprints, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _shard_fingerprints(
    distinct_fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Group fingerprints into ``shard, members`` rows with two to ``shard_size`` members each.

    When the bits are split into ``radius + 1`` bands, any two fingerprints within the radius match in at least one
    band. Oversized shards are split again in the same way, using only the bits that vary among their members.
    """
    initial_masks = np.array(
        [(1 << np.arange(band, BITS, radius + 1)).sum() for band in range(radius + 1)]
    )
    pending = distinct_fingerprints.select(
        "fingerprint", F.lit(0).alias("shard"), F.lit(initial_masks).alias("masks")
    )
    completed = []
    while True:
        masked = pending.select(
            "fingerprint", "shard", F.explode("masks").alias("mask")
        )
        shard_id = F.xxhash64(
            "shard", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        assignments = masked.select("fingerprint", shard_id.alias("shard"))
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        shard_stats = assignments.groupBy("shard").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_shards = shard_stats.where(F.col("size") > shard_size)
        oversized_shards = materialize(
            oversized_shards.select("shard", _band_masks(radius).alias("masks"))
        )
        if oversized_shards.count() == 0:
            break
        completed.append(
            join_lookup(assignments, oversized_shards, ["shard"], "left_anti")
        )
        pending = materialize(
            join_lookup(assignments, oversized_shards, ["shard"], "inner")
        )
    by_shard = reduce(DataFrame.unionByName, completed, assignments).groupBy("shard")
    return by_shard.agg(F.collect_set("fingerprint").alias("members")).where(
        F.size("members") > 1
    )


def _band_masks(radius: int) -> Column:
    """Distribute the set bits of ``varying`` round-robin across ``radius + 1`` band masks."""
    bits = F.expr(
        f"filter(transform(sequence(0, {BITS - 1}), at -> shiftleft(1L, at)), bit -> (varying & bit) != 0)"
    )

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % (radius + 1) == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(radius + 1))), build_mask)


def _build_trees(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in batch_slices(
            batch["members"].value_lengths().to_numpy(), NODES_PER_BATCH
        ):
            forest = BKForest.build(*from_lists(batch["members"][chunk]))
            nodes = to_lists(forest.nodes, forest.bounds)
            edges = to_lists(forest.edges, forest.bounds)
            yield pa.record_batch(
                {"shard": batch["shard"][chunk], "nodes": nodes, "edges": edges}
            )


def _search_trees(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        max_comparisons = (
            batch["nodes"].value_lengths().to_numpy()
            * batch["probes"].value_lengths().to_numpy()
        )
        for chunk in batch_slices(max_comparisons, COMPARISONS_PER_BATCH):
            (nodes, offsets), (edges, _) = from_lists(
                batch["nodes"][chunk]
            ), from_lists(batch["edges"][chunk])
            yield build_star_links(
                *BKForest(nodes, edges, offsets).search(
                    *from_lists(batch["probes"][chunk]), radius
                )
            )
