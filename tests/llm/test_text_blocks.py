"""Check that texts are sent to the context-mixing model compressed, in small batches, and only once."""

import uuid
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarterlake.llm.batches import SMALL_BATCHES, small_batches, select_texts
from quarterlake.llm.context_mixing import fit_context_model
from quarterlake.llm.text_packs import text_counts_to_table, pack, unpack_text_counts
from tests.llm.support import documents, generate_text
from tests.support import in_order


def test_packed_texts_round_trip_and_sum_duplicate_counts():
    partial_counts = [
        {b"": 2},
        {"völlig\n".encode(): 1, b"": 3, generate_text(1, 2000).encode(): 4},
    ]
    packs = pa.Table.from_pylist(list(map(pack, partial_counts)))
    actual = {
        row["text"].encode(): row["copies"]
        for row in text_counts_to_table(unpack_text_counts(packs)).to_pylist()
    }
    assert actual == sum(map(Counter, partial_counts), Counter())
    assert packs.nbytes < sum(map(len, actual)) / 2


def test_reused_and_fetched_blocks_score_identically_and_duplicates_are_computed_once(
    spark,
):
    def score_with_call_ids(coder, texts):
        return [coder.code_lengths(texts)[0], [uuid.uuid4().hex for _ in texts]]

    rows = [(number, generate_text(number % 20)) for number in range(60)] + [
        (None, None),
        (3, generate_text(3)),
        (7, generate_text(7).upper()),
    ]
    texts = select_texts(documents(spark, rows))
    is_training = F.expr("doc_id < 50")
    model = fit_context_model(texts.where(is_training), table_bits=8)
    schema = "bits double, call string"
    reused, fetched = (
        model.map_texts(texts, score_with_call_ids, schema, predicate).collect()
        for predicate in (is_training, None)
    )

    assert Counter(row.doc_id for row in reused) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert in_order(row[:2] for row in reused) == in_order(row[:2] for row in fetched)
    assert all(row.bits > 0 for row in reused)
    assert len({row.call for row in fetched}) == len({text for _, text in rows})


def test_small_batches_limits_batch_size_and_restores_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    original_conf = list(map(spark.conf.get, SMALL_BATCHES))
    texts = spark.range(2000, numPartitions=1).select(F.repeat(F.lit("word "), 2000))
    with small_batches(spark):
        batch_sizes = [
            row.size
            for row in texts.mapInArrow(get_batch_sizes, "size bigint").collect()
        ]
    assert max(batch_sizes) < 7 << 20 and sum(batch_sizes) >= 20_000_000
    assert list(map(spark.conf.get, SMALL_BATCHES)) == original_conf
