"""Tests for exact deduplication against SQL and Python reference implementations."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarterlake.llm import exact_dedup, jobs
from quarterlake.llm.duckdb_sql import EXACT_COPIES_SQL
from tests.llm.support import (
    assert_columns_match_sql,
    make_edge_case_documents,
    make_edge_case_rows,
    documents,
)
from tests.support import (
    in_order,
    get_plan_operators,
    get_physical_plan,
    collect_sorted_rows,
)


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    results = []
    for normalized_text, doc_ids in groups.items():
        doc_ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        results += [
            (doc_id, doc_ids[0], len(doc_ids), rank == 0, digest)
            for rank, doc_id in enumerate(doc_ids)
        ]
    return in_order(results)


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_columns_match_sql(
        jobs.exact_copies(spark, corpus_dir), EXACT_COPIES_SQL, corpus_dir
    )


@pytest.mark.parametrize("ranges", [1, 4, 50])
def test_edge_cases_match_reference_regardless_of_range_boundaries(spark, ranges):
    assert collect_sorted_rows(
        exact_dedup.mark_exact_duplicates(make_edge_case_documents(spark), ranges)
    ) == reference_exact_dedup(make_edge_case_rows())


def test_drop_duplicates_keeps_one_unchanged_row_per_group(spark):
    docs = make_edge_case_documents(spark)
    deduped_df = exact_dedup.drop_exact_duplicates(docs, ranges=50)
    expected = [
        (doc_id,)
        for doc_id, _, _, is_kept, _ in reference_exact_dedup(make_edge_case_rows())
        if is_kept
    ]
    assert deduped_df.dtypes == docs.dtypes and set(
        collect_sorted_rows(deduped_df)
    ) <= set(collect_sorted_rows(docs))
    assert collect_sorted_rows(deduped_df.select("doc_id")) == in_order(expected)


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.mark_exact_duplicates(documents(spark, [])).count() == 0


def test_hot_key_and_common_prefix_are_balanced_in_one_shuffle_without_udfs(spark):
    text = F.concat(
        F.repeat(F.lit("same opening "), 50),
        F.when(F.col("id") % 2 == 0, "copy").otherwise(F.hex("id")),
    )
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"))
    runs_df = exact_dedup._sorted_runs(docs, ranges=12)
    assert get_plan_operators(runs_df).count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(runs_df)
    )
    assert max(dict(runs_df.groupBy("range").count().collect()).values()) < 1000

    duplicates_df = exact_dedup.mark_exact_duplicates(docs, ranges=12).where(
        "group_size > 1"
    )
    counts_df = duplicates_df.groupBy("keep_id", "group_size", "kept").count()
    assert collect_sorted_rows(counts_df) == [
        (0, 3000, False, 2999),
        (0, 3000, True, 1),
    ]
