"""Tests for the helpers that batch work and distribute models to executors."""

import subprocess
import sys

import numpy as np
import pyarrow.parquet as pq

import quarterlake
from quarterlake.llm.batches import VECTOR_CHUNK, batch_slices, sum_partition_vectors


def test_batch_slices_respect_budget_without_dropping_items():
    slices = batch_slices(np.array([3, 3, 50, 0, 0, 0, 0, 4]), budget=6, max_items=3)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 8)]


def test_sums_vectors_across_partitions(spark):
    size = 2 * VECTOR_CHUNK + 5

    def compute_vector(batches):
        return np.arange(size) * sum(map(len, batches))

    assert np.array_equal(
        sum_partition_vectors(
            spark.range(7, numPartitions=9), compute_vector, size, np.int64
        ),
        np.arange(size) * 7,
    )


def test_cli_runs_model_without_package_installed_on_workers(tiny_dir, tmp_path):
    script = f"""
import pathlib, runpy, sys
sys.path.append(str(pathlib.Path({quarterlake.__file__!r}).parents[1]))
runpy.run_module("quarterlake.llm", run_name="__main__")
"""
    command = [
        sys.executable,
        "-c",
        script,
        "language_id",
        tiny_dir,
        "--output",
        "languages",
    ]
    subprocess.run(command, cwd=tmp_path, check=True, capture_output=True, timeout=300)
    assert len(pq.read_table(tmp_path / "languages")) == len(
        pq.read_table(f"{tiny_dir}/documents.parquet")
    )
