"""Tests for file sources, warehouse tables and merge tables. The malformed files are synthetic."""

from collections import defaultdict
from functools import partial

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarterlake.operators.relational import dedupe_by_key
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.session import make_scratch_path
from quarterlake.sources import documents, editions, storage, tsv
from quarterlake.sources.merge_table import AppendTable, MergeTable
from quarterlake.sources.warehouse import Warehouse
from tests.support import (
    in_order,
    local,
    get_plan_operators,
    get_physical_plan,
    collect_sorted_rows,
)

SPARK_ERRORS = (PySparkException, Py4JJavaError)
RAGGED_FILE = (
    '\n \t\r\n A \tB\r"a\t\\"b\n#x\t \n\t\n\x00q\x00\t\nshort\r\n1\t2\t3\nA\tB'
)
RAGGED_ROWS = [
    ('"a', '\\"b'),
    ("#x", " "),
    ("\x00q\x00", None),
    ("short", None),
    ("1", "2"),
    ("A", "B"),
]


def write_file(folder, text, name="table.txt"):
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def test_tsv_files_and_body_columns_parse_identically(spark, tmp_path):
    assert collect_sorted_rows(
        tsv.scan_tsv_schema(spark, write_file(tmp_path, RAGGED_FILE), ["a", "b"])
    ) == in_order(RAGGED_ROWS)
    bodies_df = create_literal_dataframe(
        spark, [(RAGGED_FILE,), ("",), ("a\tb",)], "body string"
    )
    assert collect_sorted_rows(
        tsv.parse_bodies(bodies_df, ["a", "b"], lines_per_piece=4)
    ) == in_order(RAGGED_ROWS)


@settings(
    max_examples=300,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(text=st.text(" \t\r\naé", max_size=30), piece_bytes=st.integers(1, 12))
def test_file_splits_contain_each_data_line_exactly_once(
    tmp_path, monkeypatch, text, piece_bytes
):
    def get_nonblank_lines(content):
        return [line for line in content.splitlines() if line.strip()]

    monkeypatch.setattr(storage, "BLOCK_BYTES", 5)
    with storage.open_text(write_file(tmp_path, text)) as file:
        offsets = range(0, file.size + 1, piece_bytes)
        splits = [
            file.piece(start, stop)
            for start, stop in zip(offsets, [*offsets[1:], None])
        ]
    assert [
        file.header,
        *(line for split in splits for line in get_nonblank_lines(split)),
    ] == (get_nonblank_lines(text) or [None])
    if file.header:
        line_break_count = sum(len(f"{split}.".splitlines()) - 1 for split in splits)
        assert file.header_line_no + line_break_count == len(f"{text}.".splitlines())


def test_inserted_column_fails_header_check_and_shifts_values_when_unchecked(
    spark, tmp_path
):
    path = write_file(tmp_path, "a\tnew\tb\n1\t2\t3")
    with pytest.raises(tsv.HeaderMismatch):
        tsv.scan_tsv_schema(spark, path, ["a", "b"])
    assert collect_sorted_rows(
        tsv.scan_tsv_schema(spark, path, ["a", "b"], check_header=False)
    ) == [("1", "2")]


def test_header_is_validated_in_every_part_file(spark, tmp_path):
    write_file(tmp_path, "a\tb\n1\t2", "part-1")
    write_file(tmp_path, "b\ta\n2\t1", "part-2")
    with pytest.raises(SPARK_ERRORS):
        tsv.scan_tsv_schema(spark, str(tmp_path), ["a", "b"]).collect()


def test_header_names_are_trimmed_and_first_duplicate_takes_precedence(spark, tmp_path):
    df = tsv.scan_tsv_header(
        spark,
        write_file(tmp_path, " Code \tx.y\tcode\n01\t \t02"),
        required=["code", "text"],
    )
    assert df.first().asDict() == {
        "code": "01",
        "x.y": " ",
        "code_3": "02",
        "text": None,
    }
    assert tsv.scan_tsv_header(
        spark, write_file(tmp_path, "", "empty"), required=["code"]
    ).columns == ["code"]


FIELDS = st.none() | st.text(
    ' \t\r\n"\\#%+N,\x00\x1f\ufeff\u00a0é\U0001f600a', max_size=4
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(st.tuples(FIELDS, FIELDS), min_size=150, max_size=200))
def test_tsv_round_trip_preserves_rows_and_values(spark, rows):
    path = make_scratch_path(spark, "round-trip")
    tsv.write_tsv(create_literal_dataframe(spark, rows, "a string, b string"), path)
    assert collect_sorted_rows(
        tsv.scan_tsv_schema(spark, path, ["a", "b"])
    ) == in_order(rows)


def test_empty_json_array_preserves_declared_columns(spark, tmp_path):
    path = write_file(tmp_path, '{\n "data": []\n}')
    records_df = documents.scan_json_document(
        spark, path, "data array<struct<Year: int>>"
    ).select(F.inline("data"))
    assert (records_df.columns, records_df.count()) == (["Year"], 0)


@pytest.mark.parametrize(
    ("uri", "address", "top"),
    [
        ("s3a://bucket/a b/%41", "s3://bucket/", "bucket"),
        ("hdfs://names:8020/bucket/a b/%41", "hdfs://names:8020/", "/"),
    ],
)
def test_spark_uris_resolve_to_matching_remote_filesystem_paths(
    tmp_path, monkeypatch, uri, address, top
):
    fake_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setitem(storage._CONNECTIONS, address, (fake_fs, top))
    storage.write_atomically(uri, [b"text"])
    assert (
        storage.read_text(uri)
        == (tmp_path / "bucket" / "a b" / "%41").read_text()
        == "text"
    )


def test_interrupted_write_preserves_original_and_leaves_no_temp_files(tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise OSError("connection lost")

    path = f"file:{tmp_path}/figures.gz"
    assert storage.write_atomically(path, [b"old ", b"bytes"]) == 9
    with pytest.raises(OSError, match="connection lost"):
        storage.write_atomically(path, yield_chunk_then_fail())
    assert [(file.name, file.read_bytes()) for file in tmp_path.iterdir()] == [
        ("figures.gz", b"old bytes")
    ]


def test_failed_replace_is_not_visible_to_readers(spark, warehouse):
    warehouse.replace("gold_numbers", spark.range(3))
    with pytest.raises(SPARK_ERRORS):
        warehouse.replace(
            "gold_numbers", spark.range(100).where("assert_true(id < 99) IS NULL")
        )
    assert spark.table(warehouse.qualified_name("gold_numbers")).count() == 3


def test_views_reflect_replaced_tables_across_schema_changes(spark, warehouse):
    warehouse.replace("gold_numbers", spark.range(3))
    warehouse.publish_view(
        "vw_total",
        f"SELECT sum(id) AS total FROM {warehouse.qualified_name('gold_numbers')}",
    )
    for df, expected_total in [
        (spark.range(5), 10),
        (spark.range(2).withColumn("with space", F.lit("x")), 1),
    ]:
        assert warehouse.replace("gold_numbers", df).columns == df.columns
        assert (
            spark.table(warehouse.qualified_name("vw_total")).first()[0]
            == expected_total
        )


def test_tables_are_recovered_from_files_without_catalog_entries(
    spark, tmp_path, warehouse
):
    root = str(tmp_path / "a folder")
    Warehouse(spark, root, warehouse.schemas).replace("silver_numbers", spark.range(4))
    assert (
        Warehouse(spark, root, Warehouse.scratch(spark).schemas)
        .read("silver_numbers")
        .count()
        == 4
    )


def test_replace_rejects_table_not_created_by_warehouse(spark, warehouse):
    warehouse.create_schemas("gold")
    spark.range(2).write.saveAsTable(
        warehouse.qualified_name("gold_theirs"), path=make_scratch_path(spark, "theirs")
    )
    with pytest.raises(ValueError, match="not created by a warehouse"):
        warehouse.replace("gold_theirs", spark.range(9))
    assert spark.table(warehouse.qualified_name("gold_theirs")).count() == 2


def test_group_by_on_bucketed_table_avoids_shuffle(spark, warehouse):
    bucketed_warehouse = Warehouse(spark, warehouse.root, warehouse.schemas, buckets=4)
    for size in (10, 20):
        counts_df = (
            bucketed_warehouse.replace(
                "gold_numbers", spark.range(size), bucket_by=["id"]
            )
            .groupBy("id")
            .count()
        )
        assert "Exchange" not in get_physical_plan(counts_df)
        assert counts_df.count() == size


def test_export_partitions_by_column_and_overwrites_previous_export(spark, warehouse):
    warehouse.export(
        "gold_wide",
        create_literal_dataframe(spark, [(1999, "old")], "year int, note string"),
        "year",
    )
    exported_df = warehouse.export(
        "gold_wide",
        create_literal_dataframe(
            spark, [(2001, "a"), (2002, "b")], "year int, note string"
        ),
        "year",
    )
    assert collect_sorted_rows(exported_df) == [(2001, "a"), (2002, "b")]
    assert {local(file).parent.name for file in exported_df.inputFiles()} == {
        "year=2001",
        "year=2002",
    }
    assert collect_sorted_rows(
        spark.sql(
            f"SELECT note FROM {warehouse.qualified_name('gold_wide')} WHERE year = 2002"
        )
    ) == [("b",)]


def test_append_ignores_replayed_batches(spark, warehouse):
    table = AppendTable(warehouse, "silver_log")
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(spark.table(warehouse.qualified_name("silver_log"))) == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(table.batch(0)) == [(0,)]


def make_versions_table(warehouse, partition_by="id % 4"):
    return MergeTable(
        warehouse,
        "gold_versions",
        ["id"],
        partial(dedupe_by_key, keys=["id"]),
        partition_by,
    )


@pytest.mark.parametrize("size", [8, 800_000])
def test_merge_upserts_by_key_and_rewrites_only_affected_partitions(
    spark, warehouse, size
):
    def get_data_files():
        return set(
            map(
                local,
                spark.table(warehouse.qualified_name("gold_versions")).inputFiles(),
            )
        )

    table = make_versions_table(warehouse)
    table.initialize(spark.range(size).withColumn("version", F.lit(0)))
    files_before_merge = get_data_files()
    table.merge(
        create_literal_dataframe(
            spark, [(1, 1), (size + 1, 1)], "id bigint, version int"
        ),
        0,
    )

    assert {file.parent.name for file in files_before_merge ^ get_data_files()} == {
        "part=1"
    }
    assert get_plan_operators(
        spark.table(warehouse.qualified_name("gold_versions"))
    ) == ["Scan", "ColumnarToRow"]
    stored_df = spark.read.parquet(*map(str, get_data_files()))
    assert stored_df.count() == size + 1 and collect_sorted_rows(
        stored_df.where("version = 1")
    ) == [(1, 1), (size + 1, 1)]


def test_merge_table_can_start_empty_and_preserves_partitioning_across_sessions(
    spark, warehouse, tmp_path
):
    root = str(tmp_path / "a folder")
    table = make_versions_table(Warehouse(spark, root, warehouse.schemas))
    for batch_id, size in enumerate([0, 8]):
        table.merge(spark.range(size).withColumn("version", F.lit(0)), batch_id)
        assert table.read().count() == size

    reopened_table = make_versions_table(
        Warehouse(spark.newSession(), root, Warehouse.scratch(spark).schemas),
        partition_by="id % 3",
    )
    reopened_table.merge(spark.range(7, 8).withColumn("version", F.lit(1)), 2)
    assert collect_sorted_rows(reopened_table.read()) == [
        (key, key // 7) for key in range(8)
    ]


def test_run_reclaims_own_superseded_versions_and_only_lists_those_from_prior_runs(
    spark, warehouse, monkeypatch
):
    with monkeypatch.context() as prior_run_patch:
        prior_run_patch.setattr(editions, "_MADE_IN_THIS_RUN", defaultdict(list))
        prior_run_files = warehouse.replace("gold_numbers", spark.range(1)).inputFiles()
    log_table = AppendTable(warehouse, "silver_log")
    version_dfs = []
    for size in range(1, 6):
        version_dfs.append(warehouse.replace("gold_numbers", spark.range(size)))
        log_table.append(spark.range(1), size)

    retained_dirs = {
        local(file).parent for file in [*prior_run_files, *version_dfs[-2].inputFiles()]
    }
    assert {local(path) for path in warehouse.superseded()} == retained_dirs
    assert (
        version_dfs[-2].count(),
        version_dfs[-1].count(),
        log_table.read().count(),
    ) == (4, 5, 5)

    with pytest.raises(SPARK_ERRORS):
        warehouse.replace(
            "gold_numbers", spark.range(1).where("assert_true(id > 0) IS NULL")
        )
    reclaimed_by_table = warehouse.reclaim()
    assert reclaimed_by_table["gold_numbers"] > 0 == reclaimed_by_table["silver_log"]
    assert {local(path) for path in warehouse.superseded()} == {
        local(prior_run_files[0]).parent
    }
    assert (
        warehouse.read("gold_numbers").count(),
        warehouse.all_stored_rows("gold_numbers").count(),
    ) == (5, 6)
