"""Tests for the part files produced by the TSV writer."""

import pytest

from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.sources import tsv
from tests.support import in_order, collect_sorted_rows


@pytest.mark.parametrize("size", [0, 1, 50])
@pytest.mark.parametrize("shuffled", [False, True])
def test_each_part_file_is_plain_text_with_single_header(
    spark, tmp_path, size, shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    rows = [(str(n), None, 'a"b') for n in range(size)]
    df = create_literal_dataframe(session, rows, "a string, b string, c string")
    path = tmp_path / "file"
    tsv.write_tsv(df.repartition(7, "a") if shuffled else df, str(path))

    lines_by_part = [
        lines
        for part_file in path.glob("part-*.txt")
        if (lines := part_file.read_text().splitlines())
    ]
    assert {lines[0] for lines in lines_by_part} == {"a\tb\tc"}
    assert sorted(line for lines in lines_by_part for line in lines[1:]) == sorted(
        f'{n}\t\ta"b' for n in range(size)
    )
    assert collect_sorted_rows(
        tsv.scan_tsv_schema(session, str(path), ["a", "b", "c"])
    ) == in_order(rows)
