"""Per-folder JSON manifests that map each file name to the version seen at download time.

Versions are opaque strings. They are compared for equality and never parsed as dates.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.strict_json import parse_object_members
from quarterlake.operators.relational import dedupe_by_key, union_all
from quarterlake.operators.rows import Record

MANIFEST_FILE = "_manifest.json"
FILE_KEY = ["folder_id", "file_name"]


def parse_manifests(files_df: DataFrame) -> DataFrame:
    """Parse the manifests in ``files_df`` into ``folder_id, file_name, version`` rows.

    A malformed manifest is treated as empty, so its folder is downloaded again. If a file name is
    duplicated, the last entry is kept.
    """
    manifests_df = files_df.where(F.col("file_name") == MANIFEST_FILE)
    members = F.posexplode(parse_object_members("body")).alias(
        "position", "file_name", "version"
    )
    return dedupe_by_key(
        manifests_df.select("folder_id", members), FILE_KEY, ["position"]
    ).drop("position")


def flag_files(files_df: DataFrame, lookup_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking the files present in ``lookup_df``, which must have one row per file."""
    flags_df = lookup_df.select(*FILE_KEY, F.lit(True).alias(flag_col))
    return files_df.join(flags_df, FILE_KEY, "left").fillna(False, [flag_col])


def update_manifest(
    manifest_df: DataFrame, fetched_df: DataFrame, removed_df: DataFrame
) -> DataFrame:
    """Return the manifest entries after upserting ``fetched_df`` and deleting ``removed_df``."""
    changed_keys_df = union_all(
        [fetched_df.select(*FILE_KEY), removed_df.select(*FILE_KEY)]
    )
    return manifest_df.join(changed_keys_df, FILE_KEY, "left_anti").unionByName(
        fetched_df.select(*FILE_KEY, "version")
    )


def serialize_manifest(entries: Iterable[Record]) -> Iterator[bytes]:
    """Stream a manifest as JSON chunks, so a folder's entries do not have to fit in memory."""
    yield b"{"
    for index, entry in enumerate(entries):
        member = f"{json.dumps(entry['file_name'])}: {json.dumps(entry['version'])}"
        yield f"{',' if index else ''}\n  {member}".encode()
    yield b"\n}\n"
