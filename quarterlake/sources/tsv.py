"""Read and write the publisher's TSV format.

Lines end with LF, CR or CRLF, blank lines are skipped, the first line is the header and fields
are never quoted. Empty and missing fields are null, extra fields are ignored, and values are
never trimmed. Header names are trimmed and compared case-insensitively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from quarterlake.functions.text import quoted
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.sources import storage
from quarterlake.sources.inputs import build_string_schema

SEPARATOR = "\t"

# Marker file that write_tsv adds to its output folder to indicate that fields with the escape prefix are encoded.
ESCAPE_MARKER_FILE = "_escaped"
_ESCAPE_PREFIX = "%"
_ESCAPED_NULL = "%%"
_ROW_IDS_PER_TASK = 1 << 33
_MAX_TASKS = (1 << 31) - 1


class HeaderMismatch(ValueError):
    """Raised when a file's header differs from the expected schema, which would misalign its columns."""


def make_reader(spark: SparkSession, columns: Sequence[str]) -> DataFrameReader:
    """Create a reader that skips each file's header and maps fields to ``columns`` by position."""
    # Spark has no option to disable quoting, so use a quote character that cannot occur within a line.
    return (
        spark.read.format("csv")
        .schema(build_string_schema(columns))
        .options(sep=SEPARATOR, header=True, quote="\n")
    )


def split_lines(body: Column | str) -> Column:
    """Split a file's text into an array of non-blank lines, starting with the header."""
    return F.filter(_split_at_line_ends(body), _is_non_blank)


def explode_lines(df: DataFrame) -> DataFrame:
    """Explode the ``body`` column into one row per non-blank ``line``."""
    lines_df = df.withColumn("line", F.explode(_split_at_line_ends("body"))).drop(
        "body"
    )
    return lines_df.where(_is_non_blank(F.col("line")))


def extract_header_line(body: Column | str) -> Column:
    """Extract the first non-blank line of a file's text without splitting the rest."""
    return F.regexp_substr(body, F.lit(r"[\x00-\x20&&[^\r\n]]*+[^\x00-\x20][^\r\n]*+"))


def parse_header_names(line: Column | str) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    return F.transform(F.split(line, SEPARATOR), lambda name: F.lower(F.trim(name)))


def has_header(line: Column | str, columns: Sequence[str]) -> Column:
    """Check whether a header line lists exactly ``columns``. Evaluates to false for a file with no lines."""
    return parse_header_names(line).eqNullSafe(F.lit(list(columns)))


def parse_bodies(
    files_df: DataFrame, columns: Sequence[str], lines_per_piece: int = 2_000
) -> DataFrame:
    """Parse each file's ``body`` into ``columns``, with one row per line after the header.

    Files are split into chunks and rebalanced across tasks so that a large file does not cause skew.
    """
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.array_size("lines"), F.lit(2)), F.lit(lines_per_piece)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, lines_per_piece)
    )
    lines_df = (
        files_df.select(*passthrough_cols, split_lines("body").alias("lines"))
        .select(*passthrough_cols, F.explode_outer(chunks).alias("piece"))
        .hint("rebalance")
        .select(*passthrough_cols, F.explode("piece").alias("line"))
    )
    return split_fields(lines_df, columns)


def split_fields(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split the ``line`` column into fields and map them to ``columns`` by position."""
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    df = lines_df.select(*passthrough_cols, F.split("line", SEPARATOR).alias("fields"))
    return df.select(
        *passthrough_cols,
        *(
            F.nullif(F.get("fields", i), F.lit("")).alias(name)
            for i, name in enumerate(columns)
        ),
    )


def scan_tsv_schema(
    spark: SparkSession, path: str, columns: Sequence[str], check_header: bool = True
) -> DataFrame:
    """Read a TSV file or a folder of part files into the given string ``columns``.

    Raises :class:`HeaderMismatch` if the header differs. With ``check_header`` disabled, an inserted
    column silently shifts every value after it.
    """
    path = storage.qualify_path(spark, path)
    if not check_header:
        return _unescape_columns(path, make_reader(spark, columns).load(path))
    header = _read_header(path)
    if [name.strip(" ").lower() for name in header] != [
        name.lower() for name in columns
    ]:
        raise HeaderMismatch(
            f"{path} has the header {header}, expected {list(columns)}."
        )
    return _scan_parts(spark, path, header, columns)


def scan_tsv_header(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a TSV file or a folder of part files, taking the column names from the header.

    If a name is duplicated, its first occurrence keeps it. Missing ``required`` columns are added as nulls.
    """
    path = storage.qualify_path(spark, path)
    header = _read_header(path)
    if not header:
        return create_literal_dataframe(spark, [], build_string_schema(required))
    names = [name.strip(" ").lower() for name in header]
    names = [
        name if name and name not in names[:i] else f"{name}_{i + 1}"
        for i, name in enumerate(names)
    ]
    missing_cols = {
        name: F.lit(None).cast("string") for name in required if name not in names
    }
    return _scan_parts(spark, path, header, names).withColumns(missing_cols)


def write_tsv(rows: DataFrame, path: str) -> None:
    """Write string columns to a new folder of part files that both TSV scan functions read back losslessly.

    Ordinary values are written unchanged. The format cannot represent empty strings, tabs, line endings
    or blank rows, so those values are prefixed and percent-encoded.
    """
    first_col, *other_cols = rows.columns
    path = storage.qualify_path(rows.sparkSession, path)
    header = SEPARATOR.join(rows.columns) + "\n"
    fields = [
        F.coalesce(_escape(first_col), F.lit(_ESCAPED_NULL)),
        *(F.nvl(_escape(name), F.lit("")) for name in other_cols),
    ]
    # Concatenating avoids the CSV writer's per-field decoding and encoding. Each task's first row includes the header.
    is_first_row = F.monotonically_increasing_id() % _ROW_IDS_PER_TASK == 0
    # This coalesce merges no partitions. It forces a local relation's row IDs to be assigned per task, not up front.
    lines_df = rows.coalesce(_MAX_TASKS).select(
        F.concat_ws("", F.when(is_first_row, header), F.concat_ws(SEPARATOR, *fields))
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(path)
    if not _read_header(path):
        storage.write_atomically(f"{path}/part-header.txt", [header.encode()])
    storage.write_atomically(f"{path}/{ESCAPE_MARKER_FILE}", [])


def _split_at_line_ends(body: Column | str) -> Column:
    return F.split(F.replace(body, F.lit("\r"), F.lit("\n")), "\n")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"[^\x00-\x20]")


def _read_header(path: str) -> list[str]:
    """Return the raw header fields of a file, or of the first part file in a folder that has a header."""
    if not storage.exists(path):
        raise FileNotFoundError(path)
    files = [path]
    if not storage.get_file_info(path).is_file:
        names = sorted(
            entry.base_name for entry in storage.list_folder(path) if entry.is_file
        )
        files = [f"{path}/{name}" for name in names if not name.startswith(("_", "."))]
    line = next(filter(None, map(storage.first_line, files)), None)
    return line.split(SEPARATOR) if line else []


def _scan_parts(
    spark: SparkSession, path: str, header: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read part files into ``columns``, validating in the tasks that each has the same ``header``."""
    if len({name.lower() for name in header if name}) < len(header):
        return _unescape_columns(path, make_reader(spark, columns).load(path))
    return _unescape_columns(
        path,
        make_reader(spark, header)
        .option("enforceSchema", False)
        .load(path)
        .toDF(*columns),
    )


def _escape(name: str) -> Column:
    value = F.col(quoted(name))
    # Empty strings, control characters and the quote, comment and escape characters all sort before "&".
    needs_escaping = (
        (F.ltrim(value) < "&")
        | value.contains("\t")
        | value.contains("\n")
        | value.contains("\r")
    )
    return F.when(
        needs_escaping, F.concat(F.lit(_ESCAPE_PREFIX), F.url_encode(value))
    ).otherwise(value)


def _unescape_columns(path: str, rows: DataFrame) -> DataFrame:
    if storage.get_file_info(path).is_file or not storage.exists(
        f"{path}/{ESCAPE_MARKER_FILE}"
    ):
        return rows

    def unescape(value: Column) -> Column:
        decoded = F.when(
            value != _ESCAPED_NULL, F.url_decode(F.substr(value, F.lit(2)))
        )
        return F.when(value.startswith(_ESCAPE_PREFIX), decoded).otherwise(value)

    return rows.select(
        *(unescape(F.col(quoted(name))).alias(name) for name in rows.columns)
    )
