"""File-level utilities for the storage that Spark reads, usable from any task.

Paths use Spark's URI format (``file:/a``, ``hdfs://host/a``, ``s3a://bucket/a``).
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 20
BLOCK_BYTES = 1 << 16

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LINE_END = re.compile(rb"[\r\n]")
_VISIBLE = re.compile(rb"[^\x00-\x20]")
_CONNECTIONS: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, using Spark's default filesystem if it has no scheme."""
    if _URI.fullmatch(path):
        return path.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return "file:" + os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"Give an absolute path on {default_fs}, not {path!r}.")
    return default_fs.rstrip("/") + path.rstrip("/")


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    parts = _URI.fullmatch(uri)
    if parts is None or parts["scheme"] == "file":
        return fs.LocalFileSystem(), parts["path"] if parts else uri
    scheme = _ARROW_SCHEMES.get(parts["scheme"], parts["scheme"])
    base_uri = f"{scheme}://{parts['authority'] or ''}/"
    if base_uri not in _CONNECTIONS:
        _CONNECTIONS[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, base_path = _CONNECTIONS[base_uri]
    return filesystem, base_path.rstrip("/") + (parts["path"] or "")


def get_file_info(uri: str) -> fs.FileInfo:
    """Return the file type and size for ``uri``."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.get_file_info(path)


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    return get_file_info(uri).type != fs.FileType.NotFound


def make_folder(uri: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _resolve_uri(uri)
    filesystem.create_dir(path)


def remove_folder(uri: str) -> int:
    """Delete a folder if it exists and return the bytes freed. Only use on folders the caller created in this run."""
    filesystem, path = _resolve_uri(uri)
    entries = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=True)
    )
    with suppress(FileNotFoundError):
        filesystem.delete_dir(path)
    return sum(entry.size for entry in entries if entry.is_file)


def list_folder(uri: str) -> list[fs.FileInfo]:
    """List a folder non-recursively. Return an empty list if it does not exist."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def read_chunks(uri: str) -> Iterator[bytes]:
    """Yield a file's bytes in chunks."""
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def read_range(uri: str, start: int, size: int) -> bytes:
    """Read ``size`` bytes from a file at offset ``start``."""
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        return file.read_at(size, start)


def read_text(uri: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    try:
        return b"".join(read_chunks(uri)).decode(errors="replace")
    except FileNotFoundError:
        return None


class TextFile:
    """A UTF-8 file with LF, CR or CRLF line endings. Its ``header`` is the first non-blank line."""

    def __init__(self, file: NativeFile):
        self._file = file
        self._blocks: dict[int, bytes] = {}
        self.size = file.size()
        self._body_start = self._find(_LINE_END, self._find(_VISIBLE, 0))
        lines = self._read(0, self._body_start).splitlines() or [b""]
        self.header = (
            lines[-1].decode(errors="replace") if _VISIBLE.search(lines[-1]) else None
        )
        self.header_line_no = len(lines)

    def piece(self, start: int, stop: int | None) -> str:
        """Read a split of the lines after the header, aligning each byte offset to the line ending at or after it.

        Adjacent splits cover every line exactly once. If ``stop`` is None, read to the end of the file.
        """
        split_start = max(self._body_start, self._line_end(start))
        split_end = self.size if stop is None else self._line_end(stop)
        return (
            self._read(split_start, split_end).decode(errors="replace")
            if split_start < split_end
            else ""
        )

    def _line_end(self, position: int) -> int:
        """Return the start offset of the line ending at or after ``position``, never splitting a CRLF."""
        offset = self._find(_LINE_END, position)
        return offset - (
            0 < offset == position < self.size
            and self._read(offset - 1, offset + 1) == b"\r\n"
        )

    def _read(self, start: int, stop: int) -> bytes:
        return (
            self._block(0)[start:stop]
            if stop <= BLOCK_BYTES
            else self._file.read_at(stop - start, start)
        )

    def _block(self, start: int) -> bytes:
        if start not in self._blocks:
            self._blocks = {
                start: self._file.read_at(min(BLOCK_BYTES, self.size - start), start)
            }
        return self._blocks[start]

    def _find(self, pattern: re.Pattern[bytes], position: int) -> int:
        """Return the offset of the first match at or after ``position``, or the file size if there is none."""
        for start in range(position - position % BLOCK_BYTES, self.size, BLOCK_BYTES):
            if match := pattern.search(self._block(start), max(0, position - start)):
                return start + match.start()
        return self.size


@contextmanager
def open_text(uri: str) -> Iterator[TextFile]:
    """Open a text file and read its header. All reads of a small file are served by a single storage request."""
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        yield TextFile(file)


def first_line(uri: str) -> str | None:
    """Return a file's header line, reading only as much as needed."""
    with open_text(uri) as text_file:
        return text_file.header


def write_atomically(
    uri: str, chunks: Iterable[bytes], staging_uri: str | None = None
) -> int:
    """Write to a temporary file, rename it to ``uri`` and return its size.

    Readers never see a partial write, so task retries and speculative execution are safe. The temporary
    file is created in the folder ``staging_uri``, which must exist, or by default next to the target.
    """
    filesystem, path = _resolve_uri(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{_resolve_uri(staging_uri)[1] if staging_uri else folder}/.draft-{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            size = sum(stream.write(chunk) for chunk in chunks)
        filesystem.move(temp_path, path)
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    return size
