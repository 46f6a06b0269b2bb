"""List a folder and read its files inside Spark tasks.

Spark's built-in file readers skip names that start with "_" or ".", and fail on names containing a
colon. Arrow's file systems accept any name. This module is pickled by value for the executors, so
it must not import from this package. Folder paths must be fully qualified, as returned by
``files.qualify_path``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3"}

# Backoff in seconds before each retry of a failed read.
_RETRY_DELAYS = (0.2, 1.0, 3.0)

# Returns the bytes of a file, or raises ``OSError``.
Reader = Callable[[FileSystem, str], bytes]

NAMES_SCHEMA = pa.schema({"file_path": pa.string()})
FILES_SCHEMA = pa.schema(
    {"file_path": pa.string(), "file_bytes": pa.binary(), "read_error": pa.string()}
)


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a folder URI to an Arrow file system and a path within it."""
    scheme, _, rest = folder.partition(":")
    return FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def list_file_names(folder: str) -> list[str]:
    """List the names of the files in the folder, non-recursively."""
    fs, path = resolve_filesystem(folder)
    entries = fs.get_file_info(FileSelector(path))
    return [entry.base_name for entry in entries if entry.type != FileType.Directory]


def list_files(
    folder: str, requests: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the folder's file names as one batch, unless the task's input partition is empty."""
    if sum(batch.num_rows for batch in requests):
        yield pa.record_batch([list_file_names(folder)], schema=NAMES_SCHEMA)


def read_once(system: FileSystem, path: str) -> bytes:
    """Read a file's bytes in a single attempt, for callers that can retry later."""
    with system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def read_patiently(system: FileSystem, path: str) -> bytes:
    """Read a file's bytes, retrying with backoff on ``OSError``. Raise if all attempts fail."""
    for delay in _RETRY_DELAYS:
        with suppress(OSError):
            return read_once(system, path)
        time.sleep(delay)
    return read_once(system, path)


def fetch_files(
    folder: str, read: Reader, names: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of each named file, or the error message if the read fails."""
    fs, path = resolve_filesystem(folder)
    for name in (name for batch in names for name in batch["file_path"].to_pylist()):
        try:
            content, read_error = read(fs, f"{path}/{name}"), None
        except OSError as error:
            content, read_error = None, str(error) or type(error).__name__
        yield pa.record_batch([[name], [content], [read_error]], schema=FILES_SCHEMA)
