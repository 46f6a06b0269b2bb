"""A Structured Streaming source that emits the names of files arriving in a folder.

Spark's built-in file source skips some valid names and cannot emit a file twice. This source lists
the folder on each trigger and appends only the new names to a log. Offsets count log entries, so a
micro-batch contains only its own names and replays deterministically. A separate retry log holds
the names to emit again, with each entry becoming available at its due time.

This module is pickled by value for Spark's Python workers, so any module it imports from this
package must be too. Folder paths must be fully qualified, as returned by ``files.qualify_path``.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from rosterloom.sources.folders import NAMES_SCHEMA, list_file_names, resolve_filesystem

NAMES_PER_ENTRY = 10_000


class FileNameLog:
    """A log of file names, with entries numbered from 0. Only one process may append at a time."""

    def __init__(self, folder: str) -> None:
        self._folder = folder

    def read(self, number: int) -> dict | None:
        """Return an entry's ``names`` and ``due`` time, or ``None`` past the end of the log."""
        fs, path = resolve_filesystem(f"{self._folder}/{number:08}.json")
        if fs.get_file_info(path).type == FileType.NotFound:
            return None
        with fs.open_input_stream(path) as stream:
            return json.loads(stream.read())

    def append(
        self, names: Iterable[str], due: float = 0, length: int | None = None
    ) -> int:
        """Append the names in entries of bounded size, and return the new length of the log.

        Pass the current ``length``, if known, to avoid listing the folder.
        """
        fs, path = resolve_filesystem(self._folder)
        fs.create_dir(path)
        if length is None:
            entries = fs.get_file_info(FileSelector(path))
            length = sum(entry.extension == "json" for entry in entries)
        names = iter(names)
        while chunk := list(islice(names, NAMES_PER_ENTRY)):
            temp_path = f"{path}/{uuid.uuid4().hex}.draft"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(json.dumps({"names": chunk, "due": due}).encode())
            fs.move(temp_path, f"{path}/{length:08}.json")
            length += 1
        return length


def get_retry_log(log: str) -> FileNameLog:
    """Return the log of requeued file names for the stream whose log folder is ``log``."""
    return FileNameLog(f"{log}/repeated")


class FolderDataSource(DataSource):
    """A streaming source of file names. Requires the ``folder`` and ``log`` options."""

    @classmethod
    def name(cls) -> str:
        return "folder_arrivals"

    def schema(self) -> str:
        return "file_path string"

    def streamReader(self, schema: StructType) -> FolderStreamReader:
        return FolderStreamReader(self.options["folder"], self.options["log"])


class FolderStreamReader(DataSourceStreamReader):
    """A stream reader whose offsets count the entries emitted from the arrival and retry logs."""

    def __init__(self, folder: str, log: str) -> None:
        self._folder = folder
        self._logs = {
            "arrived": FileNameLog(f"{log}/arrived"),
            "repeated": get_retry_log(log),
        }
        self._offset = self.initialOffset()
        self._present: set[str] = set()

    def initialOffset(self) -> dict:
        return dict.fromkeys(self._logs, 0)

    def latestOffset(self) -> dict:
        current_names = set(list_file_names(self._folder))
        offset = self._offset
        new_names = current_names - self._present
        # After a restart, replay the log one entry at a time so only the listing stays in memory.
        while entry := self._logs["arrived"].read(offset["arrived"]):
            new_names.difference_update(entry["names"])
            offset["arrived"] += 1
        if new_names:
            offset["arrived"] = self._logs["arrived"].append(
                sorted(new_names), length=offset["arrived"]
            )
        self._present = current_names

        now = time.time()
        while (entry := self._logs["repeated"].read(offset["repeated"])) and entry[
            "due"
        ] <= now:
            offset["repeated"] += 1
        return dict(offset)

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        entries = (
            (log, number)
            for log in self._logs
            for number in range(start[log], end[log])
        )
        return list(map(InputPartition, entries))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        log, number = partition.value
        yield pa.record_batch(
            [self._logs[log].read(number)["names"]], schema=NAMES_SCHEMA
        )
