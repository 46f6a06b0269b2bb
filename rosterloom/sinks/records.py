"""Small write-once JSON records. With concurrent writers, the first write wins."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import SparkSession

from rosterloom import files


class RecordStore:
    """A folder of JSON records. Numbered records form a contiguous sequence from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._reached = 0

    def latest(self) -> int:
        """Return the latest sequence number, or 0 if there is none.

        Uses exponential search instead of listing the folder. A single existence check is enough
        when nothing has been added since the last call.
        """
        number, step = self._reached, 1
        while self._exists(number + step):
            number, step = number + step, 2 * step
        while step := step // 2:
            if self._exists(number + step):
                number += step
        self._reached = number
        return number

    def read(self, name: int | str) -> dict | None:
        """Return the record, or ``None`` if it does not exist."""
        if not self._exists(name):
            return None
        return json.loads(
            files.read_text(self._spark, f"{self._folder}/{_file_name(name)}")
        )

    def claim(self, name: int | str, record: dict) -> bool:
        """Atomically write the record unless its name already exists. Return ``True`` if written."""
        text = json.dumps(record, default=datetime.isoformat)
        return files.claim(self._spark, self._folder, _file_name(name), text)

    def _exists(self, name: int | str) -> bool:
        return files.exists(self._spark, f"{self._folder}/{_file_name(name)}")


def _file_name(name: int | str) -> str:
    return f"{name:08}.json" if isinstance(name, int) else f"{name}.json"
