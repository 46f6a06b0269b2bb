"""Persistent audit log of each load's outcome for each table."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rosterloom import files
from rosterloom.schema import TABLES

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"
UNDONE = "undone"
WAIVED = "waived"


@dataclass(frozen=True)
class Outcome:
    """The result of one load attempt for one table.

    ``built_rows`` is the sum of the five counts after it; withheld rows belong to erased people.
    The status is ``skipped`` if an earlier attempt already loaded the table, ``undone`` if the
    load was rolled back, and ``waived`` if the load was marked finished without the table.
    Values the attempt could not determine are ``None``.
    """

    load_id: str
    table_name: str
    status: str
    built_rows: int | None = None
    inserted_rows: int | None = None
    updated_rows: int | None = None
    skipped_rows: int | None = None
    refused_rows: int | None = None
    withheld_rows: int | None = None
    stored_rows: int | None = None
    last_updated_at: datetime | None = None
    error: str | None = None


_OUTCOME_SCHEMA = pa.schema(
    {
        "load_id": pa.string(),
        "table_name": pa.string(),
        "built_rows": pa.int64(),
        "inserted_rows": pa.int64(),
        "updated_rows": pa.int64(),
        "skipped_rows": pa.int64(),
        "refused_rows": pa.int64(),
        "withheld_rows": pa.int64(),
        "stored_rows": pa.int64(),
        "status": pa.string(),
        "last_updated_at": pa.timestamp("us", "UTC"),
        "error": pa.string(),
    }
)


def build_outcome_report(spark: SparkSession, outcomes: Iterable[Outcome]) -> DataFrame:
    """Return the outcomes as a DataFrame with one column per field."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(map(asdict, outcomes)), _OUTCOME_SCHEMA)
    )


def require_success(outcomes: Iterable[Outcome]) -> None:
    """Raise if any table failed to load, for callers that cannot accept a partial load."""
    failures = [
        f"{item.table_name}: {item.error}" for item in outcomes if item.status == FAILED
    ]
    if failures:
        raise RuntimeError("\n".join(["some tables were not loaded", *failures]))


@dataclass(frozen=True)
class Journal:
    """Audit log stored as one small JSON file per outcome, in one subfolder per load."""

    spark: SparkSession
    folder: str

    def record(self, outcome: Outcome) -> None:
        """Append an outcome without overwriting entries from earlier attempts."""
        entry = asdict(outcome) | {"recorded_at": datetime.now(timezone.utc)}
        file_name = f"{outcome.table_name}.{outcome.status}.{uuid.uuid4().hex}.json"
        payload = json.dumps(entry, default=datetime.isoformat)
        files.write_text(
            self.spark, self._load_folder(outcome.load_id), file_name, payload
        )

    def finished_tables(self, load_id: str) -> set[str]:
        """Return the names of the tables that the load has written and not rolled back."""
        counts = self._tally(load_id)
        return {
            name for name, _ in counts if counts[name, SUCCESS] > counts[name, UNDONE]
        }

    def is_finished(self, load_id: str) -> bool:
        """Return whether every table in ``TABLES`` is either finished or waived."""
        counts = self._tally(load_id)
        names = (table.name for table in TABLES)
        return all(
            counts[n, SUCCESS] > counts[n, UNDONE] or counts[n, WAIVED] for n in names
        )

    def read(self) -> DataFrame:
        """Read the outcomes of all loads, with their ``recorded_at`` timestamps."""
        schema = from_arrow_schema(_OUTCOME_SCHEMA).add("recorded_at", "timestamp")
        return self.spark.read.json(
            files.literal(self.folder), schema, recursiveFileLookup=True
        )

    def _tally(self, load_id: str) -> Counter[tuple[str, str]]:
        paths = files.matching(self.spark, self._load_folder(load_id), "[!.]*.json")
        return Counter(tuple(posixpath.basename(path).split(".")[:2]) for path in paths)

    def _load_folder(self, load_id: str) -> str:
        return f"{self.folder}/load-{quote(load_id, safe='')}"
