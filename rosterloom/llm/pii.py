"""Detection and redaction of personal data (PII) and credentials in full documents.

Runs in a single pass without a shuffle. See ``pii_parsers`` for the detection rules.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from rosterloom.llm import tasks
from rosterloom.llm.pii_parsers import Span, find_spans

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans`` (``kind``, ``start`` and ``end``).

    Offsets are in code points and the end is exclusive. Spans are sorted by kind, in
    ``pii_parsers.KINDS`` order, and then by start. Spans of the same kind never overlap, but spans
    of different kinds may. A null or empty text has no spans. Each input row produces one output
    row, including duplicates and rows with a null id, so empty input produces empty output. Long
    texts are not truncated, and other columns are ignored.
    """

    def scan_batch(batch: pa.RecordBatch) -> tasks.Columns:
        return [
            batch["doc_id"],
            [find_spans(text or "") for text in batch["text"].to_pylist()],
        ]

    return tasks.map_texts(
        tasks.select_id_and_text(docs),
        scan_batch,
        f"doc_id long, spans {_SPANS_SCHEMA}",
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Return the output of ``find_personal_data`` plus the redacted ``text``.

    Each span is replaced with a placeholder such as ``[EMAIL]``. Overlapping spans are merged and
    use the placeholder of the one that starts first. A null text stays null.
    """

    def redact_batch(batch: pa.RecordBatch) -> tasks.Columns:
        texts = batch["text"].to_pylist()
        spans = [find_spans(text or "") for text in texts]
        return [batch["doc_id"], spans, list(map(_redact_spans, texts, spans))]

    schema = f"doc_id long, spans {_SPANS_SCHEMA}, text string"
    return tasks.map_texts(tasks.select_id_and_text(docs), redact_batch, schema)


def _redact_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
