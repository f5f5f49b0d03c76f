"""Helpers the corpus operators share: texts without nulls and batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A text column as Python strings, null as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches holding about ``size`` bytes of ``column`` each, so that the
    memory of a task is bounded by its longest text, not by the batch's row count."""
    for batch in batches:
        per_row = max(1, batch.column(column).nbytes // max(1, batch.num_rows))
        step = max(1, size // per_row)
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)
