"""Arrow batches in small parts, so that a task holds little of what it reads at once."""

from collections.abc import Iterator

import pyarrow as pa


def parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.slice(i, rows)
