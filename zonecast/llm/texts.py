"""Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES = 8 << 20


def bounded_slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no slice holds much more than ``limit`` text bytes.

    A single longer text forms a slice of its own; texts are never cut.
    """
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.cumsum(sizes) - sizes
    cuts = np.flatnonzero(np.diff(before // limit)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, limit: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``work`` to memory-bounded Arrow slices of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text", limit):
                yield work(part)

    return docs.mapInArrow(run, schema)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
