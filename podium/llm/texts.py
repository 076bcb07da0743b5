"""Text columns inside Arrow batches: pieces of bounded size, equal lanes, and memory given back."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def release_memory() -> None:
    """Give freed memory back to the machine; allocators would keep it for as long as the process lives."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@contextmanager
def text_batches(spark: SparkSession, rows: int = 1000):
    """Within it, jobs hand Python at most ``rows`` rows at a time.

    Spark's own limit suits narrow rows; of whole texts, as many take tens of
    megabytes, held several times over between the executor and its worker.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def tidy(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``task``, releasing its memory at the end.

    Spark keeps Python workers between tasks, so what an idle one holds is
    missing in the later stages of a job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            release_memory()

    return run


def byte_slices(batch: pa.RecordBatch, text: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` together.

    A longer text makes a run of its own; no text is cut.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after another, and each text's size; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], np.diff(offsets)


def lanes(values: np.ndarray, lengths: np.ndarray, width: int, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Lay consecutive sequences out in rows of ``width`` values.

    ``values`` holds the sequences one after another, ``lengths`` their sizes.
    Each sequence fills whole rows, the last one padded. Returns the matrix,
    transposed so that one step over all rows is contiguous, and the first row
    of each sequence (with the total at the end).
    """
    rows = -(-lengths // width)
    first = np.concatenate([[0], np.cumsum(rows)])
    starts = np.cumsum(lengths) - lengths
    flat = np.full(int(first[-1]) * width, pad, dtype=values.dtype)
    flat[np.arange(len(values)) + np.repeat(first[:-1] * width - starts, lengths)] = values
    return np.ascontiguousarray(flat.reshape(-1, width).T), first
