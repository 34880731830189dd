"""Apply Python functions to a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 2**20
# Size limit for batches sent to a Python worker. Several copies are held outside the JVM heap.
ARROW_BATCH_BYTES = 4_000_000
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], pa.Array]


def map_text_batches(
    text: Column | str,
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply a kernel to batches of whole texts. ``kernel_factory`` creates it once per task.

    Before the kernel runs, nulls become empty strings and invalid UTF-8 becomes the replacement
    character. Sets the session's Arrow batch size to `ARROW_BATCH_BYTES` if it is not configured.
    """
    conf = SparkSession.active().conf
    conf.set(
        _ARROW_BATCH_CONFIG_KEY,
        conf.get(_ARROW_BATCH_CONFIG_KEY, str(ARROW_BATCH_BYTES)),
    )

    @F.arrow_udf(result_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            yield from map(kernel, balanced(texts, max_bytes))
        # Workers are reused across tasks, and Arrow's pool would otherwise retain unused memory.
        pa.default_memory_pool().release_unused()

    return compute(F.coalesce(F.make_valid_utf8(text), F.lit("")))


def balanced(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split texts into contiguous batches of at most ``max_bytes`` plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    batch_starts = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1))
    for start, end in pairwise([*batch_starts.tolist(), len(texts)]):
        yield texts[start:end]


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets (each text's start, then the end)."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run: lengths 2, 0, 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
