"""Memory of the Python workers, which Spark keeps running for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def free_unused() -> None:
    """Hand back to the system what Arrow and the C library keep of freed memory, where they can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(task: Task) -> Task:
    """`task` over Arrow batches, which frees unused memory at its end.

    Batches of whole texts are large, and an idle worker would hold their room
    next to whatever the executor does meanwhile.
    """

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            free_unused()

    return run
