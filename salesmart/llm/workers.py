"""Memory of Python workers, which Spark keeps for the tasks of later steps."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Hand back to the system what this process has freed; allocators would keep most of it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # also what NumPy and Python took from the C library


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, a function over the batches of a partition, that leaves its worker no larger than it must.

    What earlier tasks shared is only freed as the next one begins, so memory is released then too.
    """
    def run(batches: Iterator) -> Iterator:
        release_memory()
        yield from task(batches)
        release_memory()
    return run


def few(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that no task holds all that it makes of a large batch at once."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)
