"""Reduce garbage collection overhead and memory usage in Python workers, which are reused across tasks."""

from __future__ import annotations

import ctypes
import gc
import sys
from functools import cache

import pyarrow as pa
from pyspark import TaskContext


def freeze_modules() -> None:
    """Exclude the worker's loaded objects from garbage collection. This is a no-op outside a task.

    A worker runs a full collection after every task, and traversing NumPy, Arrow and pandas objects takes longer than
    a short task does. Frozen objects are still freed by reference counting.
    """
    if TaskContext.get() is not None:
        _freeze_once(len(sys.modules))


def release_memory() -> None:
    """Return freed memory to the OS. Otherwise the allocators retain it and the worker stays at its peak size."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


@cache
def _freeze_once(modules: int) -> None:
    gc.collect()
    gc.freeze()
