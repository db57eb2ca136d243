"""Reduce garbage collection and memory overhead for short Python tasks.

This module is pickled by value, so executors do not need this package.
"""

import gc
import sys
from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this threshold a GC pass takes at most 1-2 ms. Counting the frozen objects would take longer.
_OBJECT_COUNT_THRESHOLD = 20_000


def freeze_loaded_modules() -> None:
    """Exclude a worker's loaded objects from garbage collection. Call this from within a task.

    Spark workers run garbage collection after every task, and traversing numpy, pyarrow and pandas
    takes about 45 ms, which adds up in a loop of short stages. Frozen objects are still freed by
    reference counting, and objects created later are collected as usual.
    """
    if len(gc.get_objects()) > _OBJECT_COUNT_THRESHOLD:
        gc.freeze()


def releasing_memory(step: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """Decorate ``step`` to release unused Arrow memory to the OS, which idle workers would otherwise retain."""

    @wraps(step)
    def wrapper(*args: object) -> pa.Table:
        result = step(*args)
        pa.default_memory_pool().release_unused()
        return result

    return wrapper
