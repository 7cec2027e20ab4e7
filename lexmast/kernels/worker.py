"""Python worker initialization for running many short NumPy tasks."""

import gc

import numpy as np


def warm_up() -> None:
    """Reduce GC and allocation overhead, once per worker process. Call at the start of a task."""
    if gc.get_freeze_count():
        return
    # A reused worker runs GC after every task, which would otherwise scan all imported libraries.
    gc.freeze()
    # Freeing one large block raises glibc's mmap threshold, so smaller allocations reuse memory.
    np.empty(30 << 20, np.uint8)
