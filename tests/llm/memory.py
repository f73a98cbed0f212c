"""Holding the code that runs inside a task to a memory allowance."""

import tracemalloc
from contextlib import contextmanager


@contextmanager
def within_memory(megabytes):
    """Fail if what Python and NumPy allocate in the block ever adds up to more."""
    tracemalloc.start()
    try:
        yield
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak <= megabytes * 2**20, f"{peak / 2**20:.0f} MB at the peak"
