"""Prevent a reused Python worker from retaining the peak memory of its earlier tasks."""

import ctypes
import sys

import pyarrow as pa


def release_free_memory() -> None:
    """Release unused pages from the Arrow and libc allocators to the operating system.

    Neither can reuse memory the other has freed, so a worker would grow to the sum of both peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
