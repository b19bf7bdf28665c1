"""Limit Python worker memory usage, since Spark reuses workers across tasks and operators."""

from __future__ import annotations

import gc

import pyarrow as pa


def release_memory() -> None:
    """Run garbage collection and release unused memory that allocators would otherwise retain."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
