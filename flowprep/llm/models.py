"""What a Python worker keeps from one task to the next: one model, and no freed memory."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_kept: dict[tuple, Any] = {}


def release_memory() -> None:
    """Give freed memory back to the system, where the allocators would keep it for this worker alone."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def worker_model(build: Callable, *args: Any) -> Any:
    """``build(*args)``, built once for all tasks in a row that ask for it.

    A worker serves many jobs and keeps only the model asked for last, so that
    models of earlier jobs take no memory.
    """
    key = (build, args)
    if key not in _kept:
        _kept.clear()
        release_memory()
        _kept[key] = build(*args)
    return _kept[key]
