"""What a worker process has learned from the texts of earlier tasks.

A process serves tasks of many operators, one after the other. It keeps only what the latest one learned, so
its memory doesn't grow with the number of operators that a session runs.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")

_KEPT: dict[Hashable, object] = {}


def forget() -> None:
    """Free what this process has learned, for tasks that use none of it."""
    if _KEPT:
        _KEPT.clear()
        pa.default_memory_pool().release_unused()


def learned(key: Hashable, make: Callable[[], T]) -> T:
    """What is kept under ``key``, or else what ``make`` returns; anything kept under another key is freed first."""
    if key not in _KEPT:
        forget()
        _KEPT[key] = make()
    return _KEPT[key]
