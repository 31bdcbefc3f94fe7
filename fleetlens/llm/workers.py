"""The one large object that a worker process keeps between tasks.

Workers live longer than a stage. If every operator left its tables in them, their memory would add up over a pipeline, so
the object of one operator takes the place of the last one's."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object of ``key``, made unless this worker still has it; any other is dropped first."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """For operators that keep nothing themselves."""
    _kept.clear()
