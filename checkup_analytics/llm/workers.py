"""What Python workers keep in memory from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: dict[tuple, Any] = {}


def held(make: Callable[..., Any], *args: Hashable) -> Any:
    """make(*args), built once for as long as a worker needs nothing else.

    A worker serves one stage after another. It lets go of what the last one
    used before it builds anew, so that tables and tokenizers don't add up.
    """
    key = (make, *args)
    if key not in _held:
        _held.clear()
        _held[key] = make(*args)
    return _held[key]
