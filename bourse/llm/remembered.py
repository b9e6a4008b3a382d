"""A dictionary that works out missing values and forgets those not used for long."""

from __future__ import annotations

from collections.abc import Callable

ENTRY_BYTES = 180  # a place in a dictionary and the heads of two Python objects


class Remembered(dict):
    """Maps texts to bytes, worked out by ``value_of`` when they are first asked for.

    About ``limit`` bytes are kept at most. When half of that is full, the values
    become the older half; those asked for again move back, the others go.
    """

    def __init__(self, value_of: Callable[[str], bytes], limit: int):
        super().__init__()
        self.value_of, self.limit = value_of, limit
        self.older: dict[str, bytes] = {}
        self.size = 0

    def __missing__(self, key: str) -> bytes:
        value = self.older.pop(key, None)
        if value is None:
            value = self.value_of(key)
        added = ENTRY_BYTES + len(key) + len(value)
        if self.size + added > self.limit // 2:
            self.older = self.copy()
            self.clear()
            self.size = 0
        if added <= self.limit // 2:
            self[key] = value
            self.size += added
        return value
