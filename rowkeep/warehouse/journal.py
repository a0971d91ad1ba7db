"""An append-only sequence of small JSON documents whose latest entry can be found without a directory listing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import Any

from rowkeep import storage


class Journal:
    """Immutable JSON files numbered consecutively from 1 and never deleted. Supports one writer at a time.

    Finding the latest entry takes O(log n) existence checks the first time, then one per new document.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._known_length = 0
        self._read = lru_cache(maxsize=8)(storage.read_json)

    def __bool__(self) -> bool:
        return bool(self._known_length or len(self))

    def __len__(self) -> int:
        length, step = self._known_length, 1
        while storage.exists(self._file(length + step)):
            length, step = length + step, 2 * step
        while step := step // 2:
            length += step * storage.exists(self._file(length + step))
        self._known_length = length
        return length

    def newest_first(self) -> Iterator[Any]:
        return (self._read(self._file(number)) for number in range(len(self), 0, -1))

    def append(self, document: Any) -> None:
        storage.write_json_atomic(self._file(len(self) + 1), document)

    def _file(self, number: int) -> str:
        return f"{self.folder}/{number:010d}.json"
