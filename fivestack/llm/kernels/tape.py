"""Random access to a byte stream through a sliding buffer."""

import math
from collections.abc import Iterable


class StreamBuffer:
    """A buffer that supports reads at any unreleased position, fetching chunks on demand.

    If the stream's ``size`` is known, ``reaches`` rejects offsets past the end without fetching.
    """

    def __init__(self, chunks: Iterable[bytes], size: float = math.inf):
        self._pieces, self._size = iter(chunks), size
        self._held, self._start = bytearray(), 0

    def reaches(self, end: int) -> bool:
        """Return whether the stream has at least ``end`` bytes."""
        return end <= self._size and self._fetch(end)

    def read(self, start: int, length: int) -> bytes:
        """Read ``length`` bytes from ``start``, or fewer at the end of the stream."""
        self._fetch(start + length)
        offset = start - self._start
        return bytes(memoryview(self._held)[offset : offset + length])

    def release(self, position: int) -> None:
        """Discard the bytes before ``position``, which must already have been fetched."""
        del self._held[: position - self._start]
        self._start = position

    def _fetch(self, end: int) -> bool:
        while self._start + len(self._held) < end:
            if (chunk := next(self._pieces, None)) is None:
                return False
            self._held += chunk
        return True
