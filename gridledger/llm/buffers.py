"""Texts of an Arrow batch as one byte array, and hashes of all their words at once."""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Lower-cases A-Z and turns ASCII punctuation and digits into blanks.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
KEPT_POWERS = 1 << 21
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def process_store(name: str) -> dict:
    """A dictionary that lives as long as the Python process, so later tasks of a worker find it again."""
    module = sys.modules.setdefault("_text_process_store", types.ModuleType("_text_process_store"))
    return module.__dict__.setdefault(name, {})


def forget(name: str) -> None:
    """Empty a store that an earlier stage may have left in this process, to give its memory back."""
    process_store(name).clear()


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``most`` bytes of text; a longer text comes alone."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, a line feed after each, and where each begins (with the end)."""
    ends = np.cumsum([0] + [len(t) + 1 for t in texts], dtype=np.int64)
    return np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8) if texts else np.zeros(0, np.uint8), ends


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    # Tables for very long texts are not kept.
    store = process_store("powers") if n <= KEPT_POWERS else {}
    have = store.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        have[0] = 1
        store[base] = have = np.multiply.accumulate(have)
    return have[:n]


class Words:
    """Words (runs without ASCII white space) of a byte array: their bounds and hashes."""

    def __init__(self, data: np.ndarray, begins: np.ndarray):
        space = SPACE[data]
        edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
        self.start, self.end = edge[::2], edge[1::2]
        #: index of the first word of each text, with the end
        self.first = np.searchsorted(self.start, begins)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers(_ODD, len(data)), out=self._sums[1:])
        self._inverse = _powers(_INVERSE, len(data) + 1)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, most: int | None = None) -> np.ndarray:
        """64-bit hashes of the words, or of their first ``most`` bytes."""
        end = self.end if most is None else np.minimum(self.end, self.start + most)
        return mix((self._sums[end] - self._sums[self.start]) * self._inverse[self.start])


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp hashes of every ``n`` consecutive word hashes."""
    out = np.zeros(max(0, len(words) - n + 1), dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(_ODD)
        out += words[k : k + len(out)]
    return mix(out)


def span_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the sequences of word hashes from ``start`` to before ``end``, whatever their lengths."""
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(_ODD, len(words)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(words) + 1)[start])


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
