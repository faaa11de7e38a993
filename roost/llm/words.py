"""Hashing the words of whole Arrow text columns with numpy.

Words are runs of bytes from a chosen set, so UTF-8 text needs no decoding: all
bytes of a character beyond ASCII lie at 128 or above.  A word's hash is a random
64-bit value per byte, weighted by a power of an odd number for its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C17)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C17, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

CHUNK_BYTES = 1 << 20


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A mask over the 256 byte values: true inside any of the inclusive ranges."""
    mask = np.zeros(256, dtype=bool)
    for low, high in ranges:
        mask[low : high + 1] = True
    return mask


NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
LETTERS_AND_DIGITS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and where each text starts (one more at the end)."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a column of about ``most`` bytes (a longer text is a slice of its own), with their first row."""
    _, starts = utf8_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class WordHasher:
    """Turns a column of texts into word hashes; reuse one per task, as it keeps its table of powers.

    ``word_bytes`` is a mask over byte values, or numbers of several kinds of bytes (0
    between words): a word then ends where another kind begins.
    """

    def __init__(self, word_bytes: np.ndarray, fold_case: bool = True):
        self.kinds = word_bytes.astype(np.int8)
        values = _BYTE_VALUES.copy()
        if fold_case:
            values[0x41:0x5B] = values[0x61:0x7B]
        self.values = np.where(self.kinds > 0, values, np.uint64(0))
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        def powers(base):
            out = np.full(size, base, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        self.powers, self.inverses = powers(_STEP), powers(_INVERSE)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All word hashes in order, and the index of each text's first word (one more at the end)."""
        data, starts = utf8_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        if len(data) > len(self.powers):
            self._grow(2 * len(data))
        kinds = self.kinds[data]
        before = np.empty_like(kinds)
        before[0] = 0
        before[1:] = kinds[:-1]
        before[starts[:-1][starts[:-1] < len(data)]] = 0
        begins = np.flatnonzero((kinds > 0) & (kinds != before))
        if not len(begins):
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        sums = np.add.reduceat(self.values[data] * self.powers[: len(data)], begins)
        return mix(sums * self.inverses[begins]), np.searchsorted(begins, starts)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, in order."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = out * _STEP + words[i : i + count]
    return mix(out)
