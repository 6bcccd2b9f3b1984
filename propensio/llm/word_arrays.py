"""Words and word-run hashes of many texts at once, as numpy arrays.

Texts are handled as one UTF-8 byte buffer. A word is a maximal run of bytes that are not
separators; separators are ASCII, so no multi-byte character is ever split. Hashes of words
and of runs of consecutive words come from prefix sums, so the hash of any run costs a
subtraction and two multiplications, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

#: Bytes that separate words: space and the control characters from tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    x = values + _U64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


class RunHash:
    """Hashes of slices of a sequence of 64-bit values.

    Equal slices have equal hashes wherever they stand; ``seed`` gives other values for the same slices.
    """

    _powers = (np.ones(1, _U64), np.ones(1, _U64))

    def __init__(self, values: np.ndarray, seed: int = 0):
        up, self._down = self._tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, _U64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])
        self._seed = seed

    @classmethod
    def _tables(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the base and of its inverse modulo 2**64, kept between calls."""
        if len(cls._powers[0]) < size:
            size = max(1 << 16, 1 << (size - 1).bit_length())
            cls._powers = tuple(
                np.cumprod(np.concatenate(([_U64(1)], np.full(size - 1, factor, _U64))), dtype=_U64)
                for factor in (_BASE, pow(_BASE, -1, 2**64))
            )
        return cls._powers

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each slice ``[start, end)``."""
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(raw + (ends - starts).astype(_U64), self._seed + 1)

    def windows(self, length: int) -> np.ndarray:
        """Hash of every slice of ``length`` values, by start."""
        count = max(0, len(self._sums) - length)
        raw = (self._sums[length:] - self._sums[:count]) * self._down[:count]
        return mix(raw + _U64(length), self._seed + 1)


def word_bounds(data: np.ndarray, is_separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each word of the buffer starts and ends; ``is_separator`` has 256 flags."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~is_separator[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def separator_table(separators: bytes) -> np.ndarray:
    """256 flags: True for the bytes given."""
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


def text_blocks(texts: Sequence[bytes], block_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``block_bytes`` together, each at least one text.

    Keeps the arrays of one step small whatever the length of a batch; a text is never cut.
    """
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > block_bytes:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def joined(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One buffer with a line end after each text, and the offsets at which the texts start (and one more)."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    return data, np.concatenate(([0], np.cumsum(sizes)))


_LONG_WORD = 256
_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64))


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte, to hash runs of bytes."""
    return _BYTE_VALUES[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word ``[start, end)`` of a byte buffer.

    Sums of powers modulo 2**64 can agree for long words with a regular pattern of letters, so
    long words are hashed byte by byte.
    """
    hashes = RunHash(byte_symbols(data)).of(starts, ends)
    for at in np.flatnonzero(ends - starts > _LONG_WORD):
        hashes[at] = xxhash.xxh64_intdigest(data[starts[at] : ends[at]].tobytes())
    return hashes


def word_symbols(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every white-space separated word of the texts, and each text's first word (and one more)."""
    data, offsets = joined(texts)
    starts, ends = word_bounds(data, separator_table(WHITE_SPACE))
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)
