"""Whole-text word and shingle hashing in numpy, for use inside Spark tasks.

A word is a maximal run of bytes other than the ASCII white space characters
(0x20 and 0x09 to 0x0D). Texts arrive as UTF-8 bytes, so nothing is decoded.
Many texts are hashed in one pass; memory is about forty bytes for each byte
of a block, and a block holds ``BLOCK_BYTES`` or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 18

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
#: One random odd 64-bit number for each byte value.
_BYTE = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(n: int) -> np.ndarray:
    """1, b, b**2, ... modulo 2**64."""
    out = np.full(max(n, 1), _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of several texts, in order."""

    hashes: np.ndarray  # uint64, one for each word
    offsets: np.ndarray  # text i holds words offsets[i]:offsets[i + 1]
    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray  # byte after the last one of each word
    data: np.ndarray  # the texts' bytes, a line feed after each
    bounds: np.ndarray  # text i holds data[bounds[i]:bounds[i + 1] - 1]


def words(texts: Sequence[bytes | None], separators: np.ndarray = SPACE) -> Words:
    """Hash every word of the texts; a null text has no words.

    ``separators`` marks the byte values between words (a line feed is always one).
    """
    data = np.frombuffer(b"".join(p for t in texts for p in (t or b"", b"\n")), dtype=np.uint8)
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t or b"") + 1 for t in texts], out=bounds[1:])
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = ~separators[data]
    step = np.diff(inside, append=np.int8(0))
    starts, ends = np.flatnonzero(step[:-1] == 1), np.flatnonzero(step == -1)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), starts, ends, data, bounds)
    lengths = ends - starts
    packed = data[inside[1:].astype(bool)]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(packed)) - np.repeat(first, lengths)
    hashes = mix(np.add.reduceat(_BYTE[packed] * powers(int(lengths.max()))[place], first))
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data, bounds)


def prefixes(found: Words, sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size the words longer than that many bytes, and hashes of their first bytes."""
    at = np.arange(len(found.starts))
    state = np.zeros(len(at), dtype=np.uint64)
    for j, power in enumerate(powers(max(sizes))):
        longer = found.ends[at] - found.starts[at] > j + 1
        at, state = at[longer], state[longer] + _BYTE[found.data[found.starts[at[longer]] + j]] * power
        if j + 1 in sizes:
            yield at, mix(state + np.uint64(j + 1))


def blocks(texts: Sequence[bytes | None]) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of texts of about ``BLOCK_BYTES`` each."""
    at, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or b"") + 1
        if size >= BLOCK_BYTES:
            yield at, i + 1
            at, size = i + 1, 0
    if at < len(texts):
        yield at, len(texts)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of one text, as sorted hashes.

    A text of fewer words has one shingle, the whole sequence; without words
    it has none.
    """
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(width, n)
    out = np.full(n - width + 1, np.uint64(width), dtype=np.uint64)
    for j in range(width):
        out = mix(out * _BASE + hashes[j:n - width + 1 + j])
    return np.unique(out)
