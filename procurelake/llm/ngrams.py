"""Hashed character n-grams of whole texts in numpy, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from . import words as w

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Separator characters between texts, so that no n-gram holds parts of two.
_GAP = 8


def decoded(text: bytes | None) -> str:
    """UTF-8 bytes as text; null is empty and bad bytes become U+FFFD."""
    return (text or b"").decode("utf-8", "replace")


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts with separators after each, and each text's start."""
    gap = "\n" * _GAP
    joined = gap.join(texts) + gap
    starts = np.cumsum([0, *(len(t) + _GAP for t in texts)])[:-1]
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), starts


def buckets(points: np.ndarray, sizes: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """For each n-gram size the bucket (0 to 2**bits - 1) of the n-gram that starts at each place."""
    if max(sizes) > _GAP:
        raise ValueError(f"n-grams have {_GAP} characters at most")
    state = np.zeros(len(points), dtype=np.uint64)
    values = points.astype(np.uint64)
    for n in range(1, max(sizes) + 1):
        state *= _STEP
        state[:len(points) - n + 1] += values[n - 1:]
        if n in sizes:
            yield (((state ^ (state >> np.uint64(29))) * (_STEP + np.uint64(2 * n))) >> np.uint64(64 - bits)).astype(np.int64)


def text_blocks(texts: Sequence[bytes | None]) -> Iterator[tuple[int, int, list[str]]]:
    """Decoded runs of a batch, of about one block size each."""
    for a, b in w.blocks(texts):
        yield a, b, [decoded(t) for t in texts[a:b]]
