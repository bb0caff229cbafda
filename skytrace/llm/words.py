"""Vectorised splitting and hashing of texts inside Arrow batches.

Texts are handled as bytes of the batch's own buffer: no Python object is made
per word. A batch is cut into slices of about a megabyte, so memory does not
depend on how many long texts it holds; one very long text is a slice by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: Byte classes: 0 separates tokens, a token is a run of bytes of one other class.
SPACE_ONLY = np.ones(256, np.uint8)
SPACE_ONLY[[0x20, *range(0x09, 0x0E)]] = 0

#: Letters (all bytes of non-ASCII letters included), digits and marks are tokens of their own.
LETTERS_DIGITS_MARKS = SPACE_ONLY * 3
LETTERS_DIGITS_MARKS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = 1
LETTERS_DIGITS_MARKS[ord("0") : ord("9") + 1] = 2

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Tokens:
    """Tokens of a slice of texts.

    Text i of the slice has tokens first[i] to first[i + 1]; token k covers
    data[starts[k] : ends[k]].
    """

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """64-bit hashes of the tokens, or of their first `letters` bytes."""
        up, down = _powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * up[:-1], out=sums[1:])
        ends = self.ends if letters is None else np.minimum(self.ends, self.starts + letters)
        return mixed((sums[ends] - sums[self.starts]) * down[self.starts])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) of slices of a string column; nulls count as empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, what = texts.buffers()
    offsets = np.frombuffer(where, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(what, np.uint8) if what is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield slice(row, end), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def tokens(texts: pa.Array, classes: np.ndarray = SPACE_ONLY, lower: bool = False) -> Iterator[Tokens]:
    """The tokens of every text, slice by slice in order."""
    for rows, data, offsets in text_slices(texts):
        if lower:
            data = LOWER[data]
        kind = classes[data]
        change = np.ones(len(data) + 1, bool)  # a boundary before each byte
        change[1:-1] = kind[1:] != kind[:-1]
        change[offsets] = True
        at = np.flatnonzero(change)
        inside = kind[at[:-1]] > 0
        starts, ends = at[:-1][inside], at[1:][inside]
        yield Tokens(rows, data, starts, ends, np.searchsorted(starts, offsets))
