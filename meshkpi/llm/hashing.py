"""Word, shingle and line hashes of whole Arrow text columns.

All functions work on the raw UTF-8 bytes of a column at once.  A word's hash
is a polynomial over per-byte random values, taken as a difference of running
sums, so the cost per byte does not depend on the number of words.  Hashes are
64 bits wide and the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed together; a longer text is hashed alone.
BLOCK_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20260301)).integers(0, 1 << 64, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]

#: Byte is part of a word: everything but space and the controls \t to \r.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for positions below size."""
    have = _powers.get("up")
    if have is None or len(have) < size:
        size = max(size, BLOCK_BYTES)
        for name, factor in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, factor & ((1 << 64) - 1), dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most so many bytes each; a longer row stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, min(end, rows)
        row = end


def pieces(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE, fold: bool = True, stems: tuple[int, ...] = ()):
    """Maximal runs of the bytes marked inside, never across rows.

    Returns (hashes, first piece of each row and the end, start bytes, end
    bytes); bytes count from offsets[0].  With fold, A-Z counts as a-z.  With
    stems, hashes is a list: those of the pieces, then for each width those of
    their first so many bytes.
    """
    base = int(offsets[0])
    text = data[base : int(offsets[-1])]
    size = len(text)
    rows = (offsets - base).astype(np.int64)
    if not size:
        none = np.zeros(0, np.int64)
        hashes = np.zeros(0, np.uint64)
        return [hashes] * (1 + len(stems)) if stems else hashes, np.zeros(len(offsets), np.int64), none, none
    part = inside[text]
    edge = np.zeros(size + 1, dtype=bool)
    edge[rows] = True
    opens = part.copy()
    opens[1:] &= ~part[:-1] | edge[1:size]
    closes = part.copy()
    closes[:-1] &= ~part[1:] | edge[1:size]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _power_tables(size)
    values = (_FOLDED_VALUES if fold else _BYTE_VALUES)[text] * up[:size]
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])

    def hashed(stop: np.ndarray) -> np.ndarray:
        return mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))

    hashes = [hashed(end), *(hashed(np.minimum(end, start + k)) for k in stems)] if stems else hashed(end)
    return hashes, np.searchsorted(start, rows), start, end


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of width words of one text; fewer words make one run."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : len(words) - width + 1 + k]
    return mix(total)
