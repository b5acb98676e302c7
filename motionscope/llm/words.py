"""Words of whole Arrow text columns as 64-bit hashes, computed with NumPy on the UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  Equal words have equal
hashes on every machine.  Two different words share a hash with a chance of
about 2^-60.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text handled at a time, in bytes; a longer document is handled alone.
BLOCK_BYTES = 2 << 20

_MMAP_THRESHOLD = -3  # glibc's number for the least size of memory that goes back when freed

_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACES] = 0
    return values


_VALUES = _byte_values()
_IS_SPACE = _VALUES == 0
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for positions below ``n``.

    Only tables for a block's usual size are kept, not those of a very long text.
    """
    if len(_powers[0]) >= n:
        return _powers
    tables = []
    for base in (_BASE, _INVERSE):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    if n <= BLOCK_BYTES:
        _powers[:] = tables
    return tables


def return_memory() -> None:
    """Let Arrow and NumPy hand freed memory back at once, as several tasks share a machine with the JVM."""
    pa.set_memory_pool(pa.system_memory_pool())
    libc = ctypes.CDLL(None)
    if hasattr(libc, "mallopt"):
        libc.mallopt(_MMAP_THRESHOLD, 1 << 18)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes; one-to-one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of at most ``block_bytes``, with the index of each run's first row."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = _offsets(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1)
        yield start, texts.slice(start, stop - start)
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


def _layout(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a block from ``text_blocks``, where its rows begin and end in them, and where its words begin."""
    offsets = _offsets(texts)
    low, high = int(offsets[0]), int(offsets[-1])
    bounds = offsets - low
    if low == high:
        return np.zeros(0, np.uint8), bounds, np.zeros(0, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
    space = _IS_SPACE[data]
    first = np.empty(len(data), bool)
    first[0] = True
    first[1:] = space[:-1]
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    return data, bounds, np.flatnonzero(first & ~space)


def _run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``values`` that begin at ``starts``; overwrites ``values``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _power_tables(len(values))
    values *= powers[:len(values)]
    return mix(np.add.reduceat(values, starts) * inverse[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block from ``text_blocks``, and the rows' bounds in them (one more than rows)."""
    data, bounds, starts = _layout(texts)
    return _run_hashes(_VALUES[data], starts), np.searchsorted(starts, bounds)


@dataclass
class Units:
    """Lines or sentences of a block, in order: their rows, spans in code points, word counts and hashes."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray
    digest: np.ndarray


def text_units(texts: pa.Array, sentences: bool = False) -> Units:
    """Lines of a block from ``text_blocks``, cut again after words ending in . ! or ? if ``sentences``.

    Two units with the same words have the same hash, whatever the white
    space between them.  Blank lines belong to no unit.
    """
    data, bounds, starts = _layout(texts)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Units(none, none, none, none, np.zeros(0, np.uint64))
    ends = np.append(starts[1:], len(data))
    row = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(ends, bounds[row + 1])
    blank = np.concatenate(([0], np.cumsum(_IS_SPACE[data], dtype=np.int64)))
    ends -= blank[ends] - blank[starts]
    line = np.cumsum(data == 10, dtype=np.int64)[starts]
    cut = np.empty(len(starts), bool)
    cut[0] = True
    cut[1:] = (row[1:] != row[:-1]) | (line[1:] != line[:-1])
    if sentences:
        cut[1:] |= np.isin(data[ends[:-1] - 1], np.frombuffer(b".!?", np.uint8))
    first = np.flatnonzero(cut)
    last = np.append(first[1:], len(starts)) - 1
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))
    row = row[first]
    return Units(row, points[starts[first]] - points[bounds[row]], points[ends[last]] - points[bounds[row]],
                 last - first + 1, _run_hashes(_run_hashes(_VALUES[data], starts), first))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words count as one run, no words as none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + words[k:len(words) - size + 1 + k])
    return out
