"""Words of whole texts as numpy arrays: boundaries, 64-bit hashes and shingles, straight from Arrow buffers.

A word is a run of bytes other than the six ASCII whitespace characters. All
functions work on a slice of documents at a time, so memory follows the slice
(or the one longest text), not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_SLICE_BYTES = 1 << 20
_rng = np.random.Generator(np.random.PCG64(20240507))
_BYTE = _rng.integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_PLACE = _rng.integers(1, 2**63, 64, dtype=U64) * U64(2) + U64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_MARKS = np.array([b < 128 and not (chr(b).isalnum() or b == 0x27) for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _SLICE_BYTES), _powers(_INVERSE, _SLICE_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows; null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)), ends


@dataclass
class Words:
    """Words of documents ``first .. first + len(bounds) - 2`` of a batch.

    ``bounds[i]:bounds[i + 1]`` are document i's words; ``start`` and ``end``
    are byte positions in ``data``, whose documents begin at ``offsets``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def slices(offsets: np.ndarray, most: int = _SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``most`` bytes; a longer text is a run of its own."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, to
        at = to


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, from running sums; spans are in order."""
    out, at = np.empty(len(start), dtype=U64), 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + _SLICE_BYTES, side="right")))
        lo, hi = int(start[at]), int(end[to - 1])
        up, down = (_UP, _DOWN) if hi - lo <= _SLICE_BYTES else (_powers(_BASE, hi - lo), _powers(_INVERSE, hi - lo))
        sums = np.zeros(hi - lo + 1, dtype=U64)
        np.cumsum(_BYTE[data[lo:hi]] * up[: hi - lo], out=sums[1:])
        s = start[at:to] - lo
        out[at:to] = mix((sums[end[at:to] - lo] - sums[s]) * down[s])
        at = to
    return out


def run_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run of words, given the hashes of the words, from running sums."""
    n = len(hashes)
    up, down = (_UP, _DOWN) if n < _SLICE_BYTES else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
    sums = np.zeros(n + 1, dtype=U64)
    np.cumsum(hashes * up[:n], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def prefixes(w: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of at least ``length`` bytes, and the hashes of their first ``length`` bytes."""
    at = np.flatnonzero(w.end - w.start >= length)
    return at, span_hashes(w.data, w.start[at], w.start[at] + length)


def _lowered(data: np.ndarray) -> np.ndarray:
    """Lower case of ASCII and of the Latin letters with accents."""
    out = _LOWER[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    out[accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]] += 0x20
    return out


def words(column: pa.Array | pa.ChunkedArray, letters: bool = False, most: int = _SLICE_BYTES) -> Iterator[Words]:
    """The words of every document of a string column in lower case, a run of documents at a time.

    With ``letters``, words are runs of ASCII letters, digits, apostrophes and
    any other characters beyond ASCII, so punctuation separates them.
    """
    apart = _MARKS if letters else _SPACE
    whole, ends = utf8(column)
    for a, b in slices(ends, most):
        data, offsets = whole[ends[a] : ends[b]], ends[a : b + 1] - ends[a]
        data = _lowered(data) if letters else _LOWER[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        np.logical_not(apart[data], out=inside[1:-1])
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        first[edges] = inside[1:-1][edges]
        last[edges - 1] = inside[1:-1][edges - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        yield Words(a, data, offsets, start, end, span_hashes(data, start, end), np.searchsorted(start, offsets))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and each document's bounds in them.

    A document with fewer words has its whole sequence as its only shingle;
    one without words has none.
    """
    n = np.diff(w.bounds)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    at = np.repeat(w.bounds[:-1] - bounds[:-1], count) + np.arange(bounds[-1])
    padded = np.concatenate([w.hash, np.zeros(size, dtype=U64)])
    out = np.zeros(len(at), dtype=U64)
    left = np.repeat(np.minimum(n, size), count)
    short = bool((n[n > 0] < size).any())
    for k in range(size):
        term = padded[at + k] * _PLACE[k]
        out += np.where(left > k, term, U64(k)) if short else term
    return mix(out), bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct values in ascending order, and their bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept[bounds]


def first_places(doc: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first occurrence of each value in each document, in order, and how often it occurs there."""
    order = np.lexsort((values, doc))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (values[order][1:] != values[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    first, count = order[new], np.diff(np.append(np.flatnonzero(new), len(order)))
    place = np.argsort(first)
    return first[place], count[place]
