"""Ragged text columns as flat numpy arrays.

A batch of documents is held as one byte buffer with an offset per document;
its words are index ranges into that buffer. Everything here works on whole
batches at once, so that a task never loops over words in Python.

Words are runs of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. All of these are single bytes in UTF-8, so words
can be cut on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
#: Window hashes are computed modulo this prime, 2**61 - 1.
PRIME_BITS = 61
_PRIME = _U((1 << PRIME_BITS) - 1)
_BASE = 0x1E3779B97F4A7C15 % int(_PRIME)
_BASE_INVERSE = pow(_BASE, -1, int(_PRIME))

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only

_powers = {_BASE: np.ones(1, dtype=np.uint64), _BASE_INVERSE: np.ones(1, dtype=np.uint64)}


def flat_text(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each row in them; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string())
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges that together hold about ``most`` bytes at a time (a single longer row stays whole)."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the offset of its first word."""
    inside = np.empty(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge + 1]
    ends[edge - 1] = inside[edge]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def _reduced(values: np.ndarray) -> np.ndarray:
    """Numbers below 2**64 modulo the prime."""
    out = (values & _PRIME) + (values >> _U(PRIME_BITS))
    return np.where(out >= _PRIME, out - _PRIME, out)


def _times(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Products modulo the prime, from halves of 30 and 31 bits."""
    half = _U((1 << 31) - 1)
    a_high, a_low, b_high, b_low = a >> _U(31), a & half, b >> _U(31), b & half
    middle = a_low * b_high + a_high * b_low
    return _reduced(((a_high * b_high) << _U(1)) + (middle >> _U(30)) + ((middle & _U((1 << 30) - 1)) << _U(31)) + a_low * b_low)


def _power(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``."""
    have = _powers[base]
    while len(have) < size:
        have = _powers[base] = np.concatenate([have, _times(have, _U(pow(base, len(have), int(_PRIME))))])
    return have[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (a bijection)."""
    out = values ^ (values >> _U(30))
    out *= _U(0xBF58476D1CE4E5B9)
    out ^= out >> _U(27)
    out *= _U(0x94D049BB133111EB)
    out ^= out >> _U(31)
    return out


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of ``values[start:end]`` for each pair, from one running sum modulo a prime; ``values`` are hashes themselves."""
    terms = _times(_reduced(values), _power(_BASE, len(values)))
    high, low = np.zeros(len(values) + 1, dtype=np.uint64), np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(terms >> _U(32), out=high[1:])
    np.cumsum(terms & _U(0xFFFFFFFF), out=low[1:])
    high = _reduced(high)
    # Multiplying by a power of 2 turns the bits round.
    sums = _reduced((((high << _U(32)) & _PRIME) | (high >> _U(PRIME_BITS - 32))) + _reduced(low))
    own = _times(_reduced(sums[ends] + (_PRIME - sums[starts])), _power(_BASE_INVERSE, len(values) + 1)[starts])
    return mix(own + (ends - starts).astype(np.uint64))


def byte_range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for each pair: eight bytes at a time, each eight mixed with their place and then added up."""
    counts = (ends - starts + 7) // 8
    place = ragged_ranges(np.zeros(len(counts), dtype=np.int64), counts)
    at = np.repeat(starts, counts) + 8 * place
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))[at]
    beyond = np.maximum(at + 8 - np.repeat(ends, counts), 0).astype(np.uint64)
    eight &= _U(0xFFFFFFFFFFFFFFFF) >> (_U(8) * beyond)
    sums = np.r_[_U(0), np.cumsum(mix(eight ^ mix(place.astype(np.uint64) + _U(_BASE))), dtype=np.uint64)]
    last = np.cumsum(counts)
    return mix(sums[last] - sums[last - counts] + (ends - starts).astype(np.uint64))


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Every index at which ``width`` items of one row begin."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return ragged_ranges(offsets[:-1], counts)


def ragged_ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first, first + 1, ...`` for each pair, one after the other."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(firsts - (ends - counts), counts)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, in log(width) passes."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    if span < width:
        out = np.minimum(out[: len(values) - width + 1], out[width - span:])
    return out


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in one of the ranges of ``width`` items that begin at ``starts``."""
    steps = np.zeros(size + 1, dtype=np.int32)
    np.add.at(steps, starts, 1) if len(starts) < 64 else steps.__iadd__(np.bincount(starts, minlength=size + 1).astype(np.int32))
    ends = np.minimum(starts + width, size)
    steps -= np.bincount(ends, minlength=size + 1).astype(np.int32)
    return np.cumsum(steps[:-1]) > 0
