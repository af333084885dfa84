"""Vectorised word splitting and hashing over Arrow string columns.

Words are maximal runs of bytes that are not separators; all separators used
here are ASCII, so splitting the UTF-8 bytes splits the characters too. A word
is represented by a 64-bit hash of its bytes. Work proceeds in chunks of whole
rows so that the temporary arrays stay a small multiple of ``CHUNK_BYTES``
(or of the longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_U64 = np.uint64
#: Word hashes are polynomials modulo this prime, one for each base.
PRIME = (1 << 31) - 1
BASES = (0x5BD1E995 % PRIME, 0x27D4EB2F % PRIME)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64)) % _U64(PRIME - 1) + _U64(1)
_powers: dict[int, np.ndarray] = {}


def fold_prime(x: np.ndarray) -> np.ndarray:
    """Values below 2**62 as equal ones modulo the prime, at most one above it."""
    x = (x & _U64(PRIME)) + (x >> _U64(31))
    return (x & _U64(PRIME)) + (x >> _U64(31))


def powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base`` modulo the prime, from 1 on."""
    found = _powers.get(base, np.ones(1, _U64))
    while len(found) < n:  # twice as many at a time
        found = np.concatenate([found, fold_prime(found * _U64(pow(base, len(found), PRIME)))])
    _powers[base] = found
    return found


def chunks(texts: pa.ChunkedArray | pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(First row, texts) for runs of rows holding about ``limit`` bytes; null texts become empty."""
    row = 0
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        part = pc.fill_null(part.cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(part).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(part):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield row + at, part.slice(at, to - at)
            at = to
        row += len(part)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string array and the offset at which each row starts, plus the end."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; ``fold_case`` treats A-Z as a-z.

    A span's bytes are the coefficients of two polynomials over a prime field,
    so no pattern of letters makes different spans alike at every length.
    """
    values = _BYTE_VALUES
    if fold_case:
        values = values.copy()
        values[65:91] = _BYTE_VALUES[97:123]
    values, parts = values[data], []
    sums = np.zeros(len(data) + 1, _U64)
    for base in BASES:
        np.cumsum(fold_prime(values * powers(base, len(data))[: len(data)]), out=sums[1:])
        # all spans count from their own start: divide by the power there
        back = powers(pow(base, -1, PRIME), len(data) + 1)[starts]
        parts.append((sums[ends] - sums[starts]) % _U64(PRIME) * back % _U64(PRIME))
    return mix(parts[0] << _U64(31) | parts[1])


class Words(NamedTuple):
    """Words of a chunk of texts: hashes, where each text's words begin, and byte spans."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def spans(data: np.ndarray, bounds: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the words of texts lying end to end."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False) -> Words:
    data, bounds = raw_bytes(texts)
    starts, ends = spans(data, bounds, separators)
    return Words(hash_spans(data, starts, ends, fold_case), np.searchsorted(starts, bounds), starts, ends)


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two hashes in order."""
    return mix(left * _U64(0xD6E8FEB86659FD93) + right)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` consecutive words from each word on.

    Built by doubling: a window is the pair of the two (possibly overlapping)
    half windows that cover it. Windows run over text boundaries; see ``fits``.
    """
    if width == 1 or len(hashes) < width:
        return hashes if width == 1 else hashes[:0]
    half = (width + 1) // 2
    parts = windows(hashes, half)
    return pair(parts[: len(hashes) - width + 1], parts[width - half :])


def fits(bounds: np.ndarray, width: int) -> np.ndarray:
    """Which windows, in the order of ``windows``, lie within one text."""
    n = int(bounds[-1])
    if n < width:
        return np.zeros(0, bool)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(width, n + 1) <= ends[: n - width + 1]


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each run between neighbouring bounds."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
