"""Hashes of words and word shingles for whole Arrow batches of texts.

A batch's texts lie in one byte buffer. A running polynomial sum over those
bytes gives every word's hash as a difference of two sums, so no Python code
runs per word. Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``,
with A-Z taken as a-z. Equal words have equal hashes on every machine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes hashed at a time, which bounds memory for texts of any length.
SEGMENT = 1 << 16
#: Bytes of text handled together by the batch helpers.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_STEP = U64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(1)
def _codes() -> np.ndarray:
    """A random number for each byte, the same for a letter in either case."""
    codes = np.arange(256)
    folded = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return mix((folded.astype(U64) + U64(1)) * U64(_BASE))


@lru_cache(4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(size, base, U64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the n+1 offsets between them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES):
    """``(start, stop)`` of runs of texts with about ``most`` bytes each."""
    if not len(texts):
        return
    _, offsets = flat(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, min(stop, len(texts))
        start = stop


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends among the bytes of texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & (data - np.uint8(9) > 4)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    first[edges] = inside[edges]  # a word never spans two texts
    starts = np.flatnonzero(first[:-1])
    last = inside[:-1] & (~inside[1:] | first[1:])
    return starts, np.flatnonzero(last) + 1


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the n+1 word offsets between the texts."""
    data, offsets = flat(texts)
    codes = _codes()
    starts, ends = spans(data, offsets)
    out = np.empty(len(starts), U64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SEGMENT, "right")))
        a, b = starts[i], ends[j - 1]
        power, inverse = _powers(1 << max(16, int(b - a).bit_length()))
        sums = np.zeros(b - a + 1, U64)
        np.cumsum(codes[data[a:b]] * power[:b - a], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * inverse[starts[i:j] - a]
        i = j
    return mix(out), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with the offsets between texts.

    A text of fewer words, but at least one, has one shingle of all of them.
    """
    n = len(hashes)
    begins = np.repeat(offsets[:-1], np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    total = np.zeros(n, U64)
    weight = U64(1)
    for k in range(min(size, n)):
        part = hashes[k:] * weight
        part[left[:n - k] <= k] = 0
        total[:n - k] += part
        weight = U64((int(weight) * int(_STEP) + 2) % (1 << 64))
    keep = (left >= size) | (begins == np.arange(n))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(keep)])[offsets]


def distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct hashes in order, their counts, and new offsets.

    Hashes are shortened to 48 bits so that one plain sort does for up to
    65,536 texts at a time.
    """
    parts = []
    for a in range(0, len(offsets) - 1, 1 << 16):
        bounds = offsets[a:a + (1 << 16) + 1]
        owner = np.repeat(np.arange(len(bounds) - 1, dtype=U64), np.diff(bounds))
        keys = np.sort((owner << U64(48)) | (hashes[bounds[0]:bounds[-1]] >> U64(16)))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        at = np.flatnonzero(new)
        owners = (keys[at] >> U64(48)).astype(np.int64)
        parts.append((keys[at] & U64((1 << 48) - 1), np.diff(np.append(at, len(keys))),
                      np.bincount(owners, minlength=len(bounds) - 1)))
    if not parts:
        return np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(1, np.int64)
    values, counts, sizes = (np.concatenate(column) for column in zip(*parts))
    return values, counts, np.concatenate([[0], np.cumsum(sizes)])
